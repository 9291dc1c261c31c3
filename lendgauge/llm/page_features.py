"""Extract features for a page's elements and blocks: text statistics, and cues from tags, ids and classes.

A cue is not a hard rule. It is a value between 0 and 1 that a classifier weighs against all other features.
"""

import math
from collections.abc import Sequence

import numpy as np

from lendgauge.llm.html_blocks import Block, parse_page

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("p blockquote pre".split())
ITEM_TAGS = frozenset("li dd dt td th".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Keywords in ids, classes and roles that suggest main content, and those that suggest each kind of boilerplate.
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = {
    "advert_name": "ad ads advert advertisement advertising adverts promo sponsor sponsored",
    "comment_name": "comment commentlist comments replies reply respond responses",
    "frame_name": """
        aside banner breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies copyright foot
        footer gdpr menu modal nav navbar navigation newsletter pager pagination paywall popup sidebar signup subscribe
        toolbar topbar widget""",
    # Ambiguous keywords that also occur as ordinary topics, tags and section titles.
    "vague_name": """
        alert dialog disclaimer discussion login notice recommended related search share sharing side social
        trending""",
    "header": "header masthead",
}

BOILERPLATE_CUES = ("furniture_tag", "form", *BOILERPLATE_WORDS, "named_section")
ELEMENT_FEATURES = (
    *"log_near_text log_paragraph_text link_share has_title has_own_heading is_article is_main is_text".split(),
    *"content_name log_like_siblings continues_in_siblings is_split_over_children has_own_cue".split(),
    *BOILERPLATE_CUES,
)
BLOCK_FEATURES = (
    *"bias log_length link_share has_copyright_sign is_prose is_heading is_item".split(),
    *"linked_item in_container near_container is_repeated is_headline".split(),
    *BOILERPLATE_CUES,
)
# The fraction of an element's text length propagated to its parent: by default, and when it has a boilerplate cue.
PARENT_SHARE, CUED_PARENT_SHARE = 0.6, 0.1

_BOILERPLATE_WORD_SETS = {
    cue: frozenset(words.split()) for cue, words in BOILERPLATE_WORDS.items()
}


class Page:
    """A parsed HTML page. Every method runs in time linear in the page size, regardless of nesting depth."""

    def __init__(self, html: str):
        self.elements, self.blocks = parse_page(html)
        self._parents = [element.parent for element in self.elements]
        self._owners = np.array([block.element for block in self.blocks], int)
        self._lengths = np.array([len(block.text) for block in self.blocks], float)
        self._linked = self._lengths * [block.link_share for block in self.blocks]
        self._link_shares = self.totals(self._linked) / np.maximum(
            self.totals(self._lengths), 1
        )
        self._cues = np.array(
            [
                _cues(element.tag, element.names, element.is_anchor)
                for element in self.elements
            ]
        )
        # Group siblings with the same tag and names. Each group is identified by the index of its first element.
        group_ids = {}
        self._families = np.array(
            [
                group_ids.setdefault(element, index)
                for index, element in enumerate(self.elements)
            ]
        )
        self._n_alike = np.bincount(self._families)[self._families]
        # Attribute the text of a paragraph or heading to its parent element.
        self._is_text = np.array(
            [e.tag in PROSE_TAGS or e.tag in HEADING_TAGS for e in self.elements]
        )
        self._holders = np.where(
            self._is_text, self._parents, np.arange(len(self.elements))
        )[self._owners]
        self._held = np.bincount(
            self._holders, self._lengths - self._linked, len(self.elements)
        )

    def totals(
        self, block_values: np.ndarray, weights: np.ndarray | float = 1
    ) -> np.ndarray:
        """For each element, sum the values of its own blocks and its children's totals, scaled by their `weights`."""
        totals = np.bincount(self._owners, block_values, len(self.elements)).tolist()
        weights = np.broadcast_to(weights, len(totals)).tolist()
        for index in range(len(totals) - 1, 0, -1):
            totals[self._parents[index]] += weights[index] * totals[index]
        return np.array(totals, float)

    def element_features(self) -> np.ndarray:
        """Return one row of `ELEMENT_FEATURES` per element, used to score it as the main content container."""
        tags = [element.tag for element in self.elements]
        n_elements = len(self.elements)
        is_heading, is_title = (
            np.array([tag in tag_set for tag in tags])[self._owners]
            for tag_set in (HEADING_TAGS, ["h1"])
        )
        non_link_chars = self._lengths - self._linked
        has_own_cue = self._cues[:, :-1].any(axis=1)
        group_chars = np.bincount(self._families, self._held, n_elements)[
            self._families
        ]
        sibling_share = (group_chars - self._held) / np.maximum(group_chars, 1)
        columns = [
            np.log1p(
                self.totals(
                    non_link_chars,
                    np.where(has_own_cue, CUED_PARENT_SHARE, PARENT_SHARE),
                )
            ),
            np.log1p(self._held),
            self._link_shares,
            self.totals(is_title * non_link_chars) > 0,
            np.bincount(self._holders, is_heading * non_link_chars, n_elements) > 0,
            [tag == "article" for tag in tags],
            [tag == "main" for tag in tags],
            self._is_text,
            [not element.names.isdisjoint(CONTENT_WORDS) for element in self.elements],
            np.log(self._n_alike),
            sibling_share,
            np.bincount(self._parents, self._held * sibling_share, n_elements)
            / np.maximum(self.totals(non_link_chars), 1),
            has_own_cue,
        ]
        return np.column_stack([*columns, self._inherited(self._cues)])

    def block_features(self, container_scores: np.ndarray) -> np.ndarray:
        """Return one row of `BLOCK_FEATURES` per block, given each element's score as the main content container.

        `in_container` is high when an enclosing element scores close to the best container, or is a matching sibling
        of it with a comparable amount of text. `near_container` is the same signal with slower decay. Cues on ancestors
        of a likely container are discounted, because those elements are wrappers regardless of their names.
        """
        best = container_scores.argmax()
        text_ratio = np.minimum(
            self._held / max(self.totals(self._lengths)[best], 1), 1
        )
        continuation_scores = (self._families == self._families[best]) * text_ratio
        odds = np.maximum(
            np.exp(container_scores - container_scores[best]), continuation_scores**2
        )
        subtree_odds = odds.tolist()
        for index in range(len(subtree_odds) - 1, 0, -1):
            subtree_odds[self._parents[index]] = max(
                subtree_odds[self._parents[index]], subtree_odds[index]
            )
        is_post = (
            (self._n_alike > 2)
            & (self._link_shares > 0)
            & (self.totals(np.ones(len(self.blocks))) > 1)
        )
        signals = np.column_stack(
            [
                odds,
                np.column_stack([is_post, self._cues])
                * (1 - np.array(subtree_odds))[:, None],
            ]
        )
        in_container, is_repeated, *cues = self._inherited(signals)[self._owners].T
        inline_cues = np.array(
            [_cues("", block.names, False) for block in self.blocks]
        ).reshape(-1, len(BOILERPLATE_CUES))
        text_features = np.array(list(map(self._shape, self.blocks)), float).reshape(
            -1, BLOCK_FEATURES.index("in_container")
        )
        is_headline = (
            text_features[:, BLOCK_FEATURES.index("is_heading")]
            * cues[BOILERPLATE_CUES.index("header")]
            * in_container
        )
        context_features = [in_container, in_container**0.25, is_repeated, is_headline]
        return np.column_stack(
            [
                text_features,
                *context_features,
                np.maximum(np.column_stack(cues), inline_cues),
            ]
        )

    def _shape(self, block: Block) -> tuple[float, ...]:
        tag_flags = [
            self.elements[block.element].tag in tags
            for tags in (PROSE_TAGS, HEADING_TAGS, ITEM_TAGS)
        ]
        return (
            1,
            math.log(len(block.text)),
            block.link_share,
            "©" in block.text,
            *tag_flags,
            tag_flags[-1] * block.link_share,
        )

    def _inherited(self, values: np.ndarray) -> np.ndarray:
        """Return the column-wise maximum over each element and its ancestors."""
        rows = values.astype(float).tolist()
        for index, parent in enumerate(self._parents):
            rows[index] = (
                list(map(max, rows[index], rows[parent]))
                if any(rows[index])
                else rows[parent]
            )
        return np.array(rows)


def _cues(tag: str, names: frozenset[str], is_anchor: bool) -> Sequence[float]:
    """Compute the `BOILERPLATE_CUES` of one element.

    Names on `html` and `body` are ignored because they describe the whole page. Section ids are handled separately
    because they repeat the section title.
    """
    matches = [
        tag not in ("html", "body") and not names.isdisjoint(words)
        for words in _BOILERPLATE_WORD_SETS.values()
    ]
    if (
        is_anchor
        and (tag == "section" or tag in HEADING_TAGS)
        and names.isdisjoint(_BOILERPLATE_WORD_SETS["comment_name"])
    ):
        return *[0.0] * (len(BOILERPLATE_CUES) - 1), float(any(matches))
    return (
        tag in BOILERPLATE_TAGS,
        tag == "form",
        *matches[:-1],
        matches[-1] or tag == "header",
        0.0,
    )
