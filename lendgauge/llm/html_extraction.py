"""Extract the main text of web pages by minimum-cut labelling.

Each text block is a graph node. The classifier's log-odds that it is content become its capacity from the source, or to
the sink if they are negative. Smoothness edges connect blocks that are consecutive or close in the DOM tree. The
minimum cut then labels all blocks jointly, so a short line within the article is kept and a long one among menus is
dropped.

The classifier has two learned stages. The first scores each element as the container of the main text. The second
combines that score with a block's shape features and surrounding cues. All weights are finite, so no tag or class name
acts as a hard rule.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.llm.html_blocks import Block, Element
from lendgauge.llm.log_linear import fit_choices
from lendgauge.llm.min_cut import solve_min_cut
from lendgauge.llm.page_features import (
    BLOCK_FEATURES,
    BOILERPLATE_CUES,
    ELEMENT_FEATURES,
    Page,
)
from lendgauge.llm.page_weights import BLOCK_WEIGHTS, CONTAINER_WEIGHTS
from lendgauge.llm.sampling import oversample_by_hash
from lendgauge.llm.tasks import (
    clean_text,
    expand_struct,
    limit_arrow_batches,
    make_text_udf,
)

# Capacities are integer multiples of this unit, which keeps the max-flow computation exact.
CAPACITY_UNIT = 0.01


@dataclass(frozen=True)
class BlockClassifier:
    """Classifies text blocks as content or boilerplate. Labelling costs are in log-odds.

    Attributes:
        container_weights, block_weights: the weights for `ELEMENT_FEATURES` and `BLOCK_FEATURES`, in the same order.
        adjacency, kinship: the penalty for giving different labels to consecutive siblings, and to more distant ones.
    """

    container_weights: tuple[float, ...] = tuple(
        CONTAINER_WEIGHTS[name] for name in ELEMENT_FEATURES
    )
    block_weights: tuple[float, ...] = tuple(
        BLOCK_WEIGHTS[name] for name in BLOCK_FEATURES
    )
    adjacency: float = 1.0
    kinship: float = 0.6

    def block_features(self, page: Page) -> np.ndarray:
        """Return the feature matrix for a page's blocks, including their container scores."""
        return page.block_features(page.element_features() @ self.container_weights)

    def labels(self, page: Page) -> list[bool]:
        """Return whether each block is on the content side of the minimum cut."""
        features = self.block_features(page)
        # Drop edges where the boilerplate cues change so the label can too, as in edge-preserving image smoothing.
        cues = (features[:, -len(BOILERPLATE_CUES) : -1] > 0.5).tolist()
        edges = (
            edge
            for edge in self._edges(page.elements, page.blocks)
            if cues[edge[0]] == cues[edge[1]]
        )
        return solve_min_cut(
            list(map(_log_odds_to_capacity, (features @ self.block_weights).tolist())),
            edges,
        )

    def main_text(self, html: str) -> str:
        """Return the text of the content blocks in document order, joined by spaces."""
        page = Page(html)
        return " ".join(
            block.text
            for block, keep in zip(page.blocks, self.labels(page), strict=True)
            if keep
        )

    def _edges(
        self, elements: Sequence[Element], blocks: Sequence[Block]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each block's edges to the previous block (decaying with tree distance) and to its previous sibling."""
        last_child = {}
        for index, block in enumerate(blocks):
            if index:
                yield index - 1, index, _log_odds_to_capacity(
                    self.adjacency * 2 / max(block.distance, 2)
                )
            parent = elements[block.element].parent
            if parent in last_child:
                yield last_child[parent], index, _log_odds_to_capacity(self.kinship)
            last_child[parent] = index


DEFAULT_CLASSIFIER = BlockClassifier()


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and regularization strength for training.

    Attributes:
        max_pages, rows_per_page: the maximum number of pages to sample, and of elements and blocks per page.
        prior_weight: the L2 penalty on deviation from the initial weights, relative to the mean log loss. It prevents
            overfitting to a crawl with few site templates.
    """

    max_pages: int = 1000
    rows_per_page: int = 50
    prior_weight: float = 0.1


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


def extract_main_text(pages_df: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded and whitespace is collapsed. Pages are never truncated, and malformed markup is
    parsed on a best-effort basis. Equally scored articles are all kept; a block with the same cost on both sides of the
    cut is dropped. Null or empty pages and pages without content yield an empty string. Duplicate rows and null IDs are
    preserved. No shuffle is required. Other columns are ignored, and an empty input gives an empty result.
    """
    extract = make_text_udf(
        lambda htmls: pa.array(
            map(classifier.main_text, htmls.to_pylist()), pa.string()
        ),
        "string",
    )
    extracted_df = pages_df.select(
        "page_id", "url", expand_struct(F.struct(extract("html").alias("text")))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def train_block_classifier(
    pages_df: DataFrame,
    main_text_col: str | None = None,
    initial: BlockClassifier = DEFAULT_CLASSIFIER,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> BlockClassifier:
    """Fit the container and block weights on a bounded random sample of pages, starting from `initial`.

    Pages with ground-truth text in `main_text_col` are labelled from that text. The rest are pseudo-labelled by the
    minimum cut of `initial` and used only if the cut overrides a per-block prediction, since training a model on its
    own predictions only inflates its confidence.
    """
    limit_arrow_batches(pages_df.sparkSession)
    ground_truth = F.col(main_text_col) if main_text_col else F.lit(None).cast("string")
    input_df = pages_df.select(
        "page_id", "url", clean_text("html").alias("html"), ground_truth.alias("truth")
    )
    sampled_df = oversample_by_hash(
        input_df, ["page_id", "url"], settings.max_pages / max(pages_df.count(), 1)
    )

    def fit(
        prior: Sequence[float],
        build_choices: Callable[[Page, np.ndarray, int], np.ndarray],
    ) -> tuple[float, ...]:
        def featurize_page(html: str, text: str | None) -> list[bytes]:
            page = Page(html)
            labels = np.array(
                (
                    initial.labels(page)
                    if text is None
                    else label_content_blocks(page.blocks, text)
                ),
                bool,
            )
            if (
                text is None
                and (
                    labels == (initial.block_features(page) @ initial.block_weights > 0)
                ).all()
            ):
                return []
            return [
                choice.tobytes()
                for choice in build_choices(page, labels, settings.rows_per_page)
            ]

        def featurize(htmls: pa.Array, texts: pa.Array) -> pa.Array:
            return pa.array(
                map(featurize_page, htmls.to_pylist(), texts.to_pylist()),
                pa.list_(pa.binary()),
            )

        choices_df = sampled_df.select(
            "lot",
            F.arrow_udf(featurize, "array<binary>")("html", "truth").alias("choices"),
        )
        sample = (
            choices_df.orderBy("lot", "choices").limit(settings.max_pages).collect()
        )
        choices = [
            np.frombuffer(choice).reshape(-1, len(prior))
            for row in sample
            for choice in row.choices
        ]
        penalty = (
            settings.prior_weight
            * len(sample)
            / max(sum(bool(row.choices) for row in sample), 1)
        )
        return tuple(fit_choices(choices, np.array(prior), penalty).tolist())

    updated = replace(
        initial,
        container_weights=fit(initial.container_weights, _build_container_choices),
    )
    return replace(
        updated,
        block_weights=fit(
            initial.block_weights, partial(_build_block_choices, updated)
        ),
    )


def label_content_blocks(blocks: Sequence[Block], text: str) -> list[bool]:
    """Label blocks as content by matching them against the ground-truth text in document order."""
    text, offset, labels = f"{text} ", 0, []
    for block in blocks:
        labels.append(text.startswith(f"{block.text} ", offset))
        offset += len(block.text) + 1 if labels[-1] else 0
    return labels


def _build_container_choices(
    page: Page, labels: np.ndarray, limit: int
) -> list[np.ndarray]:
    """Build a choice set: the innermost element containing all content, then negatives sampled across the page."""
    if not labels.any():
        return []
    container = np.flatnonzero(page.totals(labels) == labels.sum())[-1]
    negatives = np.delete(np.arange(len(page.elements)), container)
    return [
        page.element_features()[[container, *negatives[:: len(negatives) // limit + 1]]]
    ]


def _build_block_choices(
    classifier: BlockClassifier, page: Page, labels: np.ndarray, limit: int
) -> np.ndarray:
    """Build choice sets for blocks sampled across the page: keep (the block's features) versus drop (zeros)."""
    features = classifier.block_features(page)
    return np.stack([features * labels[:, None], features * ~labels[:, None]], axis=1)[
        :: len(labels) // limit + 1
    ]


def _log_odds_to_capacity(log_odds: float) -> int:
    return round(log_odds / CAPACITY_UNIT)
