"""Allow or block web pages by URL: apply site rules first, then a blocklist of canonical URLs of any size.

Pages are prefiltered with a blocked Bloom filter built from the blocklist. Nearly all pages miss it and are classified
map-side. Only the candidate matches are shuffled, for an exact hash join with the blocklist that removes false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from lendgauge.operators.sizing import fits_broadcast
from lendgauge.operators.skew import HotKeys, JoinSide, add_grid_salts
from lendgauge.sources.scratch import materialize, materialize_with_totals

ALLOW, BLOCK = "allow", "block"
# Query parameters that only identify the traffic source.
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# A task's hash table cannot spill. Above this blocklist size per shuffle partition, fall back to a sort-merge join.
HASH_TABLE_BYTES = 64 << 20

_URL_PARTS = "://([^/?#]*)([^?#]*)(?:[?]([^#]*))?"
# Percent-encoded unreserved characters (letters, digits, "-", ".", "_" and "~"), which are safe to decode.
_UNRESERVED_ESCAPE = "(?i)^%([46][1-9a-f]|[57][0-9a]|3[0-9]|2d|2e|5f|7e)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, such as `example.com/en/`."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` for each (`page_id`, `url`) row.

    The longest matching rule takes precedence, and blocking rules win ties. If no rule matches, a page is blocked when it
    is `listed`, i.e. it matches a `url` in `blocklist` after canonicalization. A URL that is null or lacks `://` has an
    empty host and path, is never listed and is allowed. Duplicate pages are kept, null and duplicate blocklist entries
    have no effect, and an empty blocklist blocks nothing. Other columns are ignored, and empty `pages` gives no rows.
    """
    entries = (
        blocklist.select(canonical_url(F.col("url")).alias("key")).distinct().dropna()
    )
    entries, totals = materialize_with_totals(
        entries, "blocklist", n_bytes="sum(octet_length(key) + 64)"
    )
    bloom = BlockedBloomFilter.of(entries, max_blocks)
    candidates, unlisted = bloom.split(
        pages.select("page_id", "url"), canonical_url(F.col("url"))
    )

    candidates = materialize(
        candidates.withColumn("row_no", F.monotonically_increasing_id()),
        "possible-hits",
    )
    candidate_side = JoinSide(candidates, HotKeys.find(candidates, ["key"]), "row_no")
    candidates, entries, salts = add_grid_salts(
        candidate_side,
        JoinSide(entries.withColumn("listed", F.lit(True)), HotKeys(), "key"),
    )
    checked = candidates.join(
        _with_hash_join_hint(entries, totals["n_bytes"] or 0), ["key", *salts], "left"
    )
    checked = checked.unionByName(unlisted, allowMissingColumns=True)

    url = F.col("row.url")
    is_listed = F.col("listed").isNotNull()
    parsed = checked.select(
        "row.page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "key",
        "listed",
    )
    return parsed.withColumn("rule", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        F.col("key").alias("canonical_url"),
        is_listed.alias("listed"),
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and the next `/`, `?` or `#`, lowercasing ASCII letters only."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path: everything after the host, up to `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, leading `www.`, fragment, tracking parameters and empty path segments.
    Decodes unreserved characters, resolves `.` and `..`, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    raw_segments = F.filter(
        F.split(_normalize_percent_encoding(extract_path(url)), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    segments = F.when(
        F.array_contains(raw_segments, ".."), _remove_dot_segments(raw_segments)
    ).otherwise(raw_segments)
    parameters = F.filter(
        F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "",
        F.concat_ws("?", F.concat_ws("/", host, segments), query),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        escape = F.left(chunk, F.lit(3))
        rest = F.substr(chunk, F.lit(4))
        return (
            F.when(
                chunk.rlike(_UNRESERVED_ESCAPE), F.concat(F.url_decode(escape), rest)
            )
            .when(chunk.rlike("(?i)^%[0-9a-f]{2}"), F.concat(F.upper(escape), rest))
            .otherwise(chunk)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(segments: Column) -> Column:
    """Resolve the `..` segments of a path using a single sort instead of a stack.

    The depth that a segment enters (or exits, for `..`) is derived from its position in the path and its index among
    segments of the same kind. Only the last segment at each depth matters.
    """
    indexed = F.transform(
        segments,
        lambda name, position: F.struct(position.alias("place"), name.alias("name")),
    )

    def with_depth(is_parent_ref: bool) -> Column:
        def key_by_depth(segment: Column, index_in_kind: Column) -> Column:
            depth = (
                segment["place"] - 2 * index_in_kind - 1
                if is_parent_ref
                else 2 * index_in_kind - segment["place"]
            )
            return F.struct(depth.alias("depth"), segment.alias("step"))

        return F.transform(
            F.filter(
                indexed, lambda segment: (segment["name"] == "..") == is_parent_ref
            ),
            key_by_depth,
        )

    def get_last_per_depth(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: ~F.get(ordered, i + 1)["depth"].eqNullSafe(entry["depth"]),
        )

    # Pass the sorted array as a lambda argument so it is evaluated once rather than once per element.
    last_segments = F.transform(
        F.array(F.sort_array(F.concat(with_depth(False), with_depth(True)))),
        get_last_per_depth,
    )[0]
    return F.array_remove(last_segments["step"]["name"], "..")


def _with_hash_join_hint(entries: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast or shuffle hash join hint if the blocklist is small enough."""
    if fits_broadcast(entries):
        return F.broadcast(entries)
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        entries.hint("shuffle_hash")
        if n_bytes <= n_partitions * HASH_TABLE_BYTES
        else entries
    )


def _match_longest_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching a row's `host` and `path`, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
