"""Detect personal data by bootstrapping: learn context patterns from known identifiers to discover new ones.

See Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections" (2000). Valid e-mail and
IP addresses, card numbers and phone numbers are the seeds. The seeds and all other candidate identifiers form a
bipartite graph with their surrounding lexical patterns. Each round scores the patterns by the known entities they
match. Other entities matched by high-confidence patterns join the known set and in turn support further patterns.

The texts are read once and never shuffled. Entities are stored as hashes. Entity-pattern pairs are deduplicated, so
duplicate documents add no evidence. Joins are salted to handle skew from frequent patterns and entities.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendgauge.functions.columns import aliased_columns, named_struct
from lendgauge.functions.literals import literal
from lendgauge.llm.identifiers import VALIDATORS, find_mentions, patterns
from lendgauge.llm.tasks import make_text_udf
from lendgauge.operators.shaping import union_by_name
from lendgauge.operators.skew import salted_join
from lendgauge.sources.scratch import materialize, materialize_with_totals

VALIDATED_KINDS = tuple(VALIDATORS)

_MENTIONS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, entity: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """Configuration for pattern scoring and bootstrapping.

    A pattern's confidence is `agreeing / (agreeing + others + unknown_weight * unknown + prior)`. The counts are of the
    distinct entities it matches: known entities of its most common kind, those of other kinds, and unknown entities.
    A discovered entity counts as known in proportion to its own confidence. With the defaults, a pattern is trusted
    if its known entities, all of one kind, outnumber the unknown ones by eight.

    Attributes:
        min_confidence: the minimum confidence for a pattern's entities to be added to the known set.
        unknown_weight: the weight of an unknown entity as negative evidence. It may be an undiscovered identifier.
        prior: a pseudocount of negative examples, so that chance agreement among a few entities is not trusted.
        max_rounds: the maximum number of bootstrapping rounds, which limits semantic drift from the seeds.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    prior: float = 2.0
    max_rounds: int = 3


DEFAULT_BOOTSTRAP_SETTINGS = BootstrapSettings()


@dataclass(frozen=True)
class PersonalData:
    """The results of personal data detection on a corpus.

    Attributes:
        documents: the `doc_id` and `spans` of each row. A span has a `kind`, a `start` and an exclusive `end` in code
            points, a `confidence`, and is `validated` if it passed format validation. Spans are ordered by kind, with
            `VALIDATED_KINDS` first, and then by start. Only validated spans of different kinds can overlap.
        patterns: each trusted `pattern` with its `kind`, `confidence` and `n_entities`, for each `round` that used it.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = DEFAULT_BOOTSTRAP_SETTINGS,
) -> PersonalData:
    """Annotate all validated identifiers, and all mentions in the corpus of identifiers found by trusted patterns.

    `seeds` supplies additional known identifiers as rows of `entity` and `kind`. Custom kinds, such as customer
    numbers, are allowed. Ties between kinds for a pattern or an entity are broken alphabetically.

    Texts are scanned in full regardless of length, and a null or empty text has no spans. Duplicate rows and null ids
    each get their own output row. Other columns are ignored, and empty input returns an empty result.
    """
    if settings.max_rounds < 1:
        raise ValueError("Bootstrapping takes at least one round")
    scanned_df = materialize(_with_mentions(documents), "mentions")
    mentions_df = scanned_df.selectExpr("row_no", "inline(mentions)")
    all_seeds_df = mentions_df.select("entity", "kind")
    if seeds is not None:
        all_seeds_df = all_seeds_df.union(
            seeds.where("entity is not null").selectExpr(
                "xxhash64(string(entity))", "kind"
            )
        )
    all_seeds_df = (
        all_seeds_df.where("kind is not null")
        .groupBy("entity")
        .agg(*aliased_columns(kind="min(kind)", confidence="1d"))
    )
    edges_df = materialize(
        mentions_df.selectExpr("entity", "explode(patterns) as pattern").distinct(),
        "pattern-graph",
    )
    known_df, trusted_df = _bootstrap(
        edges_df, materialize(all_seeds_df, "seeds"), settings
    )

    candidates_df = mentions_df.where("kind is null").select(
        "row_no", "start", "end", "entity"
    )
    discovered_span = named_struct(
        kind="kind",
        start="start",
        end="end",
        confidence="confidence",
        validated="false",
    )
    discovered_df = salted_join(candidates_df, known_df, ["entity"], "row_no").groupBy(
        "row_no"
    )
    discovered_df = discovered_df.agg(
        *aliased_columns(added=f"collect_list({discovered_span})")
    )
    validated_span = named_struct(
        kind="m.kind", start="m.start", end="m.end", confidence="1d", validated="true"
    )
    spans_expr = f"concat(transform(filter(mentions, m -> m.kind is not null), m -> {validated_span}), coalesce(added, array()))"
    annotated_df = scanned_df.join(discovered_df, "row_no", "left").select(
        "doc_id", *aliased_columns(spans=_sort_spans(spans_expr))
    )
    return PersonalData(annotated_df, trusted_df)


def _with_mentions(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, a `row_no` and its `mentions`, with each entity replaced by its hash."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_TYPE))

    def extract_mentions(text: str) -> list[tuple]:
        return [
            (kind, start, end, text[start:end], patterns(text, start, end))
            for kind, start, end in find_mentions(text)
        ]

    mentions_udf = make_text_udf(
        lambda texts: pa.array(map(extract_mentions, texts.to_pylist()), arrow_type),
        _MENTIONS_TYPE,
    )
    hashed = F.transform(
        "mentions",
        lambda mention: mention.withField("entity", F.xxhash64(mention["entity"])),
    )
    scanned_df = documents.select("doc_id", mentions_udf("text").alias("mentions"))
    return scanned_df.withColumns(
        {"mentions": hashed, "row_no": F.monotonically_increasing_id()}
    )


def _bootstrap(
    edges_df: DataFrame, known_df: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Iteratively expand the known entities, and return them along with the trusted patterns from each round."""
    sizes_df = edges_df.groupBy("pattern").agg(*aliased_columns(n_entities="count(*)"))
    # Prune patterns that could not reach the confidence threshold even if all their entities agreed.
    sizes_df = sizes_df.where(
        f"n_entities / (n_entities + {literal(settings.prior)}) >= {literal(settings.min_confidence)}"
    )
    sizes_df = materialize(sizes_df, "pattern-sizes")
    patterns_by_round = []
    for round_no in range(1, settings.max_rounds + 1):
        trusted_df = materialize(
            _find_trusted_patterns(edges_df, sizes_df, known_df, settings), "patterns"
        )
        patterns_by_round.append(trusted_df.withColumn("round", F.lit(round_no)))
        matched_df = salted_join(edges_df, trusted_df, ["pattern"], "entity").groupBy(
            "entity"
        )
        matched_df = matched_df.agg(
            *aliased_columns(
                kind="min(struct(-confidence, kind)).kind", confidence="max(confidence)"
            )
        )
        new_df, totals = materialize_with_totals(
            matched_df.join(known_df, "entity", "left_anti"), "entities", n="count(*)"
        )
        if not totals["n"]:
            break
        known_df = known_df.unionByName(new_df)
    return known_df, union_by_name(patterns_by_round)


def _find_trusted_patterns(
    edges_df: DataFrame,
    sizes_df: DataFrame,
    known_df: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return patterns that meet `min_confidence`. Support is summed as decimals, so row order cannot affect results."""
    support_df = salted_join(edges_df, known_df, ["entity"], "pattern").groupBy(
        "pattern", "kind"
    )
    support_df = support_df.agg(
        *aliased_columns(support="sum(cast(confidence as decimal(7, 6)))")
    )
    agg_cols = aliased_columns(
        kind="min(struct(-support, kind)).kind",
        agreeing="max(support)",
        n_known="sum(support)",
    )
    penalty_expr = f"{literal(settings.unknown_weight)} * (n_entities - n_known) + {literal(settings.prior)}"
    return (
        support_df.groupBy("pattern")
        .agg(*agg_cols)
        .join(sizes_df, "pattern")
        .selectExpr(
            "pattern",
            "kind",
            f"double(agreeing) / (n_known + {penalty_expr}) as confidence",
            "n_entities",
        )
        .where(f"confidence >= {literal(settings.min_confidence)}")
    )


def _sort_spans(spans_expr: str) -> str:
    kind_rank = f"nvl(nullif(array_position({literal(VALIDATED_KINDS)}, span.kind), 0), {len(VALIDATED_KINDS) + 1})"
    keyed_span = named_struct(
        place=kind_rank, kind="span.kind", start="span.start", span="span"
    )
    return f"sort_array(transform({spans_expr}, span -> {keyed_span})).span"
