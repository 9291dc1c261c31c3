"""Merkle manifest for a corpus: a root digest that commits to every row, with an inclusion proof for each.

Digests are lower-case hex SHA-256, and each parent hashes the concatenated hex digests of its children. Each source has
a tree whose leaves are its rows in ascending id order and whose root is the source's subroot. The subroots, sorted by
source in byte order with nulls first, form the top tree in the same way. A single trailing node in a level is rehashed.

Texts are hashed map-side, so only digests are shuffled. Leaves are numbered by range partition, and each group holds at
most one node's children or one partition's leaves, so neither the size nor the number of sources is limited.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendgauge.functions.columns import aliased_columns
from lendgauge.functions.literals import create_literal_df
from lendgauge.llm.multiproof import TOP_TREE, Multiproof
from lendgauge.operators.ranking import with_positions
from lendgauge.operators.shaping import union_by_name
from lendgauge.operators.skew import salted_join
from lendgauge.sources.scratch import materialize, materialize_with_totals

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16
# A task holds the proofs for this many leaves in memory at once, at about 1 KB per leaf per level.
LEAVES_PER_PARTITION = 2048

_COORDINATE_COLUMNS = ["tree", "level", "index"]
_PROOF_SCHEMA = "subroot string, proof array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle trees of a corpus.

    Attributes:
        leaves: one row per input row, with its `doc_id`, `source`, `leaf` digest, global `position`, `tree` number,
            `index` within that tree, and the tree's `width` in leaves.
        interior: the `digest` of each node above the leaves, keyed by `tree`, `level` and `index`.
        root: the root digest, or None for an empty corpus.
    """

    leaves: DataFrame
    interior: DataFrame
    root: str | None
    n_sources: int
    arity: int

    def write(self, path: str) -> None:
        """Write the manifest as Parquet to a new directory. The root goes last, so a partial write cannot be read."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.interior.write.parquet(f"{path}/interior")
        summary = (self.root, self.n_sources, self.arity)
        schema = "root string, n_sources bigint, arity int"
        create_literal_df(self.leaves.sparkSession, [summary], schema).write.parquet(
            f"{path}/root"
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved to `path` by `write`."""
        leaves_df, interior_df, summary_df = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("leaves", "interior", "root")
        )
        return cls(leaves_df, interior_df, **summary_df.first().asDict())


def build_manifest(documents: DataFrame, arity: int = ARITY) -> Manifest:
    """Hash the `LEAF_FIELDS` of every row and build Merkle trees with up to `arity` children per node.

    Each field is encoded as `<byte length>:<value>`, or `-` if null, so null and empty texts hash differently. Texts
    are never truncated. Null ids sort first within a source, ties on id are broken by digest, and duplicate rows each
    get their own leaf. Other columns are ignored. Empty input has no root.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least two children")
    hashed_df = documents.select(
        "doc_id",
        "source",
        *aliased_columns(leaf=_leaf_digest(), row_no="monotonically_increasing_id()"),
    )
    ranked_df = with_positions(
        materialize(hashed_df, "digests"), ["source", "doc_id", "leaf", "row_no"]
    )
    ranked_df = ranked_df.withColumn("source_key", F.expr(_length_prefixed("source")))
    sources_df = ranked_df.groupBy("source_key").agg(
        *aliased_columns(first_position="min(position)", width="count(*)")
    )
    trees_df = with_positions(sources_df, ["first_position"]).selectExpr(
        *sources_df.columns, "position - 1 as tree"
    )
    trees_df, totals = materialize_with_totals(
        trees_df, "trees", n_sources="count(*)", widest="coalesce(max(width), 0)"
    )
    leaves_df = salted_join(ranked_df, trees_df, ["source_key"], "position").selectExpr(
        "doc_id",
        "source",
        "leaf",
        "position",
        "tree",
        "position - first_position as index",
        "width",
    )
    leaves_df = materialize(leaves_df, "leaves")

    leaf_level_df = leaves_df.selectExpr(
        "tree", "0L as level", "index", "width", "leaf as digest"
    )
    source_levels = _build_tree_levels(leaf_level_df, totals["widest"], arity)
    top_leaf_columns = aliased_columns(
        tree=f"{TOP_TREE}L",
        level="0L",
        index="tree",
        width=f"{totals['n_sources']}L",
        digest="digest",
    )
    subroots_df = materialize(
        union_by_name(source_levels).filter("width = 1").select(top_leaf_columns),
        "subroots",
    )
    top_levels = _build_tree_levels(subroots_df, totals["n_sources"], arity)
    root = top_levels[-1].first().digest if totals["n_sources"] else None
    return Manifest(
        leaves_df,
        union_by_name([*source_levels[1:], *top_levels]).drop("width"),
        root,
        totals["n_sources"],
        arity,
    )


def build_inclusion_proofs(
    manifest: Manifest, leaves_df: DataFrame, partition_size: int = LEAVES_PER_PARTITION
) -> DataFrame:
    """Add `subroot` and `proof` columns to any subset of `manifest.leaves`, preserving extra columns.

    A proof lists the sibling digests `before` and `after` each node on the path from leaf to root. It is empty for a
    single-row corpus. Each partition of consecutive leaves fetches its multiproof nodes once (at most a few hundred if
    it has no gaps) and derives all of its proofs locally, so the proofs themselves are never shuffled.
    """
    n_sources = manifest.n_sources
    arity = manifest.arity

    def list_required_nodes(leaves: pa.Table) -> pa.Table:
        missing = sorted(
            Multiproof(
                _iter_tuples(leaves, "tree", "index", "width"), n_sources, arity
            ).missing()
        )
        columns = {
            name: pa.array([node[i] for node in missing], pa.int64())
            for i, name in enumerate(_COORDINATE_COLUMNS)
        }
        return pa.table(
            {"_partition": pa.repeat(leaves["_partition"][0], len(missing)), **columns}
        )

    def build_partition_proofs(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        multiproof = Multiproof(
            _iter_tuples(leaves, "tree", "index", "width"), n_sources, arity
        )
        sibling_digests = dict(
            zip(
                _iter_tuples(nodes, *_COORDINATE_COLUMNS),
                nodes["digest"].to_pylist(),
                strict=True,
            )
        )
        digests = multiproof.derive(leaves["leaf"].to_pylist(), sibling_digests)
        subroots = pa.array(
            [digests[TOP_TREE, 0, tree] for tree in leaves["tree"].to_pylist()],
            pa.string(),
        )
        return leaves.append_column("subroot", subroots).append_column(
            "proof", multiproof.expand(digests)
        )

    partitioned_df = leaves_df.drop("subroot", "proof").withColumn(
        "_partition", F.expr(f"(position - 1) div {partition_size}")
    )
    request_schema = ", ".join(
        f"{name} bigint" for name in ["_partition", *_COORDINATE_COLUMNS]
    )
    requests_df = materialize(
        partitioned_df.groupBy("_partition").applyInArrow(
            list_required_nodes, request_schema
        ),
        "wanted-nodes",
    )
    nodes_df = union_by_name(
        [
            manifest.leaves.selectExpr(
                "tree", "0L as level", "index", "leaf as digest"
            ),
            manifest.interior,
        ]
    )
    # Salt the join: nodes near the root are hot keys, since every partition requests them.
    siblings_df = materialize(
        salted_join(requests_df, nodes_df, _COORDINATE_COLUMNS, "_partition"),
        "multiproofs",
    )
    output_schema = StructType(
        [*partitioned_df.schema, *StructType.fromDDL(_PROOF_SCHEMA)]
    )
    proofs_df = (
        partitioned_df.groupBy("_partition")
        .cogroup(siblings_df.groupBy("_partition"))
        .applyInArrow(build_partition_proofs, output_schema)
    )
    return proofs_df.drop("_partition")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and its inclusion proof. Returns null for a null digest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def verify_corpus(
    manifest: Manifest, documents: DataFrame, partition_size: int = LEAVES_PER_PARTITION
) -> DataFrame:
    """Verify a copy of the corpus against the manifest.

    Returns one row per leaf, as from `build_inclusion_proofs`, plus `folded_root` and `verified`. Each leaf is matched
    to a row of `documents` by digest, falling back to the lowest digest with the same id. The root recomputed from that
    digest and the leaf's proof must equal the manifest root. `folded_root` is null for unmatched leaves. The id match
    is null-safe. Use `find_unlisted_rows` to detect added rows.
    """
    id_key = _length_prefixed("doc_id")
    actual_df = materialize(
        documents.select(aliased_columns(id_key=id_key, leaf=_leaf_digest())), "digests"
    )
    by_digest_df = actual_df.selectExpr("leaf", "leaf as same_digest").distinct()
    by_id_df = actual_df.groupBy("id_key").agg(*aliased_columns(same_id="min(leaf)"))
    leaves_df = manifest.leaves.withColumn("id_key", F.expr(id_key))
    joined_df = salted_join(leaves_df, by_digest_df, ["leaf"], "position", "left")
    joined_df = salted_join(
        joined_df, by_id_df, ["id_key"], "position", "left", keys_from=leaves_df
    )
    resolved_df = joined_df.select(
        *manifest.leaves.columns,
        F.coalesce("same_digest", "same_id").alias("presented"),
    )
    return (
        build_inclusion_proofs(
            manifest, materialize(resolved_df, "presented"), partition_size
        )
        .withColumn("folded_root", compute_root_from_proof("presented", "proof"))
        .withColumn("verified", F.col("folded_root").eqNullSafe(manifest.root))
        .drop("presented")
    )


def find_unlisted_rows(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Return the `doc_id`, `leaf` digest and `n_rows` of each distinct row that is not in the manifest."""
    counts_df = documents.groupBy("doc_id", *aliased_columns(leaf=_leaf_digest())).agg(
        *aliased_columns(n_rows="count(*)")
    )
    return counts_df.join(
        manifest.leaves.select("leaf").distinct(), "leaf", "left_anti"
    ).select(counts_df.columns)


def _leaf_digest() -> str:
    return f"sha2(concat({', '.join(map(_length_prefixed, LEAF_FIELDS))}), 256)"


def _length_prefixed(column: str) -> str:
    """Return SQL that encodes `column` as a non-null, length-prefixed string, so concatenation is unambiguous."""
    return (
        f"coalesce(concat(octet_length(string({column})), ':', string({column})), '-')"
    )


def _build_tree_levels(
    leaf_level_df: DataFrame, max_width: int, arity: int
) -> list[DataFrame]:
    """Return one DataFrame per level, from `leaf_level_df` up. Each tree ends at the level where its `width` is 1."""
    parent_keys = aliased_columns(
        tree="tree",
        level="level + 1",
        index=f"index div {arity}",
        width=f"(width - 1) div {arity} + 1",
    )
    digest_agg = aliased_columns(
        digest="sha2(array_join(sort_array(collect_list(struct(index, digest))).digest, ''), 256)"
    )
    levels = [leaf_level_df]
    while arity ** (len(levels) - 1) < max_width:
        levels.append(
            materialize(
                levels[-1].filter("width > 1").groupBy(*parent_keys).agg(*digest_agg),
                "nodes",
            )
        )
    return levels


def _iter_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns), strict=True)
