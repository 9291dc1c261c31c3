from hashlib import sha256
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from lendgauge.llm.manifest import (
    LEAF_FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
    build_inclusion_proofs,
    find_unlisted_rows,
    verify_corpus,
)
from lendgauge.llm.multiproof import TOP_TREE, Multiproof
from lendgauge.llm.queries import manifest_audit
from lendgauge.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Covers sources of 1, 2, 16 and 17 rows, a skewed source with a third of all rows, and more sources than the arity.
SIZES = {None: 3, "": 1, "-": 2, "Z": 16, "é": 17, "😀": 1, "\uffff": 1, "hot": 257} | {
    f"s{n}": n for n in range(1, 30)
}
ROWS = [
    (
        7919 * index % 1009 - 500,
        source,
        "en" if index % 3 else None,
        index or None,
        f"Text {index} of {source}",
    )
    for source, size in SIZES.items()
    for index in range(size)
] + [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_DOCUMENTS]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Return the Merkle root and the sibling hashes on each leaf's path to it."""
    siblings, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(siblings):
            node_index = leaf_index // leaves_per_node
            proof += [
                nodes[i]
                for i in range(node_index - node_index % arity, len(nodes))[:arity]
                if i != node_index
            ]
        nodes, leaves_per_node = [
            digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], siblings


def reference_manifest(rows, arity: int = 16) -> list[tuple]:
    """Return the document ID, leaf hash, subroot, root and sibling hashes for each row."""
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(sorted_rows, lambda row: row[1])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(source_rows, leaf_proofs, strict=True)
    ]


def reference_audit(rows) -> list[tuple]:
    return [
        (*ids, root, digest(*siblings), root, True)
        for *ids, root, siblings in reference_manifest(rows)
    ]


def table(spark, rows):
    conflicting_columns = (
        f"'extra' as {name}"
        for name in "leaf position tree index width proof subroot".split()
    )
    return with_conflicting_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", *conflicting_columns
    )


def test_sample_corpus_audit_matches_brute_force(spark, data_dir):
    documents_df = read_table(spark, data_dir, "documents")
    assert_same_rows(
        manifest_audit(documents_df, documents_df).collect(),
        reference_audit(documents_df.select(*LEAF_FIELDS).collect()),
    )


def test_verifies_edge_case_rows_and_skewed_sources_in_small_partitions(
    spark, as_if_large
):
    documents_df = table(spark, ROWS)
    actual = verify_corpus(
        build_manifest(documents_df), documents_df, partition_size=23
    ).collect()
    proofs = [
        (r.doc_id, r.leaf, r.subroot, r.folded_root, "".join(a + b for a, b in r.proof))
        for r in actual
    ]
    assert_same_rows(
        proofs,
        [(*ids, "".join(siblings)) for *ids, siblings in reference_manifest(ROWS)],
    )
    assert all(row.verified for row in actual)


def test_root_is_leaf_for_single_row_and_none_for_empty_table(spark):
    single_row_df = table(spark, ROWS[:1])
    empty_df = table(spark, [])
    assert_same_rows(
        manifest_audit(single_row_df, single_row_df).collect(),
        reference_audit(ROWS[:1]),
    )
    assert build_manifest(empty_df).root is None
    assert manifest_audit(empty_df, single_row_df).collect() == []


def test_stored_manifest_proves_inclusion_and_detects_tampering(spark, tmp_path):
    rows = [
        (doc_id, f"s{doc_id % 2}", "en", 4, f"Row {doc_id}") for doc_id in range(18)
    ]
    build_manifest(table(spark, rows), arity=3).write(str(tmp_path / "manifest"))
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    assert manifest.root == reference_manifest(rows, arity=3)[0][3]
    proofs_df = build_inclusion_proofs(
        manifest, manifest.leaves.filter("doc_id in (4, 17)")
    )
    assert (
        proofs_df.select(compute_root_from_proof("leaf", "proof")).collect()
        == [(manifest.root,)] * 2
    )

    # Simulate tampering: delete row 0, modify one text and one source, and insert a new row.
    tampered_rows = [
        (1, "s1", "en", 4, "row 1"),
        (2, "s1", "en", 4, "Row 2"),
        (99, "s1", "en", 4, "Row 99"),
    ]
    tampered_df = table(spark, tampered_rows + rows[3:])
    failed = {
        row.doc_id: row.folded_root
        for row in verify_corpus(manifest, tampered_df).filter("not verified").collect()
    }
    assert (
        set(failed) == {0, 1, 2}
        and failed[0] is None
        and failed[1] not in (None, manifest.root)
    )
    assert sorted(
        row.doc_id for row in find_unlisted_rows(manifest, tampered_df).collect()
    ) == [1, 2, 99]


def test_multiproof_requires_only_nodes_it_cannot_compute():
    assert (
        Multiproof([(0, index, 8) for index in range(8)], n_trees=1, arity=2).missing()
        == set()
    )
    multiproof = Multiproof([(1, 0, 8), (1, 1, 8), (1, 6, 8)], n_trees=2, arity=2)
    assert multiproof.missing() == {(1, 0, 7), (1, 1, 1), (1, 1, 2), (TOP_TREE, 0, 0)}


@given(st.sets(st.integers(0, 99), min_size=1), st.integers(2, 16))
def test_missing_nodes_cover_each_unselected_leaf_exactly_once(selected_leaves, arity):
    missing = Multiproof(
        [(0, index, 100) for index in selected_leaves], n_trees=1, arity=arity
    ).missing()
    covered_leaves = [
        leaf
        for _, level, index in missing
        for leaf in range(100)
        if leaf // arity**level == index
    ]
    assert sorted([*covered_leaves, *selected_leaves]) == list(range(100))
