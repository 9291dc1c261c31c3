from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgauge.errors import LendgaugeError
from lendgauge.llm.packing import (
    PackingSettings,
    collate,
    find_optimal_boundaries,
    pack,
    split_documents,
)
from lendgauge.llm.queries import packed_batches
from lendgauge.llm.tokenizer import encode_document, load_tokenizer
from tests.compare import assert_same_frames
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    connect,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def make_sequences_df(spark, lengths):
    return with_conflicting_columns(
        make_df(spark, enumerate(lengths), "bucket int, n_tokens int")
    ).selectExpr("*", "bucket as id")


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T

    def total_padded_length(boundaries):
        return (
            np.take(boundaries, np.searchsorted(boundaries, lengths)) * counts
        ).sum()

    candidates = (
        [*lower, lengths[-1]]
        for size in range(n_buckets)
        for lower in combinations(lengths[:-1], size)
    )
    optimal = find_optimal_boundaries(lengths, counts, n_buckets)
    assert len(optimal) <= n_buckets and total_padded_length(optimal) == min(
        map(total_padded_length, candidates)
    )


def test_ties_resolve_to_lower_boundaries():
    assert find_optimal_boundaries(
        np.array([1, 2, 3]), np.array([1, 1, 1]), 2
    ).tolist() == [1, 3]


def test_pack_assigns_expected_buckets_and_batches(spark):
    packed_df = pack(
        make_sequences_df(spark, [2, 3, 3, 3, None, 9, 10, 10]),
        PackingSettings(n_buckets=2, token_budget=20),
    )
    assert Counter(
        (row.bucket, row.padded_length, row.batch_id) for row in packed_df.collect()
    ) == {
        (0, 3, 0): 5,
        (1, 10, 1): 2,
        (1, 10, 2): 1,
    }


def test_skewed_bucket_numbering_is_independent_of_partitioning(spark, as_if_large):
    df = make_sequences_df(spark, [7] * 300 + list(range(1, 60)))
    packing_settings = PackingSettings(n_buckets=4, token_budget=100)
    assert_same_frames(
        pack(df.coalesce(1), packing_settings),
        pack(df.repartition(5), packing_settings),
    )


def test_batches_decode_to_original_texts(spark, tokenizer):
    rows = [
        *EDGE_CASE_DOCUMENTS[:-2],
        EDGE_CASE_DOCUMENTS[-1],
        (1, "ends <|endoftext|> early"),
        (2, generate_text(900, seed=2)),
    ]
    packed_df = pack(
        split_documents(documents(spark, rows), tokenizer, 1024, with_ids=True),
        PackingSettings(3, 4096),
    )
    batches = {
        batch.batch_id: batch for batch in collate(packed_df, pad_id=-1).collect()
    }
    tokens = {doc_id: [] for doc_id, _ in rows}
    for row in packed_df.drop("token_ids").orderBy("part").collect():
        ids = batches[row.batch_id].input_ids[row.slot]
        assert ids[row.n_tokens :] == [-1] * (row.padded_length - row.n_tokens)
        assert (
            row.token_start == len(tokens[row.doc_id])
            and batches[row.batch_id].lengths[row.slot] == row.n_tokens
        )
        tokens[row.doc_id] += ids[: row.n_tokens]
    for doc_id, text in rows:
        assert tokens[doc_id].index(tokenizer.eot_token) == len(tokens[doc_id]) - 1
        assert tokenizer.decode(tokens[doc_id][:-1]) == (text or "")


def test_encode_document_matches_single_pass_and_handles_long_whitespace(tokenizer):
    assert encode_document(tokenizer, LONG_TEXT)[:-1] == tokenizer.encode_ordinary(
        LONG_TEXT
    )
    assert (
        tokenizer.decode(encode_document(tokenizer, " " * 1_100_000)[:-1])
        == " " * 1_100_000
    )


def test_pack_handles_duplicates_and_empty_input_and_rejects_oversized_sequences(
    spark, tokenizer
):
    assert {
        row.slot
        for row in pack(
            split_documents(documents(spark, [(1, "a")] * 2), tokenizer)
        ).collect()
    } == {0, 1}
    assert pack(split_documents(documents(spark, []), tokenizer)).collect() == []
    with pytest.raises(LendgaugeError, match="21 tokens"):
        pack(make_sequences_df(spark, [21]), PackingSettings(token_budget=20))


def test_sample_corpus_packs_every_token_once_within_budget(spark, data_dir, tokenizer):
    packed_rows = packed_batches(spark, data_dir).collect()
    budget = PackingSettings().token_budget
    texts = connect(data_dir).sql("SELECT text FROM documents").fetchall()
    n_tokens = sum(len(tokenizer.encode_ordinary(text)) + 1 for (text,) in texts)
    assert (
        sum(row.n_tokens for row in packed_rows)
        == n_tokens
        > 0.85 * sum(row.padded_length for row in packed_rows)
    )

    batch_sizes = Counter((row.batch_id, row.padded_length) for row in packed_rows)
    assert sorted(batch_id for batch_id, _ in batch_sizes) == list(
        range(len(batch_sizes))
    )
    assert len({(row.batch_id, row.slot) for row in packed_rows}) == len(packed_rows)
    for (batch_id, length), size in batch_sizes.items():
        assert size == budget // length or (
            size < budget // length and (batch_id + 1, length) not in batch_sizes
        )
