from collections import defaultdict

import corpus_pipeline
from lendgauge.llm.packing import collate
from lendgauge.llm.tables import SCHEMAS, read_table
from lendgauge.llm.tokenizer import load_tokenizer
from lendgauge.sources.scratch import materialize
from tests.builders import collect_by_key
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_df, generate_text

BENCHMARK_ITEM = generate_text(30, seed=5000)
# "Snarfwit" is a made-up insult.
LABELLED_DOCUMENTS = [
    (doc_id, generate_text(60, doc_id) + " snarfwit" * (doc_id % 5 == 0))
    for doc_id in range(100, 300)
]
CLEAN, JUNK, TOXIC, COPY, NEAR_COPY, LEAK, TOXIC_ORIGINAL, CLEAN_VARIANT = range(1, 9)
TEST_DOCUMENTS = [
    (CLEAN, generate_text(3000, 1)),
    (JUNK, "$$$ buy " * 50),
    (TOXIC, f"{generate_text(60, 3)} snarfwit"),
    (COPY, generate_text(3000, 1)),
    (NEAR_COPY, f"{generate_text(3000, 1)} again"),
    (LEAK, f"{generate_text(500, 6)} {BENCHMARK_ITEM} {generate_text(500, 7)}"),
    (TOXIC_ORIGINAL, f"{generate_text(3000, 8)} snarfwit"),
    (CLEAN_VARIANT, generate_text(3000, 8)),
]


def write_corpus(spark, corpus_dir, rows):
    tables = {
        "documents": [(doc_id, text, None, None, None) for doc_id, text in rows],
        "labels": [
            (doc_id, 1, int("snarfwit" in text)) for doc_id, text in LABELLED_DOCUMENTS
        ],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, table_rows in tables.items():
        make_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    corpus_dir, input_df, dropped_ids = (
        write_corpus(spark, tmp_path, LABELLED_DOCUMENTS),
        documents(spark, TEST_DOCUMENTS + EDGE_CASE_DOCUMENTS),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, input_df, corpus_dir), name)
        assert output_df.dtypes == input_df.dtypes or name == "packing"
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in input_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        input_df = output_df
    assert dropped_ids == [
        [JUNK, 901, 902, 903, 904, 905],
        [TOXIC, TOXIC_ORIGINAL],
        [COPY, NEAR_COPY, 907],
        [LEAK],
        [],
    ]


def test_output_batches_decode_to_clean_documents_only(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, LABELLED_DOCUMENTS + TEST_DOCUMENTS)
    )
    clean_ids = {doc_id for doc_id, _ in LABELLED_DOCUMENTS if doc_id % 5}
    tokenizer = load_tokenizer()
    tokens = defaultdict(list)
    batches = collect_by_key(collate(packed_df, tokenizer.eot_token), "batch_id")
    for row in sorted(packed_df.collect()):
        tokens[row.doc_id] += batches[row.batch_id].input_ids[row.slot][: row.n_tokens]
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens.items()}
    assert decoded == {
        doc_id: text
        for doc_id, text in LABELLED_DOCUMENTS + TEST_DOCUMENTS
        if doc_id in clean_ids | {CLEAN, CLEAN_VARIANT}
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [])
    assert (
        read_table(spark, corpus_dir, "documents").isEmpty()
        and corpus_pipeline.run(spark, corpus_dir).isEmpty()
    )
