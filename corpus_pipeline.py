"""Build training batches from raw documents: quality and toxicity filters, deduplication, decontamination and packing.

Each stage takes the session, the previous stage's output and the input table directory. Its result is materialized
as Parquet in the cluster's checkpoint directory, so losing an executor never recomputes an earlier stage. All stages
process untruncated texts and accept an empty table, and all but the last pass every column through unchanged.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py hdfs:///corpus hdfs:///batches
"""

import tempfile
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from lendgauge.llm.decontamination import drop_contaminated
from lendgauge.llm.packing import pack, split_documents
from lendgauge.llm.quality import drop_low_quality
from lendgauge.llm.simhash import drop_near_duplicates
from lendgauge.llm.tables import read_table
from lendgauge.llm.tokenizer import load_tokenizer
from lendgauge.llm.toxicity import drop_toxic, train_toxicity
from lendgauge.session import build_session
from lendgauge.sources.scratch import materialize, set_local_scratch_folder

# Fallback for local sessions without spark.checkpoint.dir. On a cluster, that setting is required.
set_local_scratch_folder(tempfile.gettempdir())


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality threshold.

    Null and empty texts are dropped, long texts are evaluated in full, and duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with a toxicity score below 0.7.

    Null text is treated as empty, and duplicate rows get the same result. A toxic term has the same weight regardless
    of text length. The model is trained on all labelled rows of `documents`, including those dropped by earlier stages.
    """
    return drop_toxic(
        docs,
        train_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster of similar SimHash fingerprints.

    Null and empty texts form one cluster, and long texts are hashed over all their shingles. Duplicate rows are kept
    once, and a null id is kept only if its cluster has no other ids.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into `token_ids` sequences, each assigned a bucket, batch and slot and stored in batch order.

    A null or empty text becomes a single end token, a long text spans several sequences, and duplicate rows are kept.
    """
    return pack(split_documents(docs, load_tokenizer(), with_ids=True))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the token batches of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training batches."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the batches")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
