"""Entry points that run each corpus operator on the input tables with its production settings.

Queries that train a model hold out a fixed fraction of the documents, so their results also show how well it
generalises.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.llm.decontamination import find_contamination
from lendgauge.llm.html_extraction import extract_main_text, train_block_classifier
from lendgauge.llm.language_id import identify_languages, train_language_crf
from lendgauge.llm.language_model import score_documents, train_language_model
from lendgauge.llm.manifest import build_manifest, verify_corpus
from lendgauge.llm.packing import pack, split_documents
from lendgauge.llm.personal_data import VALIDATED_KINDS, find_personal_data
from lendgauge.llm.quality import BASE_RULES, assess_quality
from lendgauge.llm.simhash import near_duplicate_groups
from lendgauge.llm.tables import read_table
from lendgauge.llm.tokenizer import load_tokenizer
from lendgauge.llm.toxicity import score_toxicity, train_toxicity

# DuckDB SQL for the columns of `language_model_scores` that do not depend on the filter.
UNIGRAM_BASELINE_SQL = r"""
with texts as (
    select doc_id, crc32(doc_id::varchar) % 7 = 2 as held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
),
tokens as (
    select doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) as token from texts
),
counts as (select token, count(*) as n from tokens where not held_out group by token),
totals as (select coalesce(sum(n), 0)::bigint as train_tokens, count(*) as n_distinct from counts)
select doc_id, held_out, count(*) as n_tokens, count(n) as n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) as base_score
from tokens left join counts using (token), totals
group by doc_id, held_out, train_tokens
"""

# DuckDB SQL for the columns of `quality_verdicts` up to `base_failed`.
BASE_QUALITY_SQL = r"""
with texts as (
    select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents
),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
passages as (
    select doc_id, place,
        list(word) over (partition by doc_id order by place rows between current row and 7 following) as passage
    from placed
),
repeated as (select * from passages where len(passage) = 8 qualify count(*) over (partition by doc_id, passage) > 1),
covered as (select doc_id, count(distinct place + step) as n from repeated, range(8) as steps(step) group by doc_id)
select doc_id, len(words) as n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words, n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
from texts left join covered using (doc_id)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming distance <= 3)."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigram and baseline unigram log probabilities, training on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.smoothing.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to each token sequence of each document."""
    return pack(
        split_documents(read_table(spark, data_dir, "documents"), load_tokenizer())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and count its language switches, training on 3/4 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(
        documents, train_language_crf(documents.filter(~held_out))
    )
    n_switches = F.greatest(F.size("spans") - 1, F.lit(0)).alias("n_switches")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag scores of at least 0.7, training on 2/3 of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails a base rule, whether it is kept, and its failed rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_classifier(pages))


def manifest_audit(documents: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Build a manifest and verify `copy_df` against it.

    Returns each document's leaf, roots and proof digest, and whether its row in the copy is intact.
    """
    manifest = build_manifest(documents)
    root = F.lit(manifest.root).cast("string").alias("root")
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    return verify_corpus(manifest, copy_df).select(
        "doc_id",
        "leaf",
        "subroot",
        root,
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated identifier counts and digest, all PII spans, and the discovered span count."""
    validated_spans = F.filter("spans", lambda span: span["validated"])

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents.select(
        "doc_id",
        *map(count_validated, VALIDATED_KINDS),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(validated_spans))
        .cast("bigint")
        .alias("n_discovered"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
