"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but the last preserve
their input columns, regardless of name. Null and empty texts are treated as clean and as duplicates of one another,
a null source is treated as a separate source, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32, when

from bursar.llm.corpus import read_table
from bursar.llm.mixing import mix_sources
from bursar.llm.packing import pack
from bursar.llm.queries import (
    SEQUENCE_TOKENS,
    cycling_weights,
    train_grammar,
    training_pieces,
)
from bursar.llm.secret_scan import (
    REDACTION_MARKER,
    SecretScanner,
    find_common_identifiers,
    redact_secrets,
)
from bursar.llm.simhash import drop_near_duplicates
from bursar.llm.toxicity import drop_toxic
from bursar.session import new_scratch_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a grammar trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_grammar(docs, read_table(spark, sf_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`, if present, for redacted texts. No documents are dropped."""
    redacted = redact_secrets(docs, SecretScanner(find_common_identifiers(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        when(col("text").contains(REDACTION_MARKER), char_length("text")).otherwise(
            col("n_chars")
        ),
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Copies keep the original document id."""
    return mix_sources(docs, cycling_weights(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per `doc_id`, `copy` and `piece`, with its token ids, sequence and offset in that sequence."""
    packed = pack(training_pieces(docs), SEQUENCE_TOKENS, number_copies=True)
    return packed.pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, passing results as Parquet through a shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
