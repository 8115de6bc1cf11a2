"""Predefined report queries, and their settings, over a folder with `documents`, `labels` and `benchmark` tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from bursar.llm.abuse_grammar import AbuseGrammar
from bursar.llm.backoff import score_documents
from bursar.llm.corpus import read_table, settle, text_bytes, with_exclusive_prefix_sum
from bursar.llm.lines import drop_common_lines
from bursar.llm.mixing import plan_mix
from bursar.llm.packing import pack
from bursar.llm.repeats import remove_repeats, find_shared_passages
from bursar.llm.search import Index
from bursar.llm.secret_scan import (
    BASE_KINDS,
    SecretScanner,
    find_common_identifiers,
    scan_secrets,
)
from bursar.llm.sharding import shuffle_into_shards, write_shards
from bursar.llm.signature_search import SignatureIndex
from bursar.llm.simhash import near_duplicate_groups
from bursar.llm.tokens import tokenize_into_pieces
from bursar.llm.toxicity import fit_grammar, score_toxicity
from bursar.plans.joins import join_lookup
from bursar.session import new_scratch_dir

NUM_SHARDS = 8
SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_SAMPLE_INTERVAL = 20


def held_out() -> Column:
    """Return whether a document is in the test split, which holds out a third of the labels."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_grammar(docs: DataFrame, labels: DataFrame) -> AbuseGrammar:
    return fit_grammar(docs, labels.filter(~held_out()))


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3 round-robin to the sources, sorted by code point with null last."""
    sources = settle(
        docs.select("source", col("source").isNull().alias("unnamed")).distinct()
    )
    indexed_sources = with_exclusive_prefix_sum(
        sources, ["unnamed", "source"], lit(1), "place"
    )
    return indexed_sources.select("source", (col("place") % 3 + 1).alias("weight"))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces for packing. `tokenizer_dir` defaults to the `TOKENIZER_DIR` env variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a grammar trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, train_grammar(docs, read_table(spark, folder, "labels"))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix weighted by `cycling_weights`."""
    docs = read_table(spark, folder, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, cycling_weights(docs)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled shards with equal row counts and return a manifest of their contents."""
    written = write_shards(
        shuffle_into_shards(read_table(spark, folder, "documents"), NUM_SHARDS),
        new_scratch_dir(spark),
    )
    return written.select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate passages of at least 400 bytes, and hash the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_and_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Extend `repeated_passages` with a flag and word count for passages over 50 words shared with another document."""
    shared = find_shared_passages(read_table(spark, folder, "documents"))
    joined = join_lookup(repeated_passages(spark, folder), shared, ["doc_id"]).fillna(
        0, "n_shared_words"
    )
    return joined.withColumn("shares_passage", col("n_shared_words") > 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document using the trigram counts of all other documents (leave-one-out)."""
    return score_documents(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for every 20th document, using its full text as the query."""
    docs = read_table(spark, folder, "documents")
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return Index.build(docs).search(queries)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and a digest of the base pattern matches."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    docs = read_table(spark, folder, "documents")
    return scan_secrets(docs, SecretScanner(find_common_identifiers(docs))).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(
            format_spans(
                F.filter("secrets", lambda span: span["kind"].isin(*BASE_KINDS))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans("novel"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most lexically similar documents for each benchmark item, as contamination candidates."""
    items = read_table(spark, folder, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    index = SignatureIndex.build(read_table(spark, folder, "documents"))
    return index.search(items).withColumnRenamed("query_id", "item_id")


_ASCII_LOWER_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_TERM_SQL = rf"unnest(regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

BENCHMARK_MATCHES_SQL = f"""WITH
counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM_SQL} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
norms AS (SELECT doc_id, 10 + 90 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM_SQL} FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines dropped for appearing in five or more documents, and hash the remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(text_bytes(), 256).alias("kept_sha256")
    )


COMMON_LINES_SQL = rf"""WITH
lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (SELECT *, regexp_replace({_ASCII_LOWER_SQL}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
