"""Removing the lines that many documents share, such as menus, notices and licences, with built-in functions only.

Lines travel as a 128-bit hash and a position. The texts are shuffled at most once, to meet the positions they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from bursar.llm.corpus import document_key, settle, text_or_empty
from bursar.plans.joins import join_lookup, salted_lookup_join


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove from `text` the lines that `min_documents` or more hold, and add or replace `n_lines` and `n_dropped`.

    Lines end at a line feed. They are compared without ASCII white space at their ends and with A to Z in lower case,
    and those that then have fewer than `min_chars` code points always stay. Of the documents that hold a common line,
    the one with the highest id keeps it, as often as it has it. All other columns are kept, and so is every row.

    A null or empty text is one empty line, and null stays null. Rows with the same id are one document, so a repeated
    row makes no line common. Rows without an id are one document below all others. A text has to fit the memory of
    a task a few times over, and takes time in proportion to its length.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    lines = settle(_hash_lines(docs, min_chars))
    common = settle(_find_common_lines(lines, min_documents))
    losses = settle(
        salted_lookup_join(
            lines, common, ["line"], "uses", ["key", "position"], "inner"
        )
        .filter(~col("key.doc_id").eqNullSafe(col("keeper")))
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )
    rows = docs.drop("n_lines", "n_dropped").select(
        document_key(), struct("*").alias("row")
    )
    return _reassemble_text(join_lookup(rows, losses, ["key"]))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row `(key, position, line)` for every line that is long enough, with the hash of its normal form."""
    lines = docs.select(document_key(), "text").select(
        "key", posexplode(F.split(text_or_empty(), "\n"))
    )
    stripped = btrim("col", lit(string.whitespace))
    hashed = unhex(md5(_ascii_lower(stripped))).alias("line")
    return lines.filter(char_length(stripped) >= min_chars).select(
        "key", col("pos").alias("position"), hashed
    )


def _ascii_lower(text: Column) -> Column:
    """`lower` is many times faster than `translate`, but would also change letters beyond ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == char_length(text), lower(text)).otherwise(
        translated
    )


def _find_common_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """The lines of enough documents, each with its `keeper` and the number of its `uses`."""
    per_document = lines.groupBy("line", col("key.doc_id").alias("doc_id")).agg(
        count("*").alias("uses")
    )
    per_line = per_document.groupBy("line").agg(
        count("*").alias("documents"),
        F.sum("uses").alias("uses"),
        F.max("doc_id").alias("keeper"),
    )
    return per_line.filter(col("documents") >= min_documents).drop("documents")


def _reassemble_text(rows: DataFrame) -> DataFrame:
    """Each `row` with the lines at its `dropped` positions taken out of its text."""
    text = col("row.text")
    lines = col("lines")
    dropped = col("dropped")
    kept = array_except(sequence(lit(0), size(lines) - 1), dropped)
    shortened = array_join(transform(kept, lambda position: lines[position]), "\n")
    cleaned = when(text.isNull() | dropped.isNull(), text).otherwise(shortened)
    split = rows.withColumn("lines", F.split(coalesce(text, lit("")), "\n"))
    rebuilt = split.select(
        col("row").withField("text", cleaned).alias("row"),
        size(lines).cast("long").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
    )
    return rebuilt.select("row.*", "n_lines", "n_dropped")
