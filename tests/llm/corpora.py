"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "record",
    "original",
    "count",
    "group",
    "bucket",
    "place",
    "first",
    "length",
    "odd.name",
)

Document = tuple[int | None, str | None, str | None]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with a few very frequent words and a long tail."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def tokenize_words(text: str | None) -> list[str]:
    """Tokenize text the same way as scoring and search. Lowercasing maps each character to a single character."""
    return re.findall(
        rf"[^\s{re.escape(string.punctuation)}]+",
        "".join(char.lower()[0] for char in text or ""),
    )


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls in every column, empty, blank and very long texts, ties, and duplicate ids and rows."""
    duplicate = (9005, generate_text(9005, 150), "b")
    return [
        (9000, None, "a"),
        (9001, "", None),
        (9002, " \t\n\x0b\x0c\r ", "a"),
        (9003, "Ünï  çödé 𝄞𝄞 İx \x00 end.", ""),
        (9004, generate_text(9004, 70_000), "b"),
        duplicate,
        duplicate,
        (9005, generate_text(9006, 40), "b"),
        (9006, duplicate[1], "a"),
        (None, generate_text(9007, 30), None),
        (None, generate_text(9008, 30), "a"),
        (None, None, None),
        (2**62 + 1, "one", "a"),
        (-3, "two words", "a"),
    ]


def make_documents(texts: Sequence[str | None], source: str = "a") -> list[Document]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_documents_df(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns that operators must tolerate and leave unchanged."""
    extra_columns = [lit(name).alias(name) for name in COLLIDING_COLUMNS]
    return spark.createDataFrame(documents, SCHEMA).select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("tags")
    )


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
