"""Toxicity scoring with a grammar of abusive clauses, whose lexicon and weights are learned from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    length,
    log,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from bursar.functions.numbers import null_to_zero
from bursar.llm.abuse_grammar import (
    DEFAULT_WORD_STRENGTH,
    AbuseGrammar,
    get_lexicon_patterns,
    tokenize,
)
from bursar.llm.batches import rebatch
from bursar.llm.corpus import settle, text_or_empty
from bursar.llm.grammar_weights import TrainingExample, fit_weights
from bursar.plans.joins import join_lookup

THRESHOLD = 0.7

# Minimum precision and log-likelihood gain for a pattern to be added to the lexicon.
_MIN_PRECISION, _MIN_GAIN = 0.8, 10.0
# A pattern's toxic rate is smoothed with this many pseudo-examples at the default strength.
_SMOOTHING_PSEUDOCOUNT = 12
# An example is a near-duplicate if earlier examples contain this fraction of its sentences. Only sentences long
# enough to be rare are counted.
_COPIED_SHARE, _SENTENCE_CHARS = 0.5, 30
_BATCH_BYTES = 4 << 20
_PARSE_TYPE = pa.struct(
    {"pattern": pa.utf8(), "cues": pa.list_(pa.utf8()), "paths": pa.int64()}
)
_CLAUSES_TYPE = pa.list_(
    pa.struct({"times": pa.int64(), "readings": pa.list_(_PARSE_TYPE)})
)


def score_toxicity(
    docs: DataFrame, grammar: AbuseGrammar | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0), without a shuffle.

    The score depends only on the text, which is read in full. Null and empty texts score 0, and duplicate rows are
    each scored. A task needs memory of a few times the longest text.
    """
    scored = docs.withColumn("score", _toxicity_score(grammar or AbuseGrammar()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, grammar: AbuseGrammar | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic. Columns are unchanged."""
    return docs.where(_toxicity_score(grammar or AbuseGrammar()) < threshold)


def fit_grammar(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> AbuseGrammar:
    """Learn additional abusive words and stems from `labels(doc_id, toxic)`, then fit all word and context weights.

    At most `max_examples` labels are sampled by hash, which bounds the data that is broadcast or collected. Identical
    texts are deduplicated and treated as toxic if any of their labels is toxic. Null labels are ignored, and with no
    labels the result is the default grammar. If the labels mark any mention of a word as toxic, so will the grammar.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_examples
    )
    labelled = docs.select("doc_id", text_or_empty()).join(broadcast(sample), "doc_id")
    examples = _drop_near_duplicates(
        settle(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    )
    base_rate = examples.agg((count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]

    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    in_default_lexicon = col("pattern").isin(*AbuseGrammar().strengths)
    gain = toxic * log(toxic_rate / base_rate) + null_to_zero(
        clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    lexicon = (
        examples.mapInArrow(_count_patterns, "pattern string, toxic long, clean long")
        .groupBy("pattern")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(
            in_default_lexicon | ((toxic_rate >= _MIN_PRECISION) & (gain >= _MIN_GAIN))
        )
    )
    counts = {row.pattern: (row.toxic, row.clean) for row in lexicon.collect()}
    initial_grammar = AbuseGrammar(
        {
            pattern: _compute_pattern_weight(*counts[pattern])
            for pattern in counts.keys() - _find_overly_broad_stems(counts)
        }
    )
    return fit_weights(initial_grammar, _parse_examples(examples, initial_grammar))


def _toxicity_score(grammar: AbuseGrammar) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(text.as_py()) for text in texts], pa.float64())

    return arrow_udf(score_texts, "double")(text_or_empty())


def _parse_examples(
    examples: DataFrame, grammar: AbuseGrammar
) -> list[TrainingExample]:
    """Parse the examples, aggregating identical clauses and examples with identical clauses before collecting."""

    def parse_clauses(text: str) -> list[tuple]:
        clause_counts = Counter(
            tuple(sorted((*key, n) for key, n in paths.items()))
            for paths in grammar.clause_readings(text)
        )
        return sorted((count, list(parses)) for parses, count in clause_counts.items())

    def parse_texts(texts: pa.Array) -> pa.Array:
        return pa.array([parse_clauses(text.as_py()) for text in texts], _CLAUSES_TYPE)

    parsed = examples.select(
        arrow_udf(parse_texts, from_arrow_type(_CLAUSES_TYPE))("text").alias("clauses"),
        "toxic",
    )
    label_counts = parsed.groupBy("clauses").agg(
        count_if("toxic"), count_if(~col("toxic"))
    )
    return sorted(TrainingExample(*row) for row in label_counts.collect())


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one example from each set of near-duplicates with the same label.

    Otherwise, every rare word in a heavily duplicated toxic text would look abusive.
    """
    sentences = F.filter(
        split("text", "[.!?\n]"), lambda sentence: length(sentence) >= _SENTENCE_CHARS
    )
    hashes = explode(
        array_distinct(transform(sentences, lambda sentence: xxhash64(sentence)))
    )
    example_sentences = settle(
        examples.withColumn("digest", xxhash64("text")).select(
            "digest", "toxic", hashes.alias("sentence")
        )
    )
    first_occurrences = example_sentences.groupBy("toxic", "sentence").agg(
        F.min("digest").alias("first")
    )
    overlap_ratio = avg((col("digest") != col("first")).cast("int")).alias("copied")
    overlaps = (
        join_lookup(example_sentences, first_occurrences, ["toxic", "sentence"])
        .groupBy("digest")
        .agg(overlap_ratio)
    )
    duplicates = settle(overlaps.where(col("copied") >= _COPIED_SHARE).select("digest"))
    return examples.join(
        broadcast(duplicates), xxhash64("text") == col("digest"), "left_anti"
    )


def _extract_patterns(text: str) -> set[str]:
    return {
        pattern
        for word in set(tokenize(text))
        for pattern in get_lexicon_patterns(word)
    }


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BATCH_BYTES):
        toxic, clean = Counter(), Counter()
        for example in batch.to_pylist():
            (toxic if example["toxic"] else clean).update(
                _extract_patterns(example["text"])
            )
        if patterns := list(toxic.keys() | clean.keys()):
            counts = {
                "toxic": [toxic[pattern] for pattern in patterns],
                "clean": [clean[pattern] for pattern in patterns],
            }
            yield pa.record_batch({"pattern": patterns, **counts})


def _find_overly_broad_stems(counts: dict[str, tuple[int, int]]) -> set[str]:
    """Return stems that have low precision or no matches once a longer pattern's examples are excluded."""
    broad_stems = set()
    for pattern, (toxic, clean) in counts.items():
        for stem in get_lexicon_patterns(pattern.rstrip("*"))[1:]:
            if stem != pattern and stem in counts:
                extra_toxic = counts[stem][0] - toxic
                extra_clean = counts[stem][1] - clean
                if extra_toxic <= _MIN_PRECISION * (extra_toxic + extra_clean):
                    broad_stems.add(stem)
    return broad_stems


def _compute_pattern_weight(toxic_count: int, clean_count: int) -> float:
    """Return the weight at which a mention without context scores the pattern's smoothed toxic rate."""
    return -math.log(
        (clean_count + _SMOOTHING_PSEUDOCOUNT * math.exp(-DEFAULT_WORD_STRENGTH))
        / (toxic_count + clean_count + _SMOOTHING_PSEUDOCOUNT)
    )
