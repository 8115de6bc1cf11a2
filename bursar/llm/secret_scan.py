"""Secret detection using fixed regex patterns and a novelty score based on dictionary compression.

A value next to a keyword such as "password" is often just an identifier or a placeholder. Such values reuse
substrings of the surrounding code and of common identifiers, so zstandard compresses them well when given both as
its dictionary. A real secret matches neither and compresses no better than a random shuffle of its characters.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode,
    lit,
    regexp_extract_all,
)

from bursar.llm.corpus import settle, text_or_empty

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel", "copy")
MIN_NOVELTY = 0.85
REDACTION_MARKER = "<SECRET>"

# Patterns that are always reported, each with the minimum length of its capture group, which holds the secret.
_BASE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
_MIN_CHARS = 12
_VALUE_PATTERN = rf"[\w+/.=~!#$%^&*-]{{{_MIN_CHARS},}}"
# Captures a candidate secret: a value assigned to a sensitive name, an auth header token, or a URL password. The whole
# name is consumed even when no value follows, which keeps matching linear without a length limit.
_CANDIDATE_PATTERN = re.compile(
    rf"""(?:pass|pwd|secret|token|key|auth|credential|signature|session|cookie|salt)[\w.-]*+
            (?:["'\]]*+[ \t]*+(?::=|=>|[:=])[ \t]*+["']?({_VALUE_PATTERN}))?
        | (?:bearer|basic)[ ]++(?=[a-z]*+[0-9+/=_])({_VALUE_PATTERN})
        | ://[\w.%-]*+:([^\s/@]{{{_MIN_CHARS},}}+)@""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# Cheap prefilter that matches every candidate assignment and URL login, letting most texts skip the full search.
_ASSIGNED_VALUE_PATTERN = re.compile(
    rf"""[:=]>?[ \t]*+["']?\S{{{_MIN_CHARS}}}""", re.ASCII
)
# Matches identifiers in code: definitions, imports, assignment targets and function calls.
_DEFINITION_PATTERN = re.compile(
    r"""^[ \t]*+(?:(?:def|class|function|import|from[ ][\w.]++[ ]import)[ ][^\n="']*+
        | (?:(?:const|let|var)[ ]++)?[\w.]++(?=[ \t]*+:?=[ \t]*+[^=\s]))
    | \b\w++(?=\()""",
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_WORD_PATTERN = re.compile(r"\w{3,}", re.ASCII)
# Common words in credential-related identifiers and placeholders.
_IDENTIFIER_WORDS = """access account address admin application authentication authorization bearer certificate change
    client config configuration connection context cookie create credentials current database default development
    dummy encrypted encryption environ environment example file generate get handler header here identifier insert
    instance manager message name options parameter password path placeholder private process production property
    provider public redacted refresh replace request required response sample secret server service session settings
    signature storage store string system test token undefined user username value variable your""".split()
_IDENTIFIER_VARIANTS = " ".join(
    f"{word.title()}_{word}_{word.upper()}_-{word}-.{word}."
    for word in _IDENTIFIER_WORDS
)
# zstandard stores very short inputs uncompressed. A prefix from the dictionary prevents that at a fixed cost.
_COMPRESSION_PREFIX = _IDENTIFIER_VARIANTS[:64].encode()
_MIN_MATCH = 4
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "search_log": 6,
    "min_match": _MIN_MATCH,
    "write_content_size": 0,
}
# Entropy of random hex digits, in bytes per character. Lower-entropy text is not a secret in any character order.
_MIN_RANDOM_COST = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class DictionaryCompressor:
    """A zstandard compressor whose dictionary holds `words` and the built-in identifier words."""

    def __init__(self, words: Iterable[str]):
        dictionary = zstandard.ZstdCompressionDict(
            " ".join([*words, _IDENTIFIER_VARIANTS]).encode(),
            zstandard.DICT_TYPE_RAWCONTENT,
        )
        # The preset levels size their tables for the input and would miss matches at the far end of a long dictionary.
        size_params = dict.fromkeys(
            ("window_log", "hash_log", "chain_log"), len(dictionary).bit_length() + 1
        )
        params = zstandard.ZstdCompressionParameters(**size_params, **_ZSTD_PARAMS)
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def novelty(self, value: str) -> float:
        """Return the ratio of the compressed bytes added by `value` to those added by a comparable random string."""
        candidate = value.encode()
        shuffled = bytes(random.Random(0).sample(candidate, len(candidate)))
        base_size, actual_size, shuffled_size = (
            len(self._compressor.compress(_COMPRESSION_PREFIX + suffix))
            for suffix in (b"", candidate, shuffled)
        )
        return (actual_size - base_size) / max(
            shuffled_size - base_size, _MIN_RANDOM_COST * len(candidate)
        )


class SecretScanner:
    """Detects secrets in a single text. `identifiers` are known names, e.g. from `find_common_identifiers`."""

    def __init__(
        self, identifiers: Sequence[str] = (), min_novelty: float = MIN_NOVELTY
    ):
        self._identifiers = identifiers
        self._min_novelty = min_novelty

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments. Compressors are not serializable, so each task builds its own."""
        return SecretScanner, (self._identifiers, self._min_novelty)

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start and then `KINDS` order. Pattern matches are not also reported as novel.

        A pattern's span covers its whole match, so an assignment's span starts at the name. Every occurrence of a
        novel value is reported, as is each additional `copy` of an assigned value.
        """
        spans = (span for span, _ in self._findings(text))
        return sorted(
            spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )

    def redact(self, text: str) -> str:
        """Replace secrets with `REDACTION_MARKER`. In an assignment, only the value is redacted."""
        return REDACTION_MARKER.join(
            _split_around_spans(
                text, sorted(secret_range for _, secret_range in self._findings(text))
            )
        )

    def _findings(self, text: str) -> list[tuple[Span, tuple[int, int]]]:
        """Return each span with the start and end offsets of the secret it contains."""
        assignment_match = _ASSIGNED_VALUE_PATTERN.search(text)
        lower_text = text.lower()
        findings = [
            finding
            for kind in BASE_KINDS
            if assignment_match or kind != "assign"
            for finding in _match_base_pattern(text, kind)
        ]
        if assignment_match or "bearer " in lower_text or "basic " in lower_text:
            seen_ranges = {secret_range for _, secret_range in findings}
            assigned_values = {
                text[start:end]
                for span, (start, end) in findings
                if span.kind == "assign"
            }
            findings += [
                (span, span[1:])
                for span in self._further_spans(text, assigned_values)
                if span[1:] not in seen_ranges
            ]
        return findings

    def _further_spans(self, text: str, assigned_values: set[str]) -> list[Span]:
        """Return the `novel` and `copy` spans in the text.

        The dictionary holds every word in the text that could match a candidate, regardless of distance. Occurrences of
        the candidates themselves are excluded; otherwise a secret used twice would match itself and go undetected.
        """
        candidates = assigned_values | {
            match[match.lastindex]
            for match in _CANDIDATE_PATTERN.finditer(text)
            if match.lastindex
        }
        if not candidates:
            return []
        candidates -= {
            name
            for definition in _DEFINITION_PATTERN.findall(text)
            for name in _WORD_PATTERN.findall(definition)
        }
        occurrences = sorted(_find_occurrences(text, candidates))
        words = set(
            _WORD_PATTERN.findall(" ".join(_split_around_spans(text, occurrences)))
        )
        candidate_ngrams = set(_char_ngrams(" ".join(candidates)))
        doc_compressor = DictionaryCompressor(
            sorted(
                word
                for word in words
                if not candidate_ngrams.isdisjoint(_char_ngrams(word))
            )
        )
        compressors = (
            [doc_compressor, self._corpus] if self._identifiers else [doc_compressor]
        )
        novel_values = (
            value
            for value in candidates
            if all(
                compressor.novelty(value) >= self._min_novelty
                for compressor in compressors
            )
        )
        kind_by_value = dict.fromkeys(assigned_values, "copy") | dict.fromkeys(
            novel_values, "novel"
        )
        return [
            Span(kind, start, end)
            for start, end in occurrences
            if (kind := kind_by_value.get(text[start:end]))
        ]

    @cached_property
    def _corpus(self) -> DictionaryCompressor:
        return DictionaryCompressor(self._identifiers)


def scan_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add or replace `secrets`, the `(kind, start, end)` spans in each full text, as end-exclusive code point offsets.

    Spans of different kinds may overlap. Null and empty texts have no spans, and duplicate rows are each scanned. A
    task needs memory of a few times the size of a text, and scan time is linear in text length.
    """
    scanner = scanner or SecretScanner()

    def find_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.utf8(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [scanner.spans(text.as_py()) for text in texts], pa.list_(span_type)
        )

    find_spans_udf = arrow_udf(
        find_spans, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.withColumn("secrets", find_spans_udf(text_or_empty()))


def redact_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Replace each contiguous run of secrets in `text` with one `REDACTION_MARKER`, preserving nulls and all rows."""
    scanner = scanner or SecretScanner()

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            (scanner.redact(text.as_py()) if text.is_valid else None for text in texts),
            pa.utf8(),
        )

    return docs.withColumn("text", arrow_udf(redact, "string")("text"))


def find_common_identifiers(docs: DataFrame, min_share: float = 1e-5) -> list[str]:
    """Return snake_case and camelCase names found in two or more documents, with at least `min_share` of such uses.

    At most 1 / `min_share` names are returned, and 0 disables the threshold. Omitting a name can only cause a false
    positive, never a missed secret.
    """
    identifier_pattern = r"\b[a-z]{2,}+(?:[_A-Z][a-z]{2,}+)++\b"
    identifiers = docs.select(
        explode(
            array_distinct(regexp_extract_all("text", lit(identifier_pattern), 0))
        ).alias("name")
    )
    doc_counts = settle(identifiers.groupBy("name").count().filter("count > 1"))
    common = doc_counts.filter(
        col("count") >= min_share * doc_counts.agg(F.sum("count")).scalar()
    )
    return sorted(row.name for row in common.collect())


def _match_base_pattern(text: str, kind: str) -> Iterator[tuple[Span, tuple[int, int]]]:
    pattern, min_length = _BASE_PATTERNS[kind]
    matches = (
        match for match in re.finditer(pattern, text) if len(match[1]) >= min_length
    )
    return ((Span(kind, *match.span()), match.span(1)) for match in matches)


def _find_occurrences(text: str, values: Collection[str]) -> Iterator[tuple[int, int]]:
    """Yield the spans of each value, skipping self-overlaps. A single Aho-Corasick pass matches all their suffixes."""
    values_by_suffix = defaultdict(list)
    last_end = dict.fromkeys(values, 0)
    automaton = ahocorasick.Automaton()
    for value in values:
        values_by_suffix[value[-_MIN_CHARS:]].append(value)
    for suffix, candidates in values_by_suffix.items():
        automaton.add_word(suffix, candidates)
    automaton.make_automaton()
    for end_index, candidates in automaton.iter(text) if values else ():
        for value in candidates:
            if (start := end_index + 1 - len(value)) >= last_end[
                value
            ] and text.startswith(value, start):
                last_end[value] = end_index + 1
                yield start, end_index + 1


def _char_ngrams(text: str) -> Iterator[str]:
    return (
        text[start : start + _MIN_MATCH] for start in range(len(text) - _MIN_MATCH + 1)
    )


def _split_around_spans(text: str, spans: Iterable[tuple[int, int]]) -> list[str]:
    """Return the substrings before, between and after `spans`, which must be sorted by start and may touch or overlap."""
    parts, cursor = [], 0
    for start, end in spans:
        if start > cursor or not parts:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return [*parts, text[cursor:]]
