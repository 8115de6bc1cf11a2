"""A weighted grammar for detecting abusive clauses, composed from five finite-state transducers.

The insult and threat transducers select exactly one word of a clause and rewrite it as `ABUSE`. The target, negation
and reported-speech transducers then weight that word by its context. A clause's evidence is the sum over all
accepting paths, so "you idiot" scores high, while "you are not an idiot" and "take out the trash" score low.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce

import ahocorasick

from bursar.llm.transducers import Arc, Transducer

INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
SPEAKER = "speaker"
QUOTE = "quote"
PAUSE = "pause"
OTHER = "other"
ABUSE = "abuse"
ALPHABET = (
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    SPEAKER,
    QUOTE,
    PAUSE,
    OTHER,
    ABUSE,
)

# Common English, German, French and Spanish words for each symbol. More insults are learned from labelled examples.
WORDS_BY_SYMBOL = {
    INSULT: """asshole bastard bitch clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons
        pathetic scum stupid trash ugly worthless abschaum arschloch dummkopf trottel abruti connard crétin imbécile
        ordure basura estúpido gilipollas idiota imbécil""",
    HARM: "beat destroy hurt kill murder punch shoot stab strangle töten umbringen frapper tuer golpear matar",
    INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    TARGET: "u you you're your yourself yourselves dich dir du euch te toi tu vous eres tú usted",
    NEGATION: "ain't aren't don't isn't never no nobody not wasn't won't kein keine nicht nie jamais pas nunca",
    REPORT: "called claimed quoted reported said says told wrote nannte sagte schrieb dit écrit traité dijo llamó",
    SPEAKER: "i i've we we've ich wir j'ai avons yo",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber mais pero",
}
SYMBOL_BY_WORD = {
    word: symbol for symbol, words in WORDS_BY_SYMBOL.items() for word in words.split()
}

# Default evidence for a lexicon word. It is multiplied by each context weight that applies.
DEFAULT_WORD_STRENGTH = 0.42
CONTEXT_WEIGHTS = {
    "intended": 1.5,
    "unintended": 0.3,
    "targeted": 3.0,
    "negated": 0.1,
    "reported": 0.2,
}
# Geometric decay per additional clause, so lexicon words without context cannot flag a text by repetition alone.
EXTRA_CLAUSE_WEIGHT = 0.65
# Maximum number of words between a cue and the abusive word.
INTENT_REACH = 3
TARGET_REACH_BEFORE = 4
TARGET_REACH_AFTER = 2
NEGATION_REACH = 2

STEM_LENGTHS = range(4, 10)

_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|["“”„«»,:]""")
_CLAUSE_PATTERN = re.compile(r"[^.!?;]+")
_QUOTE_MARK_PATTERN = re.compile('["“”„«»]')
# Matches a closed quotation that opens before a word, or an unmatched quote mark such as an inch symbol.
_QUOTATION_OR_UNMATCHED_MARK_PATTERN = re.compile(
    r'((?<!\w)["“”„«»][^"“”„«»]*+["“”„«»])|["“”„«»]'
)
_MATCHED = "matched"


def tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def get_lexicon_patterns(word: str) -> list[str]:
    """Return the lexicon patterns that match `word`: the word, then its stems with a trailing `*`, longest first."""
    return [
        word,
        *(
            f"{word[:length]}*"
            for length in reversed(STEM_LENGTHS)
            if length <= len(word)
        ),
    ]


def _insult_arcs(matched: bool, symbol: str) -> Iterator[Arc]:
    """Mark at most one insult."""
    yield Arc(symbol, matched)
    if symbol == INSULT and not matched:
        yield Arc(ABUSE, True)


def _threat_arcs(state: int | str, symbol: str) -> Iterator[Arc]:
    """Accept a marked insult or mark one harm verb. Before a match, `state` is an intent cue's remaining range."""
    if state == _MATCHED:
        if symbol != ABUSE:
            yield Arc(symbol, _MATCHED)
    elif symbol == ABUSE:
        yield Arc(symbol, _MATCHED)
    else:
        yield Arc(symbol, INTENT_REACH + 1 if symbol == INTENT else max(state - 1, 0))
        if symbol == HARM:
            yield Arc(ABUSE, _MATCHED, cues=("intended" if state else "unintended",))


def _target_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Upweight abuse aimed at someone. `reach` is positive after a target and negative while looking ahead for one."""
    if symbol == ABUSE:
        yield (
            Arc(symbol, 0, cues=("targeted",))
            if reach > 0
            else Arc(symbol, -TARGET_REACH_AFTER - 1)
        )
    elif symbol == TARGET:
        yield (
            Arc(symbol, 0, cues=("targeted",))
            if reach < 0
            else Arc(symbol, TARGET_REACH_BEFORE + 1)
        )
    else:
        yield Arc(symbol, reach - 1 if reach > 0 else min(reach + 1, 0))


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Downweight abuse that closely follows a negation, unless a pause separates them."""
    if symbol == NEGATION:
        yield Arc(symbol, NEGATION_REACH + 1)
    elif symbol == PAUSE:
        yield Arc(symbol, 0)
    else:
        yield Arc(
            symbol,
            max(reach - 1, 0),
            cues=("negated",) if symbol == ABUSE and reach else (),
        )


def _reported_speech_arcs(state: tuple[bool, bool, bool], symbol: str) -> Iterator[Arc]:
    """Downweight abuse inside quotes or after a reporting verb, unless the speaker reports their own words."""
    reported, quoted, after_speaker = state
    next_state = (
        reported or (symbol == REPORT and not after_speaker),
        quoted != (symbol == QUOTE),
        symbol == SPEAKER,
    )
    yield Arc(
        symbol,
        next_state,
        cues=("reported",) if symbol == ABUSE and (reported or quoted) else (),
    )


def build_cascade(contexts: Mapping[str, float] = CONTEXT_WEIGHTS) -> list[Transducer]:
    transducers = [
        Transducer.build(ALPHABET, False, _insult_arcs),
        Transducer.build(
            ALPHABET, 0, _threat_arcs, final=lambda state: float(state == _MATCHED)
        ),
        Transducer.build(ALPHABET, 0, _target_arcs),
        Transducer.build(ALPHABET, 0, _negation_arcs),
        Transducer.build(ALPHABET, (False, False, False), _reported_speech_arcs),
    ]
    return [transducer.weighted(contexts) for transducer in transducers]


class AbuseGrammar:
    """Scores text for abuse using the composed transducer and a lexicon.

    `strengths` reweights lexicon words and adds new words and stems as insults. `contexts` overrides entries of
    `CONTEXT_WEIGHTS`.
    """

    def __init__(
        self,
        strengths: Mapping[str, float] | None = None,
        contexts: Mapping[str, float] | None = None,
    ):
        defaults = {
            word: DEFAULT_WORD_STRENGTH
            for word, symbol in SYMBOL_BY_WORD.items()
            if symbol in (INSULT, HARM)
        }
        self.strengths = {**defaults, **(strengths or {})}
        self.contexts = {**CONTEXT_WEIGHTS, **(contexts or {})}
        self._machine = reduce(Transducer.compose, build_cascade(self.contexts))
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for pattern in self.strengths:
            self._triggers.add_word(pattern.rstrip("*"))
        self._triggers.make_automaton()

    def score(self, text: str) -> float:
        """Return a score from 0 to 1 that combines the evidence of all clauses, weighting the strongest most."""
        ranked = sorted(self.clause_evidence(text), reverse=True)
        return 1.0 - math.exp(
            -sum(
                evidence * EXTRA_CLAUSE_WEIGHT**rank
                for rank, evidence in enumerate(ranked)
            )
        )

    def clause_evidence(self, text: str) -> Iterator[float]:
        """Yield the evidence for each candidate clause."""
        for clause in self._clauses(text):
            tokens = (
                (symbol, self.strengths.get(pattern, 0.0)) for symbol, pattern in clause
            )
            yield self._machine.total_weight(tokens, ABUSE)

    def clause_readings(
        self, text: str
    ) -> Iterator[Counter[tuple[str, tuple[str, ...]]]]:
        """Return unweighted counts of `(pattern, cues)` pairs for each matching clause."""
        return filter(
            None,
            (self._machine.readings(clause, ABUSE) for clause in self._clauses(text)),
        )

    def _clauses(self, text: str) -> Iterator[Iterator[tuple[str, str | None]]]:
        """Yield the `(symbol, pattern)` pairs of each candidate clause. Quotations can span clauses but not lines."""
        for line in filter(
            self._may_match, text.lower().replace("’", "'").splitlines()
        ):
            quoted = False
            for clause in _CLAUSE_PATTERN.findall(
                _QUOTATION_OR_UNMATCHED_MARK_PATTERN.sub(r"\1 ", line)
            ):
                if self._may_match(clause):
                    yield map(self._read, tokenize(f'"{clause}' if quoted else clause))
                quoted ^= len(_QUOTE_MARK_PATTERN.findall(clause)) % 2 == 1

    def _may_match(self, text: str) -> bool:
        return next(self._triggers.iter(text), None) is not None

    def _read(self, word: str) -> tuple[str, str | None]:
        if word in SYMBOL_BY_WORD:
            return SYMBOL_BY_WORD[word], word
        return next(
            (
                (INSULT, pattern)
                for pattern in get_lexicon_patterns(word)
                if pattern in self.strengths
            ),
            (OTHER, None),
        )
