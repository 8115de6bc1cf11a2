"""Joint fitting of word strengths and context weights from the grammar's paths through labelled examples.

The model treats a text as toxic either with the probability given by `AbuseGrammar.score` or at a background rate
for causes the grammar cannot detect. Fitting finds the maximum a posteriori (MAP) weights, using the initial weights
as the prior. This controls for context, so a word's strength is neither inflated by examples where it is targeted
nor reduced by examples where it is negated or quoted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from bursar.llm.abuse_grammar import CONTEXT_WEIGHTS, EXTRA_CLAUSE_WEIGHT, AbuseGrammar

# Prior standard deviations of word strengths and context weights, in natural log units.
_STRENGTH_SPREAD, _CONTEXT_SPREAD = 0.3, 1.5
_STEPS, _FIRST_STEP, _LONGEST_STEP = 200, 0.1, 0.5


class Clause(NamedTuple):
    """A clause's occurrence count within an example (`times`) and its `readings` as `(pattern, cues, count)`."""

    times: int
    readings: Sequence[tuple[str, Sequence[str], int]]


class TrainingExample(NamedTuple):
    """A set of matching `clauses`, with the number of `toxic` and `clean` texts that share it."""

    clauses: Sequence[Clause]
    toxic: int
    clean: int


def fit_weights(
    prior: AbuseGrammar, examples: Sequence[TrainingExample]
) -> AbuseGrammar:
    """Return a grammar fitted to `examples`. Unobserved patterns and contexts keep their weights from `prior`."""
    patterns = sorted(prior.strengths)
    prior_weights = np.array(
        [*map(prior.strengths.get, patterns), *map(prior.contexts.get, CONTEXT_WEIGHTS)]
    )
    prior_stddevs = np.repeat(
        [_STRENGTH_SPREAD, _CONTEXT_SPREAD], [len(patterns), len(CONTEXT_WEIGHTS)]
    )
    example_arrays = _ExampleArrays(patterns, examples)

    # Rprop (Riedmiller and Braun, 1993): each step size grows while its gradient keeps the same sign.
    log_offsets = np.zeros(len(prior_weights))
    step_sizes = np.full(len(prior_weights), _FIRST_STEP)
    prev_signs = np.zeros(len(prior_weights))
    for _ in range(_STEPS):
        signs = np.sign(
            example_arrays.slopes(prior_weights * np.exp(log_offsets))
            - log_offsets / prior_stddevs**2
        )
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), _LONGEST_STEP
        )
        log_offsets = log_offsets + signs * step_sizes
        prev_signs = signs
    weights = (prior_weights * np.exp(log_offsets)).round(6).tolist()
    return AbuseGrammar(
        dict(zip(patterns, weights)),
        dict(zip(CONTEXT_WEIGHTS, weights[len(patterns) :])),
    )


class _ExampleArrays:
    """Training examples flattened into per-reading and per-clause arrays."""

    def __init__(self, patterns: Sequence[str], examples: Sequence[TrainingExample]):
        index_by_pattern = {pattern: index for index, pattern in enumerate(patterns)}
        clauses = [
            (example_idx, clause)
            for example_idx, example in enumerate(examples)
            for clause in example.clauses
        ]
        readings = [
            (clause_idx, *reading)
            for clause_idx, (_, clause) in enumerate(clauses)
            for reading in clause.readings
        ]
        self._owner = np.array([example_idx for example_idx, _ in clauses], int)
        self._times = np.array([clause.times for _, clause in clauses], int)
        self._clause = np.array([clause_idx for clause_idx, *_ in readings], int)
        self._pattern = np.array(
            [index_by_pattern[pattern] for _, pattern, *_ in readings], int
        )
        self._cues = np.array(
            [[name in cues for name in CONTEXT_WEIGHTS] for *_, cues, _ in readings],
            bool,
        )
        self._cues = self._cues.reshape(len(readings), len(CONTEXT_WEIGHTS))
        self._count = np.array([count for *_, count in readings], int)
        self._toxic = np.array([example.toxic for example in examples], int)
        self._clean = np.array([example.clean for example in examples], int)
        unmatched = np.array([not example.clauses for example in examples], bool)
        self._unseen = (self._toxic[unmatched].sum() + 1) / (
            (self._toxic + self._clean)[unmatched].sum() + 100
        )

    def slopes(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to each log strength, then each log context weight."""
        strengths, contexts = np.split(weights, [-len(CONTEXT_WEIGHTS)])
        reading_evidence = (
            self._count
            * strengths[self._pattern]
            * np.where(self._cues, contexts, 1).prod(axis=1)
        )
        clause_evidence = np.bincount(self._clause, reading_evidence, len(self._owner))
        decay_weights = self._shares(clause_evidence)
        p_clean = (1 - self._unseen) * np.exp(
            -np.bincount(self._owner, clause_evidence * decay_weights, len(self._toxic))
        )
        gradients = (
            (self._toxic * p_clean / (1 - p_clean) - self._clean)[self._owner]
            * decay_weights
        )[self._clause] * reading_evidence
        return np.concatenate(
            [
                np.bincount(self._pattern, gradients, len(strengths)),
                gradients @ self._cues,
            ]
        )

    def _shares(self, clause_evidence: np.ndarray) -> np.ndarray:
        """Return each clause's decay weight from its evidence rank within its example, summed over its occurrences."""
        order = np.lexsort((-clause_evidence, self._owner))
        prefix_counts = np.cumsum(self._times[order]) - self._times[order]
        ranks = np.empty_like(prefix_counts)
        ranks[order] = (
            prefix_counts - prefix_counts[np.searchsorted(self._owner, self._owner)]
        )
        return (
            EXTRA_CLAUSE_WEIGHT**ranks
            * (1 - EXTRA_CLAUSE_WEIGHT**self._times)
            / (1 - EXTRA_CLAUSE_WEIGHT)
        )
