"""Match each break reported by a custodian or venue to the smallest set of nearby records that explains it.

This is a subset-sum problem with up to three terms per case. Spark finds each case's candidates and sorts them by
their share of the break, so the last term of a sum is found by binary search instead of a scan. Three-term sums are
tried only for cases with no one- or two-term match, in waves of increasing size, stopping after the first wave with a
match. Partial sums far outnumber the candidates, so they are evaluated in batches within each task and are never
shuffled or persisted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from bursar.config import DEFAULT_DESK, Desk
from bursar.functions.nulls import all_not_null
from bursar.functions.times import day_of, start_of_day
from bursar.operators.flows import REPORTING_LAG, compute_daily_net_flows
from bursar.plans.joins import find_skewed_keys, join_in_lanes
from bursar.session import materialize

MAX_RECORDS = 3
# Approximate number of records tried as the largest term in the first wave, and the growth factor for later waves.
FIRST_WAVE, WAVE_GROWTH = 64, 8

_CASE = ["case_id"]
_ROUNDING = 1e-12
_SUMS_AT_ONCE = 1 << 15
_CASES_AT_ONCE = 10_000
# `kind` indicates whether `number` is a `mutation_id` or a `flow_date` in Unix days. `lot` is a hash of both fields.
_UNNAMED, _FLOW, _MOVEMENT = range(3)
_CANDIDATE = np.dtype(
    [("share", np.float64), ("number", np.int64), ("lot", np.int64), ("kind", np.int8)],
    align=True,
)
_FOUND = pa.schema(
    {
        "candidates": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "days": pa.list_(pa.date32()),
    }
)


def is_valid_case() -> Column:
    """Check that a case has all required fields, a non-zero break and a period that starts before it ends."""
    has_required_fields = all_not_null(
        "case_id", "asset", "period_start", "period_end", "break_native"
    )
    return (
        has_required_fields
        & (col("break_native") != 0)
        & (col("period_start") < col("period_end"))
    )


def get_search_periods(cases: DataFrame) -> DataFrame:
    """Return the distinct date ranges, `time_t_1` to `time_t` inclusive, that can contain a valid case's candidates."""
    start_date = day_of("period_start")
    end_date = day_of(col("period_end") + REPORTING_LAG)
    return (
        cases.where(is_valid_case())
        .select(start_date.alias("time_t_1"), end_date.alias("time_t"))
        .distinct()
    )


def explain_cases(
    cases: DataFrame,
    ledger: DataFrame,
    rewards: DataFrame,
    tolerance: float = 1e-4,
    desk: Desk = DEFAULT_DESK,
) -> DataFrame:
    """Return each case's `valid` flag, its `candidates` count, and the `mutation_ids` and `flow_dates` that explain it.

    A candidate is a ledger movement or daily net reward for the case's asset, dated after the period start and at most
    a day after the period end. A movement within the period is treated as lost or double-booked, lowering the gap by
    its quantity. A movement after the period is treated as booked late, raising the gap. Rewards are treated as never
    received, lowering the gap.

    An explanation is up to three candidates whose effects sum to the break within the relative `tolerance`. A
    minimum-size explanation is returned whenever one exists; otherwise both lists are empty. A record may be used by
    several cases. With thousands of candidates some sum will match by chance, so an explanation needs to be verified,
    and becomes less reliable as `candidates` grows.
    """
    if not 0 < tolerance < 1:
        raise ValueError("tolerance must lie between 0 and 1")
    candidates = _candidates(
        cases.where(is_valid_case()), _build_candidate_records(ledger, rewards, desk)
    )
    sorted_candidates = candidates.repartition(*_CASE).sortWithinPartitions(
        *_CASE, "share", "kind", "number"
    )
    kind, number = col("kind"), col("number")
    record_hash = xxhash64(
        when(kind == _MOVEMENT, number), when(kind == _FLOW, number.cast("int"))
    )
    schema = _FOUND.insert(0, to_arrow_schema(cases.select(*_CASE).schema)[0])
    explanations = sorted_candidates.withColumn("lot", record_hash).mapInArrow(
        partial(_explain_partition, schema, tolerance, FIRST_WAVE),
        from_arrow_schema(schema),
    )
    return cases.join(explanations, _CASE, "left").select(
        *_CASE,
        is_valid_case().alias("valid"),
        coalesce("candidates", lit(0)).alias("candidates"),
        coalesce("ids", array()).alias("mutation_ids"),
        coalesce("days", array()).alias("flow_dates"),
    )


def _build_candidate_records(
    ledger: DataFrame, rewards: DataFrame, desk: Desk
) -> DataFrame:
    movements = ledger.selectExpr(
        "asset", "mutation_id", "booked_at AS moment", "double(quantity) AS amount"
    )
    flows = compute_daily_net_flows(rewards, desk).select(
        "asset",
        "flow_date",
        start_of_day(col("flow_date")).alias("moment"),
        col("flow_native").alias("amount"),
    )
    records = movements.unionByName(flows, allowMissingColumns=True).withColumn(
        "day", day_of("moment")
    )
    return records.where(all_not_null("asset", "moment") & (col("amount") != 0))


def _candidates(cases: DataFrame, records: DataFrame) -> DataFrame:
    """Join each case to the records in its search period, with each record's effect as a `share` of the break."""
    event_time = col("moment")
    start = col("period_start")
    end = col("period_end")
    join_keys = ["asset", "day"]
    key_counts = materialize(records.groupBy(*join_keys).count())
    min_day, max_day = key_counts.agg(F.min("day"), F.max("day")).first()
    # Clamp to the records' date range so that a mistyped year does not explode into a huge number of daily rows.
    start_day = greatest(day_of(start), lit(min_day))
    end_day = least(day_of(end + REPORTING_LAG), lit(max_day))
    case_days = cases.withColumn(
        "day", explode(when(start_day <= end_day, sequence(start_day, end_day)))
    )

    joined = join_in_lanes(
        records,
        case_days,
        join_keys,
        find_skewed_keys(key_counts, join_keys, "count"),
        ["mutation_id"],
        "inner",
    )
    effect = when(
        all_not_null("mutation_id") & (event_time > end), col("amount")
    ).otherwise(-col("amount"))
    return joined.where(
        (event_time > start) & (event_time <= end + REPORTING_LAG)
    ).select(
        *_CASE,
        when(all_not_null("mutation_id"), _MOVEMENT)
        .when(all_not_null("flow_date"), _FLOW)
        .otherwise(_UNNAMED)
        .alias("kind"),
        coalesce(col("mutation_id").cast("long"), unix_date("flow_date"), lit(0)).alias(
            "number"
        ),
        (effect / col("break_native")).alias("share"),
    )


def _explain_partition(
    schema: pa.Schema,
    tolerance: float,
    first_wave: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per case from candidates sorted by case and share, pruning large cases as they stream in."""

    def explain_case(
        case_id: object, chunks: Iterator[tuple[object, np.ndarray]]
    ) -> dict:
        candidate_count, pruned = 0, []
        for _, chunk in chunks:
            candidate_count += len(chunk)
            pruned.append(
                _prune_candidates(
                    chunk.compress(np.isfinite(chunk["share"])), tolerance
                )
            )
        candidates = (
            pruned[0]
            if len(pruned) == 1
            else _prune_candidates(np.concatenate(pruned), tolerance)
        )
        matches = candidates.take(
            _SubsetSumSearch(candidates, tolerance).smallest(first_wave)
        ).tolist()
        mutation_ids = sorted(
            number for _, number, _, kind in matches if kind == _MOVEMENT
        )
        flow_dates = sorted(number for _, number, _, kind in matches if kind == _FLOW)
        return dict(
            zip(schema.names, (case_id, candidate_count, mutation_ids, flow_dates))
        )

    results = (
        explain_case(case_id, chunks)
        for case_id, chunks in groupby(_iter_case_chunks(batches), itemgetter(0))
    )
    for rows in batched(results, _CASES_AT_ONCE):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_case_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield a `(case_id, candidates)` chunk for each case in each Arrow batch."""
    for batch in batches:
        candidates = np.empty(batch.num_rows, _CANDIDATE)
        encoded_ids = pc.run_end_encode(batch["case_id"])
        for name in _CANDIDATE.names:
            candidates[name] = batch[name].to_numpy(zero_copy_only=False)
        for case_id, (start, stop) in zip(
            encoded_ids.values.to_pylist(),
            pairwise([0, *encoded_ids.run_ends.to_pylist()]),
        ):
            yield case_id, candidates[start:stop]


def _prune_candidates(candidates: np.ndarray, tolerance: float) -> np.ndarray:
    """Bucket candidates by share and keep only the three lowest and three highest in each bucket.

    Pruning never makes a case unsolvable. The valid range for the last term of a sum is one bucket wide, so if a
    candidate matches, so do either all lower or all higher candidates in its bucket, and the other two terms can use
    at most two of those. Ties are broken by input order.
    """
    if len(candidates) <= MAX_RECORDS:
        return candidates
    shares = candidates["share"]
    hashes = candidates["lot"]
    if (shares[MAX_RECORDS:] - shares[:-MAX_RECORDS]).min() > 2 * tolerance:
        return candidates
    candidates = candidates.compress(
        np.append(True, (shares[1:] != shares[:-1]) | (hashes[1:] != hashes[:-1]))
    )
    buckets = np.rint(candidates["share"] / (2 * tolerance))
    keep_mask = np.zeros(len(candidates), bool)
    for order in (
        np.arange(len(candidates)),
        np.argsort(-candidates["share"], kind="stable"),
    ):
        keep_mask[order[:MAX_RECORDS]] = True
        keep_mask[order[MAX_RECORDS:]] |= (
            buckets[order[MAX_RECORDS:]] != buckets[order[:-MAX_RECORDS]]
        )
    return candidates.compress(keep_mask)


class _SubsetSumSearch:
    """Search one case's candidates for shares that sum to 1.

    `candidates` must be sorted by ascending share. Terms are represented as indices into that array.
    """

    def __init__(self, candidates: np.ndarray, tolerance: float):
        self._candidates = candidates
        self._shares = candidates["share"].copy()
        self._tolerance = tolerance
        self._miss, self._picks = tolerance, []

    def smallest(self, first_wave: int) -> list[int]:
        """Return the indices of a minimum-size match, or an empty list if there is none.

        A candidate's hash (`lot`) determines the wave in which it is tried as the largest of three terms.
        """
        self._complete([], np.zeros(1))
        if not self._picks and len(self._shares) >= 2:
            anchors = self._largest_of(2)
            for offset in range(0, len(anchors), _SUMS_AT_ONCE):
                batch = anchors[offset : offset + _SUMS_AT_ONCE]
                self._complete([batch], self._shares[batch])
        if not self._picks and len(self._shares) >= 3:
            anchors, start = self._largest_of(3), 0
            while not self._picks and start < len(anchors):
                hash_buckets = self._candidates["lot"][anchors] % len(anchors)
                stop = start * WAVE_GROWTH or first_wave
                for largest, middle in self._two_of_three(
                    anchors[(hash_buckets >= start) & (hash_buckets < stop)]
                ):
                    self._complete(
                        [largest, middle], self._shares[largest] + self._shares[middle]
                    )
                start = stop
        return self._picks

    def _largest_of(self, terms: int) -> np.ndarray:
        """Return the indices of candidates large enough to be the largest term in a match of size `terms`."""
        return (self._shares * terms >= 1 - self._tolerance - _ROUNDING).nonzero()[0]

    def _two_of_three(
        self, anchors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each anchor (the largest term) with every middle term for which a third term is feasible, in batches."""
        largest = self._shares[anchors]
        slack = self._tolerance + _ROUNDING
        starts = self._shares.searchsorted((1 - slack - largest) / 2)
        stops = self._shares.searchsorted(
            np.minimum(largest, 1 + slack - largest - self._shares[0]), "right"
        )
        return (
            (anchors[range_ids], middle)
            for range_ids, middle in _iter_range_batches(starts, stops)
        )

    def _complete(self, terms: list[np.ndarray], partial_sums: np.ndarray) -> None:
        """Binary-search for the last term of each partial sum of `terms`, and keep the match with the lowest error."""
        targets = 1 - partial_sums
        radius = self._miss + _ROUNDING + _ROUNDING * abs(partial_sums)
        starts = self._shares.searchsorted(targets - radius)
        upper_bounds = targets + radius
        (hits,) = (
            (self._shares.take(starts, mode="clip") <= upper_bounds)
            & (starts < len(self._shares))
        ).nonzero()
        if not len(hits):
            return
        for range_ids, last in _iter_range_batches(
            starts[hits], self._shares.searchsorted(upper_bounds[hits], "right")
        ):
            range_ids = hits[range_ids]
            term_indices, errors = [*(term[range_ids] for term in terms), last], abs(
                partial_sums[range_ids] + self._shares[last] - 1
            )
            for left, right in combinations(
                [self._candidates["lot"][indices] for indices in term_indices], 2
            ):
                errors[left == right] = np.inf
            if (min_error := float(errors.min())) <= self._miss:
                self._keep_first(
                    min_error,
                    np.array(term_indices).compress(errors == min_error, axis=1),
                )

    def _keep_first(self, error: float, tied: np.ndarray) -> None:
        """Store the best match among the columns of `tied`, breaking ties by rewards by date, then movements by ID."""
        if self._picks and error == self._miss:
            tied = np.column_stack([tied, self._picks])
        if tied.shape[1] > 1:
            sort_keys = [
                self._candidates[name][indices]
                for indices in tied
                for name in ("kind", "number")
            ]
            tied = tied[:, np.lexsort(sort_keys[::-1])]
        self._miss, self._picks = error, tied[:, 0].tolist()


def _iter_range_batches(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand `[start, stop)` ranges into `(range_ids, indices)` batches of at most `_SUMS_AT_ONCE` elements."""
    sizes = np.maximum(stops - starts, 0)
    end_offsets = sizes.cumsum()
    for offset in range(0, end_offsets[-1] if len(end_offsets) else 0, _SUMS_AT_ONCE):
        overlaps = np.minimum(end_offsets, offset + _SUMS_AT_ONCE) - np.maximum(
            end_offsets - sizes, offset
        )
        range_ids = np.arange(len(end_offsets)).repeat(np.maximum(overlaps, 0))
        yield range_ids, (stops - end_offsets)[range_ids] + np.arange(
            offset, offset + len(range_ids)
        )
