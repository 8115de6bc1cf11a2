"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

At a sampling rate of 1.4, each document in a source gets one copy, plus a second with probability 0.4. Independent
Bernoulli sampling would miss the target by about the square root of the source's size. Instead, documents are paired
and probability mass is transferred between them until one is rounded, preserving both the expected copies of each and
their combined word count. The unresolved document moves up a reduction tree until only one remains per source.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    md5,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from bursar.llm.corpus import document_key, settle, text_or_empty
from bursar.plans.joins import join_lookup
from bursar.plans.ordered import Ordering
from bursar.plans.small import broadcast_if_small

_SAMPLING_UNIT_KEY = ["key", "source_key"]


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Add or replace each row's `size`, `source_size`, `target` and number of `copies` in the mix.

    Sizes count words delimited by ASCII whitespace. A budget of `share` times the corpus size is allocated according
    to `weights(source, weight)`. Each target is capped at `max_copies` times the source size, and the excess is
    redistributed to the other sources. The word count sampled from a source is within half a document of its target.
    Results are deterministic regardless of partitioning.

    A null source is treated as a separate source. Sources with no positive weight or no words get no copies, and
    multiple weights for a source are summed. Null and empty texts have size 0 and are sampled at their source's rate.
    Rows with the same id, text and source pool their expected copies: the integer part is distributed among them and
    only the fractional part is rounded. Each tree node holds about `fan_in` documents, and each text must fit in task
    memory several times over.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    doc_sizes = docs.select(document_key(), _source_key(), word_count.alias("size"))
    units = settle(
        doc_sizes.groupBy(*_SAMPLING_UNIT_KEY, "size").agg(count("*").alias("rows"))
    )
    sources = _compute_source_targets(units, weights, share, max_copies)
    unit_rates = units.join(broadcast_if_small(sources), "source_key").withColumn(
        "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
    )
    max_source_units, max_unit_rows = sources.agg(
        F.max("units"), F.max("most_rows")
    ).first()
    rounded_units = _round_in_tree(unit_rates, max_source_units or 1, seed, fan_in)

    added_columns = ["size", "source_size", "target"]
    rows = docs.drop(*added_columns, "copies").select(
        struct("*").alias("row"), document_key(), _source_key()
    )
    plan = join_lookup(rows, rounded_units, _SAMPLING_UNIT_KEY).withColumn(
        "place", lit(1)
    )
    if (max_unit_rows or 1) > 1:
        ordering = Ordering(_SAMPLING_UNIT_KEY, ["size"])
        numbered_duplicates = ordering.running_sum(
            ordering.split(plan.filter("rows > 1")), {"place": lit(1)}
        )
        plan = plan.filter("rows = 1").union(numbered_duplicates.select(*plan.columns))
    copies = floor("rate") + (col("place") <= col("extras")).cast("int")
    return plan.select("row.*", *added_columns, copies.cast("int").alias("copies"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its `copies` count from `plan_mix`, leaving its id and all other columns unchanged."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    plan = plan_mix(wrapped, weights, share, max_copies, seed)
    return plan.select(inline(array_repeat("original", col("copies"))))


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the uncapped sources cover the remaining budget.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    sources = settle(
        units.groupBy("source_key")
        .agg(
            expr("sum(size * rows) AS source_size"),
            count("*").alias("units"),
            F.max("rows").alias("most_rows"),
        )
        .join(
            valid_weights.groupBy(_source_key()).agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            "source_key",
            "left",
        )
        .fillna(0.0, "weight")
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * max_copies
    scale = 0.0
    while True:
        capped = weight * scale >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(capped, cap)), F.sum(when(~capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            ).drop("weight")
        scale = next_scale


def _source_key() -> Column:
    """Hash the source to a fixed-width key, so that the number of sources bounds the broadcast size."""
    return coalesce(unhex(md5(col("source").cast("string"))), lit(b"")).alias(
        "source_key"
    )


def _deterministic_uniform(seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the sampling unit key, `seed` and `salt`."""
    return shiftrightunsigned(
        xxhash64(lit(seed), lit(salt), *_SAMPLING_UNIT_KEY), 11
    ) / float(1 << 53)


def _round_in_tree(
    units: DataFrame, max_source_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Add `extras`, the number of rows in each unit that get an extra copy, using one reduction tree per source."""
    expected_extras = col("rate") % 1 * col("rows")
    probability = expected_extras % 1
    unresolved = units.filter("size > 0").withColumns(
        {
            "mass": probability * col("size"),
            "node": floor(
                _deterministic_uniform(seed, "leaf") * ceil(col("units") / fan_in)
            ),
            "turn": _deterministic_uniform(seed, "turn"),
            "extra": lit(None).cast("boolean"),
        }
    )
    # Documents with no words have no mass to transfer, so each gets an independent Bernoulli draw.
    resolved = [
        units.filter("size = 0").withColumn(
            "extra", _deterministic_uniform(seed, "coin") < probability
        )
    ]
    level = 0
    while fan_in**level < max_source_units:
        with_draws = unresolved.withColumn(
            "draw", _deterministic_uniform(seed, f"level {level}")
        )
        rounded = settle(
            with_draws.groupBy("source_key", "node").applyInArrow(
                _round_node, with_draws.schema
            )
        )
        resolved.append(rounded.filter("extra IS NOT NULL"))
        unresolved = rounded.filter("extra IS NULL").withColumn(
            "node", floor(col("node") / fan_in)
        )
        level += 1
    resolved.append(unresolved.withColumn("extra", 2 * col("mass") > col("size")))
    extras = (floor(expected_extras) + col("extra").cast("int")).alias("extras")
    return reduce(
        DataFrame.union, (df.select(*units.columns, extras) for df in resolved)
    )


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("turn")
    extra, residual_mass = pivotal_rounding(
        *(node[name].to_pylist() for name in ("size", "mass", "draw"))
    )
    results = {
        "extra": pa.array(extra, pa.bool_()),
        "mass": pa.repeat(float(residual_mass), node.num_rows),
    }
    return pa.table({name: results.get(name, node[name]) for name in node.column_names})


def pivotal_rounding(
    sizes: list[int], masses: list[float], draws: list[float]
) -> tuple[list[bool | None], float]:
    """Round every mass but one up to its size (True) or down to zero (False).

    Returns the decisions, with None for the unresolved item, and that item's residual mass.
    """
    selected: list[bool | None] = [None] * len(sizes)
    pivot, pivot_mass = 0, masses[0]
    for i in range(1, len(sizes)):
        total = pivot_mass + masses[i]
        min_mass = max(total - sizes[i], 0)
        max_mass = min(total, sizes[pivot])
        recipient, donor = (
            (pivot, i)
            if draws[i] * (max_mass - min_mass) < pivot_mass - min_mass
            else (i, pivot)
        )
        if total >= sizes[recipient]:
            selected[recipient], pivot, pivot_mass = (
                True,
                donor,
                total - sizes[recipient],
            )
        else:
            selected[donor], pivot, pivot_mass = False, recipient, total
    return selected, pivot_mass
