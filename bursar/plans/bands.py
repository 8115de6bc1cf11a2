"""Range-based matching of rows to the members of a large group without a cross join.

This applies when the result for a row and a member depends only on where the member's value falls relative to a few
cut points. Members between two adjacent cut points form a band and are equivalent for that row. Sorting cut points
and members together gives each band's count, min, max and sum, so only the selected bands need to be expanded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from bursar.functions.numbers import finite
from bursar.plans.ordered import Ordering
from bursar.session import materialize

PAGE_SIZE = 64

_BISECTION_STEPS = 40


class Bands:
    """Value bands that each row of `df` defines over the `members` with the same key. Rows must be distinct.

    `value` names the members' sort column. Each expression in `cuts` is evaluated per row and gives a band's
    inclusive upper bound; null cuts are ignored. `summary` has one row per non-empty band, with the input row's
    columns, the count of `members` and their `lowest`, `highest` and `total` value.
    """

    def __init__(
        self,
        df: DataFrame,
        cuts: Sequence[Column],
        members: DataFrame,
        value: str,
        keys: Sequence[str],
    ):
        self._keys = list(keys)
        self._row_columns = df.columns
        bounds = array_distinct(array(lit(float("-inf")), *cuts, lit(float("inf"))))
        # Materialize the cut points first so they stay exactly the same across task retries.
        with_bounds = materialize(
            df.select(*keys, struct(*df.columns).alias("_row"), bounds.alias("_at"))
        )
        cut_points = with_bounds.withColumn("_at", explode("_at"))
        member_struct = struct(*(name for name in members.columns if name not in keys))
        combined = (
            members.select(
                *keys, member_struct.alias("_member"), col(value).alias("_at")
            )
            .unionByName(
                cut_points.filter(col("_at").isNotNull()), allowMissingColumns=True
            )
            .withColumn("_is_cut", col("_row").isNotNull())
        )

        ordering = Ordering(keys, ["_at", "_is_cut"])
        member_value = col(f"_member.{value}")
        combined = ordering.running_sum(
            ordering.split(combined),
            {"_place": (~col("_is_cut")).cast("int"), "_sum": member_value},
        )
        combined = ordering.previous(combined, {"_below": member_value})
        combined = materialize(
            ordering.reversed().previous(combined, {"_above": member_value})
        )
        self._members = combined.filter(~col("_is_cut")).select(
            *keys, "_place", "_member"
        )

        def get_at_previous_cut(name: str) -> Column:
            return lag(name).over(Window.partitionBy("_row").orderBy("_at"))

        bands = combined.filter("_is_cut").select(
            "_row.*",
            (col("_place") - get_at_previous_cut("_place")).alias("members"),
            get_at_previous_cut("_above").alias("lowest"),
            col("_below").alias("highest"),
            (col("_sum") - get_at_previous_cut("_sum")).alias("total"),
            col("_place").alias("_last"),
        )
        self.summary = bands.filter(col("members") > 0)

    def expand(self, selected_bands: DataFrame) -> DataFrame:
        """Expand the selected `summary` rows, pairing the original row with each member of the band.

        Members are joined by page, which distributes a large band across many tasks.
        """
        first_position = col("_last") - col("members") + 1
        last_position = col("_last")
        band_pages = selected_bands.withColumn(
            "_page",
            explode(sequence(_page_index(first_position), _page_index(last_position))),
        )
        return (
            band_pages.join(
                self._members.withColumn("_page", _page_index(col("_place"))),
                [*self._keys, "_page"],
            )
            .filter(col("_place").between(first_position, last_position))
            .select(*self._row_columns, "_member.*")
        )


def bisect_upper_bound(
    predicate: Callable[[Column], Column], estimate: Column, radius: Column
) -> Column:
    """Find the largest double satisfying `predicate`, assuming it turns false within `radius` of `estimate`.

    Solving for a cut point algebraically rounds differently from evaluating the predicate. Bisecting with the
    predicate itself ensures that the cut point and the predicate agree on values exactly at the boundary.
    """

    def bisect_step(bound: Column, fraction: Column) -> Column:
        candidate = bound + radius * fraction
        return when(predicate(candidate), candidate).otherwise(bound)

    fractions = expr(
        f"array({', '.join(f'{0.5**exponent}D' for exponent in range(_BISECTION_STEPS))})"
    )
    return aggregate(fractions, estimate - radius, bisect_step, finite)


def _page_index(position: Column) -> Column:
    return floor(position / PAGE_SIZE)
