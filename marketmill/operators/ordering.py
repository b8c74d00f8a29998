"""Lag, row number and running sum over groups of any size.

A window function sorts each group in a single task, which fails on a ticker that holds a third of
a table and on a global ranking. Here the rows are range-partitioned into slices of similar size at
sampled boundary rows, and each slice is its own window partition. A slice needs little information
about the preceding ones:

* The row preceding its first row is the boundary row.
* Row numbers are offset by the sizes of the preceding slices.

The sample only balances the slices; results do not depend on it. Boundaries and offsets are joined
in as broadcast tables with one row per slice; see :mod:`~marketmill.operators.slices`.
"""

from __future__ import annotations

import itertools
import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    negative,
    struct,
    when,
    zeroifnull,
)

from marketmill.operators.slices import SLICE, TASK, SliceBoundaries, sample_slices
from marketmill.runtime import materialize

_TIEBREAKER = "_tie"


def lowest_first(name: str) -> list[Column | str]:
    """Return sort keys for ascending order with nulls last."""
    return [isnull(name).alias(f"{name}_is_null"), name]


def highest_first(name: str) -> list[Column | str]:
    """Return sort keys for descending order of a numeric column, with nulls last."""
    return [
        isnull(name).alias(f"{name}_is_null"),
        negative(name).alias(f"{name}_negated"),
    ]


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a sort order, created by :func:`order_rows`. Chained calls share one shuffle."""

    _rows: DataFrame
    _input: DataFrame
    _within: list[str]
    _order: list[Column | str]
    _slices: SliceBoundaries

    def with_previous(self, name: str, *columns: str) -> OrderedRows:
        """Add a struct of the preceding row's ``columns``, which must be sort keys.

        The struct is null on the first row of a group.
        """
        # Lagging the struct itself would send a second copy of the columns through the shuffle.
        lagged = (lag(column).over(self._window()).alias(column) for column in columns)
        previous = when(lag(lit(True)).over(self._window()), struct(*lagged))
        df = self._rows.withColumn(name, previous)
        if self._slices.cuts:
            boundary = col("_cut")
            boundary_values = struct(
                *(boundary[column].alias(column) for column in columns)
            )
            previous = coalesce(
                name, when(self._in_group_of(boundary), boundary_values)
            )
            df = self._slices.with_cut_before(df, "_cut").withColumn(name, previous)
        return replace(self, _rows=df.drop("_cut"))

    def with_position(self, name: str, total: str | None = None) -> OrderedRows:
        """Add a 1-based row number per group. ``total`` names a column for the group size."""
        return self.with_running_sum(name, lit(1), total)

    def with_running_sum(
        self, name: str, weight: Column, total: str | None = None
    ) -> OrderedRows:
        """Add a running sum of integer ``weight``. ``total`` names a column for the group total."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = self._rows.withColumns(
            {
                "_running": F.sum(weight).over(running_window),
                "_overall": F.sum(weight).over(full_window),
            }
        )
        running_sum = col("_running")
        group_total = col("_overall")
        if self._slices.cuts:
            offset = col("_offset")
            join_condition = (offset[SLICE] == col(SLICE)) & self._in_group_of(offset)
            df = df.join(broadcast(self._offsets(weight)), join_condition, "left")
            running_sum += zeroifnull(offset["_before"])
            group_total = coalesce(offset["_in_all"], group_total)
        df = df.withColumns(
            {name: running_sum, total: group_total} if total else {name: running_sum}
        )
        return replace(self, _rows=df.drop("_running", "_overall", "_offset"))

    def rows(self, task_column: str | None = None) -> DataFrame:
        """Return the input columns followed by the added ones.

        ``task_column`` names a column that identifies the tasks a group is split across. An
        aggregation whose keys include the group and this column needs no further shuffle.
        """
        df = (
            self._rows.withColumn(task_column, col(TASK)) if task_column else self._rows
        )
        return df.drop(SLICE, TASK, _TIEBREAKER)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._within, SLICE, TASK).orderBy(*self._order)

    def _in_group_of(self, boundary: Column) -> Column:
        key_conditions = (
            boundary[column].eqNullSafe(col(column)) for column in self._within
        )
        return reduce(operator.and_, key_conditions, boundary.isNotNull())

    def _offsets(self, weight: Column) -> DataFrame:
        """Return the ``weight`` offsets for each slice of a split group.

        ``_before`` is the sum over the preceding slices and ``_in_all`` is the group total.
        """
        is_split = col(SLICE) > 0
        per_slice = self._input.filter(is_split).groupBy(*self._within, SLICE)
        group_window = Window.partitionBy(*self._within, is_split)
        preceding_window = group_window.orderBy(SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset = struct(
            *self._within,
            SLICE,
            F.sum("_own").over(preceding_window).alias("_before"),
            F.sum("_own").over(group_window).alias("_in_all"),
        )
        return per_slice.agg(F.sum(weight).alias("_own")).select(
            offset.alias("_offset")
        )


def order_rows(
    df: DataFrame, by: Sequence[Column | str], within: Sequence[str] = ()
) -> OrderedRows:
    """Order each ``within`` group by the sort keys ``by``, ascending with nulls first.

    ``df`` is sampled here and read again later, so pass a scan or a materialized table.
    """
    sort_cols, within = list(by), list(within)
    slices = sample_slices(df, within, sort_cols)
    boundaries = map(json.loads, itertools.chain.from_iterable(slices.cuts.values()))
    if any(a == b for a, b in itertools.pairwise(boundaries)):
        # Tied rows fill a whole slice. A materialized unique ID lets a boundary fall between them.
        df = materialize(df.withColumn(_TIEBREAKER, monotonically_increasing_id()))
        sort_cols.append(_TIEBREAKER)
        slices = sample_slices(df, within, sort_cols)
    sliced = slices.assign(df, within, sort_cols)
    return OrderedRows(slices.deal(sliced, within), sliced, within, sort_cols, slices)
