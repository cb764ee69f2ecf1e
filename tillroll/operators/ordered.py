"""Window functions over ordered groups of any size.

A standard window sorts each group in one task. Here, oversized groups are range-partitioned into
slices. The window is evaluated within each slice and combined with a carry-over value computed
from one summary row per slice. If no group is oversized, a standard window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from tillroll.functions import ColumnOrName, as_column
from tillroll.operators.joins import null_safe_join
from tillroll.operators.skew import slice_number
from tillroll.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedFunction:
    """A window function decomposed for per-slice evaluation."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value from rows in the same slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into its summary, given the ordering column."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the other slices' summaries."""
    combine: Callable[[Column, Column], Column]
    """Merges the local value with the carry-over value, which may be null."""


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> OrderedFunction:
    """Compute the cumulative sum through the current row, treating nulls as zero."""
    return OrderedFunction(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda order: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def row_number() -> OrderedFunction:
    """Compute the 1-based row number within each group as a 64-bit integer."""
    return running_sum(lit(1))


def _max_over_frame(
    value: ColumnOrName, frame: Callable[[WindowSpec], WindowSpec]
) -> OrderedFunction:
    return OrderedFunction(
        within=lambda window: F.max(value).over(frame(window)),
        summary=lambda order: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def running_max(value: ColumnOrName) -> OrderedFunction:
    """Compute the maximum up to and including the current row."""
    return _max_over_frame(value, _running_frame)


def max_before(value: ColumnOrName) -> OrderedFunction:
    """Compute the maximum over all preceding rows."""
    return _max_over_frame(value, _preceding_frame)


def group_max(value: ColumnOrName) -> OrderedFunction:
    """Compute the maximum over the whole group."""
    return replace(
        _max_over_frame(value, _unbounded_frame),
        across=lambda summary, window: F.max(summary).over(_unbounded_frame(window)),
    )


def _offset_function(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> OrderedFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(as_column(value).alias("value"))
    return OrderedFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda order: boundary_agg(wrapped, order),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag(value: ColumnOrName) -> OrderedFunction:
    """Get the previous row's value, or null for the first row."""
    return _offset_function(value, F.lag, max_by)


def lead(value: ColumnOrName) -> OrderedFunction:
    """Get the next row's value, or null for the last row."""
    return _offset_function(value, F.lead, min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, ascending with nulls first.

    Successive calls to :meth:`with_columns` share one shuffle.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect and slice oversized groups; ``order`` must be unique within a group.

        Detection takes several passes. If ``df`` is expensive to compute, pass a cheap DataFrame
        with a similar key and order distribution as ``like``, so ``df`` is computed only once.
        """
        slice_id = slice_number(df if like is None else like, keys, order)
        if slice_id is None:
            return cls(df, keys, order)
        sliced = df.withColumn(_SLICE, slice_id)
        return cls(
            sliced if like is None else materialize(sliced, "slices"), keys, order
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving the grouping."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **functions: OrderedFunction) -> "OrderedGroups":
        """Add one column per function."""
        if _SLICE in self._rows.columns:
            partition_cols = [*self.keys, _SLICE]
            # Safe to broadcast: one row per slice, and the shuffle partition count bounds slices.
            carry_df = broadcast(self._inherited(functions))
            df = null_safe_join(self._rows, carry_df, partition_cols, "left")
            carry_cols = {name: col("_inherited")[name] for name in functions}
        else:
            partition_cols, df, carry_cols = (
                self.keys,
                self._rows,
                dict.fromkeys(functions, lit(None)),
            )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        results = {
            name: function.combine(function.within(window), carry_cols[name])
            for name, function in functions.items()
        }
        return replace(self, _rows=df.withColumns(results).drop("_inherited"))

    def _inherited(self, functions: dict[str, OrderedFunction]) -> DataFrame:
        order = struct(*self.order)
        summary_cols = [
            function.summary(order).alias(name) for name, function in functions.items()
        ]
        summaries = (
            self._rows.where(col(_SLICE).isNotNull())
            .groupBy(*self.keys, _SLICE)
            .agg(*summary_cols)
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_cols = [
            f.across(col(name), window).alias(name) for name, f in functions.items()
        ]
        return summaries.select(
            *self.keys, _SLICE, struct(*carry_cols).alias("_inherited")
        )
