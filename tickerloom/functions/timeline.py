"""Window expressions over time series.

Lags and frames count rows, not calendar days. A series has at most one row per date, so the size
of every window partition is bounded (about 25,000 rows for a century of trading) however large
or skewed the table is. All expressions on the same timeline share one shuffle and one sort.
"""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numeric import ColumnOrName, as_column, relative_change

# Spark recomputes a sliding frame's aggregate for every row. Longer frames are therefore built
# from blocks of this many rows, each aggregated once and then read with a lag. Unlike subtracting
# running totals, this never loses precision because of values outside the frame.
BLOCK_ROWS = 25


class Timeline:
    """Builder for window expressions partitioned by ``keys`` and ordered by ``order``."""

    def __init__(self, *keys: str, order: str = "trade_date") -> None:
        self.keys = keys
        self.order = order

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window spec, without a frame."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    def position(self) -> Column:
        """Return the zero-based row index within the partition."""
        return F.row_number().over(self.window) - 1

    def previous(self, column: ColumnOrName, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return F.lag(column, offset).over(self.window) if offset else as_column(column)

    def following(self, column: ColumnOrName, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row."""
        return F.lead(column, offset).over(self.window)

    def so_far(self, aggregate: Column) -> Column:
        """Apply a running aggregate over the current row and all preceding rows."""
        return aggregate.over(self.window.rowsBetween(Window.unboundedPreceding, 0))

    def before(self, aggregate: Column) -> Column:
        """Apply an aggregate over all preceding rows, excluding the current row."""
        return aggregate.over(self.window.rowsBetween(Window.unboundedPreceding, -1))

    def overall(self, aggregate: Column) -> Column:
        """Apply an aggregate over the entire partition."""
        frame = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return aggregate.over(frame)

    def change(self, column: ColumnOrName, offset: int = 1) -> Column:
        """Return the fractional change from ``offset`` rows earlier."""
        return relative_change(column, self.previous(column, offset))

    def compound(self, return_col: str) -> Column:
        """Return the running product of ``1 + return_col``. Nulls are skipped and stay null."""
        value = F.col(return_col)
        return F.when(value.isNotNull(), self.so_far(F.product(1 + value)))

    def trailing(
        self, agg_fn: Callable[[str], Column], column: str, n_rows: int
    ) -> Column:
        """Return a rolling aggregate over ``n_rows`` rows; null unless all values are present."""
        frame = self.window.rowsBetween(1 - n_rows, 0)
        return F.when(F.count(column).over(frame) == n_rows, agg_fn(column).over(frame))

    def with_trailing_means(
        self, df: DataFrame, column: str, window_sizes: Mapping[str, int]
    ) -> DataFrame:
        """Add a rolling mean for each name and window size; null unless all values are present."""
        frames = {
            name: _block_sizes_by_lag(n_rows) for name, n_rows in window_sizes.items()
        }
        block_sizes = sorted(
            {size for blocks in frames.values() for size in blocks.values()}
        )
        block_sums = {
            f"_sum_{size}": self.trailing(F.sum, column, size) for size in block_sizes
        }
        means = {
            name: _sum_columns(
                self.previous(f"_sum_{size}", lag) for lag, size in blocks.items()
            )
            / window_sizes[name]
            for name, blocks in frames.items()
        }
        return df.withColumns(block_sums).withColumns(means).drop(*block_sums)

    def with_short_deviation(
        self, df: DataFrame, column: str, n_rows: int, output_col: str
    ) -> DataFrame:
        """Add the rolling sample standard deviation of a short window, if all values are present.

        Lags cost less than half as much as a sliding ``stddev``. Values are taken relative to
        the current row's value to avoid losing precision when they are squared.
        """
        diffs = {
            f"_gap_{lag}": self.previous(column, lag) - F.col(column)
            for lag in range(1, n_rows)
        }
        sum_sql = " + ".join(diffs)
        sum_sq_sql = " + ".join(f"{diff} * {diff}" for diff in diffs)
        stddev = F.expr(
            f"sqrt(({sum_sq_sql} - pow({sum_sql}, 2) / {n_rows}) / {n_rows - 1})"
        )
        return df.withColumns(diffs).withColumn(output_col, stddev).drop(*diffs)

    def with_trailing_moments(
        self, df: DataFrame, column: str, n_rows: int
    ) -> DataFrame:
        """Add the rolling ``mean`` and sample standard ``deviation`` of a long window.

        Both are null unless all values are present. Within-block and between-block variance are
        summed separately, so a constant series has zero deviation even when its values are large.
        """
        blocks = _block_sizes_by_lag(n_rows)
        agg_fns = {"mean": F.avg, "variance": F.var_pop}
        block_stats = {
            f"_{stat}_of_{size}": self.trailing(agg_fn, column, size)
            for stat, agg_fn in agg_fns.items()
            for size in set(blocks.values())
        }
        lagged_stats = {
            f"_{stat}_at_{lag}": self.previous(f"_{stat}_of_{size}", lag)
            for stat in agg_fns
            for lag, size in blocks.items()
        }
        sum_sql = " + ".join(f"{size} * _mean_at_{lag}" for lag, size in blocks.items())
        sum_sq_sql = " + ".join(
            f"{size} * (_variance_at_{lag} + pow(_mean_at_{lag} - mean, 2))"
            for lag, size in blocks.items()
        )
        return (
            df.withColumns(block_stats)
            .withColumns(lagged_stats)
            .withColumn("mean", F.expr(sum_sql) / n_rows)
            .withColumn("deviation", F.sqrt(F.expr(sum_sq_sql) / (n_rows - 1)))
            .drop(*block_stats, *lagged_stats)
        )


BY_TICKER = Timeline("ticker")


def _block_sizes_by_lag(n_rows: int) -> dict[int, int]:
    """Split a trailing frame into blocks, mapping the lag at which each ends to its size."""
    if n_rows < 1:
        raise ValueError(f"a trailing frame needs at least one row, not {n_rows}")
    return {lag: min(BLOCK_ROWS, n_rows - lag) for lag in range(0, n_rows, BLOCK_ROWS)}


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)
