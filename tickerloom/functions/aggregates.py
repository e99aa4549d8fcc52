"""Aggregate expressions for price and return series.

The five metrics take a ``scope`` that is applied to each underlying aggregate. By default they
are for use in ``groupBy().agg()``; with ``scope=timeline.so_far`` they become running values.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numeric import EPSILON, ColumnOrName, as_column

TRADING_DAYS_PER_YEAR = 252

Scope = Callable[[Column], Column]


def per_group(aggregate: Column) -> Column:
    """Return the aggregate unchanged; the default scope, for grouped aggregations."""
    return aggregate


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, ready to unpack into ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def total_return(close_col: str = "close_price", scope: Scope = per_group) -> Column:
    """Return the percentage change from the first close to the last."""
    first_close = scope(F.min_by(close_col, "trade_date"))
    last_close = scope(F.max_by(close_col, "trade_date"))
    return F.try_divide(last_close - first_close, first_close) * 100


def avg_daily_return(
    return_col: str = "daily_return", scope: Scope = per_group
) -> Column:
    """Return the arithmetic mean of the daily returns, in percent."""
    return scope(F.avg(return_col)) * 100


def daily_volatility(
    return_col: str = "daily_return", scope: Scope = per_group
) -> Column:
    """Return the sample standard deviation of the daily returns, in percent and not annualised."""
    return scope(F.stddev_samp(return_col)) * 100


def sharpe_ratio(return_col: str = "daily_return", scope: Scope = per_group) -> Column:
    """Return the annualised Sharpe ratio of the daily returns, assuming a zero risk-free rate."""
    return annualised_ratio(scope(F.avg(return_col)), scope(F.stddev_samp(return_col)))


def max_drawdown(drawdown_col: str = "drawdown", scope: Scope = per_group) -> Column:
    """Return the maximum (most negative) drawdown, in percent."""
    return scope(F.min(drawdown_col)) * 100


def annualised_ratio(mean: Column, stddev: Column) -> Column:
    """Annualise the daily ratio ``mean / stddev``; null for a constant series."""
    ratio = F.try_divide(mean, stddev) * math.sqrt(TRADING_DAYS_PER_YEAR)
    return F.when(stddev >= EPSILON, ratio)


def growth_multiple(return_col: ColumnOrName, where: Column | None = None) -> Column:
    """Compound the returns into a growth multiple (1.5 means +50%); null if there are none."""
    growth = 1 + as_column(return_col)
    return F.product(growth if where is None else F.when(where, growth))


def growth_multiple_or_one(
    return_col: ColumnOrName, where: Column | None = None
) -> Column:
    """Like :func:`growth_multiple`, but default to 1.0 (no change) if there are no returns."""
    return F.coalesce(growth_multiple(return_col, where), F.lit(1.0))


def slope(y: str, x: str, stddev_fn: Callable[[str], Column] = F.stddev_pop) -> Column:
    """Return the least-squares slope of ``y`` on ``x``; null if ``stddev_fn(x)`` is near zero.

    Both columns must be null on the same rows.
    """
    return F.when(
        stddev_fn(x) >= EPSILON, F.try_divide(F.covar_pop(y, x), F.var_pop(x))
    )


def correlation(
    y: str, x: str, stddev_fn: Callable[[str], Column] = F.stddev_pop
) -> Column:
    """Return the Pearson correlation; null if ``stddev_fn`` of either column is near zero.

    The built-in ``corr`` raises on a constant column. Both columns must be null on the same rows.
    """
    has_variance = (stddev_fn(x) >= EPSILON) & (stddev_fn(y) >= EPSILON)
    return F.when(
        has_variance, F.try_divide(F.covar_pop(y, x), F.stddev_pop(x) * F.stddev_pop(y))
    )
