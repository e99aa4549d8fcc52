"""Compare tickers against a benchmark ticker stored in the same table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import aggregates
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import exceeds
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.operators.returns import daily_returns, filter_usable_bars


class MissingBenchmarkError(ValueError):
    """Raised when the benchmark has no bars, which would make every comparison empty or false."""

    def __init__(self, benchmark: str) -> None:
        super().__init__(f"the benchmark {benchmark!r} has no bars")


def benchmark_bars(prices: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark's usable bars.

    A single ticker has at most one bar per calendar day regardless of table size, so these rows,
    and anything derived from them by date, are safe to broadcast.
    """
    return filter_usable_bars(prices).filter(F.col("ticker") == benchmark)


def require_benchmark(prices: DataFrame, benchmark: str) -> None:
    """Raise :class:`MissingBenchmarkError` unless the benchmark has a usable bar."""
    if benchmark_bars(prices, benchmark).isEmpty():
        raise MissingBenchmarkError(benchmark)


def return_and_sharpe(prices: DataFrame) -> DataFrame:
    """Compute each ticker's total return and Sharpe ratio for the benchmark comparison."""
    agg_exprs = alias_columns(
        total_return=aggregates.total_return(), sharpe_ratio=aggregates.sharpe_ratio()
    )
    return daily_returns(prices).groupBy("ticker").agg(*agg_exprs)


def with_benchmark_comparison(
    metrics: DataFrame, benchmark: str, benchmark_metrics: DataFrame | None = None
) -> DataFrame:
    """Add the benchmark's metrics and flags for whether each row strictly exceeds them.

    The benchmark row is collected eagerly from ``benchmark_metrics`` (default: ``metrics``), and
    its two values are embedded in the query plan as literals.
    """
    source = metrics if benchmark_metrics is None else benchmark_metrics
    benchmark_row = (
        source.filter(F.col("ticker") == benchmark)
        .select("total_return", "sharpe_ratio")
        .head()
    )
    if benchmark_row is None:
        raise MissingBenchmarkError(benchmark)
    benchmark_return, benchmark_sharpe = (
        F.lit(value).cast("double") for value in benchmark_row
    )
    is_not_benchmark = F.col("ticker") != benchmark
    return metrics.withColumns(
        {
            "benchmark_return": benchmark_return,
            "benchmark_sharpe": benchmark_sharpe,
            "beats_return": is_not_benchmark
            & exceeds("total_return", benchmark_return),
            "beats_sharpe": is_not_benchmark
            & exceeds("sharpe_ratio", benchmark_sharpe),
        }
    )


def compare_to_benchmark(prices: DataFrame, benchmark: str) -> DataFrame:
    """Compare all other tickers to the benchmark, measuring each series over its own history."""
    comparison = with_benchmark_comparison(return_and_sharpe(prices), benchmark)
    return comparison.filter(F.col("ticker") != benchmark)


def compare_on_shared_dates(prices: DataFrame, benchmark: str) -> DataFrame:
    """Compare all other tickers to the benchmark on overlapping dates only, including beta."""
    require_benchmark(prices, benchmark)
    benchmark_closes = benchmark_bars(prices, benchmark).select(
        "trade_date", F.col("close_price").alias("market_close")
    )
    ticker_return = F.col("daily_return")
    market_return = F.col("market_return")
    aligned_returns = (
        filter_usable_bars(prices)
        .filter(F.col("ticker") != benchmark)
        .join(F.broadcast(benchmark_closes), "trade_date")
        .withColumns(
            {
                "daily_return": BY_TICKER.change("close_price"),
                "market_return": BY_TICKER.change("market_close"),
            }
        )
        .withColumns(
            {
                "own_paired": F.when(market_return.isNotNull(), ticker_return),
                "market_paired": F.when(ticker_return.isNotNull(), market_return),
            }
        )
    )
    return aligned_returns.groupBy("ticker").agg(
        *alias_columns(
            n_days=F.count("*"),
            total_return=aggregates.total_return(),
            sharpe_ratio=aggregates.sharpe_ratio(),
            benchmark_return=aggregates.total_return("market_close"),
            benchmark_sharpe=aggregates.sharpe_ratio("market_return"),
            beta=aggregates.slope("own_paired", "market_paired", F.stddev_samp),
            correlation=aggregates.correlation(
                "own_paired", "market_paired", F.stddev_samp
            ),
        )
    )
