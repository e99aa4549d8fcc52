"""Build the summary report, one record per ticker, and format it as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import format_boolean, format_decimal, format_percent
from tickerloom.operators.benchmark import return_and_sharpe, with_benchmark_comparison
from tickerloom.operators.metrics import METRICS
from tickerloom.operators.signals import MODEL_METRICS
from tickerloom.operators.strategies import strategy_summary
from tickerloom.sources.feed import DEFAULT_PERIOD

REPORT_COLUMNS = (
    "ticker",
    *METRICS,
    "beats_return",
    "beats_sharpe",
    "buy_hold_multiple",
    "crossover_multiple",
    "crossover_exposure",
    "n_days",
    "window_start",
    *MODEL_METRICS,
)

# Report templates: the label for each metric and the backtest header line.
LABEL_WIDTH = 24
LABELS = {
    "total_return": "Total Return ({period}):",
    "avg_daily_return": "Avg Daily Return:",
    "daily_volatility": "Daily Volatility:",
    "sharpe_ratio": "Sharpe Ratio (ann.):",
    "max_drawdown": "Max Drawdown:",
    "beats_return": "Beats benchmark return:",
    "beats_sharpe": "Beats benchmark Sharpe:",
    "buy_hold_multiple": "  Buy and hold:",
    "crossover_multiple": "  MA crossover:",
    "rf_multiple": "  Random forest:",
    "lr_multiple": "  Logistic regression:",
    "base_rate": "  Actual up days:",
}
WINDOW_LINE = "Backtest window: %d days from %s"
EXPOSURE_NOTE = "%s  (in market %s)"


def filter_reportable(metrics: DataFrame, benchmark: str) -> DataFrame:
    """Select the report columns for tickers that have a backtest, excluding the benchmark."""
    is_reportable = (F.col("ticker") != benchmark) & F.isnotnull("n_days")
    return metrics.filter(is_reportable).select(*REPORT_COLUMNS)


def ticker_report(
    prices: DataFrame, signals: DataFrame | None, benchmark: str
) -> DataFrame:
    """Return metrics, benchmark comparisons and strategy results for each ticker with a backtest."""
    summary = strategy_summary(prices, signals)
    metrics = with_benchmark_comparison(summary, benchmark, return_and_sharpe(prices))
    return filter_reportable(metrics, benchmark)


def report_lines(report: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Format each report record as text, with one numbered line per row."""
    lines = report.select(
        "ticker", F.posexplode(_format_lines(period)).alias("index", "line_text")
    )
    return lines.select("ticker", (F.col("index") + 1).alias("line_no"), "line_text")


def report_text(report: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Format the report for a text writer, sorted by ticker.

    Each row holds a ticker's name and all its lines, so a ticker is never split across files.
    """
    block = F.concat_ws("\n", "ticker", _format_lines(period), F.lit(""))
    return report.orderBy("ticker").select(block.alias("value"))


def _format_lines(period: str) -> Column:
    """Format a record as an array of lines, omitting the last three if it has no model results."""

    def format_line(metric: str, text: Column) -> Column:
        return F.concat(
            F.lit(LABELS[metric].format(period=period).ljust(LABEL_WIDTH)), text
        )

    def format_strategy_line(prefix: str) -> Column:
        metric = f"{prefix}_multiple"
        exposure = format_percent(f"{prefix}_exposure")
        return format_line(
            metric,
            F.format_string(EXPOSURE_NOTE, format_decimal(metric, "x"), exposure),
        )

    base_lines = F.array(
        *(
            format_line(
                name, format_decimal(name, "" if name == "sharpe_ratio" else "%")
            )
            for name in METRICS
        ),
        *(
            format_line(name, format_boolean(name))
            for name in ("beats_return", "beats_sharpe")
        ),
        F.lit(""),
        F.format_string(WINDOW_LINE, "n_days", F.col("window_start").cast("string")),
        format_line("buy_hold_multiple", format_decimal("buy_hold_multiple", "x")),
        format_strategy_line("crossover"),
    )
    model_lines = F.array(
        format_strategy_line("rf"),
        format_strategy_line("lr"),
        format_line("base_rate", format_percent("base_rate")),
    )
    return F.concat(
        base_lines, F.when(F.isnotnull("base_rate"), model_lines).otherwise(F.array())
    )
