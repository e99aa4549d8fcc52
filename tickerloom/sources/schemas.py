"""Explicit schemas for all input tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

BAR_KEY = ("ticker", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_COLUMNS = (*BAR_KEY, *PRICE_COLUMNS, "volume")


def schema(**columns: DataType) -> StructType:
    """Build a flat schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BAR_VALUES = {**dict.fromkeys(PRICE_COLUMNS, DOUBLE), "volume": BIGINT}

INPUT_SCHEMAS = {
    "prices": schema(ticker=STRING, trade_date=DATE, **_BAR_VALUES),
    "price_feed": schema(
        feed_id=BIGINT,
        ticker=STRING,
        bar_time=TIMESTAMP_NTZ,
        **_BAR_VALUES,
        dividends=DOUBLE,
        stock_splits=DOUBLE,
        fetched_at=TIMESTAMP_NTZ,
    ),
    "price_downloads": schema(ticker=STRING, trade_date=DATE, downloaded_on=DATE),
    "price_file_lines": schema(file_id=BIGINT, line_no=INT, line_text=STRING),
    "watchlists": schema(list_id=BIGINT, ticker=STRING),
    "start_dates": schema(ticker=STRING, start_date=DATE),
    "imported_signals": schema(
        ticker=STRING, trade_date=DATE, lr_signal=INT, rf_signal=INT
    ),
    "metric_snapshots": schema(
        ticker=STRING,
        run_date=DATE,
        total_return=DOUBLE,
        daily_volatility=DOUBLE,
        sharpe_ratio=DOUBLE,
        max_drawdown=DOUBLE,
    ),
    "backtest_results": schema(
        ticker=STRING,
        run_date=DATE,
        strategy_name=STRING,
        cumulative_return=DOUBLE,
        pct_days_in_market=DOUBLE,
        n_days=BIGINT,
        window_start=DATE,
    ),
}
