"""Resumable end-to-end analysis job for a set of watchlists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import run_in_parallel
from tickerloom.functions.aggregates import alias_columns
from tickerloom.models.folds import Schedule
from tickerloom.models.walk_forward import walk_forward
from tickerloom.operators import run_history, strategies, watchlists
from tickerloom.operators.benchmark import require_benchmark, with_benchmark_comparison
from tickerloom.operators.crossover import FAST_BARS, SLOW_BARS, with_crossover
from tickerloom.operators.features import (
    FEATURES,
    indicator_inputs,
    is_feature_row,
    with_indicators,
)
from tickerloom.operators.freshness import FreshnessRule, price_freshness
from tickerloom.operators.metrics import performance_metrics
from tickerloom.operators.report import REPORT_COLUMNS, report_text, filter_reportable
from tickerloom.operators.returns import (
    filter_by_start_dates,
    filter_usable_bars,
    with_moving_averages,
)
from tickerloom.operators.signals import MODELS
from tickerloom.plans import refresh, snapshots
from tickerloom.plans.progress import RunFolder
from tickerloom.sources.feed import DEFAULT_PERIOD
from tickerloom.sources.schemas import BAR_KEY, INPUT_SCHEMAS
from tickerloom.sources.store import Store

STAGES = ("prices", "metrics", "strategies", "report")
ALIGNMENTS = ("start", "common")


def run_analysis(
    store: Store,
    feed: DataFrame,
    tickers: DataFrame | Sequence[str],
    output: str,
    *,
    benchmark: str,
    period: str = DEFAULT_PERIOD,
    start: date | None = None,
    run_at: datetime | None = None,
    use_models: bool = True,
    align: str = ALIGNMENTS[0],
    schedule: Schedule = Schedule(),
    freshness_rule: FreshnessRule = FreshnessRule(),
    stop_after: str = STAGES[-1],
) -> AnalysisRun:
    """Refresh prices, compute metrics, backtest strategies, store results and publish a report.

    Args:
        store: Storage for cached prices, metrics and results. Missing tables are created.
        feed: The provider's feed, used for tickers without fresh prices in the store.
        tickers: Watchlists with ``list_id`` and ``ticker``, or the symbols of a single watchlist.
        output: The run's dedicated folder. Calling again with the same folder resumes the run and
            skips completed work. Resuming with different tickers or settings is rejected.
        benchmark: The ticker to compare against. The run fails if it has no bars.
        period: How much history to fetch from the provider.
        start: The first date to analyse. Returns, averages and features ignore earlier bars.
        run_at: The exchange's local time, which determines the run date. Defaults to now.
        use_models: Whether to train the walk-forward models, which dominate the run time.
        align: "start" gives a ticker's strategies the same start date, and "common" evaluates
            them over identical windows.
        schedule: The fold schedule for the walk-forward models.
        freshness_rule: Determines when a ticker's stored prices can be reused.
        stop_after: The last of ``STAGES`` to run, for schedulers that run one stage at a time.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {STAGES}, not {stop_after!r}")
    if align not in ALIGNMENTS:
        raise ValueError(f"align must be one of {ALIGNMENTS}, not {align!r}")
    stored_prices = store.create().prices.read()
    if not isinstance(tickers, DataFrame):
        # A literal ticker filter is pushed down to the scans, pruning most buckets and files.
        ticker_filter = F.col("ticker").isin(benchmark, *tickers)
        stored_prices = stored_prices.filter(ticker_filter)
        feed = feed.filter(ticker_filter)
        rows = [(0, ticker) for ticker in tickers]
        tickers = store.spark.createDataFrame(rows, INPUT_SCHEMAS["watchlists"])
    run_at = run_at or datetime.now()
    model_schedule = schedule if use_models else None
    settings = (
        f"{run_at.date()}, {_fingerprint_watchlists(tickers)}, benchmark {benchmark}, period {period}, "
        f"start {start}, {freshness_rule}, models {model_schedule}, align {align}"
    )
    run = AnalysisRun(
        store=store,
        stored_prices=stored_prices,
        feed=feed,
        lists=tickers,
        folder=RunFolder(store.spark, output, settings),
        benchmark=benchmark,
        period=period,
        start=start,
        run_at=run_at,
        schedule=model_schedule,
        align=align,
        freshness_rule=freshness_rule,
    )
    steps = (run.store_prices, run.store_metrics, run.store_results, run.publish)
    for stage, step in zip(STAGES[: STAGES.index(stop_after) + 1], steps):
        run.folder.once(stage, step)
    return run


def _fingerprint_watchlists(lists: DataFrame) -> str:
    """Return the watchlists' entry count and checksum, ignoring row order and duplicates."""
    checksum = F.hex(F.bit_xor(F.xxhash64("list_id", "ticker")))
    n_entries, checksum = (
        watchlists.distinct_members(lists).agg(F.count("*"), checksum).head()
    )
    return f"{n_entries} list entries with checksum {checksum}"


@dataclass(frozen=True, eq=False)
class AnalysisRun:
    """The stages and intermediate tables of one analysis run.

    Each table is materialized in the run folder on first access and read from there afterwards.
    In particular, this pins the set of stale tickers: once their prices are saved, the store would
    treat them as fresh and return a different date range.
    """

    store: Store
    # Prices as of the start of this attempt. Fresh tickers don't depend on the run's own writes.
    stored_prices: DataFrame
    feed: DataFrame
    lists: DataFrame
    folder: RunFolder
    benchmark: str
    period: str
    start: date | None
    run_at: datetime
    schedule: Schedule | None
    align: str
    freshness_rule: FreshnessRule

    @property
    def run_date(self) -> date:
        """The date under which the run's metrics and results are stored."""
        return self.run_at.date()

    @cached_property
    def freshness(self) -> DataFrame:
        """The freshness of each required ticker's stored prices when the run first started."""
        tickers = refresh.with_benchmark(self.lists, self.benchmark)
        return self.folder.table(
            "freshness",
            lambda: price_freshness(
                tickers, self.stored_prices, self.run_at, self.freshness_rule
            ),
        )

    @cached_property
    def downloads(self) -> DataFrame:
        """The provider's bars for stale or missing tickers."""
        return self.folder.table("downloads", self._download)

    @cached_property
    def bars(self) -> DataFrame:
        """The bars to analyse, with moving averages, bucketed by ticker.

        Downstream stages neither read the store's prices nor shuffle the bars.
        """
        buckets = self.store.prices.buckets()
        return self.folder.series_table("bars", self.served_bars, BAR_KEY, like=buckets)

    @cached_property
    def metrics(self) -> DataFrame:
        """All model-independent metrics for the watched tickers and the benchmark."""
        compute_metrics = (
            performance_metrics if self.schedule else strategies.strategy_summary
        )
        return self.folder.table("metrics", lambda: compute_metrics(self.bars))

    @cached_property
    def models(self) -> DataFrame:
        """The walk-forward results per ticker, which account for most of a run's cost."""
        return self.folder.table("models", self._evaluate_models)

    @cached_property
    def summary(self) -> DataFrame:
        """Metrics, benchmark comparisons and strategy results per watched ticker with a bar."""
        return self.folder.table("summary", self._summarise)

    def served_bars(self) -> DataFrame:
        """Build :attr:`bars` from stored prices for fresh tickers and downloads for the rest."""
        downloads = self.store.prices.aligned(self.downloads)
        prices = refresh.served_bars(self.stored_prices, downloads, self.freshness)
        bars = filter_by_start_dates(prices, self.start).select(
            *BAR_KEY, *indicator_inputs()
        )
        return with_moving_averages(filter_usable_bars(bars), FAST_BARS, SLOW_BARS)

    def store_prices(self) -> None:
        """Upsert the downloads into the store and materialize the bars in the run folder."""
        upsert_downloads = partial(
            self.store.prices.upsert, self.downloads, keys_are_distinct=True
        )
        run_in_parallel(self.store.spark, upsert_downloads, lambda: self.bars)

    def store_metrics(self) -> None:
        """Add the watched tickers' metrics to the history."""
        watched_metrics = watchlists.filter_watched_tickers(self.lists, self.metrics)
        snapshots.snapshot_metrics(self.store, watched_metrics, self.run_date)

    def store_results(self) -> None:
        """Add two strategy results per ticker to the history, or four where models were scored."""
        results = strategies.strategy_results(self.summary)
        snapshots.snapshot_results(self.store, results, self.run_date)

    def publish(self) -> None:
        """Write the report, both chart tables, and rankings based on the current stored results."""
        history = self.store.backtest_results.read()
        builders = {
            "growth_chart": partial(watchlists.growth_chart, self.lists, self.bars),
            "risk_chart": partial(watchlists.risk_chart, self.lists, self.metrics),
            "leaderboard": partial(run_history.leaderboard, history),
            "strategy_averages": partial(run_history.strategy_averages, history),
            "window_check": partial(
                run_history.window_consistency, history, self.lists
            ),
        }
        build_report = partial(
            report_text, filter_reportable(self.summary, self.benchmark), self.period
        )
        run_in_parallel(
            self.store.spark,
            *(
                partial(self.folder.output, name, build)
                for name, build in builders.items()
            ),
            partial(self.folder.output, "report", build_report, "text"),
        )

    def stored_results(self) -> DataFrame:
        """Return all stored results for the run date, joined to their tickers' metric snapshots."""
        on_run_date = F.col("run_date") == self.run_date
        results = self.store.backtest_results.read().filter(on_run_date)
        metrics = self.store.metric_snapshots.read().filter(on_run_date)
        return (
            results.join(run_history.window_consistency(results), "ticker")
            .join(metrics, "ticker", "left")
            .select(
                "ticker",
                *run_history.RESULT_COLUMNS,
                "total_return",
                "sharpe_ratio",
                "same_window",
            )
        )

    def stored_comparison(self) -> DataFrame:
        """Return this run's stored results, pivoted to one row per ticker."""
        join_keys = ["ticker", "strategy_name"]
        result_keys_df = strategies.strategy_results(self.summary).select(*join_keys)
        timing_strategies = {"crossover": strategies.CROSSOVER, **MODELS}

        def pivot_metric(strategy: str, metric: str) -> Column:
            return F.max(F.when(F.col("strategy_name") == strategy, F.col(metric)))

        aggs = {name: F.max(name) for name in ("window_start", "n_days", "same_window")}
        aggs["buy_hold_multiple"] = pivot_metric(
            strategies.BUY_AND_HOLD, "cumulative_return"
        )
        for prefix, strategy in timing_strategies.items():
            aggs[f"{prefix}_multiple"] = pivot_metric(strategy, "cumulative_return")
            aggs[f"{prefix}_exposure"] = pivot_metric(strategy, "pct_days_in_market")
        results = self.stored_results().join(result_keys_df, join_keys, "left_semi")
        return results.groupBy("ticker").agg(*alias_columns(**aggs))

    def _download(self) -> DataFrame:
        """Fetch bars for stale tickers and check that the benchmark has data.

        The check fails before the downloads are written, so a resumed run reads the feed again.
        """
        downloads = refresh.stale_downloads(
            self.feed, self.freshness, self.period, self.run_date
        )
        prices = refresh.served_bars(self.stored_prices, downloads, self.freshness)
        require_benchmark(filter_by_start_dates(prices, self.start), self.benchmark)
        return downloads

    def _evaluate_models(self) -> DataFrame:
        if self.schedule is None:
            raise ValueError("this run was started without models")
        bars = with_indicators(self.bars)
        passthrough_cols = ["daily_return"]
        if self.align == "common":
            bars = with_crossover(bars)
            passthrough_cols = [*passthrough_cols, "signal", "strategy_return"]
        features = bars.filter(is_feature_row()).select(
            *BAR_KEY, *FEATURES, "label", *passthrough_cols
        )
        return strategies.summarize_scored(
            walk_forward(features, schedule=self.schedule), self.align
        )

    def _summarise(self) -> DataFrame:
        metrics = self.metrics
        if self.schedule:
            backtests = strategies.aligned_metrics(self.bars, self.models, self.align)
            metrics = metrics.join(backtests, "ticker", "left")
        comparison = with_benchmark_comparison(metrics, self.benchmark, self.metrics)
        return watchlists.filter_watched_tickers(self.lists, comparison).select(
            *REPORT_COLUMNS, "model_days"
        )
