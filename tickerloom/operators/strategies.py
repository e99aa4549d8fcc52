"""Compare buy-and-hold, the moving-average crossover and the two model strategies.

Two window alignments are supported. ``strategy_summary`` aligns only the start date: crossover and
buy-and-hold run through the latest bar, so the models' windows are at least two days shorter.
``common_window_returns`` keeps only the days on which the models have a return.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import aggregates
from tickerloom.functions.aggregates import (
    growth_multiple,
    growth_multiple_or_one,
    alias_columns,
)
from tickerloom.functions.numeric import EPSILON
from tickerloom.functions.timeline import BY_TICKER, Timeline
from tickerloom.operators import crossover
from tickerloom.operators.metrics import metric_columns
from tickerloom.operators.returns import (
    daily_returns,
    is_on_or_after_start,
    with_drawdown,
)
from tickerloom.operators.signals import (
    MODEL_METRICS,
    MODELS,
    bars_with_signals,
    is_scored,
    model_metric_columns,
    with_model_returns,
)
from tickerloom.sources.schemas import BAR_KEY

BUY_AND_HOLD = "buy_and_hold"
CROSSOVER = "ma_crossover"

BY_STRATEGY = Timeline("ticker", "strategy_name")


def with_strategies(bars: DataFrame) -> DataFrame:
    """Add each strategy's signal, position and return to ``signals.bars_with_signals`` output."""
    return with_model_returns(crossover.with_crossover(bars))


def strategy_summary(prices: DataFrame, signals: DataFrame | None = None) -> DataFrame:
    """Compute performance and strategy metrics for every ticker with a bar, in a single pass.

    The crossover window starts on the first scored bar, or after the warm-up if none is scored.
    Crossover metrics are null for tickers still in warm-up, and model metrics are null for
    tickers without a scored bar.
    """
    in_window = crossover.is_warmed_up()
    if signals is None:
        bars = crossover.with_crossover(daily_returns(prices))
        model_aggs = dict.fromkeys(MODEL_METRICS, F.lit(None).cast("double"))
        model_aggs["model_days"] = F.lit(None).cast("bigint")
    else:
        start_date = BY_TICKER.overall(F.min(F.when(is_scored(), F.col("trade_date"))))
        bars = with_strategies(
            bars_with_signals(prices, signals).withColumn("start_date", start_date)
        )
        model_aggs = model_metric_columns() | {
            "model_days": F.nullifzero(F.count_if(is_scored())) - 1
        }
        in_window &= is_on_or_after_start()
    crossover_aggs = crossover.summary_columns(in_window)
    crossover_aggs["n_days"] = F.nullifzero(crossover_aggs["n_days"])
    return (
        with_drawdown(bars)
        .groupBy("ticker")
        .agg(*alias_columns(**metric_columns(), **crossover_aggs, **model_aggs))
    )


def summarize_scored(scored: DataFrame, align: str = "common") -> DataFrame:
    """Aggregate model metrics per ticker, starting from its first scored bar.

    ``scored`` has the columns of ``crossover.with_crossover`` and both model signals. The
    ``common`` struct holds all strategies' metrics over the common window (every scored bar except
    the first), and is null if that window is empty. With ``align="start"`` the struct is omitted
    and the crossover columns are not required.
    """
    in_common_window = F.isnotnull("lr_held")
    mean_cols = {f"{model}_exposure": f"{model}_signal" for model in MODELS} | {
        "base_rate": "label"
    }
    model_aggs = model_metric_columns() | {"model_days": F.count_if(in_common_window)}
    aggs = model_aggs | {"start_date": F.min("trade_date")}
    if align == "common":
        common_aggs = model_aggs | crossover.summary_columns(in_common_window)
        common_aggs |= {
            name: F.avg(F.when(in_common_window, F.col(column)))
            for name, column in mean_cols.items()
        }
        aggs["common"] = F.when(
            F.count_if(in_common_window) > 0, F.struct(*alias_columns(**common_aggs))
        )
    return with_model_returns(scored).groupBy("ticker").agg(*alias_columns(**aggs))


def aligned_metrics(bars: DataFrame, model_summary: DataFrame, align: str) -> DataFrame:
    """Return all strategy metrics per backtested ticker, given :func:`summarize_scored` output.

    With ``align="start"`` the crossover is measured from the first scored bar. With ``"common"``
    all four strategies are measured over the common window. Tickers without a common window get
    only crossover and buy-and-hold metrics.
    """
    model_cols = [*MODEL_METRICS, "model_days"]
    if align == "start":
        model_metrics = model_summary.select("ticker", *model_cols)
        return crossover.crossover_summary(bars, model_summary).join(
            model_metrics, "ticker", "left"
        )
    common_summary = model_summary.filter(F.isnotnull("common")).select(
        "ticker", "common.*"
    )
    fallback_metrics = crossover.crossover_summary(
        bars.join(common_summary, "ticker", "left_anti")
    )
    common_metrics = common_summary.select(
        "ticker", *crossover.summary_columns(), *model_cols
    )
    return common_metrics.unionByName(
        fallback_metrics.drop("beats_buy_hold"), allowMissingColumns=True
    )


def strategy_results(summary: DataFrame) -> DataFrame:
    """Unpivot a :func:`strategy_summary` into the result table: two or four rows per ticker."""

    def result_struct(
        name: str, prefix: str, exposure: Column, n_days_col: str
    ) -> Column:
        return F.struct(
            *alias_columns(
                strategy_name=F.lit(name),
                cumulative_return=F.col(f"{prefix}_multiple"),
                pct_days_in_market=exposure,
                n_days=F.col(n_days_col),
            )
        )

    results = F.array(
        result_struct(BUY_AND_HOLD, "buy_hold", F.lit(1.0), "n_days"),
        result_struct(CROSSOVER, "crossover", F.col("crossover_exposure"), "n_days"),
        *(
            result_struct(name, model, F.col(f"{model}_exposure"), "model_days")
            for model, name in MODELS.items()
        ),
    )
    return summary.select("ticker", F.inline(results), "window_start").filter(
        F.isnotnull("n_days")
    )


def common_window_returns(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """Return one row per strategy for each bar on which the models have a return.

    ``signal`` is the strategy's signal on that bar, and ``held`` is its position, which comes from
    the previous signal.
    """

    def position_struct(name: str, signal: Column, held: Column) -> Column:
        return F.struct(
            *alias_columns(strategy_name=F.lit(name), signal=signal, held=held)
        )

    positions = F.array(
        position_struct(BUY_AND_HOLD, F.lit(1), F.lit(1)),
        position_struct(CROSSOVER, F.col("signal"), F.col("held")),
        *(
            position_struct(name, F.col(f"{model}_signal"), F.col(f"{model}_held"))
            for model, name in MODELS.items()
        ),
    )
    return (
        with_strategies(bars_with_signals(prices, signals, whole_history=False))
        .filter(F.isnotnull("lr_held"))
        .select(*BAR_KEY, "daily_return", F.inline(positions))
        .withColumn("strategy_return", F.col("daily_return") * F.col("held"))
    )


def common_window_results(returns_df: DataFrame) -> DataFrame:
    """Aggregate :func:`common_window_returns` into results that share one window per ticker."""
    return returns_df.groupBy(*BY_STRATEGY.keys).agg(
        *alias_columns(
            cumulative_return=growth_multiple("strategy_return"),
            pct_days_in_market=F.avg("signal"),
            n_days=F.count("*"),
            window_start=F.min("trade_date"),
        )
    )


def strategy_risk(returns_df: DataFrame) -> DataFrame:
    """Compute volatility, Sharpe ratio and max drawdown from :func:`common_window_returns`.

    Days in cash have a return of 0.
    """
    strategy_returns = returns_df.withColumn("daily_return", F.col("strategy_return"))
    aggs = alias_columns(
        n_days=F.count("*"),
        daily_volatility=aggregates.daily_volatility(),
        sharpe_ratio=aggregates.sharpe_ratio(),
        max_drawdown=aggregates.max_drawdown(),
    )
    return (
        with_drawdown(strategy_returns, BY_STRATEGY)
        .groupBy(*BY_STRATEGY.keys)
        .agg(*aggs)
    )


def results_after_costs(
    returns_df: DataFrame, costs_bps: Sequence[int] = (0, 5, 25)
) -> DataFrame:
    """Aggregate :func:`common_window_returns`, charging a transaction cost per entry and exit.

    Every strategy starts in cash, and open positions are not liquidated at the end.
    """
    previous_position = F.coalesce(BY_STRATEGY.previous("held"), F.lit(0))
    cost_factor = F.pow(1 - F.col("cost_bps") / 10_000, "n_switches")
    return (
        returns_df.withColumn("switched", F.col("held") != previous_position)
        .groupBy(*BY_STRATEGY.keys)
        .agg(
            *alias_columns(
                n_switches=F.count_if("switched"),
                gross_multiple=growth_multiple("strategy_return"),
            )
        )
        .withColumn("cost_bps", F.explode(F.lit(list(costs_bps))))
        .select(*BY_STRATEGY.keys, "cost_bps", "n_switches", "gross_multiple")
        .withColumn("net_multiple", F.col("gross_multiple") * cost_factor)
    )


def days_out_of_market(returns_df: DataFrame) -> DataFrame:
    """Summarize each timing strategy's missed gains and avoided losses.

    ``returns_df`` is the output of :func:`common_window_returns`.
    """
    in_cash = F.col("held") == 0
    is_missed_gain = in_cash & (F.col("daily_return") > 0)
    is_avoided_loss = in_cash & (F.col("daily_return") < 0)
    aggs = alias_columns(
        n_days_out=F.count_if(in_cash),
        n_up_missed=F.count_if(is_missed_gain),
        n_down_avoided=F.count_if(is_avoided_loss),
        missed_multiple=growth_multiple_or_one("daily_return", is_missed_gain),
        avoided_multiple=growth_multiple_or_one("daily_return", is_avoided_loss),
    )
    timing_df = returns_df.filter(F.col("strategy_name") != BUY_AND_HOLD)
    return timing_df.groupBy(*BY_STRATEGY.keys).agg(*aggs)


def timing_skill(returns_df: DataFrame) -> DataFrame:
    """Compare each strategy's in-market and out-of-market days in :func:`common_window_returns`.

    A growth multiple mostly reflects time in the market. Welch's ``t_statistic`` of the two mean
    returns does not: under random timing it lies between -2 and 2 about 95% of the time. It is
    null unless each sample has at least two days and the returns vary.
    """
    in_market, out_of_market = (
        F.when(F.col("held") == flag, F.col("daily_return")) for flag in (1, 0)
    )
    std_error = F.sqrt(
        sum(
            F.try_divide(F.var_samp(sample), F.count(sample))
            for sample in (in_market, out_of_market)
        )
    )
    aggs = alias_columns(
        n_days_held=F.count(in_market),
        n_days_out=F.count(out_of_market),
        mean_held=F.avg(in_market),
        mean_out=F.avg(out_of_market),
        t_statistic=F.when(
            std_error >= EPSILON,
            F.try_divide(F.avg(in_market) - F.avg(out_of_market), std_error),
        ),
    )
    timing_df = returns_df.filter(F.col("strategy_name") != BUY_AND_HOLD)
    return timing_df.groupBy(*BY_STRATEGY.keys).agg(*aggs)
