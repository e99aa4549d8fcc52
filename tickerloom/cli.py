"""Return, risk and strategy analytics for daily price bars, from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models.folds import Schedule
from tickerloom.models.pooled import save_logistic, train_logistic
from tickerloom.operators.features import build_features
from tickerloom.operators.run_history import (
    leaderboard,
    strategy_averages,
    window_consistency,
)
from tickerloom.plans.analysis import ALIGNMENTS, STAGES, run_analysis
from tickerloom.plans.evaluation import evaluate_models
from tickerloom.plans.ingest import ExportLoader
from tickerloom.queries.catalog import all_queries
from tickerloom.session import build_session
from tickerloom.sources.export_files import stream_export_text
from tickerloom.sources.feed import DEFAULT_PERIOD
from tickerloom.sources.store import HISTORY_TABLES, Store
from tickerloom.sources.tables import (
    FILE_FORMATS,
    FILES_PER_BATCH,
    read_files,
    stream_files,
)
from tickerloom.streaming.figures import LiveCrossover, LiveDirection, LiveMetrics
from tickerloom.streaming.loading import FileIngest, PriceUpserts
from tickerloom.streaming.retraining import LiveWalkForward
from tickerloom.streaming.totals import LiveFreshness, LiveStrategyAverages

STREAM_JOBS = {
    "prices": PriceUpserts,
    "exports": FileIngest,
    "freshness": LiveFreshness,
    "metrics": LiveMetrics,
    "crossover": LiveCrossover,
    "direction": LiveDirection,
    "walk-forward": LiveWalkForward,
    "averages": LiveStrategyAverages,
}

OPTION_HELP = {
    "--store": "the folder of the stored prices, metrics and results",
    "--feed": "the files with the provider's deliveries",
    "--output": "this run's own folder; name it again to resume the run",
    "--benchmark": "the ticker to compare with",
    "--model": "a new file for the model",
    "--landing": "the folder in which files arrive",
    "--tables": "the folder for the job's tables and progress",
    "--data-dir": "a folder with one NAME.parquet for each input table",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    options.command(build_session(), options)


def analyze(spark: SparkSession, options: Namespace) -> None:
    """Run the whole analysis, or resume the one in the output folder."""
    run = run_analysis(
        Store(spark, options.store),
        read_files(spark, options.feed, "price_feed", options.format),
        options.tickers
        or read_files(spark, options.watchlists, "watchlists", options.format),
        options.output,
        benchmark=options.benchmark,
        period=options.period,
        start=options.start,
        run_at=options.run_at,
        use_models=not options.no_models,
        align=options.align,
        schedule=Schedule(options.initial_train, options.retrain_every),
        stop_after=options.stop_after,
    )
    if report := run.folder.finished("report"):
        spark.read.parquet(run.folder.finished("strategy_averages")).orderBy(
            "place"
        ).show()
        print(f"Report: {report}")


def rankings(spark: SparkSession, options: Namespace) -> None:
    """Show the leaderboard, the window check and the strategy averages of the stored results."""
    results = Store(spark, options.store).backtest_results.read()
    chosen = (
        results.filter(F.col("ticker").isin(options.tickers))
        if options.tickers
        else results
    )
    leaderboard(chosen).orderBy("ticker", "place").show(options.rows, truncate=False)
    window_consistency(chosen).orderBy("ticker").show(options.rows, truncate=False)
    strategy_averages(results).orderBy("place").show(options.rows, truncate=False)


def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the walk-forward models on the feed, without a store."""
    feed = read_files(spark, options.feed, "price_feed", options.format)
    if options.tickers:
        feed = feed.filter(F.col("ticker").isin(options.tickers))
    summary = evaluate_models(
        feed, options.end, options.period, options.initial_train, options.retrain_every
    )
    _write_or_show(summary, options.output)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train the market-wide logistic model on the stored prices, and save it."""
    features = build_features(Store(spark, options.store).prices.read())
    model = train_logistic(features.filter(F.col("trade_date") < options.before))
    if model is None:
        raise SystemExit(f"the store has no feature rows before {options.before}")
    save_logistic(spark, model, options.model)


def load(spark: SparkSession, options: Namespace) -> None:
    """Upsert existing history into one of the store's tables."""
    rows = read_files(spark, options.path, options.table, options.format)
    Store(spark, options.store).create().tables[options.table].upsert(rows)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the store, and list the folders that new readers no longer need."""
    for table in Store(spark, options.store).tables.values():
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of export files."""
    loader = ExportLoader(spark, options.tables).load_folder(options.landing)
    loader.load_log.read().orderBy(F.desc("file_id")).show()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from the files that arrive in a landing folder."""
    job_type = STREAM_JOBS[options.job]
    if job_type is not LiveDirection:
        job = job_type(spark, options.tables)
    elif options.model:
        job = LiveDirection(spark, options.tables, options.model)
    else:
        raise SystemExit("the direction job needs a --model")

    landing = options.landing
    files_per_batch = options.files_per_batch
    if job_type is FileIngest:
        source = stream_export_text(spark, landing, files_per_batch)
    else:
        table = "backtest_results" if job_type is LiveStrategyAverages else "price_feed"
        source = stream_files(spark, landing, table, options.format, files_per_batch)
    job.start(source, options.every).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="tickerloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    result_help = (
        "a new folder for the result as Parquet; without it the first rows are shown"
    )

    def add(
        command: Callable, *required: str, reads_files: bool = False
    ) -> ArgumentParser:
        summary = command.__doc__
        sub = commands.add_parser(command.__name__, help=summary, description=summary)
        sub.set_defaults(command=command)
        for option in required:
            sub.add_argument(option, required=True, help=OPTION_HELP[option])
        if reads_files:
            sub.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        return sub

    def add_model_options(sub: ArgumentParser) -> None:
        sub.add_argument(
            "--period", default=DEFAULT_PERIOD, help="such as 6mo, 5y, ytd or max"
        )
        sub.add_argument(
            "--initial-train", type=int, help="rows to train the first models on"
        )
        sub.add_argument(
            "--retrain-every", type=int, help="rows to score before each refit"
        )
        sub.set_defaults(**asdict(Schedule()))

    sub = add(analyze, "--store", "--feed", "--output", "--benchmark", reads_files=True)
    universe = sub.add_mutually_exclusive_group(required=True)
    universe.add_argument("--tickers", nargs="+")
    universe.add_argument("--watchlists", help="files with list_id and ticker")
    sub.add_argument(
        "--run-at", type=datetime.fromisoformat, help="exchange time; default now"
    )
    sub.add_argument(
        "--no-models", action="store_true", help="skip the walk-forward models"
    )
    sub.add_argument("--start", type=date.fromisoformat, help="analyse no earlier bar")
    sub.add_argument(
        "--align",
        choices=ALIGNMENTS,
        default=ALIGNMENTS[0],
        help="begin all strategies on one day, or measure them on common days",
    )
    sub.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    add_model_options(sub)

    sub = add(rankings, "--store")
    sub.add_argument(
        "--tickers", nargs="+", help="the averages always cover all tickers"
    )
    sub.add_argument(
        "--rows", type=int, default=40, help="how many rows of each table to show"
    )

    sub = add(evaluate, "--feed", reads_files=True)
    sub.add_argument("--tickers", nargs="+")
    sub.add_argument(
        "--end", type=date.fromisoformat, default=date.today(), help="the last day"
    )
    sub.add_argument("--output", help=result_help)
    add_model_options(sub)

    sub = add(train, "--store", "--model")
    sub.add_argument(
        "--before",
        type=date.fromisoformat,
        default=date.today(),
        help="train on earlier days only",
    )

    sub = add(load, "--store", reads_files=True)
    sub.add_argument("table", choices=HISTORY_TABLES)
    sub.add_argument("path")

    add(compact, "--store")
    add(ingest, "--landing", "--tables")

    sub = add(stream, "--landing", "--tables", reads_files=True)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "--every", help="such as '1 minute'; without it the job catches up and ends"
    )
    sub.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    sub.add_argument("--model", help="a model saved by the train command")

    sub = add(query, "--data-dir")
    sub.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument("--output", help=result_help)
    return parser
