"""Command-line interface: `python -m candlemill <command> --store <folder> ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.datasets import LATEST_ROWS
from candlemill.operators.forecasts import backtest
from candlemill.plans import (
    daily,
    download,
    features,
    ingest,
    migrations,
    prediction,
    reports,
    restatement,
    training,
    watchlist,
)
from candlemill.session import get_or_create_session
from candlemill.sources.exports import read_export
from candlemill.sources.inbox import Inbox
from candlemill.sources.settings import Settings
from candlemill.sources.tables import INPUT_SCHEMAS, filter_by_tickers_and_dates
from candlemill.sources.vendor import FolderVendor, HttpVendor, Vendor
from candlemill.storage.files import Folder
from candlemill.storage.store import Store
from candlemill.storage.table import months
from candlemill.streaming import feed, files, forecasts, prices, runner
from candlemill.streaming.ingest import stream_ingest_prices

Options = argparse.Namespace
Command = Callable[[Store, Options], DataFrame | None]

STREAMING_JOBS = (
    "ingest",
    "files",
    "latest-bars",
    "feed-quality",
    "indicators",
    "volume-alerts",
    "predictions",
    "forecast-errors",
)

OPTIONS = {
    "kind": {"choices": [*training.RECIPES, "tuned_logistic", "pooled"]},
    "job": {"choices": STREAMING_JOBS},
    "export": {"help": "file or folder of the export"},
    "--format": {"choices": ("csv", "json", "orc", "parquet"), "default": "csv"},
    "--ticker": {"help": "the ticker of an export that has no column for it"},
    "--settings": {
        "type": Settings.load,
        "help": "JSON settings file; stands in for --runs, --requests and --tickers",
    },
    "--runs": {"help": "Parquet table of ingest runs"},
    "--requests": {"help": "Parquet table of report requests"},
    "--raw-bars": {
        "help": "Parquet table or watched folder of raw bars; by default the store's downloads"
    },
    "--prices": {"help": "Parquet table or watched folder of prices"},
    "--features": {"help": "Parquet table of features"},
    "--forecasts": {"help": "Parquet table or watched folder of logged forecasts"},
    "--inbox": {"help": "folder in which vendor files arrive"},
    "--vendor": {
        "help": "URL template with {ticker}, {start}, {end} and {interval}, or a folder of files"
    },
    "--answers": {
        "help": "Parquet table of recorded vendor answers; stands in for --vendor"
    },
    "--connections": {
        "type": int,
        "default": download.CONNECTIONS,
        "help": "requests in flight at once",
    },
    "--tickers": {
        "nargs": "+",
        "help": "by default those of the settings, or else all",
    },
    "--start": {"type": date.fromisoformat},
    "--end": {"type": date.fromisoformat},
    "--stages": {
        "nargs": "+",
        "choices": watchlist.STAGES,
        "help": "by default all of the command's stages",
    },
    "--run-name": {
        "help": "commands with the same name and settings continue one run, and skip its finished stages"
    },
    "--rows": {
        "type": int,
        "default": LATEST_ROWS,
        "help": "latest rows to score per ticker",
    },
    "--nonlinear": {
        "action": "store_true",
        "help": "score with the boosted and neural models",
    },
    "--pooled": {
        "action": "store_true",
        "help": "score with the pooled direction model",
    },
    "--files-per-batch": {"type": int, "default": files.FILES_PER_BATCH},
    "--every": {
        "help": "trigger interval such as '1 minute'; by default, stop after catching up"
    },
}


def run_daily(store: Store, options: Options) -> DataFrame:
    """Migrate, ingest, update the features and write the reports; download first if a vendor is given."""
    return daily.daily_run(
        store,
        _read_runs(store, options),
        (
            _read_input_table(store, options, "raw_bars", "raw_bars")
            if options.raw_bars
            else None
        ),
        _read_requests(store, options),
        options.stages or daily.STAGES,
        options.run_name,
        _resolve_vendor(store, options) if options.vendor or options.answers else None,
        options.connections,
        _get_tickers(options),
    )


def run_watchlist(store: Store, options: Options) -> DataFrame:
    """Download, ingest, build features, train, predict and report, for just the configured tickers."""
    stages = options.stages or watchlist.STAGES
    return watchlist.watchlist_run(
        store,
        _read_runs(store, options),
        _resolve_vendor(store, options) if "download" in stages else None,
        stages,
        options.run_name,
        options.settings and options.settings.default_ticker,
        options.connections,
    )


def run_migrate(store: Store, options: Options) -> None:
    """Create the store, optionally from existing tables, and apply pending migrations."""
    migrations.migrate(
        migrations.link_existing_tables(store, options.prices, options.features)
    )


def run_download(store: Store, options: Options) -> DataFrame:
    """Fetch the runs' tickers from a vendor into the store's raw feed."""
    return download.download(
        store,
        _read_runs(store, options),
        _resolve_vendor(store, options),
        options.connections,
    )


def run_ingest(store: Store, options: Options) -> DataFrame:
    """Load raw bars into the price table, and quarantine and count invalid rows."""
    if options.raw_bars:
        rejected_df = ingest.ingest_runs(
            store,
            _read_runs(store, options),
            _read_input_table(store, options, "raw_bars", "raw_bars"),
        )
    elif store.runs.version():
        rejected_df = ingest.ingest_downloads(store)
    else:
        raise SystemExit(
            "candlemill: nothing has been downloaded, so this command needs --runs and --raw-bars"
        )
    return rejected_df.groupBy("reason").count()


def run_readjust(store: Store, options: Options) -> DataFrame:
    """Back-adjust stored prices for later splits and dividends; run before ingesting the bars that contain them."""
    restated_df = restatement.readjust_prices(store, _read_raw_bars(store, options))
    return (
        restated_df.filter("n_actions > 0")
        .select("ticker", "factor", "n_actions")
        .distinct()
    )


def run_ingest_files(store: Store, options: Options) -> DataFrame:
    """Load an inbox of vendor files into the price table, and list the skipped ones."""
    ingest.ingest_files(
        store, Inbox(store.spark, _get_required_option(options, "inbox"))
    )
    return store.skipped_files.read()


def run_ingest_export(store: Store, options: Options) -> None:
    """Load a vendor's bulk export into the price table."""
    export_df = read_export(store.spark, options.export, options.format, options.ticker)
    ingest.ingest_export(
        store,
        export_df,
        _get_required_option(options, "start"),
        _get_required_option(options, "end"),
    )


def run_features(store: Store, options: Options) -> None:
    """Compute and store the 51 features."""
    features.build_features(store, _get_tickers(options))


def run_refresh(store: Store, options: Options) -> DataFrame:
    """Recompute the features of the tickers whose prices have changed."""
    return features.refresh_features(store).groupBy("ticker").count()


def run_query(store: Store, options: Options) -> DataFrame:
    """Select stored prices, ordered by date and ticker."""
    tickers, start, end = options.tickers, options.start, options.end
    if settings := options.settings:
        tickers = tickers or settings.query_tickers
        start, end = (
            override or default
            for override, default in zip((start, end), settings.query_limits)
        )
    prices_df = filter_by_tickers_and_dates(
        store.prices.read(partitions=months(start or date.min, end or date.max)),
        tickers,
        start,
        end,
    )
    return prices_df.drop("timestamp_utc").orderBy("date", "ticker")


def run_report(store: Store, options: Options) -> DataFrame:
    """Write the exploratory report."""
    return reports.exploratory_report(store, _read_requests(store, options))


def run_train(store: Store, options: Options) -> DataFrame:
    """Train, evaluate and save models of one kind."""
    if options.kind in training.RECIPES:
        return training.train(
            store, training.RECIPES[options.kind], _get_tickers(options)
        )
    job = training.train_pooled if options.kind == "pooled" else training.tune_logistic
    return job(store, _get_tickers(options))


def run_predict(store: Store, options: Options) -> DataFrame:
    """Predict the next day with the saved models."""
    if options.pooled:
        return prediction.predict_pooled_from_store(
            store, options.rows, _get_tickers(options)
        )
    job = (
        prediction.predict_nonlinear_from_store
        if options.nonlinear
        else prediction.predict_from_store
    )
    return job(store, options.rows, _get_tickers(options))


def run_evaluate(store: Store, options: Options) -> DataFrame:
    """Publish the metrics of logged price forecasts as JSON."""
    return reports.forecast_metrics_report(
        store, _read_input_table(store, options, "forecasts", "forecasts")
    )


def run_backtest(store: Store, options: Options) -> DataFrame:
    """Backtest trading on the logged forecasts against buy-and-hold for each ticker."""
    return backtest(
        _read_input_table(store, options, "forecasts", "forecasts"), store.prices.read()
    )


def run_stream(store: Store, options: Options) -> None:
    """Run a streaming job on watched folders."""

    def read_stream(name: str) -> DataFrame:
        return runner.watch(
            store.spark,
            _get_required_option(options, name),
            INPUT_SCHEMAS[name],
            options.files_per_batch,
        )

    def get_inbox() -> Inbox:
        return Inbox(store.spark, _get_required_option(options, "inbox"))

    job, get_inputs = {
        "ingest": (
            stream_ingest_prices,
            lambda: [read_stream("raw_bars"), _read_runs(store, options)],
        ),
        "files": (
            files.stream_bar_files,
            lambda: [get_inbox(), options.files_per_batch],
        ),
        "latest-bars": (feed.stream_latest_bars, lambda: [read_stream("raw_bars")]),
        "feed-quality": (
            feed.stream_feed_quality,
            lambda: [read_stream("raw_bars"), _read_runs(store, options)],
        ),
        "indicators": (prices.stream_indicators, lambda: [read_stream("prices")]),
        "volume-alerts": (prices.stream_volume_alerts, lambda: [read_stream("prices")]),
        "predictions": (
            prices.stream_predictions,
            lambda: [read_stream("prices"), prediction.load_models(store.models)],
        ),
        "forecast-errors": (
            forecasts.stream_forecast_errors,
            lambda: [read_stream("forecasts"), read_stream("prices")],
        ),
    }[options.job]
    job(store, *get_inputs(), every=options.every).awaitTermination()


def run_compact(store: Store, options: Options) -> None:
    """Compact the price and feature tables, and print the folders that the store no longer uses."""
    store.prices.compact()
    store.features.compact()
    for path in store.unused_paths():
        print(path)


_RUN_OPTIONS = ("--settings", "--runs", "--run-name")
_VENDOR_OPTIONS = ("--vendor", "--answers", "--connections")
_TICKER_OPTIONS = ("--settings", "--tickers")
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "daily": (
        run_daily,
        (
            *_RUN_OPTIONS,
            *_VENDOR_OPTIONS,
            "--raw-bars",
            "--requests",
            "--tickers",
            "--stages",
        ),
    ),
    "watchlist": (run_watchlist, (*_RUN_OPTIONS, *_VENDOR_OPTIONS, "--stages")),
    "migrate": (run_migrate, ("--prices", "--features")),
    "download": (run_download, (*_RUN_OPTIONS, *_VENDOR_OPTIONS)),
    "ingest": (run_ingest, (*_RUN_OPTIONS, "--raw-bars")),
    "ingest-files": (run_ingest_files, ("--inbox",)),
    "ingest-export": (
        run_ingest_export,
        ("export", "--format", "--ticker", "--start", "--end"),
    ),
    "readjust": (run_readjust, ("--raw-bars",)),
    "features": (run_features, _TICKER_OPTIONS),
    "refresh": (run_refresh, ()),
    "query": (run_query, (*_TICKER_OPTIONS, "--start", "--end")),
    "report": (run_report, ("--settings", "--requests")),
    "train": (run_train, ("kind", *_TICKER_OPTIONS)),
    "predict": (run_predict, (*_TICKER_OPTIONS, "--rows", "--nonlinear", "--pooled")),
    "evaluate": (run_evaluate, ("--forecasts",)),
    "backtest": (run_backtest, ("--forecasts",)),
    "stream": (
        run_stream,
        (
            "job",
            *_RUN_OPTIONS,
            "--raw-bars",
            "--prices",
            "--forecasts",
            "--inbox",
            "--files-per-batch",
            "--every",
        ),
    ),
    "compact": (run_compact, ()),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Daily market bars on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--store", required=True, help="the store's folder")
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; by default it is previewed",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    result_df = options.run(
        Store(spark or get_or_create_session(options.master), options.store), options
    )
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(truncate=False)


def _get_required_option(options: Options, name: str) -> Any:
    if getattr(options, name) is None:
        raise SystemExit(f"candlemill: this command needs --{name.replace('_', '-')}")
    return getattr(options, name)


def _read_input_table(
    store: Store, options: Options, option_name: str, schema_name: str
) -> DataFrame:
    return store.spark.read.schema(INPUT_SCHEMAS[schema_name]).parquet(
        _get_required_option(options, option_name)
    )


def _read_runs(store: Store, options: Options) -> DataFrame:
    if options.settings:
        return options.settings.runs(store.spark, options.run_name)
    return _read_input_table(store, options, "runs", "ingest_runs")


def _get_tickers(options: Options) -> list[str] | None:
    return options.tickers or options.settings and options.settings.tickers or None


def _read_requests(store: Store, options: Options) -> DataFrame:
    if options.settings:
        return options.settings.requests(store.spark)
    return _read_input_table(store, options, "requests", "report_requests")


def _read_raw_bars(store: Store, options: Options) -> DataFrame:
    return (
        _read_input_table(store, options, "raw_bars", "raw_bars")
        if options.raw_bars
        else store.raw_bars.read()
    )


def _resolve_vendor(store: Store, options: Options) -> Vendor | DataFrame:
    if options.answers:
        return _read_input_table(store, options, "answers", "vendor_answers")
    location = _get_required_option(options, "vendor")
    return (
        HttpVendor(location)
        if "{ticker}" in location
        else FolderVendor(Folder(store.spark, location).uri())
    )
