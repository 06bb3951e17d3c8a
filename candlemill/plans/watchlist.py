"""End-to-end pipeline from download to prediction, limited to the tickers listed in the runs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from candlemill.functions.formulas import to_named_columns
from candlemill.operators.keyed import conform_to_schema
from candlemill.operators.runs import valid_runs
from candlemill.operators.skew import broadcast_if_small
from candlemill.plans import training
from candlemill.plans.download import CONNECTIONS, download
from candlemill.plans.features import build_features
from candlemill.plans.ingest import ingest_downloads
from candlemill.plans.migrations import migrate
from candlemill.plans.prediction import predict_from_store
from candlemill.plans.reports import exploratory_report
from candlemill.plans.stages import run_stages
from candlemill.schemas import REPORT_REQUESTS
from candlemill.sources.vendor import Vendor
from candlemill.storage.scratch import materialise
from candlemill.storage.store import Store

STAGES = ("migrate", "download", "ingest", "features", "train", "predict", "reports")


def watchlist_run(
    store: Store,
    runs: DataFrame,
    vendor: Vendor | DataFrame | None,
    stages: Collection[str] = STAGES,
    run_name: str | None = None,
    default_ticker: str | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Run the selected stages for the tickers in valid runs, and summarise every watchlist or stored ticker.

    Other tickers keep their rows and are not trained. The exploratory report covers `default_ticker`, falling back to
    the first ticker of the latest run. The 'watchlist' report lists watchlist tickers with no bars or no prediction.
    The download is skipped if `vendor` is None. An interrupted run can be restarted, as in `daily_run`.
    """
    validated_runs = valid_runs(runs)
    watchlist = materialise(
        validated_runs.selectExpr("explode(tickers) AS ticker").distinct()
    )
    if default_ticker is None:
        default_ticker = validated_runs.selectExpr(
            "max_by(tickers[0], struct(started_at, run_id))"
        ).first()[0]
    stage_functions = {
        "migrate": lambda: migrate(store),
        "download": lambda: vendor is None
        or download(store, runs, vendor, connections),
        "ingest": lambda: ingest_downloads(store),
        "features": lambda: build_features(store, watchlist),
        "train": lambda: training.retrain(
            store, (training.LINEAR, training.LOGISTIC), watchlist
        ),
        "predict": lambda: _predict(store, validated_runs, watchlist),
        "reports": lambda: default_ticker is None
        or exploratory_report(store, _build_default_request(store), default_ticker),
    }
    run_stages(
        stage_functions,
        stages,
        store.journal(f"watchlist/{run_name}") if run_name else None,
    )
    return _build_summary(store, watchlist, default_ticker)


def _predict(store: Store, runs: DataFrame, watchlist: DataFrame) -> None:
    predictions = store.predictions.upsert(predict_from_store(store, tickers=watchlist))
    non_empty_downloads = (
        store.downloads.read().join(runs, "run_id", "left_semi").filter("n_bars > 0")
    )
    with store.report("watchlist").publish() as report_version:
        report_version.write(
            "without_data", watchlist.join(non_empty_downloads, "ticker", "left_anti")
        )
        report_version.write(
            "without_prediction",
            watchlist.join(predictions.dropna(), "ticker", "left_anti"),
        )


def _build_default_request(store: Store) -> DataFrame:
    """Build a request with no tickers, date bounds or windows, so that all defaults apply."""
    return conform_to_schema(
        store.spark.range(1, numPartitions=1).toDF("request_id"), REPORT_REQUESTS
    )


def _build_summary(
    store: Store, watchlist: DataFrame, default_ticker: str | None
) -> DataFrame:
    price_aggregations = to_named_columns(
        price_rows="count(*)", last_date="max(date)", last_close="max_by(close, date)"
    )
    price_stats = materialise(
        store.prices.read().groupBy("ticker").agg(*price_aggregations)
    )
    feature_stats = (
        store.features.read()
        .join(broadcast_if_small(price_stats), "ticker", "left")
        .groupBy("ticker")
        .agg(
            *to_named_columns(
                feature_rows="count(*)",
                last_rsi_14="max(if(date = last_date, rsi_14, null))",
            )
        )
    )
    predictions = store.predictions.read().withColumnRenamed("date", "last_date")
    tickers = watchlist.selectExpr("ticker", "true AS is_listed").join(
        price_stats, "ticker", "full"
    )
    return (
        tickers.join(feature_stats, "ticker", "full")
        .join(predictions, ["ticker", "last_date"], "left")
        .select(
            "ticker",
            expr("is_listed IS NOT NULL").alias("is_listed"),
            col("ticker").eqNullSafe(default_ticker).alias("is_default"),
            *to_named_columns(
                price_rows="coalesce(price_rows, 0L)",
                feature_rows="coalesce(feature_rows, 0L)",
            ),
            *(
                "last_date",
                "last_close",
                "last_rsi_14",
                "predicted_next_close",
                "predicted_up_probability",
            ),
        )
    )
