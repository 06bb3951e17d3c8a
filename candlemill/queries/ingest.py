"""Price ingestion queries: run settings, raw bars, vendor files and schema migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import actions, bars, constraints, feed, runs
from candlemill.plans import download, ingest, restatement
from candlemill.plans.migrations import migrate
from candlemill.queries.stores import get_inbox, create_store
from candlemill.schemas import ACTION_NUMERIC_COLUMNS, BAR_NUMERIC_COLUMNS
from candlemill.sources.tables import read_table, read_tables
from candlemill.sources.vendor_text import audit_files, parse_bars
from candlemill.storage.store import Store


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy store to the current schema and return its rebuilt price table."""
    store = create_store(
        spark, data_dir, prices="legacy_prices", features="legacy_features"
    )
    migrate(store)
    return store.prices.read()


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the legacy price table that violates the current constraints."""
    return constraints.constraint_violations(
        read_table(spark, data_dir, "legacy_prices")
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current prices into the migrated legacy table and return each row with its merge action."""
    store = create_store(spark, data_dir, prices="legacy_prices")
    migrate(store)
    return ingest.upsert_prices(store, read_table(spark, data_dir, "prices"))


def ingest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's effective settings, validation status and count of tickers with no data."""
    return runs.ingest_plan(*read_tables(spark, data_dir, "ingest_runs", "raw_bars"))


def download_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download bars for the tickers of every valid run by replaying recorded vendor responses."""
    downloaded_df = download.download(
        Store.scratch(spark),
        *read_tables(spark, data_dir, "ingest_runs", "vendor_answers"),
    )
    return downloaded_df.select(
        *(
            "run_id",
            "ticker",
            "line_no",
            "answer_id",
            "bar_id",
            "bar_time",
            "utc_offset_minutes",
        ),
        *(*BAR_NUMERIC_COLUMNS, *ACTION_NUMERIC_COLUMNS, "received_at"),
    )


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid runs and return the updated price table."""
    store = create_store(spark, data_dir, prices="prices")
    ingest.ingest_prices(
        store, *read_tables(spark, data_dir, "ingest_runs", "raw_bars")
    )
    return store.prices.read()


def adjust_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bars in UTC, adjusted for dividends and splits, with volume capped at `MAX_VOLUME`."""
    adjusted_df = bars.adjust(
        bars.normalise_bars(read_table(spark, data_dir, "raw_bars"))
    ).fillna({"volume": bars.MAX_VOLUME})
    return adjusted_df.selectExpr(
        "bar_id",
        "run_id",
        "ticker",
        "bar_time_utc",
        "factor",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ).distinct()


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw bars that cannot be ingested and return them with their rejection reasons."""
    rejected_df = ingest.quarantine_bars(
        Store.scratch(spark), *read_tables(spark, data_dir, "ingest_runs", "raw_bars")
    )
    return rejected_df.select("bar_id", "run_id", "ticker", "reason")


def rejected_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine forward-filled price rows that violate constraints and return them with run IDs and reasons."""
    rejected_df = ingest.quarantine_prices(
        Store.scratch(spark), *read_tables(spark, data_dir, "ingest_runs", "raw_bars")
    )
    return rejected_df.drop("source").withColumnRenamed("load_id", "run_id")


def readjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored prices for splits and dividends dated after each ticker's last row."""
    store = create_store(spark, data_dir, prices="prices")
    return restatement.readjust_prices(store, read_table(spark, data_dir, "raw_bars"))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with its validity interval (SCD Type 2)."""
    return feed.build_bar_revisions(read_table(spark, data_dir, "raw_bars"))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's dividends and splits with the number of stored rows that may need readjustment."""
    return actions.get_corporate_actions(
        *read_tables(spark, data_dir, "raw_bars", "prices")
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per day, per month and overall, to show how much data is refetched."""
    return feed.estimate_cardinality(read_table(spark, data_dir, "raw_bars"))


def bar_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vendor file can be loaded and how many of its lines can be parsed."""
    return audit_files(read_table(spark, data_dir, "bar_files"))


def read_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor files to the inbox and parse them into one typed DataFrame using each file's header."""
    inbox = get_inbox(Store.scratch(spark))
    inbox.deliver(read_table(spark, data_dir, "bar_files"))
    return parse_bars(inbox.read()).selectExpr(
        "file_id", "line_no", "ticker", "bar_time_utc", *BAR_NUMERIC_COLUMNS
    )


def ingest_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all vendor files and return the updated price table."""
    store = create_store(spark, data_dir, prices="prices")
    inbox = get_inbox(store)
    inbox.deliver(read_table(spark, data_dir, "bar_files"))
    ingest.ingest_files(store, inbox)
    return store.prices.read()
