"""Store layout: a root directory holding all tables, reports and progress records of a deployment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.schemas import DAY_KEY, DOWNLOAD_KEY
from candlemill.storage.files import Folder, Journal
from candlemill.storage.reports import Report
from candlemill.storage.scratch import new_scratch_folder
from candlemill.storage.table import (
    PARTITION_BY_TICKER,
    UNPARTITIONED,
    Table,
    partition_by_month,
    unused_paths,
)


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        by_date = partition_by_month("date")
        by_run = "pmod(hash(run_id), {tasks})"
        self.runs = self.table("runs", schemas.INGEST_RUNS, ("run_id",), by_run)
        self.downloads = self.table(
            "downloads", schemas.DOWNLOADS, DOWNLOAD_KEY, by_run
        )
        self.raw_bars = self.table("raw_bars", schemas.LANDED_BARS)
        self.prices = self.table("prices", schemas.PRICES, DAY_KEY, by_date)
        # A new return changes its ticker's entire feature history, so features are partitioned by ticker, not date.
        self.features = self.table(
            "features", schemas.FEATURES, DAY_KEY, PARTITION_BY_TICKER
        )
        self.models = self.table(
            "models", schemas.STORED_MODELS, ("ticker", "kind"), PARTITION_BY_TICKER
        )
        self.nonlinear_models = self.table(
            "nonlinear_models",
            schemas.NONLINEAR_MODELS,
            ("ticker", "kind"),
            PARTITION_BY_TICKER,
        )
        self.predictions = self.table(
            "predictions", schemas.PREDICTIONS, DAY_KEY, by_date
        )
        self.applied_actions = self.table(
            "applied_actions", schemas.APPLIED_ACTIONS, (*DAY_KEY, "action"), by_date
        )
        self.rejected_bars = self.table(
            "rejected_bars",
            schemas.REJECTED_BARS,
            ("bar_id",),
            partition_by_month("received_at"),
        )
        self.rejected_prices = self.table(
            "rejected_prices",
            schemas.REJECTED_PRICES,
            ("source", "load_id", *DAY_KEY),
            by_date,
        )
        self.skipped_files = self.table(
            "skipped_files",
            schemas.SKIPPED_FILES,
            ("name",),
            "pmod(hash(name), {tasks})",
        )
        # The version of the raw feed that has been loaded into the price table.
        self.ingested_bars = self.journal("ingested_bars")
        # Price table versions: those that all features were built from, and the version at stream start.
        self.featured_prices = self.journal("featured_prices")
        self.prices_before_stream = self.journal("prices_before_stream")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Return a new, empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_folder(spark, "store").path)

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        layout: str = UNPARTITIONED,
    ) -> Table:
        return Table(self.folder / "tables" / name, schema, key, layout)

    def report(self, name: str) -> Report:
        return Report(self.folder / "reports" / name)

    def journal(self, name: str) -> Journal:
        return Journal(self.folder / "journals" / name)

    def unused_paths(self) -> list[str]:
        """List the directories of superseded and abandoned table versions that no job will read again."""
        pinned_versions = [
            journal.highest()
            for journal in (self.featured_prices, self.prices_before_stream)
        ]
        tables_folder = self.folder / "tables"
        return [
            path
            for name in tables_folder.names()
            for path in unused_paths(
                tables_folder / name,
                pinned_versions if name == self.prices.name else [],
            )
        ]

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, kept with its output tables so they are moved and restored together."""
        return (self.folder / "checkpoints" / name).path
