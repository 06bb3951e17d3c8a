"""Helpers for creating scratch stores seeded from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from candlemill.plans.migrations import link_existing_tables
from candlemill.sources.inbox import Inbox
from candlemill.sources.tables import table_path
from candlemill.storage.store import Store


def create_store(spark: SparkSession, data_dir: str, **tables: str) -> Store:
    """Create a scratch store with `prices` and `features` seeded from the named input tables."""
    return link_existing_tables(
        Store.scratch(spark),
        **{target: table_path(data_dir, source) for target, source in tables.items()},
    )


def get_inbox(store: Store) -> Inbox:
    return Inbox(store.spark, (store.folder / "inbox").path)
