"""Create a store or migrate an existing one to the current schema."""

from __future__ import annotations

import logging

from candlemill.functions.formulas import derive
from candlemill.operators.constraints import MEETS_CONSTRAINTS, backfill
from candlemill.operators.features import conform_features
from candlemill.plans.ingest import broken_rows
from candlemill.storage.store import Store

log = logging.getLogger(__name__)


def create_price_table(store: Store) -> None:
    store.prices.folder.create()


def create_feature_table(store: Store) -> None:
    store.features.folder.create()


def constrain_prices(store: Store) -> None:
    """Rebuild a legacy price table that predates the constraints, detected by its null timestamps.

    Rows that cannot be repaired are quarantined first, so a failure between the two writes loses no data.
    """
    stored_prices = store.prices.read()
    if stored_prices.filter("timestamp_utc IS NULL").isEmpty():
        return
    backfilled = backfill(stored_prices)
    store.rejected_prices.upsert(
        broken_rows(derive(backfilled, load_id="0L"), source="migration")
    )
    store.prices.replace(backfilled.filter(MEETS_CONSTRAINTS))


def widen_features(store: Store) -> None:
    if store.features.version() > 0:
        store.features.replace(conform_features(store.features.read()))


# Migrations must be idempotent, since a job can fail after applying one but before recording its version.
MIGRATIONS = {
    1: create_price_table,
    2: create_feature_table,
    3: constrain_prices,
    4: widen_features,
}


def get_schema_version(store: Store) -> int:
    return store.journal("schema").highest()


def migrate(store: Store) -> list[int]:
    """Apply the pending migrations in order, recording each, and return their versions."""
    current_version = get_schema_version(store)
    pending_versions = sorted(
        version for version in MIGRATIONS if version > current_version
    )
    for version in pending_versions:
        log.info("applying migration %d, %s", version, MIGRATIONS[version].__name__)
        MIGRATIONS[version](store)
        store.journal("schema").record(version)
    return pending_versions


def link_existing_tables(
    store: Store, prices: str | None = None, features: str | None = None
) -> Store:
    """Link existing Parquet tables with the legacy or current schema into a new store, without copying them.

    Tables that already have content are skipped, so the call is idempotent.
    """
    for table, location in ((store.prices, prices), (store.features, features)):
        if location is not None and table.version() == 0:
            if get_schema_version(store) > 0:
                raise ValueError(
                    "tables can only be adopted before the store's first migration"
                )
            table.link(location)
    return store
