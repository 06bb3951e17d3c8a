from datetime import date

import pytest
from candlemill.plans import migrations
from candlemill.queries.ingest_sql import MIGRATED_PRICES, PRICES_WITH_FILES
from candlemill.schemas import FEATURES, INGEST_RUNS, PRICES, RAW_BARS
from candlemill.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    run_sql,
    stopped_before,
)


def test_migrate_creates_missing_store_and_is_noop_when_up_to_date(
    store, awkward_tables
):
    assert migrations.migrate(store) == [1, 2, 3, 4]
    assert (
        store.prices.folder.exists() and store.features.read().columns == FEATURES.names
    )
    assert migrations.migrate(store) == []
    with pytest.raises(ValueError, match="first migration"):
        migrations.link_existing_tables(
            store, prices=table_path(awkward_tables, "legacy_prices")
        )


@pytest.mark.parametrize(
    "stop, pending",
    [("tables/prices", [3, 4]), ("schema/3", [3, 4]), ("schema/4", [4])],
)
def test_interrupted_migration_resumes_without_data_loss(
    spark, store, awkward_tables, stop, pending
):
    legacy_paths = [
        table_path(awkward_tables, name)
        for name in ("legacy_prices", "legacy_features")
    ]
    migrations.link_existing_tables(store, *legacy_paths)
    with stopped_before(stop):
        migrations.migrate(store)
    assert (
        migrations.migrate(migrations.link_existing_tables(store, *legacy_paths))
        == pending
    )
    assert_same_rows(store.prices.read(), run_sql(awkward_tables, MIGRATED_PRICES))
    assert store.prices.read().count() + store.rejected_prices.read().count() == 9
    assert (
        spark.read.parquet(*store.features.read().inputFiles()).columns
        == FEATURES.names
    )
