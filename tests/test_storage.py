from contextlib import ExitStack
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from candlemill.schemas import LONG, PRICES, STRING, struct
from candlemill.session import preferring
from candlemill.storage import table as table_module
from candlemill.storage.files import Folder
from candlemill.storage.scratch import (
    leaving_only_result,
    materialise,
    get_shared_folder,
)
from tests.support import SimulatedCrash, price_rows, stopped_before, to_frame, tuples

SCHEMA = struct(name=STRING, amount=LONG)


@pytest.fixture
def rows(spark):
    def make_df(**amounts):
        return to_frame(
            spark,
            [{"name": name, "amount": amount} for name, amount in amounts.items()],
            SCHEMA,
        )

    return make_df


@pytest.fixture
def table(store):
    return store.table("amounts", SCHEMA, ["name"], "ascii(name)")


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert table.read().dtypes == [("name", "string"), ("amount", "bigint")]
    assert table.read().isEmpty() and table.version() == 0


def test_upsert_replaces_entire_rows_and_preserves_version_history(table, rows):
    table.replace(rows(a=1, b=2, c=3))
    initial_df = table.read()
    table.upsert(rows(b=20, d=40))
    table.upsert(rows(b=None), delete=rows(c=0, d=0))
    table.upsert(rows(d=400))
    assert tuples(table.read()) == {("a", 1), ("b", None), ("d", 400)}
    assert tuples(initial_df) == tuples(table.read(1)) == {("a", 1), ("b", 2), ("c", 3)}
    assert [*map(tuples, table.changes_since(2))] == [
        {("b", 20), ("c", 3), ("d", 40)},
        {("b", None), ("d", 400)},
    ]
    assert [*map(tuples, table.changes_since(4))] == [set(), set()]
    table.compact()
    assert [*map(tuples, table.changes_since(2))] == [
        tuples(table.read(2)),
        tuples(table.read()),
    ]


def test_uncommitted_write_is_invisible_and_can_be_retried(table, rows):
    table.replace(rows(a=1))
    with stopped_before("amounts"):
        table.upsert(rows(a=2, b=2))
    with stopped_before("amounts"):
        table.replace(rows(z=0))
    assert tuples(table.read()) == {("a", 1)}
    table.upsert(rows(a=2, b=2))
    assert tuples(table.read()) == {("a", 2), ("b", 2)}
    superseded = ["00000001-full"]
    uncommitted = ["00000002-upsert", "00000003-full"]
    assert [
        Path(path).name for path in table_module.unused_paths(table.folder)
    ] == superseded + uncommitted


def test_single_day_upsert_rewrites_only_its_month_partition(spark, store, capsys):
    history = price_rows("A", range(100))
    initial_files = set(
        store.prices.replace(to_frame(spark, history, PRICES)).inputFiles()
    )
    for ticker in "AB":
        store.prices.upsert(
            to_frame(spark, [history[-1] | {"ticker": ticker, "close": 0.5}], PRICES)
        )
    updated_df = store.prices.read()
    assert {
        Path(file).parent.name for file in initial_files ^ set(updated_df.inputFiles())
    } == {"part=202305"}
    assert (updated_df.count(), updated_df.filter("close = 0.5").count()) == (101, 2)
    updated_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    unused_paths = [Path(path) for path in store.unused_paths()]
    assert [path.name for path in unused_paths] == [
        "part=202305",
        "00000002-upsert",
    ] and all(map(Path.exists, unused_paths))


def test_large_partition_is_split_into_files_by_key_range(
    store, rows, split_everything
):
    table = store.table("amounts", SCHEMA, ["name"])
    stored_df = table.replace(
        rows(**{f"n{i:03}": i for i in range(200)}).repartition(8)
    )
    key_ranges = sorted(
        tuples(
            stored_df.groupBy("_metadata.file_path")
            .agg(F.min("name"), F.max("name"))
            .drop("file_path")
        )
    )
    assert len(key_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(key_ranges)
    )


def test_unused_paths_excludes_price_version_referenced_by_job(spark, store):
    for _ in range(3):
        store.prices.replace(spark.range(0))
    store.featured_prices.record(1)
    assert [Path(path).name for path in store.unused_paths()] == ["00000002-full"]


def test_upsert_merges_into_linked_data_with_older_schema(table, rows, tmp_path):
    source_dir = tmp_path / "origin"
    rows(a=1, b=2).select("name").write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    table.link(str(source_dir))
    table.upsert(rows(b=5))
    assert tuples(table.read()) == {("a", None), ("b", 5)}
    assert sorted(source_dir.iterdir()) == source_files
    with pytest.raises(FileNotFoundError):
        table.link(str(tmp_path / "absent"))


def test_upsert_appends_when_table_has_no_key(store, rows):
    log_table = store.table("log", SCHEMA)
    log_table.upsert(rows(a=1))
    log_table.compact()
    initial_files = set(log_table.read().inputFiles())
    log_table.upsert(rows(a=1))
    assert log_table.read().count() == 2 and initial_files < set(
        log_table.read().inputFiles()
    )


def test_report_publish_is_atomic(store, rows):
    report = store.report("totals")
    with pytest.raises(FileNotFoundError):
        report.current()
    for amount in (1, 2):
        with report.publish() as version:
            version.write("first", rows(a=amount))
    with pytest.raises(SimulatedCrash), report.publish() as version:
        version.write("first", rows(a=3))
        raise SimulatedCrash
    assert tuples(report.current().read("first")) == {("a", 2)}


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialise(spark.range(5)).inputFiles()
    )


def test_preferred_config_respects_user_settings_and_resets_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: 1, unset_key: 7}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as outer_stack:
        with preferring(spark, {config_key: 7}):
            outer_stack.enter_context(preferring(spark, {config_key: 7}))
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


def test_operator_cleans_up_intermediate_files(spark):
    intermediate_files = []

    @leaving_only_result
    def duplicate_rows(df):
        intermediate_df = materialise(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    assert duplicate_rows(spark.range(5)).count() == 10
    assert intermediate_files and not any(
        Folder(spark, file).exists() for file in intermediate_files
    )


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    def make_fake_session(master):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_folder(make_fake_session("local[2]")).path).parent == tmp_path
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))
