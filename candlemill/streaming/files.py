"""Streaming ingestion of vendor bar files from an inbox directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.formulas import derive, comma_separated, to_named_columns
from candlemill.plans.concurrent import together
from candlemill.schemas import (
    BAR_NUMERIC_COLUMNS,
    FILE_MANIFEST,
    LONG,
    STRING,
    TIME,
    doubles,
    struct,
)
from candlemill.sources.inbox import Inbox, skipped_files
from candlemill.sources.vendor_text import parse_bars
from candlemill.storage.scratch import materialise
from candlemill.storage.store import Store
from candlemill.storage.table import Table, partition_by_month
from candlemill.streaming.runner import start

FILES_PER_BATCH = 10_000

_BAR_KEY = ["ticker", "bar_time_utc"]
# Structs are compared field by field, so the maximum is the last line of the most recently fetched file.
_DELIVERY_STRUCT = (
    f"struct(fetched_at, file_id, line_no, {comma_separated(BAR_NUMERIC_COLUMNS)})"
)
_PENDING_FILES_SCHEMA = struct(
    name=STRING, announcement=FILE_MANIFEST, body=STRING, paired_in=LONG
)


def get_file_bars_table(store: Store) -> Table:
    schema = struct(
        struct(ticker=STRING, bar_time_utc=TIME, file_id=LONG),
        doubles(*BAR_NUMERIC_COLUMNS),
        n_deliveries=LONG,
        fetched_at=TIME,
        line_no=LONG,
        batch_id=LONG,
    )
    return store.table(
        "file_bars", schema, _BAR_KEY, partition_by_month("bar_time_utc")
    )


def stream_bar_files(
    store: Store,
    inbox: Inbox,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest version and delivery count of each bar in the inbox into `file_bars`.

    A file and its manifest row may arrive in either order; the first is buffered in a table until the second arrives.
    Invalid files are recorded in `skipped_files`, as are files that are still waiting for a manifest row.
    """
    pending_table = store.table("waiting_files", _PENDING_FILES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pending rows matched in this batch are retained until the next one, in case this batch is replayed.
        pending_df = derive(
            pending_table.read().filter(f"coalesce(paired_in = {batch_id}, true)"),
            has_waited="true",
        )
        grouped_by_name = batch_df.unionByName(
            pending_df, allowMissingColumns=True
        ).groupBy("name")
        files_df = grouped_by_name.agg(
            *to_named_columns(
                announcement="max(announcement)",
                body="max(body)",
                has_waited="any(has_waited)",
            )
        )
        files_df = materialise(
            derive(
                files_df,
                paired_in=f"if(announcement IS NULL OR body IS NULL, null, {batch_id})",
            )
        )
        matched_df = files_df.filter("paired_in IS NOT NULL").select(
            "name", "announcement.*", "body"
        )
        missing_manifest_df = files_df.filter("announcement IS NULL")
        together(
            store.spark,
            lambda: pending_table.replace(
                files_df.filter("paired_in IS NULL OR has_waited")
            ),
            lambda: store.skipped_files.upsert(
                skipped_files(matched_df, missing_manifest_df), delete=matched_df
            ),
            lambda: _merge(
                get_file_bars_table(store), parse_bars(matched_df), batch_id
            ),
        )

    return start(store, "file_bars", inbox.watch(files_per_batch), process_batch, every)


def _merge(table: Table, parsed_df: DataFrame, batch_id: int) -> None:
    """Upsert parsed bars into `table`. Each bar stores its last batch ID, so replays are not counted twice."""
    incoming_df = materialise(
        parsed_df.groupBy(*_BAR_KEY).agg(
            *to_named_columns(arrived=f"max({_DELIVERY_STRUCT})", n_arrived="count(*)")
        )
    )
    existing_df = table.near(incoming_df).selectExpr(
        *_BAR_KEY, f"{_DELIVERY_STRUCT} AS stored", "n_deliveries", "batch_id"
    )
    merged_df = derive(
        incoming_df.join(existing_df, _BAR_KEY, "left").filter(
            f"batch_id IS NULL OR batch_id < {batch_id}"
        ),
        winner="greatest(arrived, stored)",
        n_deliveries="n_arrived + coalesce(n_deliveries, 0)",
    )
    table.upsert(
        merged_df.selectExpr(
            *_BAR_KEY, "winner.*", "n_deliveries", f"{batch_id} AS batch_id"
        )
    )
