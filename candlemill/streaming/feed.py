"""Live views of the raw feed, maintained by upserting the updated rows of streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.calendar import hour_start
from candlemill.functions.formulas import derive, to_named_columns
from candlemill.operators.bars import normalise_bars
from candlemill.operators.coverage import HAS_INVALID_PRICE, HAS_NEGATIVE_VOLUME
from candlemill.operators.runs import valid_runs
from candlemill.operators.skew import HotKeys
from candlemill.schemas import DOUBLE, LONG, PRICE_COLUMNS, STRING, TIME, struct
from candlemill.storage.store import Store
from candlemill.storage.table import PARTITION_BY_TICKER, Table
from candlemill.streaming.runner import start

LATE_ARRIVAL_THRESHOLD = "INTERVAL '1' HOUR"

_QUALITY_CHECKS = {
    "missing_price_bars": " OR ".join(
        f"nanvl({name}, null) IS NULL" for name in PRICE_COLUMNS
    ),
    "invalid_price_bars": HAS_INVALID_PRICE,
    "negative_volume_bars": HAS_NEGATIVE_VOLUME,
}


def latest_bars(store: Store) -> Table:
    schema = struct(
        ticker=STRING,
        bar_time_utc=TIME,
        bar_id=LONG,
        close=DOUBLE,
        volume=DOUBLE,
        received_at=TIME,
    )
    return store.table("latest_bars", schema, ["ticker"], PARTITION_BY_TICKER)


def read_feed_quality(store: Store) -> DataFrame:
    return _get_hourly_quality_table(store).read().drop("batch_id")


def stream_latest_bars(
    store: Store, raw_bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each ticker's latest bar with a positive close into `latest_bars`. State: one bar per ticker."""
    latest_per_ticker = (
        normalise_bars(raw_bars)
        .filter("bar_time IS NOT NULL AND close > 0")
        .groupBy("ticker")
        .agg(
            *to_named_columns(
                bar="max(struct(bar_time_utc, received_at, bar_id, close, volume))"
            )
        )
        .select("ticker", "bar.*")
    )
    return start(
        store,
        "latest_bars",
        latest_per_ticker,
        lambda batch_df, _: latest_bars(store).upsert(batch_df),
        every,
    )


def stream_feed_quality(
    store: Store, raw_bars: DataFrame, runs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of duplicate, invalid and late bars in `feed_quality`.

    State: one row per bar and one per hour. Bars are deduplicated with an aggregation, which unlike streaming
    `dropDuplicates` combines duplicates before the shuffle. Key frequencies in a stream cannot be measured up front,
    so hot keys for the skew join are estimated from the number of tickers and days each run requests.
    """
    hot_runs = HotKeys(
        valid_runs(runs),
        ["run_id"],
        size="bigint(size(tickers)) * datediff(end_date, start_date)",
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    flagged_bars = derive(
        raw_bars,
        hour_start=hour_start("received_at"),
        batch_time="current_timestamp()",
        **_QUALITY_CHECKS,
    )
    group_columns = ["hour_start", "bar_id", "run_id", "received_at", *_QUALITY_CHECKS]
    bar_and_hour_rows = flagged_bars.select("batch_time", *group_columns).unionByName(
        flagged_bars["batch_time", "hour_start"], allowMissingColumns=True
    )
    row_counts = bar_and_hour_rows.groupBy(*group_columns).agg(
        *to_named_columns(n_rows="count(*)", is_new="min(batch_time) = max(batch_time)")
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = hot_runs.join(
            batch_df.filter("is_new OR bar_id IS NULL"),
            runs["run_id", "started_at"],
            "bar_id",
            "left",
        )
        metric_conditions = {
            "n_bars": "bar_id IS NOT NULL",
            "late_bars": f"received_at > started_at + {LATE_ARRIVAL_THRESHOLD}",
        }
        metric_conditions |= {name: name for name in _QUALITY_CHECKS}
        hourly_counts = updates.groupBy("hour_start").agg(
            *to_named_columns(
                n_rows="max(n_rows)",
                **{
                    f"new_{name}": f"count_if({condition})"
                    for name, condition in metric_conditions.items()
                },
            )
        )
        hourly_counts = hourly_counts.join(
            _get_hourly_quality_table(store).read(), "hour_start", "left"
        ).filter(f"coalesce(batch_id < {batch_id}, true)")
        hourly_counts = derive(
            hourly_counts,
            **{name: f"coalesce({name}, 0) + new_{name}" for name in metric_conditions},
        )
        _get_hourly_quality_table(store).upsert(
            derive(
                hourly_counts, repeated_rows="n_rows - n_bars", batch_id=str(batch_id)
            )
        )

    return start(store, "feed_quality", row_counts, apply_batch, every)


def _get_hourly_quality_table(store: Store) -> Table:
    """Return the `feed_quality` table. Each hour stores its last batch ID so replays are not double-counted."""
    count_fields = dict.fromkeys(
        ("n_bars", "repeated_rows", *_QUALITY_CHECKS, "late_bars", "batch_id"), LONG
    )
    return store.table(
        "feed_quality", struct(hour_start=TIME, **count_fields), ["hour_start"]
    )
