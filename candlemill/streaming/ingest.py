"""Incremental updates to the price table from a stream of raw bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.formulas import derive, to_named_columns
from candlemill.operators import bars
from candlemill.operators.skew import (
    MAX_BROADCAST_BYTES,
    HotKeys,
    salted_join,
    apply_by_ticker,
    mark_bloom_matches,
)
from candlemill.plans.concurrent import together
from candlemill.plans.ingest import broken_rows
from candlemill.schemas import (
    BAR_NUMERIC_COLUMNS,
    DATE,
    DAY_KEY,
    LONG,
    PRICES,
    TICKER_DAY,
    TIME,
    doubles,
    struct,
)
from candlemill.sources.tables import filter_by_tickers_and_dates
from candlemill.storage.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialise,
    materialise_partitioned,
)
from candlemill.storage.store import Store
from candlemill.storage.table import partition_by_month, months
from candlemill.streaming.runner import start

_SOURCE = "stream"
_LOGGED_BARS_SCHEMA = struct(
    TICKER_DAY,
    doubles(*BAR_NUMERIC_COLUMNS),
    load_id=LONG,
    loaded_at=TIME,
    end_date=DATE,
    sequence_no=LONG,
)


def stream_ingest_prices(
    store: Store, raw_bars: DataFrame, runs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the price table after each micro-batch to match a batch ingest of all bars received so far.

    Usable bars are appended to a log. A new bar can only affect its ticker from its own date to the end of
    its run's range, so only that date range is recomputed and only its monthly partitions are read. A correction
    can also invalidate a previously stored row. That day then falls back to an earlier run's row, or to the table's
    version from before the stream first started, or is deleted.

    `runs` is fixed when the stream starts, and bars from any other run are ignored.
    """
    bar_log = store.table(
        "streamed_bars", _LOGGED_BARS_SCHEMA, layout=partition_by_month("end_date")
    )
    if not store.prices_before_stream.entries():
        store.prices_before_stream.record(store.prices.version())
    baseline_version = store.prices_before_stream.highest()
    loads_df = bars.runs_to_loads(runs)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        usable_bars_df = bars.join_to_loads(
            _reduce_oversized_downloads(batch_df),
            loads_df,
            HotKeys(batch_df, ["load_id"]),
        )
        log_version = bar_log.version()
        new_bars_df = bar_log.upsert(usable_bars_df)
        aggregations = to_named_columns(
            first_date="min(date)", last_date="max(end_date)", n_bars="count(*)"
        )
        ticker_stats_df = materialise(new_bars_df.groupBy("ticker").agg(*aggregations))
        date_ranges_df = ticker_stats_df.drop("n_bars")
        first_date, last_date = date_ranges_df.selectExpr(
            "min(first_date)", "max(last_date)"
        ).first()
        if first_date is None:
            return
        existing_bars_df = filter_by_tickers_and_dates(
            bar_log.read(log_version, months(first_date)), end=last_date
        ).filter(f"end_date >= DATE '{first_date}'")
        rejected_df = filter_by_tickers_and_dates(
            store.rejected_prices.read(partitions=months(first_date, last_date)),
            start=first_date,
            end=last_date,
        )
        bar_counts_df = existing_bars_df.selectExpr(
            "ticker", "1L AS n_bars"
        ).unionByName(ticker_stats_df.select("ticker", "n_bars"))
        hot_tickers = bars.find_hot_tickers(bar_counts_df, size="n_bars")
        resolved_df = materialise_partitioned(
            _resolve_bars_in_ranges(
                existing_bars_df.unionByName(new_bars_df), date_ranges_df, hot_tickers
            ),
            "is_valid",
            HIGH_COMPRESSION_CODEC,
        )
        together(
            store.spark,
            lambda: _update_prices(
                store, resolved_df, baseline_version, first_date, last_date
            ),
            lambda: _update_rejected(store, resolved_df, date_ranges_df, rejected_df),
        )

    return start(
        store,
        "ingest_prices",
        bars.rename_raw_bar_columns(raw_bars),
        process_batch,
        every,
    )


def _reduce_oversized_downloads(batch_df: DataFrame) -> DataFrame:
    """Filter to business-day bars and deduplicate oversized downloads. Others are not worth reducing before logging."""
    business_day_df = bars.filter_business_day_bars(batch_df).drop("bar_time_utc")
    hot_keys = HotKeys(batch_df, ["load_id", "ticker"], one_pass=True)
    return (
        hot_keys.outside(business_day_df).unionByName(
            bars.deduplicate_bars(hot_keys.among(business_day_df))
        )
        if hot_keys
        else business_day_df
    )


def _resolve_bars_in_ranges(
    logged_bars_df: DataFrame, date_ranges_df: DataFrame, hot_tickers: HotKeys
) -> DataFrame:
    """Apply `bars.resolve_latest_bars` to the bars from all downloads within each ticker's date range."""
    overlapping_df = hot_tickers.join(
        logged_bars_df,
        date_ranges_df,
        spread_by="load_id, date",
        allowance=MAX_BROADCAST_BYTES,
    ).filter("date <= last_date AND end_date >= first_date")

    def resolve_bars(bars_df: DataFrame) -> DataFrame:
        deduplicated_df = bars.deduplicate_bars(
            bars_df, "loaded_at", "end_date", "first_date"
        )
        return bars.resolve_latest_bars(
            bars.forward_fill_business_days(deduplicated_df, "first_date")
            .filter("date >= first_date")
            .drop("first_date")
        )

    return apply_by_ticker(
        derive(overlapping_df, end_date="least(end_date, last_date)").drop("last_date"),
        hot_tickers,
        resolve_bars,
    )


def _update_prices(
    store: Store,
    resolved_df: DataFrame,
    baseline_version: int,
    first_date: date,
    last_date: date,
) -> None:
    """Upsert valid rows. Days with no valid row revert to `baseline_version` if the table has changed since."""
    valid_df = resolved_df.filter("is_valid").selectExpr(*PRICES.names)
    if store.prices.version() == baseline_version:
        store.prices.upsert(valid_df, materialised=True)
        return
    baseline_df = filter_by_tickers_and_dates(
        store.prices.read(baseline_version, months(first_date, last_date)),
        start=first_date,
        end=last_date,
    )
    invalid_keys_df = (
        resolved_df.filter("NOT is_valid")
        .select(*DAY_KEY)
        .distinct()
        .join(valid_df, list(DAY_KEY), "left_anti")
    )
    invalid_keys_df = materialise(invalid_keys_df)
    bloom_matches_df = (
        mark_bloom_matches(baseline_df, invalid_keys_df, "may_be_spoiled")
        .filter("may_be_spoiled")
        .drop("may_be_spoiled")
    )
    restored_df = materialise(
        bloom_matches_df.join(invalid_keys_df, list(DAY_KEY), "left_semi")
    )
    store.prices.upsert(
        valid_df.unionByName(restored_df), delete=invalid_keys_df, materialised=True
    )


def _update_rejected(
    store: Store,
    resolved_df: DataFrame,
    date_ranges_df: DataFrame,
    rejected_df: DataFrame,
) -> None:
    """Upsert invalid rows into `rejected_prices` and delete rows in the date ranges that have since been corrected."""
    table = store.rejected_prices
    invalid_df = broken_rows(resolved_df.filter("NOT is_valid"), _SOURCE)
    existing_df = salted_join(
        rejected_df.filter(f"source = '{_SOURCE}'"),
        date_ranges_df,
        ["ticker"],
        spread_by="load_id",
    )
    corrected_df = existing_df.filter("date BETWEEN first_date AND last_date").join(
        invalid_df, table.key, "left_anti"
    )
    table.upsert(
        invalid_df,
        delete=materialise(corrected_df.select(*table.key)),
        materialised=True,
    )
