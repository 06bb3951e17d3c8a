"""Transform vendor bars into adjusted, calendar-aligned daily prices.

A load is one ingest run or one vendor file: `load_id`, `loaded_at` and the range `start_date` to `end_date`.
A download is the set of bars for one load and ticker. The pipeline is

    get_daily_bars -> join_to_loads -> forward_fill_business_days -> resolve_latest_bars

The data is skewed: hot tickers appear in nearly every load, and a bar may be redelivered any number of times. The
first and last steps therefore aggregate map-side before shuffling, and the window between them sees at most one row
per download and day. All other tickers are shuffled once and run through every step in the same task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.calendar import (
    to_utc,
    is_business_day,
    is_midnight,
    format_utc_midnight,
)
from candlemill.functions.formulas import (
    derive,
    derive_once,
    finite_or_null,
    comma_separated,
    to_named_columns,
)
from candlemill.functions.series import SeriesWindow
from candlemill.operators.constraints import MEETS_CONSTRAINTS
from candlemill.operators.keyed import get_latest_records
from candlemill.operators.runs import resolve_runs, valid_runs
from candlemill.operators.skew import (
    MAX_BROADCAST_BYTES,
    HotKeys,
    apply_by_ticker,
    mark_bloom_matches,
)
from candlemill.schemas import BAR_NUMERIC_COLUMNS, DAY_KEY, PRICE_COLUMNS
from candlemill.storage.scratch import materialise

BAR_TIME_UTC = to_utc("bar_time", "utc_offset_minutes")

# The largest double that fits in a bigint.
MAX_VOLUME = 9223372036854774784
# Each task processes many tickers, so a ticker counts as hot at a fraction of the average task size.
HOT_TICKER_SENSITIVITY = 2


def round_volume(volume: str) -> str:
    """Return SQL that rounds `volume` half to even, yielding null if it would overflow a bigint."""
    return f"if({volume} <= {MAX_VOLUME}D, bigint(rint({volume})), null)"


def normalise_bars(
    raw_bars: DataFrame, numeric_columns: Sequence[str] = BAR_NUMERIC_COLUMNS
) -> DataFrame:
    """Add `bar_time_utc` and replace NaN and infinite values in `numeric_columns` with null."""
    return derive(
        raw_bars,
        bar_time_utc=BAR_TIME_UTC,
        **{name: finite_or_null(name) for name in numeric_columns},
    )


def adjust(bars: DataFrame) -> DataFrame:
    """Adjust prices and volume for dividends and splits by `factor`, the ratio of adjusted to unadjusted close.

    A missing volume becomes 0. A volume that overflows becomes null, which excludes the row from the price table.
    """
    adjusted_volume = "greatest(volume / if(factor = 0, 1D, factor), 0D)"
    return derive(
        derive(
            bars,
            factor=f"coalesce({finite_or_null('try_divide(adj_close, close)')}, 1D)",
        ),
        **{
            name: finite_or_null(f"{name} * factor") for name in ("open", "high", "low")
        },
        close="adj_close",
        volume=round_volume(adjusted_volume),
    )


def runs_to_loads(runs: DataFrame) -> DataFrame:
    """Project valid ingest runs to the load schema."""
    return valid_runs(runs).selectExpr(
        "run_id AS load_id", "started_at AS loaded_at", "start_date", "end_date"
    )


def rename_raw_bar_columns(raw_bars: DataFrame) -> DataFrame:
    """Normalise raw bars and rename their columns to the schema that `get_daily_bars` expects."""
    return normalise_bars(raw_bars).selectExpr(
        "run_id AS load_id",
        "bar_id AS sequence_no",
        "ticker",
        "bar_time_utc",
        *BAR_NUMERIC_COLUMNS,
    )


def filter_midnight_bars(bars: DataFrame) -> DataFrame:
    """Keep bars timestamped exactly at midnight UTC and add their `date`."""
    dated_bars = derive_once(
        bars, date=f"if({is_midnight('bar_time_utc')}, date(bar_time_utc), null)"
    )
    return dated_bars.filter("date IS NOT NULL")


def filter_business_day_bars(bars: DataFrame) -> DataFrame:
    return filter_midnight_bars(bars).filter(is_business_day("date"))


def get_daily_bars(bars: DataFrame, *load_columns: str) -> DataFrame:
    """Keep bars at midnight UTC on business days, then apply `deduplicate_bars`."""
    return deduplicate_bars(filter_business_day_bars(bars), *load_columns)


def deduplicate_bars(dated_bars: DataFrame, *load_columns: str) -> DataFrame:
    """Keep the bar with the highest `sequence_no` per load, ticker and date. `load_columns` are passed through."""
    latest_values = {
        name: f"max_by({name}, sequence_no)" for name in BAR_NUMERIC_COLUMNS
    }
    grouped = dated_bars.groupBy("load_id", *load_columns, *DAY_KEY)
    return grouped.agg(
        *to_named_columns(sequence_no="max(sequence_no)", **latest_values)
    )


def join_to_loads(
    daily_bars: DataFrame, loads: DataFrame, hot_loads: HotKeys
) -> DataFrame:
    """Join each bar to its load, dropping bars with no matching load or outside the load's date range."""
    joined = hot_loads.join(
        daily_bars, loads, spread_by="ticker", allowance=MAX_BROADCAST_BYTES
    )
    return joined.filter("date BETWEEN start_date AND end_date")


def forward_fill_business_days(
    daily_bars: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Adjust the bars and emit a row for every business day from a download's first bar to its `end_date`.

    Missing prices are forward-filled per column, and days without a bar get volume 0. Each bar is exploded into
    the days up to the next bar, which avoids a calendar join. The output rows are candidates: they may still
    violate the price constraints or be superseded by a later load.
    """
    download_window = SeriesWindow(("load_id", "ticker"))
    load_columns = ("load_id", "loaded_at", *passthrough_columns)
    date_ranges = adjust(daily_bars).select(
        *load_columns,
        "ticker",
        *to_named_columns(
            bar_date="date",
            bar_volume="volume",
            last_date=f"coalesce(date_sub({download_window.lead('date')}, 1), end_date)",
            **{name: download_window.fill_forward(name) for name in PRICE_COLUMNS},
        ),
    )
    exploded = date_ranges.selectExpr(
        "*", "explode(sequence(bar_date, last_date)) AS date"
    )
    return exploded.filter(f"date = bar_date OR {is_business_day('date')}").selectExpr(
        *load_columns,
        *DAY_KEY,
        f"{format_utc_midnight('date')} AS timestamp_utc",
        *PRICE_COLUMNS,
        "if(date = bar_date, bar_volume, 0L) AS volume",
    )


def resolve_latest_bars(candidates: DataFrame) -> DataFrame:
    """Return the latest valid candidate per ticker and date, plus all constraint violations, flagged by `is_valid`."""
    validated = derive(
        derive(candidates, is_valid=MEETS_CONSTRAINTS),
        _broken_load="if(is_valid, null, load_id)",
    )
    return get_latest_records(
        validated, [*DAY_KEY, "_broken_load"], ["loaded_at", "load_id"]
    ).drop("_broken_load")


def find_hot_tickers(bars: DataFrame, size: str = "1") -> HotKeys:
    return HotKeys(
        bars, ["ticker"], size, sensitivity=HOT_TICKER_SENSITIVITY, one_pass=True
    )


def resolve_run_bars(runs: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Run the full pipeline on the bars from valid `runs`."""
    bars = rename_raw_bar_columns(raw_bars)
    loads = runs_to_loads(runs)
    hot_loads = HotKeys(bars, ["load_id"])

    def run_pipeline(dated_bars: DataFrame) -> DataFrame:
        return resolve_latest_bars(
            forward_fill_business_days(
                join_to_loads(deduplicate_bars(dated_bars), loads, hot_loads)
            )
        )

    return apply_by_ticker(
        filter_business_day_bars(bars).drop("bar_time_utc"),
        find_hot_tickers(bars),
        run_pipeline,
    )


def rejected_bars(raw_bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct raw bars that ingest rejects, with all original columns and the first matching `reason`.

    Bars that pass validation and are definitely not superseded are filtered out before full rows are shuffled.
    """
    bar_key = ["run_id", "ticker", "bar_time_utc"]
    bars = derive_once(raw_bars, bar_time_utc=BAR_TIME_UTC)
    key_stats = bars.groupBy(*bar_key).agg(
        *to_named_columns(first_id="min(bar_id)", last_id="max(bar_id)", n="count(*)")
    )
    duplicate_keys = materialise(key_stats.filter("n > 1"))
    corrected_keys = duplicate_keys.filter("first_id < last_id").select(
        *bar_key, "last_id"
    )
    run_metadata = resolve_runs(runs).select(
        "run_id", "status", "start_date", "end_date"
    )

    # Include the input partition ID in the salt so that even exact duplicates are distributed across tasks.
    enriched = derive(bars, spread="xxhash64(bar_id, spark_partition_id())")
    enriched = HotKeys(raw_bars, ["run_id"]).join(
        enriched, run_metadata, "spread", "left", MAX_BROADCAST_BYTES
    )
    enriched = mark_bloom_matches(
        enriched, corrected_keys.select(*bar_key), "may_be_corrected"
    )
    with_raw = derive(enriched, raw=f"struct({comma_separated(raw_bars.columns)})")
    adjusted = adjust(
        derive(with_raw, **{name: finite_or_null(name) for name in BAR_NUMERIC_COLUMNS})
    )
    run_or_time_error = f"""CASE
        WHEN status IS NULL THEN 'unknown_run'
        WHEN status != 'ok' THEN 'invalid_run'
        WHEN bar_time_utc IS NULL THEN 'no_time'
        WHEN NOT {is_midnight("bar_time_utc")} THEN 'not_midnight'
        WHEN date(bar_time_utc) NOT BETWEEN start_date AND end_date THEN 'out_of_range'
        WHEN NOT {is_business_day("date(bar_time_utc)")} THEN 'not_business_day'
    END"""
    flagged = derive_once(
        adjusted,
        misplaced=run_or_time_error,
        is_negative="least(open, high, low, close) < 0",
    )
    candidates = flagged.filter(
        "misplaced IS NOT NULL OR may_be_corrected OR is_negative"
    )
    candidates = HotKeys(duplicate_keys, bar_key, size="n").join(
        candidates, corrected_keys, "spread", "left"
    )
    reason = "coalesce(misplaced, if(bar_id < last_id, 'superseded', null), if(is_negative, 'negative_price', null))"
    return (
        derive_once(candidates, reason=reason)
        .filter("reason IS NOT NULL")
        .select("raw.*", "reason")
        .distinct()
    )
