"""Incremental forecast error metrics from streams of forecasts and prices.

A forecast is evaluated against the ticker's next price row, and a late price can change which row that is. A
stream-stream join cannot retract a match, so both streams are appended to one event log, and errors are stored as
sums per model, ticker and month. Each batch recomputes only the months it touches. A new price also invalidates the
ticker's previous month, as it may be the outcome of that month's last forecast. Every step is idempotent on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from candlemill.functions.formulas import derive, comma_separated, to_named_columns
from candlemill.operators.forecasts import (
    IS_PRICE_FORECAST,
    MODEL_TICKER_KEY,
    join_price_outcomes,
)
from candlemill.operators.keyed import upsert
from candlemill.operators.skew import salted_join
from candlemill.schemas import DATE, DOUBLE, LONG, STRING, TICKER_DAY, doubles, struct
from candlemill.storage.scratch import materialise
from candlemill.storage.store import Store
from candlemill.storage.table import PARTITION_BY_TICKER, Table, partition_by_month
from candlemill.streaming.runner import start

_EVENTS_SCHEMA = struct(
    TICKER_DAY,
    month=DATE,
    close=DOUBLE,
    forecast_id=LONG,
    model_name=STRING,
    split=STRING,
    predicted_close=DOUBLE,
)
# The first price row of each month, per ticker.
_MONTH_STARTS_SCHEMA = struct(
    ticker=STRING, openings=ArrayType(struct(month=DATE, date=DATE, close=DOUBLE))
)
_MONTHLY_SUMS_SCHEMA = struct(
    struct(month=DATE, n_settled=LONG, n_pending=LONG),
    doubles("errors", "absolutes", "squares"),
)
_TICKER_MONTH_KEY = ["ticker", "month"]


def read_forecast_errors(store: Store) -> DataFrame:
    return _get_errors_table(store).read().drop("months")


def stream_forecast_errors(
    store: Store, forecasts: DataFrame, prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains test-set error metrics per model and ticker for `read_forecast_errors`."""
    event_log = store.table(
        "forecast_events", _EVENTS_SCHEMA, layout=partition_by_month("month")
    )
    test_forecasts_df = forecasts.filter(f"split = 'test' AND {IS_PRICE_FORECAST}")
    events_df = test_forecasts_df.unionByName(
        prices.select("ticker", "date", "close"), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_events_df = event_log.upsert(
            derive(batch_df.distinct(), month="trunc(date, 'month')")
        )
        stale_months_df = materialise(
            _find_stale_months(
                new_events_df, _update_month_starts(store, new_events_df)
            )
        )
        affected_events_df = materialise(
            salted_join(
                event_log.near(stale_months_df),
                stale_months_df.drop("next"),
                _TICKER_MONTH_KEY,
                "forecast_id, date",
            )
        )
        _update_errors(
            store,
            materialise(_compute_monthly_sums(affected_events_df, stale_months_df)),
        )

    return start(store, "forecast_errors", events_df, process_batch, every)


def _get_errors_table(store: Store) -> Table:
    counts_schema = struct(
        model_name=STRING, ticker=STRING, n_settled=LONG, n_pending=LONG
    )
    schema = struct(
        counts_schema,
        doubles("bias", "mae", "rmse"),
        months=ArrayType(_MONTHLY_SUMS_SCHEMA),
    )
    return store.table("forecast_errors", schema, MODEL_TICKER_KEY, PARTITION_BY_TICKER)


def _update_month_starts(store: Store, new_events_df: DataFrame) -> DataFrame:
    """Upsert and return the first price row of each month (`openings`) for the tickers in the batch."""
    table = store.table(
        "month_openings", _MONTH_STARTS_SCHEMA, ["ticker"], PARTITION_BY_TICKER
    )
    existing_df = table.near(new_events_df).join(
        new_events_df.select("ticker").distinct(), "ticker", "left_semi"
    )
    prices_df = existing_df.selectExpr("ticker", "inline(openings)").unionByName(
        new_events_df.filter("forecast_id IS NULL").select(
            *_TICKER_MONTH_KEY, "date", "close"
        )
    )
    month_starts_df = prices_df.groupBy(*_TICKER_MONTH_KEY).agg(
        *to_named_columns(date="min(date)", close="min_by(close, date)")
    )
    return table.upsert(
        month_starts_df.groupBy("ticker").agg(
            *to_named_columns(openings="collect_list(struct(month, date, close))")
        )
    )


def _find_stale_months(
    new_events_df: DataFrame, month_starts_df: DataFrame
) -> DataFrame:
    """Return the (ticker, month) pairs to recompute, each with the first price row after that month as `next`."""
    updated_months_df = new_events_df.groupBy(*_TICKER_MONTH_KEY).agg(
        *to_named_columns(has_price="any(forecast_id IS NULL)")
    )
    previous_month_expr = "if(has_price, array_max(filter(openings, other -> other.month < month)).month, null)"
    stale_months_df = updated_months_df.join(
        month_starts_df, "ticker", "left"
    ).selectExpr(
        "ticker",
        "openings",
        f"explode(array_compact(array(month, {previous_month_expr}))) AS month",
    )
    next_price_expr = "array_min(filter(openings, other -> other.month > month))"
    return stale_months_df.selectExpr(
        *_TICKER_MONTH_KEY, f"{next_price_expr} AS next"
    ).distinct()


def _compute_monthly_sums(events_df: DataFrame, months_df: DataFrame) -> DataFrame:
    next_prices_df = months_df.filter("next IS NOT NULL").select(
        "ticker", "next.date", "next.close"
    )
    prices_df = (
        events_df.filter("forecast_id IS NULL")
        .select("ticker", "date", "close")
        .union(next_prices_df)
        .distinct()
    )
    outcomes_df = derive(
        join_price_outcomes(events_df.filter("forecast_id IS NOT NULL"), prices_df),
        error="predicted - actual",
    )
    return outcomes_df.groupBy(
        *MODEL_TICKER_KEY, *to_named_columns(month="trunc(date, 'month')")
    ).agg(
        *to_named_columns(
            n_settled="count(error)",
            n_pending="count_if(error IS NULL)",
            errors="sum(error)",
            absolutes="sum(abs(error))",
            squares="sum(error * error)",
        )
    )


def _update_errors(store: Store, monthly_sums_df: DataFrame) -> None:
    table = _get_errors_table(store)
    existing_df = (
        table.near(monthly_sums_df)
        .join(monthly_sums_df, list(MODEL_TICKER_KEY), "left_semi")
        .selectExpr(*MODEL_TICKER_KEY, "inline(months)")
    )
    aggregations = to_named_columns(
        n_settled="sum(n_settled)",
        n_pending="sum(n_pending)",
        bias="try_divide(sum(errors), sum(n_settled))",
        mae="try_divide(sum(absolutes), sum(n_settled))",
        rmse="sqrt(try_divide(sum(squares), sum(n_settled)))",
        months=f"collect_list(struct({comma_separated(_MONTHLY_SUMS_SCHEMA.names)}))",
    )
    table.upsert(
        upsert(existing_df, monthly_sums_df, [*MODEL_TICKER_KEY, "month"])
        .groupBy(*MODEL_TICKER_KEY)
        .agg(*aggregations)
    )
