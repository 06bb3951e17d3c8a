"""Select price rows for report requests and parse their trailing windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit

from candlemill.functions.formulas import derive, comma_separated, to_named_columns
from candlemill.functions.series import SeriesWindow
from candlemill.operators.skew import HotKeys, estimate_partition_count
from candlemill.schemas import BAR_NUMERIC_COLUMNS, DAY_KEY

DEFAULT_TICKER = "ZQUVOX"
FULL_WINDOW = "full"
# Trailing window lengths in days, used when a request does not specify its own.
DEFAULT_WINDOWS = {"1m": 30, "3m": 90, "1y": 365}

# Each request fans out to its ticker's history, which can be many times longer than usual for a hot ticker.
HOT_TICKER_SENSITIVITY = 8

_WINDOW_SPEC_PATTERN = r"\A\s*([^:\s][^:]*?)\s*:\s*([+-]?[0-9]{1,5})\s*\z"


def _window_struct_sql(label: str, days: object) -> str:
    return f"named_struct('window_label', {label}, 'days', int({days}))"


_FULL_WINDOW_SQL = _window_struct_sql(repr(FULL_WINDOW), "null")
_DEFAULT_WINDOWS_SQL = comma_separated(
    _window_struct_sql(repr(label), days) for label, days in DEFAULT_WINDOWS.items()
)


class Selector:
    """Joins requests to their matching prices, salting hot tickers to mitigate skew.

    Unrequested tickers are filtered out first, before any shuffle if there are few requests.
    `series` partitions by ticker and request, so windows and aggregations over it need no additional shuffle.
    """

    def __init__(
        self,
        requests: DataFrame,
        prices: DataFrame,
        default_ticker: str = DEFAULT_TICKER,
    ):
        self.requests = requests
        self._default_ticker = default_ticker
        requested_tickers = self._per_ticker(requests).select("ticker")
        self._prices = prices.selectExpr(*DAY_KEY, *BAR_NUMERIC_COLUMNS).join(
            requested_tickers.distinct(), "ticker", "left_semi"
        )
        self._popular = HotKeys(
            requested_tickers, ["ticker"], sensitivity=HOT_TICKER_SENSITIVITY
        )
        self.series = SeriesWindow((*self._popular.join_keys, "request_id"))

    def rows(
        self,
        per_request: DataFrame | None = None,
        prepare: Callable[[DataFrame, SeriesWindow], DataFrame] | None = None,
    ) -> DataFrame:
        """Return one row per request and matching price row.

        Both options are applied before the join fans out. `per_request` is joined to the requests, which avoids
        reshuffling the selected rows for that join. `prepare` adds columns to the price histories, so they are
        computed once for the many requests that share them.
        """
        requests = (
            self.requests
            if per_request is None
            else self.requests.join(per_request, "request_id")
        )
        join_keys = self._popular.join_keys
        num_partitions = estimate_partition_count(self.requests, self._prices)
        ticker_requests, prices = (
            df.repartition(num_partitions, *join_keys)
            for df in self._popular.salt(
                self._per_ticker(requests), self._prices, spread_by="request_id"
            )
        )
        histories = (
            prices if prepare is None else prepare(prices, SeriesWindow(join_keys))
        )
        in_range = (
            "date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)"
        )
        return ticker_requests.hint("merge").join(histories, join_keys).filter(in_range)

    def _per_ticker(self, requests: DataFrame) -> DataFrame:
        default_tickers = array(lit(self._default_ticker))
        tickers = coalesce(
            expr("if(size(tickers) > 0, array_distinct(tickers), null)"),
            default_tickers,
        )
        return (
            requests.withColumn("ticker", explode(tickers))
            .drop("tickers")
            .filter("ticker IS NOT NULL")
        )


def query_prices(
    requests: DataFrame, prices: DataFrame, default_ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Return the stored prices matching each request, ordered by request, date and ticker."""
    selected_prices = Selector(requests, prices, default_ticker).rows()
    return selected_prices.selectExpr(
        "request_id", *DAY_KEY, *BAR_NUMERIC_COLUMNS
    ).orderBy("request_id", "date", "ticker")


def parse_report_windows(requests: DataFrame) -> DataFrame:
    """Parse each request's `label:days,label:days` spec, falling back to the defaults, and add the full window.

    Malformed entries are skipped, and duplicate labels keep their last entry. Null `days` means unbounded.
    """
    label, days = (
        f"regexp_extract(piece, r'{_WINDOW_SPEC_PATTERN}', {group})" for group in (1, 2)
    )
    valid_entries = f"filter(split(window_spec, ','), piece -> piece RLIKE r'{_WINDOW_SPEC_PATTERN}')"
    windows = f"concat(array({_FULL_WINDOW_SQL}), if(size(named) > 0, named, array({_DEFAULT_WINDOWS_SQL})))"
    return (
        derive(
            requests,
            named=f"transform({valid_entries}, piece -> {_window_struct_sql(label, days)})",
        )
        .selectExpr("request_id", f"posexplode({windows}) AS (position, piece)")
        .selectExpr("request_id", "position", "piece.*")
        .groupBy("request_id", "window_label")
        .agg(*to_named_columns(days="max_by(days, position)"))
    )


def parse_window_arrays(requests: DataFrame) -> DataFrame:
    """Collect `parse_report_windows` into one `windows` array per request, bounded in size by the spec's length."""
    return (
        parse_report_windows(requests)
        .groupBy("request_id")
        .agg(*to_named_columns(windows="collect_list(struct(window_label, days))"))
    )


def explode_windows(df: DataFrame) -> DataFrame:
    """Emit each row with a `window_label` for each of its `windows` that contains it. Windows end at `latest_date`."""
    exploded = df.selectExpr("*", "inline(windows)")
    return exploded.filter("days IS NULL OR datediff(latest_date, date) <= days").drop(
        "windows", "days"
    )


def explode_default_windows(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Apply `explode_windows` with the full and default windows, ending at the latest date across all `prices`."""
    windows = expr(f"array({_FULL_WINDOW_SQL}, {_DEFAULT_WINDOWS_SQL})")
    return explode_windows(
        df.withColumns({"windows": windows, "latest_date": get_latest_date(prices)})
    )


def get_latest_date(prices: DataFrame) -> Column:
    """Return the latest date in `prices` as a scalar subquery."""
    return prices.selectExpr("max(date)").scalar()
