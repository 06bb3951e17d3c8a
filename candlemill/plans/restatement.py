"""Back-adjust stored prices for later splits and dividends, so new bars do not introduce artificial price jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.formulas import derive, finite_or_null
from candlemill.functions.series import TICKER_WINDOW
from candlemill.operators import actions
from candlemill.operators.bars import round_volume
from candlemill.operators.constraints import MEETS_CONSTRAINTS
from candlemill.schemas import PRICE_COLUMNS
from candlemill.storage.reports import ReportVersion
from candlemill.storage.scratch import materialise, tidying_up
from candlemill.storage.store import Store


@tidying_up()
def readjust_prices(store: Store, raw_bars: DataFrame) -> DataFrame:
    """Apply the feed's unapplied corporate actions dated after each ticker's last stored row.

    Returns all stored rows as restated by this call, with unrounded volumes, `factor` and `n_actions`.

    Applying adjustment factors is not idempotent, so the restated rows are staged in the 'restatement' report and then
    upserted into the price table. An interrupted job completes that upsert on restart. The report also lists `skipped`
    dividends and `refused` tickers, which are left unchanged because a restated value would violate the constraints.
    """
    report = store.report("restatement")
    applied_actions = store.applied_actions

    def exclude_applied(candidate_actions: DataFrame) -> DataFrame:
        return candidate_actions.join(
            applied_actions.read(), applied_actions.key, "left_anti"
        )

    if (
        report.exists()
        and not exclude_applied(report.current().read("actions")).isEmpty()
    ):
        _apply_restatement(store, report.current())
    prices = store.prices.read()
    pending_actions = materialise(
        exclude_applied(actions.get_pending_actions(raw_bars, prices))
    )
    with report.publish() as report_version:
        report_version.write("skipped", pending_actions.filter("multiplier IS NULL"))
        restated = actions.restate_prices(
            prices,
            report_version.write(
                "factors", actions.compute_adjustment_factors(pending_actions)
            ),
        )
        storage_exprs = {name: finite_or_null(name) for name in PRICE_COLUMNS} | {
            "volume": round_volume("volume")
        }
        adjusted_rows = derive(restated.filter("n_actions > 0"), **storage_exprs)
        adjusted_rows = report_version.write(
            "rows",
            derive(
                adjusted_rows, fits=f"every({MEETS_CONSTRAINTS}) {TICKER_WINDOW.whole}"
            ),
        )
        rejected_tickers = report_version.write(
            "refused", adjusted_rows.filter("NOT fits").select("ticker").distinct()
        )
        report_version.write(
            "actions",
            pending_actions.filter("multiplier IS NOT NULL").join(
                rejected_tickers, "ticker", "left_anti"
            ),
        )
    _apply_restatement(store, report_version)
    return restated.drop("timestamp_utc")


def _apply_restatement(store: Store, report_version: ReportVersion) -> None:
    store.prices.upsert(report_version.read("rows").filter("fits"))
    store.applied_actions.upsert(report_version.read("actions"))
