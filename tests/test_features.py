from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from candlemill.functions import smoothing
from candlemill.functions.formulas import select_layered
from candlemill.functions.series import TICKER_WINDOW
from candlemill.operators.features import compute_features, conform_features
from candlemill.operators.screening import compute_feature_target_correlation
from candlemill.queries.features import FEATURE_FAMILIES
from candlemill.schemas import FEATURE_NAMES, PRICES
from candlemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    business_dates,
    collect_column,
    price_rows,
    random_walk,
    to_frame,
)


def compute_features_from_closes(spark, closes, volumes=None, columns=FEATURE_NAMES):
    rows = price_rows("A", closes, volumes, business_dates(len(closes), "1980-01-02"))
    return (
        compute_features(to_frame(spark, rows, PRICES), columns)
        .toPandas()
        .sort_values("date", ignore_index=True)
    )


def test_each_feature_belongs_to_exactly_one_family():
    assert sorted(
        name for family in FEATURE_FAMILIES.values() for name in family
    ) == sorted(FEATURE_NAMES)
    assert len(FEATURE_NAMES) == 51


def test_ema_and_macd_match_pandas_across_chunks_and_price_crash(spark):
    closes = pd.Series(
        random_walk(3 * smoothing.CHUNK_ROWS - 5, 1, level=2e6)
        + random_walk(5000, 2, level=1e-3)
    )
    actual = compute_features_from_closes(
        spark, closes.tolist(), columns=FEATURE_FAMILIES["ema_macd"]
    )

    def compute_ema(series, span):
        return series.ewm(span=span, adjust=False).mean()

    for span in (5, 10, 20):
        np.testing.assert_allclose(
            actual[f"ema_{span}"], compute_ema(closes, span), rtol=1e-12
        )
    slow_ema = compute_ema(closes, 26)
    macd_line = compute_ema(closes, 12) - slow_ema
    np.testing.assert_allclose(
        actual.macd_line / slow_ema, macd_line / slow_ema, atol=1e-12, rtol=0
    )
    np.testing.assert_allclose(
        actual.macd_signal / slow_ema,
        compute_ema(macd_line, 9) / slow_ema,
        atol=1e-12,
        rtol=0,
    )


@pytest.mark.parametrize("spans", [[200], [2, 3000]])
def test_ema_matches_recursive_definition_for_any_span(spark, spans):
    closes = random_walk(5000, 3)
    base_layer = {
        "move": f"close - {TICKER_WINDOW.lag('close')}",
        "row_no": TICKER_WINDOW.position(),
    }
    layers = [base_layer, *smoothing.build_ema_gap_layers("move", "row_no", spans)]
    prices = to_frame(spark, price_rows("A", closes), PRICES)
    gaps = select_layered(prices, layers, ["date", *map(smoothing.gap, spans)])
    for span in spans:
        expected = list(
            accumulate(closes, lambda ema, close: ema + (close - ema) * 2 / (span + 1))
        )
        np.testing.assert_allclose(
            np.subtract(closes, collect_column(gaps, smoothing.gap(span))),
            expected,
            rtol=1e-11,
        )


def test_ema_rejects_span_below_two():
    with pytest.raises(ValueError, match="spans"):
        smoothing.build_ema_gap_layers("move", "row_no", [1])


def test_constant_series_yields_exact_zeros_and_null_ratios(spark):
    last_row = compute_features_from_closes(spark, [1_234_567.1] * 30, [7] * 30).iloc[
        -1
    ]
    zero_cols = [
        "macd_line",
        "macd_hist",
        "rolling_std_close_20d",
        "bollinger_bandwidth_20d",
        "drawdown",
        "streak_up",
    ]
    assert (
        (last_row[zero_cols] == 0).all()
        and last_row.rsi_14 == 50
        and last_row.ema_20 == 1_234_567.1
    )
    assert last_row[["rolling_sharpe_5d", "volume_zscore_5d"]].isna().all()


def test_features_are_null_only_during_warm_up(spark):
    actual = compute_features_from_closes(spark, list(range(1, 31)))
    warm_up_rows = {
        "ema_20": 0,
        "close_lag_5": 5,
        "rolling_mean_return_5d": 5,
        "rsi_14": 14,
        "max_drawdown_20d": 19,
    }
    assert {name: actual[name].isna().sum() for name in warm_up_rows} == warm_up_rows
    assert actual.streak_up.tolist() == list(range(30)) and set(actual.rsi_14[14:]) == {
        100
    }


def test_infinite_volume_change_is_clipped_when_rare_and_null_when_frequent(spark):
    volumes = [0 if i == 100 else 1000 + i % 13 for i in range(400)]
    changes = compute_features_from_closes(
        spark, [1.0] * 400, volumes, ["volume_change"]
    ).volume_change
    assert changes[101] == pytest.approx(pd.Series(volumes).pct_change().quantile(0.99))
    changes = compute_features_from_closes(
        spark, [1.0] * 9, [0, 0, 5] * 3, ["volume_change"]
    ).volume_change
    assert changes.fillna(9).tolist() == [9, 9, 9, -1, 9, 9, -1, 9, 9]


def test_clipped_negative_return_can_extend_up_streak(spark):
    closes = [100.0 + i - (3 if i == 150 else 0) for i in range(300)]
    assert (
        compute_features_from_closes(
            spark, closes, columns=["streak_up"]
        ).streak_up.iloc[-1]
        == 299
    )


def test_profile_counts_duplicates_and_null_keys_and_has_null_stats_for_empty_features(
    spark,
):
    rows = price_rows("A", [1, 2, 3], [5] * 3) + price_rows(None, [4], [5]) * 2
    rows += [*price_rows("B", [6, 0, 2], [5] * 3), {"ticker": "C"}]
    profile = {
        row.feature_name: row[1:]
        for row in compute_feature_target_correlation(
            to_frame(spark, rows, PRICES)
        ).collect()
    }
    assert profile["close_lag_1"] == pytest.approx(
        (5, 4, 2.6, np.std([1, 2, 4, 6, 0], ddof=1), 1, None)
    )
    assert profile["volume_lag_1"] == (5, 4, 5, 0, 1, None)
    assert profile["sma_20"] == (0, 9, None, None, 0, None)
    assert profile["price_change"][-2:] == pytest.approx(
        (4, np.corrcoef([1, 2, 4, 6], [1, 0.5, 0, -1])[0, 1])
    )


def test_conform_features_is_idempotent(spark, awkward_tables):
    conformed_df = conform_features(
        read_table(spark, awkward_tables, "legacy_features")
    )
    assert_same_rows(conform_features(conformed_df), conformed_df)
