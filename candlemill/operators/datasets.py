"""Training datasets: model inputs with next-day targets, split chronologically and scaled per ticker.

Labelled rows contain a key, the model inputs, `close` and `next_close`. Every later step is a window partitioned
by ticker, so building a dataset needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.functions.formulas import derive, comma_separated, to_named_columns
from candlemill.functions.series import TICKER_WINDOW
from candlemill.operators.features import compute_features
from candlemill.operators.keyed import first_rows
from candlemill.operators.skew import repartition_by_ticker
from candlemill.schemas import DAY_KEY, MODEL_INPUTS

TEST_SHARE = 0.2
LATEST_ROWS = 5
# An input whose standard deviation is below this threshold is treated as constant.
MIN_SCALE = 1e-12

CLOSE_TARGET = "target_close_next_day"
DIRECTION_TARGET = "target_direction_next_day"
# A ticker's last row has no next close and counts as not rising.
NEXT_CLOSE_RISES = "if(next_close > close, 1, 0)"


def label_prices(prices: DataFrame) -> DataFrame:
    """Compute labelled rows directly from prices."""
    return compute_features(prices, [*MODEL_INPUTS, "close", "next_close"])


def get_next_closes(prices: DataFrame) -> DataFrame:
    """Return each row's `close` and `next_close`, which is null on a ticker's last row."""
    return prices.selectExpr(
        *DAY_KEY, "close", f"{TICKER_WINDOW.lead('close')} AS next_close"
    )


def label_features(
    features: DataFrame, prices: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Label stored features by inner joining them to the next-day targets on ticker and date.

    This is implemented as a union and an aggregation, which needs one shuffle by ticker that downstream windows
    and model fitting reuse. A join would partition by ticker and date and force another shuffle.
    """
    inputs = features.selectExpr(*DAY_KEY, "true AS has_features", *MODEL_INPUTS)
    combined = prices.select(*DAY_KEY, "close").unionByName(
        inputs, allowMissingColumns=True
    )
    return (
        repartition_by_ticker(combined, n_partitions)
        .groupBy(*DAY_KEY)
        .agg(
            *to_named_columns(
                **{
                    name: f"max({name})"
                    for name in ("close", "has_features", *MODEL_INPUTS)
                }
            )
        )
        .filter("close IS NOT NULL")
        .transform(derive, next_close=TICKER_WINDOW.lead("close"))
        .filter("has_features")
        .drop("has_features")
    )


def split_chronologically(df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Mark each ticker's latest rows 'test' and the rest 'train'. Tickers with fewer than two rows are dropped."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1: {test_share}")
    # Use decimal arithmetic so that 80% of 35 rows is 28, not 27.999...
    n_train = f"greatest(floor(_rows * (1 - {test_share:f}BD)), 1)"
    return (
        derive(
            df,
            _rows=f"count(*) {TICKER_WINDOW.whole}",
            _row_no=TICKER_WINDOW.position(),
        )
        .filter("_rows >= 2")
        .selectExpr(*df.columns, f"if(_row_no <= {n_train}, 'train', 'test') AS split")
    )


def build_regression_dataset(
    labelled: DataFrame, test_share: float = TEST_SHARE
) -> DataFrame:
    """Return rows with all inputs and a next close, split chronologically. `close` is kept as a baseline."""
    df = (
        _filter_complete_rows(labelled)
        .filter("next_close IS NOT NULL")
        .withColumnRenamed("next_close", CLOSE_TARGET)
    )
    return split_chronologically(df, test_share)


def build_direction_dataset(
    labelled: DataFrame, test_share: float = TEST_SHARE
) -> DataFrame:
    """Return rows with all inputs, split chronologically, with balanced class weights on the training rows.

    A ticker is `trainable` if its training rows contain both classes.
    """
    df = derive(
        _filter_complete_rows(labelled), **{DIRECTION_TARGET: NEXT_CLOSE_RISES}
    ).drop("close", "next_close")
    with_counts = derive(
        split_chronologically(df, test_share),
        _train=f"count_if(split = 'train') {TICKER_WINDOW.whole}",
        _rises=f"count_if(split = 'train' AND {DIRECTION_TARGET} = 1) {TICKER_WINDOW.whole}",
    )
    is_trainable = "(_rises > 0 AND _rises < _train)"
    class_size = f"if({DIRECTION_TARGET} = 1, _rises, _train - _rises)"
    return derive(
        with_counts,
        trainable=is_trainable,
        class_weight=f"if({is_trainable} AND split = 'train', _train / (2 * {class_size}), null)",
    ).drop("_train", "_rises")


def with_scaling(dataset: DataFrame) -> DataFrame:
    """Add `<input>_mean`, `_scale`, `_min` and `_max` for every input, computed on the ticker's training rows.

    The scale is the population standard deviation. A constant input gets a scale of 1 and its exact value as mean.
    """
    stats, adjusted_stats = {}, {}
    for name in MODEL_INPUTS:
        for suffix, aggregate in {
            "min": "min",
            "max": "max",
            "mean": "avg",
            "scale": "stddev_pop",
        }.items():
            stats[f"{name}_{suffix}"] = (
                f"{aggregate}(if(split = 'train', {name}, null)) {TICKER_WINDOW.whole}"
            )
        is_constant = f"{name}_min = {name}_max"
        adjusted_stats[f"{name}_mean"] = f"if({is_constant}, {name}_min, {name}_mean)"
        adjusted_stats[f"{name}_scale"] = (
            f"if({is_constant} OR {name}_scale < {MIN_SCALE}, 1D, {name}_scale)"
        )
    return derive(derive(dataset, **stats), **adjusted_stats)


def standardised(name: str) -> str:
    """Return the SQL expression for an input's z-score, using the training statistics from `with_scaling`."""
    return f"(({name} - {name}_mean) / {name}_scale)"


# Aggregates that collect a ticker's scaling parameters into arrays, in MODEL_INPUTS order.
SCALING_AGGREGATES = {
    "means": f"array({comma_separated(f'max({name}_mean)' for name in MODEL_INPUTS)})",
    "scales": f"array({comma_separated(f'max({name}_scale)' for name in MODEL_INPUTS)})",
}


def summarise_input_scaling(dataset: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Summarise the training scaling parameters and the test set's drift from them, per ticker and input."""

    def build_summary_expr(name: str) -> str:
        is_out_of_range = (
            f"{name}_min - {name} > {tolerance} OR {name} - {name}_max > {tolerance}"
        )
        return f"""named_struct(
            'input_name', '{name}', 'mean', max({name}_mean), 'scale', max({name}_scale),
            'test_mean', avg({standardised(name)}), 'n_test_outside', count_if({is_out_of_range})
        )"""

    return (
        with_scaling(dataset)
        .filter("split = 'test'")
        .groupBy("ticker")
        .agg(
            *to_named_columns(
                inputs=f"array({comma_separated(map(build_summary_expr, MODEL_INPUTS))})"
            )
        )
        .selectExpr("ticker", "inline(inputs)")
    )


def get_latest_rows(features: DataFrame, rows: int = LATEST_ROWS) -> DataFrame:
    """Return the model inputs for each ticker's latest `rows` dates, with `recency` 1 for the most recent."""
    if rows < 1:
        raise ValueError(f"rows must be at least 1: {rows}")
    return first_rows(features, ["ticker"], "date DESC", rows, "recency").selectExpr(
        *DAY_KEY, "recency", *(f"double({name}) AS {name}" for name in MODEL_INPUTS)
    )


def _filter_complete_rows(labelled: DataFrame) -> DataFrame:
    complete = labelled.dropna(subset=list(MODEL_INPUTS))
    return derive(complete, **{name: f"double({name})" for name in MODEL_INPUTS})
