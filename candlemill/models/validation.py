"""Out-of-sample evaluation: monthly walk-forward validation and grid search over regularisation strength."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from candlemill.functions.formulas import derive, comma_separated, to_named_columns
from candlemill.functions.series import TICKER_WINDOW
from candlemill.models import linear
from candlemill.models.fitting import NOISE_SHARE, fit_logistic_ticker, pack_dataset
from candlemill.models.per_ticker import Arrays, map_tickers, pack, unpack
from candlemill.operators.datasets import CLOSE_TARGET, MIN_SCALE
from candlemill.operators.metrics import above_noise, mae, rmse
from candlemill.schemas import COEFFICIENTS, DOUBLES, MODEL_INPUTS, struct

MIN_TRAIN_ROWS = 60
PENALTY_GRID = (0.01, 0.1, 1.0, 10.0)
# Epsilon for clipping probabilities away from 0 and 1, and the tolerance for treating log losses as tied.
LOG_LOSS_MARGIN = 1e-6


def evaluate_walk_forward(
    dataset: DataFrame, min_train_rows: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Return error metrics per ticker and month for a linear model fitted on all of the ticker's earlier rows."""

    def predict_months(ticker_data: Arrays) -> dict[str, object]:
        fold_starts = np.flatnonzero(np.diff(ticker_data["months"])) + 1
        fold_starts = fold_starts[fold_starts >= min_train_rows]
        return {
            "outputs": linear.predict_expanding(
                ticker_data["inputs"], ticker_data["targets"], fold_starts, MIN_SCALE
            )
        }

    row_exprs = {
        "inputs": f"array({comma_separated(MODEL_INPUTS)})",
        "targets": CLOSE_TARGET,
        "closes": "close",
        "months": "year(date) * 12 + month(date)",
    }
    predictions = map_tickers(
        pack(dataset, row_exprs, noise=f"{NOISE_SHARE} * max({CLOSE_TARGET})"),
        lambda batch: [*map(predict_months, batch)],
        ["inputs", "targets", "months"],
        struct(outputs=DOUBLES),
    )
    error = above_noise("predicted - actual", "noise")
    baseline_error = above_noise("close - actual", "noise")
    return (
        unpack(
            predictions,
            ["ticker", "noise"],
            actual="targets",
            close="closes",
            predicted="outputs",
        )
        .groupBy("ticker", *to_named_columns(month_start="trunc(date, 'month')"))
        .agg(
            *to_named_columns(
                n_test="count(*)",
                rmse=rmse(error),
                mae=mae(error),
                baseline_rmse=rmse(baseline_error),
            )
        )
        .transform(derive, date="month_start")
        .transform(derive, n_train=f"{TICKER_WINDOW.running('sum', 'n_test')} - n_test")
        .filter(f"n_train >= {min_train_rows}")
        .selectExpr(
            "ticker", "month_start", "n_train", "n_test", "rmse", "mae", "baseline_rmse"
        )
    )


def compare_penalties(
    dataset: DataFrame, grid: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Fit a logistic `model` for each ticker and `c` in `grid`, and return it with its mean train and test log loss.

    `is_best` marks the lowest test loss, with ties going to the smallest `c` (the strongest regularisation).
    """

    def build_log_loss_expr(is_train: str) -> str:
        true_class_prob = "if(row.targets = 1, row.outputs, 1 - row.outputs)"
        loss = f"-ln(least(greatest({true_class_prob}, {LOG_LOSS_MARGIN}), 1 - {LOG_LOSS_MARGIN}))"
        split_rows = f"filter(arrays_zip(is_train, targets, outputs), row -> row.is_train = {is_train})"
        split_size = f"size(filter(is_train, flag -> flag = {is_train}))"
        return f"aggregate({split_rows}, 0D, (total, row) -> total + {loss}) / {split_size}"

    packed = pack_dataset(dataset.filter("trainable"))
    models = map_tickers(
        packed.selectExpr(
            "*", f"explode(array({comma_separated(f'{c}D' for c in grid)})) AS c"
        ),
        lambda batch: [
            fit_logistic_ticker(ticker_data, ticker_data["c"]) for ticker_data in batch
        ],
        ["inputs", "targets", "is_train", "class_weights", "c"],
        struct(COEFFICIENTS, outputs=DOUBLES),
    )
    losses = models.selectExpr(
        "ticker",
        "c",
        "struct(means, scales, weights, intercept) AS model",
        f"{build_log_loss_expr('true')} AS train_log_loss",
        f"{build_log_loss_expr('false')} AS test_log_loss",
    )
    has_min_loss = (
        f"test_log_loss - min(test_log_loss) {TICKER_WINDOW.whole} <= {LOG_LOSS_MARGIN}"
    )
    return derive(
        derive(losses, is_best=has_min_loss),
        is_best=f"c = min(if(is_best, c, null)) {TICKER_WINDOW.whole}",
    )
