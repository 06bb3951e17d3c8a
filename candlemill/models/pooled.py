"""A logistic direction model pooled across all tickers, fitted with full-table aggregations."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row

from candlemill.functions.formulas import (
    derive,
    comma_separated,
    to_named_columns,
    sigmoid,
)
from candlemill.models import logistic
from candlemill.models.linear import Coefficients
from candlemill.operators.datasets import (
    DIRECTION_TARGET,
    SCALING_AGGREGATES,
    standardised,
    with_scaling,
)
from candlemill.schemas import DAY_KEY, MODEL_INPUTS

# Clip standardised inputs to this magnitude so that no single ticker's outliers dominate the pooled model.
INPUT_CLIP_LIMIT = 5


def build_pooled_dataset(dataset: DataFrame) -> DataFrame:
    """Build a direction dataset with inputs standardised per ticker and clipped, so tickers are comparable."""
    return with_scaling(dataset).selectExpr(
        *DAY_KEY,
        "split",
        f"{DIRECTION_TARGET} AS actual_up",
        *(
            f"least(greatest({standardised(name)}, -{INPUT_CLIP_LIMIT}), {INPUT_CLIP_LIMIT}) AS {name}"
            for name in MODEL_INPUTS
        ),
        *(f"{name}_{stat}" for name in MODEL_INPUTS for stat in ("mean", "scale")),
    )


def get_ticker_scaling(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("ticker").agg(*to_named_columns(**SCALING_AGGREGATES))


def fit_pooled(dataset: DataFrame) -> Coefficients | None:
    """Fit the pooled model on the train split, or return None if that split does not contain both classes.

    Each Newton step is one scan that computes 36 sums, and convergence takes about four steps, so `dataset`
    should be materialised.
    """
    train = dataset.filter("split = 'train'")
    if not train.selectExpr("min(actual_up) < max(actual_up)").first()[0]:
        return None
    return logistic.minimise(partial(_compute_derivatives, train), len(MODEL_INPUTS))


def predict_pooled(dataset: DataFrame, model: Coefficients | None) -> DataFrame:
    """Predict each row's probability of a price increase. Return an empty DataFrame if `model` is None."""
    score_expr = (
        "double(null)"
        if model is None
        else _build_score_expr(np.append(model.weights, model.intercept))
    )
    scored = dataset.selectExpr(
        *DAY_KEY, "actual_up", f"{sigmoid(score_expr)} AS up_probability"
    )
    return scored.limit(0) if model is None else scored


def score_with_saved_model(
    raw_inputs: DataFrame, model: Row, scaling: DataFrame
) -> DataFrame:
    """Score unscaled inputs. Predictions are null for rows with a null input or a ticker not seen in training."""
    scale_exprs = {
        name: f"({name} - means[{index}]) / scales[{index}]"
        for index, name in enumerate(MODEL_INPUTS)
    }
    clip_exprs = {
        name: f"signum({name}) * least(abs({name}), {model.input_limit})"
        for name in MODEL_INPUTS
    }
    inputs = derive(
        derive(raw_inputs.join(scaling, "ticker", "left"), **scale_exprs), **clip_exprs
    )
    return derive(
        inputs, log_odds=_build_score_expr(np.append(model.weights, model.intercept))
    ).selectExpr(
        *DAY_KEY,
        "int(log_odds > 0) AS predicted_up",
        f"{sigmoid('log_odds')} AS predicted_up_probability",
    )


def _build_score_expr(parameters: np.ndarray) -> str:
    return " + ".join(
        f"{value!r}D * {name}"
        for value, name in zip(parameters.tolist(), (*MODEL_INPUTS, "1"))
    )


def _compute_derivatives(
    train: DataFrame, parameters: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    terms = (*MODEL_INPUTS, "1")
    upper_idx = np.triu_indices(len(terms))
    scored = derive(
        derive(train, score=_build_score_expr(parameters)), chance=sigmoid("score")
    )
    sums = scored.selectExpr(
        "sum(greatest(score, 0D) + log1p(exp(-abs(score))) - actual_up * score)",
        f"array({comma_separated(f'sum((chance - actual_up) * {term})' for term in terms)})",
        f"array({comma_separated(f'sum(chance * (1 - chance) * {terms[i]} * {terms[j]})' for i, j in zip(*upper_idx))})",
    ).first()
    hessian = np.zeros((len(terms), len(terms)))
    hessian[upper_idx] = hessian.T[upper_idx] = sums[2]
    return sums[0], np.array(sums[1]), hessian
