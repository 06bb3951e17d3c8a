"""Compare the training jobs with NumPy reference models fitted on datasets built in SQL."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from candlemill.operators import datasets
from candlemill.operators.features import compute_model_inputs
from candlemill.plans import prediction
from candlemill.queries import models, models_sql
from candlemill.schemas import MODEL_INPUTS
from candlemill.sources.tables import table_path
from tests.support import run_sql, tuples

INPUTS = list(MODEL_INPUTS)
CLOSE = datasets.CLOSE_TARGET
DIRECTION = datasets.DIRECTION_TARGET
TARGET_STATS = [
    "n_rows",
    "target_mean",
    "target_std",
    "target_min",
    "target_max",
    "target_median",
]


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def ready_store(store, awkward_tables):
    store.prices.link(table_path(awkward_tables, "prices"))
    store.features.replace(compute_model_inputs(store.prices.read()))
    return store


def run_sql_by_ticker(data_dir, sql):
    return dict(
        iter(run_sql(data_dir, sql).to_pandas().sort_values("date").groupby("ticker"))
    )


def load_trainable_rows(data_dir):
    return run_sql_by_ticker(
        data_dir, f"SELECT * FROM ({models_sql.DIRECTION_DATASET}) WHERE trainable"
    )


def to_indexed_pandas(df, *index_cols):
    return df.toPandas().set_index(list(index_cols)).sort_index()


def standardize_features(rows, train):
    train = train[INPUTS]
    is_constant = train.nunique() == 1
    scale = train.std(ddof=0)
    centred = rows[INPUTS] - train.mean().mask(is_constant, train.min())
    return (centred / scale.mask(is_constant | (scale < 1e-12), 1)).to_numpy()


def predict_linear(rows, train):
    weights = np.linalg.lstsq(
        standardize_features(train, train),
        train[CLOSE] - train[CLOSE].mean(),
        rcond=1e-10,
    )[0]
    return standardize_features(rows, train) @ weights + train[CLOSE].mean()


def logistic_probabilities(features, train_features, labels, sample_weights, c=1.0):
    design = np.column_stack([train_features, np.ones(len(labels))])
    params = np.zeros(7)
    penalty = np.diag([1 / c] * 6 + [0])
    for _ in range(60):
        probs = 1 / (1 + np.exp(-design @ params))
        hessian = (
            design.T @ (design * (sample_weights * probs * (1 - probs))[:, None])
            + penalty
        )
        params -= 0.5 * np.linalg.solve(
            hessian, design.T @ (sample_weights * (probs - labels)) + penalty @ params
        )
    return 1 / (
        1
        + np.exp(-np.clip((features * params[:-1]).sum(axis=1) + params[-1], -700, 700))
    )


def predict_logistic(rows, train, c=1.0):
    labels = train[DIRECTION].to_numpy()
    sample_weights = train.class_weight.to_numpy()
    return logistic_probabilities(
        standardize_features(rows, train),
        standardize_features(train, train),
        labels,
        sample_weights,
        c,
    )


def target_stats(targets):
    std = 0 if len(targets) > 1 and targets.nunique() == 1 else targets.std()
    return [
        len(targets),
        targets.mean(),
        std,
        targets.min(),
        targets.max(),
        targets.median(),
    ]


def test_linear_predictions_and_metrics(spark, data_dir):
    predictions = to_indexed_pandas(
        models.linear_actual_vs_predicted(spark, data_dir), "ticker", "date"
    )
    metrics = to_indexed_pandas(
        models.train_linear_close(spark, data_dir), "ticker", "split"
    )
    rows_by_ticker = run_sql_by_ticker(data_dir, models_sql.REGRESSION_DATASET)
    assert len(metrics) == 2 * len(rows_by_ticker) and len(predictions) == sum(
        map(len, rows_by_ticker.values())
    )
    for ticker, rows in rows_by_ticker.items():
        tolerance = 1e-8 * rows[CLOSE].max()
        expected_predictions = predict_linear(rows, rows[rows.split == "train"])
        np.testing.assert_allclose(
            predictions.predicted[ticker], expected_predictions, atol=tolerance, rtol=0
        )
        errors = expected_predictions - rows[CLOSE]
        for split, error in errors.mask(errors.abs() < tolerance, 0).groupby(
            rows.split
        ):
            targets = rows[CLOSE][error.index]
            r2 = (
                1 - (error**2).mean() / targets.var(ddof=0)
                if targets.nunique() > 1
                else float(not error.any())
            )
            expected = [
                np.sqrt((error**2).mean()),
                error.abs().mean(),
                r2 if len(error) > 1 else np.nan,
            ]
            actual = metrics.loc[(ticker, split), ["rmse", "mae", "r2", *TARGET_STATS]]
            np.testing.assert_allclose(
                actual.astype(float),
                expected + target_stats(targets),
                rtol=1e-7,
                atol=1e-12,
            )


def test_logistic_metrics(spark, data_dir):
    metrics = to_indexed_pandas(
        models.train_logistic_direction(spark, data_dir), "ticker", "split"
    )
    rows_by_ticker = load_trainable_rows(data_dir)
    assert len(metrics) == 2 * len(rows_by_ticker)
    for ticker, rows in rows_by_ticker.items():
        for split, split_rows in rows.assign(
            chance=predict_logistic(rows, rows[rows.split == "train"])
        ).groupby("split"):
            is_up = split_rows[DIRECTION].to_numpy() == 1
            probs = split_rows.chance.to_numpy()
            predicted_up = probs > 0.5
            true_positives = (is_up & predicted_up).sum()
            concordance = np.sign(probs[is_up][:, None] - probs[~is_up])
            expected = [
                len(is_up),
                is_up.sum(),
                (~is_up).sum(),
                is_up.mean(),
                (is_up == predicted_up).mean(),
            ]
            expected += [
                true_positives / max(predicted_up.sum(), 1),
                true_positives / max(is_up.sum(), 1),
            ]
            expected += [2 * true_positives / max(predicted_up.sum() + is_up.sum(), 1)]
            expected += [(concordance.mean() + 1) / 2 if concordance.size else np.nan]
            np.testing.assert_allclose(
                metrics.loc[(ticker, split)], expected, atol=1e-12
            )


def test_walk_forward_refits_on_earlier_months_only(spark, data_dir):
    actual = to_indexed_pandas(
        models.walk_forward_linear(spark, data_dir), "ticker", "month_start"
    )
    n_months = 0
    dataset_sql = f"SELECT d.*, close FROM ({models_sql.REGRESSION_DATASET}) d JOIN prices USING (ticker, date)"
    for ticker, rows in run_sql_by_ticker(data_dir, dataset_sql).items():
        tolerance = 1e-8 * rows[CLOSE].max()
        for month_start, test in rows.groupby(
            rows.date.map(lambda day: day.replace(day=1))
        ):
            train = rows[rows.date < month_start]
            if len(train) >= 60:
                abs_errors = (predict_linear(test, train) - test[CLOSE]).abs()
                baseline_rmse = np.sqrt(((test.close - test[CLOSE]) ** 2).mean())
                expected = [
                    len(train),
                    len(test),
                    np.sqrt((abs_errors**2).mean()),
                    abs_errors.mean(),
                    baseline_rmse,
                ]
                np.testing.assert_allclose(
                    actual.loc[(ticker, month_start)],
                    expected,
                    rtol=1e-8,
                    atol=tolerance,
                )
                n_months += 1
    assert len(actual) == n_months > 0


def test_tuning_selects_penalty_with_lowest_test_loss(spark, data_dir):
    actual = to_indexed_pandas(
        models.tune_logistic_penalty(spark, data_dir), "ticker", "c"
    )
    rows_by_ticker = load_trainable_rows(data_dir)
    assert len(actual) == 4 * len(rows_by_ticker)
    for ticker, rows in rows_by_ticker.items():
        for c, row in actual.loc[ticker].iterrows():
            probs = np.clip(
                predict_logistic(rows, rows[rows.split == "train"], c), 1e-6, 1 - 1e-6
            )
            losses = (
                -np.log((1 - rows[DIRECTION] - probs).abs()).groupby(rows.split).mean()
            )
            np.testing.assert_allclose(
                [row.train_log_loss, row.test_log_loss],
                losses[["train", "test"]],
                rtol=1e-7,
            )
        losses = actual.test_log_loss[ticker]
        assert losses.index[actual.is_best[ticker]].tolist() == [
            losses.index[losses <= losses.min() + 1e-6].min()
        ]


def test_pooled_model_matches_reference_fit_on_all_tickers(spark, data_dir):
    ticker_groups = run_sql_by_ticker(data_dir, models_sql.DIRECTION_DATASET).values()
    features = np.vstack(
        [
            standardize_features(rows, rows[rows.split == "train"])
            for rows in ticker_groups
        ]
    ).clip(-5, 5)
    rows = pd.concat(ticker_groups)
    is_train = (rows.split == "train").to_numpy()
    expected = logistic_probabilities(
        features[~is_train], features[is_train], rows[DIRECTION].to_numpy()[is_train], 1
    )
    actual = to_indexed_pandas(
        models.pooled_direction_model(spark, data_dir), "ticker", "date"
    )
    assert actual.actual_up.tolist() == rows[DIRECTION][~is_train].tolist()
    np.testing.assert_allclose(actual.up_probability, expected, atol=1e-11)


def test_saved_models_score_latest_feature_rows(spark, data_dir):
    actual = to_indexed_pandas(
        models.train_then_predict(spark, data_dir), "ticker", "date"
    )
    regression_data = run_sql_by_ticker(data_dir, models_sql.REGRESSION_DATASET)
    direction_data = load_trainable_rows(data_dir)
    assert (
        set(actual.index.unique("ticker"))
        == regression_data.keys() & direction_data.keys()
    )
    for ticker, rows in run_sql_by_ticker(
        data_dir, models_sql.LATEST_FEATURE_ROWS
    ).items():
        if ticker in actual.index:
            predicted_close = predict_linear(
                rows, regression_data[ticker].query("split == 'train'")
            )
            probs = predict_logistic(
                rows, direction_data[ticker].query("split == 'train'")
            )
            expected = np.column_stack(
                [predicted_close, np.where(np.isnan(probs), np.nan, probs > 0.5), probs]
            )
            np.testing.assert_allclose(
                actual.loc[ticker], expected, rtol=1e-8, atol=1e-10
            )


def assert_close_price_metrics(metrics, data_dir):
    rows_by_ticker = run_sql_by_ticker(data_dir, models_sql.REGRESSION_DATASET)
    assert (
        len(metrics) == 2 * len(rows_by_ticker) and (metrics.mae <= metrics.rmse).all()
    )
    for (ticker, split), row in metrics.iterrows():
        targets = rows_by_ticker[ticker].query("split == @split")[CLOSE]
        np.testing.assert_allclose(
            row[TARGET_STATS].astype(float), target_stats(targets), rtol=1e-9
        )


def test_boosted_trees_fit_training_data(spark, data_dir):
    metrics = to_indexed_pandas(
        models.train_boosted_close(spark, data_dir), "ticker", "split"
    )
    assert_close_price_metrics(metrics, data_dir)
    assert (
        metrics.query("split == 'train' and n_rows >= 50 and target_std > 0").r2.min()
        >= 0.95
    )


def test_neural_regressors_stop_early_with_low_test_error(spark, data_dir):
    metrics = to_indexed_pandas(
        models.train_neural_close(spark, data_dir), "ticker", "split"
    )
    assert_close_price_metrics(metrics, data_dir)
    assert (metrics.epochs_run == np.minimum(200, metrics.best_epoch + 10)).all()
    assert (metrics.r2.notna() == (metrics.target_std > 0)).all()
    assert metrics.query("split == 'test'").eval("rmse / target_mean").median() < 0.1


def test_neural_classifiers_beat_random_baseline_on_training_data(spark, medium_tables):
    metrics = to_indexed_pandas(
        models.train_neural_direction(spark, medium_tables), "ticker", "split"
    )
    positives = (
        pd.concat(load_trainable_rows(medium_tables).values())
        .groupby(["ticker", "split"])[DIRECTION]
        .sum()
    )
    assert metrics.positives.to_dict() == positives.to_dict()
    assert (metrics.epochs_run == np.minimum(100, metrics.best_epoch + 10)).all()
    assert metrics.query("split == 'train'").roc_auc.mean() > 0.52


def test_missing_or_malformed_model_store_is_rejected(ready_store, awkward_tables):
    with pytest.raises(prediction.ModelStoreError, match="no models"):
        prediction.predict_from_store(ready_store)
    ready_store.models.link(table_path(awkward_tables, "prices"))
    with pytest.raises(prediction.ModelStoreError, match="not models"):
        prediction.predict_from_store(ready_store)


def test_unscored_tickers_are_reported(ready_store, awkward_tables):
    ready_store.models.link(table_path(awkward_tables, "stored_models"))
    assert tuples(prediction.predict_from_store(ready_store, rows=2), "ticker") == {
        ("A",),
        ("ZEROS",),
    }
    assert tuples(ready_store.report("predictions").current().read("unscored")) >= {
        ("ABSENT", False, "ok", "ok"),
        ("a", True, "ok", "bad_number"),
        ("ONE", True, "no_model", "missing"),
        ("FLAT", True, "missing", "missing"),
    }
    with pytest.raises(ValueError, match="at least 1"):
        prediction.predict_from_store(ready_store, rows=0)


@pytest.mark.parametrize(
    "rows, share, n_train", [(2, 0.2, 1), (35, 0.2, 28), (10, 0.7, 3), (3, 0.99, 1)]
)
def test_chronological_split_keeps_train_and_test_non_empty(
    spark, rows, share, n_train
):
    dates_df = spark.range(rows).selectExpr(
        "'A' AS ticker", "date_add(DATE '2024-01-01', int(id)) AS date"
    )
    splits = [
        row.split
        for row in datasets.split_chronologically(dates_df, share)
        .orderBy("date")
        .collect()
    ]
    assert splits == ["train"] * n_train + ["test"] * (rows - n_train)
