"""The market factor: the first principal component of daily returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.formulas import to_named_columns
from candlemill.operators.correlation import LOOKBACK_DAYS, recent_series
from candlemill.operators.tiles import to_matrix, z_scores

_WINDOW_DAYS = LOOKBACK_DAYS + 1


def compute_market_factor(prices: DataFrame) -> DataFrame:
    """Compute each ticker's loading on the first principal component of the trailing year's standardised returns.

    The date-by-ticker matrix is wide but has at most 366 rows. Its day-by-day Gram matrix is a sum over
    tickers, so tasks compute partial sums and only that fixed-size matrix is decomposed on the driver. A ticker's
    loading then comes from its dot product with the leading eigenvector.
    """
    series = recent_series(prices)
    gram, day_totals = _compute_day_moments(series)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_eigenvalue, factor, total_variance = (
        eigenvalues[-1],
        eigenvectors[:, -1].copy(),
        gram.trace(),
    )
    if factor @ day_totals < 0:
        factor = -factor

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "n_returns": batch["days"].value_lengths().cast(pa.int64()),
                    "loading": z_scores(to_matrix(batch, _WINDOW_DAYS))
                    @ factor
                    / np.sqrt(top_eigenvalue),
                    "explained_share": np.full(
                        batch.num_rows, top_eigenvalue / total_variance
                    ),
                }
            )

    return series.mapInArrow(
        compute_loadings,
        "ticker string, n_returns bigint, loading double, explained_share double",
    )


def _compute_day_moments(series: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the day-by-day Gram matrix of z-scores and the per-day z-score totals, both summed over tickers."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_WINDOW_DAYS + 1, _WINDOW_DAYS))
        for batch in batches:
            matrix = z_scores(to_matrix(batch, _WINDOW_DAYS))
            sums += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.ravel()[nonzero_indices]}
        )

    partial_sums = series.select("days", "returns").mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(*to_named_columns(value="sum(value)"))
        .toArrow()
    )
    moments = np.zeros((_WINDOW_DAYS + 1, _WINDOW_DAYS))
    moments.flat[np.asarray(totals["cell"])] = np.asarray(totals["value"])
    return moments[:-1], moments[-1]
