import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from candlemill.operators import feed, peers
from candlemill.operators.trends import compute_daily_returns
from candlemill.queries import ingest, market
from candlemill.queries.common_sql import DAILY_RETURNS
from candlemill.queries.ingest_sql import FEED_CARDINALITY
from candlemill.queries.market_sql import BEST_PEERS
from candlemill.schemas import PRICES
from candlemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    business_dates,
    price_rows,
    run_sql,
    to_frame,
)

parametrize_table_sets = pytest.mark.parametrize(
    "tables", ["medium_tables", "awkward_tables"]
)


def prices_from_returns(spark, returns: pd.DataFrame):
    """Build prices from a date-by-ticker returns matrix. Each ticker starts one row before its first return."""
    dates, rows = business_dates(len(returns) + 1), []
    for ticker in returns:
        ticker_returns = returns[ticker].dropna()
        closes = np.cumprod([100, *(1 + ticker_returns)])
        rows += price_rows(
            ticker, closes, dates=dates[ticker_returns.index[0] :][: len(closes)]
        )
    return to_frame(spark, rows, PRICES)


@parametrize_table_sets
def test_approx_peers_are_exact_for_small_market(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        market.approx_correlated_peers(spark, data_dir), run_sql(data_dir, BEST_PEERS)
    )


def test_approx_peers_have_high_recall_for_large_market(spark):
    rng, n_tickers = np.random.default_rng(2), 900
    market_factor, sector_factors, peer_factors, noise = (
        rng.normal(size=(240, n)) for n in (1, 20, n_tickers // 3, n_tickers)
    )
    ticker_ids = np.arange(n_tickers)
    pct_returns = market_factor * rng.random(n_tickers) + sector_factors[
        :, ticker_ids // 3 % 20
    ] * rng.random(n_tickers)
    pct_returns += np.where(
        ticker_ids < n_tickers // 3,
        peer_factors[:, ticker_ids // 3] + 0.35 * noise,
        noise,
    )
    pct_returns[np.arange(240)[:, None] < rng.choice([0, 0, 0, 40, 120], n_tickers)] = (
        np.nan
    )
    returns = pd.DataFrame(pct_returns / 100, columns=[f"T{i:03d}" for i in ticker_ids])
    exact_corr = (
        returns.corr(min_periods=60).mask(np.eye(n_tickers, dtype=bool)).stack()
    )
    exact_top_k = exact_corr.groupby(level=0, group_keys=False).nlargest(5)

    prices = prices_from_returns(spark, returns)
    actual = peers.find_approx_peers(prices, block=32).toArrow()
    assert_same_rows(
        peers.find_approx_peers(prices.repartition(3), block=32), actual, tolerance=0
    )
    actual = actual.to_pandas().set_index(["ticker", "peer"]).correlation
    np.testing.assert_allclose(actual, exact_corr[actual.index], atol=1e-9)
    assert actual.groupby(level=0).size().max() == 5
    assert 0.9 * exact_top_k.sum() <= actual.sum() < exact_top_k.sum()
    assert exact_top_k[exact_top_k >= 0.8].index.isin(actual.index).mean() >= 0.95


@parametrize_table_sets
def test_market_factor_matches_leading_singular_vector(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recent_returns_sql = f"SELECT * FROM ({DAILY_RETURNS}) WHERE date >= (SELECT max(date) FROM prices) - 365"
    matrix = (
        run_sql(data_dir, recent_returns_sql)
        .to_pandas()
        .pivot(index="date", columns="ticker", values="return_1d")
    )
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.nunique() > 1)]
    _, singular_values, vt = np.linalg.svd(
        ((matrix - matrix.mean()) / matrix.std(ddof=0)).fillna(0)
    )

    actual = market.market_factor(spark, data_dir).toPandas().sort_values("ticker")
    assert dict(zip(actual.ticker, actual.n_returns)) == matrix.count().to_dict()
    np.testing.assert_allclose(actual.loading, vt[0] * np.sign(vt[0].sum()), atol=1e-9)
    np.testing.assert_allclose(
        actual.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
    )


@parametrize_table_sets
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns_sql = f"SELECT unnest([strftime(date, '%Y-%m'), 'all']) AS period, return_1d FROM ({DAILY_RETURNS})"
    returns_by_period = dict(
        iter(run_sql(data_dir, returns_sql).to_pandas().groupby("period").return_1d)
    )
    actual = (
        market.approx_return_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("percent")
    )
    assert len(actual) == 7 * len(returns_by_period)
    assert actual.groupby("period").estimate.is_monotonic_increasing.all()
    for period, percent, count, estimate in actual.itertuples(index=False):
        values = returns_by_period[period]
        assert count == len(values) and values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


@parametrize_table_sets
def test_approx_cardinality_is_within_tolerance_and_ignores_duplicates(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, FEED_CARDINALITY).to_pandas()
    approx_df = ingest.approx_feed_cardinality(spark, data_dir)
    actual = approx_df.orderBy("period").toPandas()
    assert actual[["period", "n_rows"]].equals(expected[["period", "n_rows"]])
    for column in ("distinct_tickers", "distinct_bars"):
        assert (
            (actual[column] - expected[column]).abs()
            <= np.maximum(0.05 * expected[column], 2)
        ).all()

    raw_bars = read_table(spark, data_dir, "raw_bars")
    for variant_df in (
        raw_bars.union(raw_bars).repartition(5),
        raw_bars.orderBy("volume").coalesce(1),
    ):
        assert_same_rows(
            feed.estimate_cardinality(variant_df).drop("n_rows"),
            approx_df.drop("n_rows"),
        )
