import json
from statistics import NormalDist

import numpy as np
import pytest
from candlemill.operators.trends import pivot_tickers
from candlemill.plans.migrations import link_existing_tables
from candlemill.queries import reports
from candlemill.queries.common_sql import DAILY_RETURNS
from candlemill.schemas import PRICES
from tests.support import price_rows, run_sql, to_frame, tuples


def assert_qq_points(points, returns):
    points = points.sort_values("point_no")
    assert points.point_no.tolist() == list(range(1, len(returns) + 1))
    np.testing.assert_array_equal(points.empirical_quantile, np.sort(returns))
    expected = [
        NormalDist().inv_cdf((rank - 0.5) / len(returns)) for rank in points.point_no
    ]
    np.testing.assert_allclose(points.normal_quantile, expected, atol=1e-12)


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_market_qq_points_match_sorted_returns_per_window(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = reports.return_qq_points(spark, data_dir).toPandas()
    returns_sql = f"SELECT return_1d, (SELECT max(date) FROM prices) - date AS age FROM ({DAILY_RETURNS})"
    returns = run_sql(data_dir, returns_sql).to_pandas()
    for label, days in {"full": np.inf, "1m": 30, "3m": 90, "1y": 365}.items():
        assert_qq_points(
            points[points.window_label == label], returns.return_1d[returns.age <= days]
        )


def test_query_prices_sorts_by_request_date_and_ticker(spark, awkward_tables):
    rows = (
        reports.query_prices(spark, awkward_tables)
        .select("request_id", "date", "ticker")
        .collect()
    )
    assert rows == sorted(rows)


def test_pivot_averages_duplicates_and_drops_empty_dates(spark):
    rows = (
        price_rows("A", [1, 2])
        + price_rows("A", [3])
        + price_rows("B", [5])
        + price_rows("C", [7, 8, 9])
    )
    assert tuples(
        pivot_tickers(to_frame(spark, rows, PRICES), "close", ["A", "B"]), "A", "B"
    ) == {(2, 5), (2, None)}
