"""All vendors, URLs and responses in these tests are synthetic."""

import io
import json
import urllib.error
import urllib.request
from datetime import date, datetime

import pytest
from candlemill.queries.ingest import download_vendor_bars
from candlemill.queries.ingest_sql import DOWNLOADED_BARS
from candlemill.schemas import BAR_FILES, INGEST_RUNS, VENDOR_ANSWERS
from candlemill.sources.exports import conform_export, read_export
from candlemill.sources.settings import Settings
from tests.support import assert_same_rows, collect_column, run_sql, tuples


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_exports_are_normalised_in_every_format(spark, tmp_path, file_format):
    date_expr = "explode(array('2024-03-10 02:30:00', '2024-01-02 19:00:00-05:00', '2024-01-04', 'never')) AS Date"
    export_df = spark.range(1).selectExpr(
        date_expr,
        "1 AS Open",
        "2 AS HIGH",
        "'x' AS low",
        "4 AS Close",
        "9 AS Dividends",
    )
    export_df.write.format(file_format).option("header", True).save(
        str(tmp_path / "export")
    )
    assert tuples(
        read_export(spark, str(tmp_path / "export"), file_format, ticker="A")
    ) == {
        ("A", timestamp, 1, 2, None, 4, 4, 0)
        for timestamp in (
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 1, 3),
            datetime(2024, 1, 4),
            None,
        )
    }


def test_conform_export_rejects_missing_required_column(spark):
    with pytest.raises(ValueError, match="high"):
        conform_export(
            spark.sql(
                "SELECT 'A' AS ticker, '2024-01-02' AS date, 1 AS open, 1 AS low, 1 AS close"
            )
        )


def test_downloaded_bars_match_sql_and_have_increasing_ids(spark, medium_tables):
    bars_df = download_vendor_bars(spark, medium_tables)
    assert_same_rows(bars_df.drop("bar_id"), run_sql(medium_tables, DOWNLOADED_BARS))
    bar_ids = collect_column(bars_df, "bar_id", "run_id", "ticker", "line_no")
    assert bar_ids == sorted(set(bar_ids))


@pytest.mark.parametrize(
    "section, problem",
    [
        ({"tickers": []}, "at least one ticker"),
        ({"tickers": ["A"], "start_date": "2024-03-01"}, "earlier"),
    ],
)
def test_invalid_settings_are_rejected(spark, tmp_path, section, problem):
    (tmp_path / "settings.json").write_text(json.dumps({"ingest": section}))
    with pytest.raises(ValueError, match=problem):
        Settings.load(
            str(tmp_path / "settings.json"), now=datetime(2024, 3, 1, 6)
        ).runs(spark)
