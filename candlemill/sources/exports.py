"""Read bulk vendor exports: Parquet, ORC, JSON or CSV files with a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import TimestampType

from candlemill.functions.formulas import finite_or_null
from candlemill.schemas import BAR_NUMERIC_COLUMNS
from candlemill.sources.vendor_text import REQUIRED_COLUMNS

TIME_COLUMNS = ("date", "datetime")


def read_export(
    spark: SparkSession, path: str, file_format: str, ticker: str | None = None
) -> DataFrame:
    """Read a vendor export as bars. Pass `ticker` for files that have no ticker column."""
    df = spark.read.format(file_format).option("header", True).load(path)
    return conform_export(
        df if ticker is None else df.withColumn("ticker", lit(ticker))
    )


def conform_export(df: DataFrame) -> DataFrame:
    """Normalise column name case and spacing, and return typed bars with `ticker` and `bar_time_utc`.

    Timezone-naive timestamps are treated as UTC. An absent `adj_close` column defaults to `close`, and `volume` to 0.
    Other columns, such as dividends and splits, are dropped, as the adjusted close already reflects them.
    """
    df = df.toDF(*(name.lower().replace(" ", "_") for name in df.columns))
    time_column = next(
        (name for name in TIME_COLUMNS if name in df.columns), TIME_COLUMNS[0]
    )
    missing_columns = [
        name
        for name in ("ticker", time_column, *REQUIRED_COLUMNS)
        if name not in df.columns
    ]
    if missing_columns:
        raise ValueError(f"the export lacks the columns {missing_columns}")

    is_timestamp_ltz = isinstance(df.schema[time_column].dataType, TimestampType)
    has_timezone = (
        "true"
        if is_timestamp_ltz
        else rf"string({time_column}) RLIKE r':.*(Z|[+-][0-9:]+)\z'"
    )
    utc_timestamp = f"timestampadd(MICROSECOND, unix_micros(try_cast({time_column} AS timestamp)), TIMESTAMP_NTZ '1970-01-01')"
    defaults = {"adj_close": "close", "volume": "0"}
    source_exprs = {
        name: name if name in df.columns else defaults[name]
        for name in BAR_NUMERIC_COLUMNS
    }
    return df.selectExpr(
        "string(ticker) AS ticker",
        f"if({has_timezone}, {utc_timestamp}, try_cast({time_column} AS timestamp_ntz)) AS bar_time_utc",
        *(
            f"{finite_or_null(f'try_cast({expr} AS double)')} AS {name}"
            for name, expr in source_exprs.items()
        ),
    )
