"""Operators on tables with a declared schema and a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from candlemill.functions.formulas import comma_separated
from candlemill.functions.series import SeriesWindow


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of `df` to match `schema`. Missing columns are filled with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({field.name if field.name in existing_cols else 'null'} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in schema
        )
    )


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows of each group, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most
    `limit` rows per task.
    """
    ranked = df.selectExpr(
        "*", f"{SeriesWindow(keys, order_by).position()} AS {rank_col}"
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by `order_cols`. Safe for hot keys."""
    order_by = comma_separated(f"{column} DESC" for column in order_cols)
    return first_rows(df, keys, order_by, 1, "_place").drop("_place")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `batch` upserted. Matching target rows are replaced in full."""
    return target.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)


def classify_upsert_actions(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add an `action` column to `batch`: whether each row would be 'inserted', 'replaced' or 'unchanged'."""
    values_expr = f"struct({comma_separated(compare_cols)})"
    action_expr = f"""CASE
        WHEN _stored IS NULL THEN 'inserted' WHEN _stored = {values_expr} THEN 'unchanged' ELSE 'replaced'
    END"""
    existing = target.selectExpr(*keys, f"{values_expr} AS _stored")
    return batch.join(existing, list(keys), "left").selectExpr(
        *batch.columns, f"{action_expr} AS action"
    )
