"""Helpers for keying corpus rows and filtering them by per-key decisions.

Operators read `doc_id` and `text` and ignore all other columns, regardless of name. Ids are expected to be
unique but may be null or duplicated, so decisions are joined on a composite `key` of the id and a hash of the text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_type

from candlemill.functions.formulas import to_named_columns
from candlemill.operators.skew import HotKeys, estimated_bytes, get_shuffle_partitions
from candlemill.storage.scratch import materialise

# Keys sort by id, nulls last. Unlike top-level nulls, null struct fields compare equal in joins.
DOC_KEY_EXPR = """struct(
    doc_id IS NULL AS has_no_id, CAST(doc_id AS long) AS doc_id, xxhash64(coalesce(text, '')) AS text_hash
)"""
DOC_KEY_TYPE = pa.struct(
    {"has_no_id": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)

# An input below this size per core is likely to be a single Parquet row group, which only one task can read.
SMALL_INPUT_BYTES_PER_CORE = 4 << 20
# The copies of one row are generated in chunks of this size.
COPIES_PER_PART = 10_000


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `key` and `text` of every row, replacing null texts with empty strings."""
    return docs.selectExpr(f"{DOC_KEY_EXPR} AS key", "coalesce(text, '') AS text")


def lower_ascii(text_expr: str) -> str:
    """Build a SQL expression that lowercases A to Z only, unlike the Unicode-aware `lower`."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Larger inputs are left unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if estimated_bytes(rows) < num_cores * SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with a unique `serial` id, so even identical rows can be distributed across tasks."""
    return materialise(rows.withColumn("serial", monotonically_increasing_id()))


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row of the materialized `df` into `copies` rows, numbered from 1 in the `copy` column.

    Rows with very many copies are first split into chunks and repartitioned. No other rows are shuffled.
    """
    regular_rows = df.where(f"copies <= {COPIES_PER_PART}").selectExpr(
        "*", "1L AS first_copy"
    )
    skewed_rows = df.where(f"copies > {COPIES_PER_PART}")
    chunks = skewed_rows.selectExpr(
        "*", f"explode(sequence(1L, copies, {COPIES_PER_PART}L)) AS first_copy"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_expr = f"explode(sequence(first_copy, least(first_copy + {COPIES_PER_PART - 1}, copies))) AS copy"
    return (
        regular_rows.unionByName(repartitioned)
        .selectExpr("*", copy_expr)
        .drop("copies", "first_copy")
    )


def drop_where(docs: DataFrame, decisions: DataFrame, condition: str) -> DataFrame:
    """Drop the rows of `docs` whose decision matches `condition`, preserving all columns.

    `decisions` is a materialized table with the `key` of every row. The keys to drop are materialized first, so Spark
    knows their size and avoids shuffling the texts if it is small. Rows with hot keys are never shuffled.
    """
    hot_keys = HotKeys(decisions, ["key"])
    rows = _wrap_in_struct(docs)
    keys_to_drop = decisions.where(condition).select("key")
    filtered = hot_keys.outside(rows).join(
        materialise(hot_keys.outside(keys_to_drop)), "key", "left_anti"
    )
    if hot_keys:
        # Safe to broadcast: there are fewer hot keys than tasks.
        hot_keys_to_drop = broadcast(hot_keys.among(keys_to_drop).distinct())
        filtered = filtered.unionByName(
            hot_keys.among(rows).join(hot_keys_to_drop, "key", "left_anti")
        )
    return filtered.select("row.*")


def keep_one_where(docs: DataFrame, decisions: DataFrame, condition: str) -> DataFrame:
    """Keep one row of `docs` per key whose decision matches `condition`, preserving all columns.

    `decisions` is a materialized table with the `key` of every row. Hot keys are deduplicated before the shuffle.
    """
    hot_keys = HotKeys(decisions, ["key"])
    rows = _wrap_in_struct(docs)
    keys_to_keep = decisions.where(condition).select("key")
    if hot_keys:
        rows = hot_keys.outside(rows).unionByName(
            hot_keys.among(rows).groupBy("key").agg(*to_named_columns(row="first(row)"))
        )
        keys_to_keep = keys_to_keep.distinct()
    filtered = rows.join(keys_to_keep, "key", "left_semi")
    ranked = filtered.selectExpr(
        "row", "row_number() OVER (PARTITION BY key ORDER BY key) AS copy"
    )
    return ranked.where("copy = 1").select("row.*")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Add a `key` and nest the caller's columns in a `row` struct, so they cannot collide with internal columns."""
    # Materialized keys have nullable fields. An implicit cast in the join would force a later window to reshuffle.
    key = expr(DOC_KEY_EXPR).cast(from_arrow_type(DOC_KEY_TYPE))
    return docs.select(key.alias("key"), struct("*").alias("row"))
