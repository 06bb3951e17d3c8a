"""Exact deduplication by deterministic block naming, following Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (`name`). Adjacent ids
are then paired and the pairs assigned ids in the same way, until each text is reduced to one id. Two texts get the
same id after the same number of rounds if and only if they are equal. Hashes are used only to partition blocks.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, monotonically_increasing_id, xxhash64

from candlemill.functions.formulas import to_named_columns
from candlemill.llm.documents import explode_copies, keep_one_where, select_keyed_texts
from candlemill.operators.skew import HotKeys, salted_join
from candlemill.storage.scratch import leaving_only_result, materialise

BLOCK_BYTES = 4096


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group rows with identical texts and mark the row with the largest id in each group as kept.

    Returns one row per row of `docs`: `doc_id`, the `keep_id` and `group_size` of its group, a `kept` flag,
    and `text_sha256` for matching the text across corpora.

    Null texts are treated as empty, and texts are never truncated. A row with a null id is kept only if its group
    has no non-null id. Duplicate rows all count toward the group size, but at most one is kept. Other columns are
    ignored, and an empty input returns no rows.
    """
    return _resolve_duplicates(docs, block_bytes).drop("key")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` keeps, preserving all columns."""
    return keep_one_where(docs, _resolve_duplicates(docs, block_bytes), "kept")


@leaving_only_result
def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = materialise(_compute_content_ids(docs, block_bytes))
    groups = content_ids.groupBy("level", "name").agg(
        *to_named_columns(keep_id="max(key.doc_id)", group_size="sum(copies)")
    )
    duplicate_groups = materialise(groups.filter("group_size > 1"))
    rows = salted_join(
        explode_copies(content_ids),
        duplicate_groups,
        ["level", "name"],
        spread_by="key, copy",
        how="left",
    )
    return rows.select(
        "key",
        *to_named_columns(
            doc_id="key.doc_id",
            keep_id="coalesce(keep_id, key.doc_id)",
            group_size="coalesce(group_size, 1L)",
            kept="copy = 1 AND key.doc_id <=> coalesce(keep_id, key.doc_id)",
        ),
        "text_sha256",
    )


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each key's text to a single content id (`level`, `name`) and count the rows with that key."""
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    items = _split_into_blocks(docs, block_bytes)
    completed = []
    for level in count():
        items = materialise(_assign_value_ids(items))
        completed.append(items.filter("n_items = 1").withColumn("level", lit(level)))
        items = items.filter("n_items > 1")
        if items.isEmpty():
            break
        items = materialise(_pair_adjacent_items(items))
    content_ids = reduce(DataFrame.unionByName, completed)
    return content_ids.groupBy("key", "level", "name", "text_sha256").agg(
        *to_named_columns(copies="sum(copies)")
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks, storing row-level metadata on the first. An empty text yields one empty block."""
    encoded = select_keyed_texts(docs).selectExpr(
        "key", "CAST(text AS binary) AS bytes"
    )
    with_blocks = encoded.select(
        "key",
        *to_named_columns(
            digest="sha2(bytes, 256)",
            blocks=f"""transform(
                sequence(1, greatest(length(bytes), 1), {block_bytes}), start -> substring(bytes, start, {block_bytes})
            )""",
        ),
    )
    items = with_blocks.selectExpr("key", "digest", "size(blocks) AS n_items", "blocks")
    items = items.selectExpr(
        "key", "digest", "n_items", "posexplode_outer(blocks) AS (place, value)"
    )
    metadata_columns = to_named_columns(
        text_sha256="if(place = 0, digest, NULL)", copies="if(place = 0, 1L, 0L)"
    )
    return items.select("key", "n_items", "place", "value", *metadata_columns)


def _pair_adjacent_items(items: DataFrame) -> DataFrame:
    """Combine adjacent items into pairs. A trailing unpaired item is paired with null."""
    pair_columns = to_named_columns(n_items="(n_items + 1) DIV 2", pair="place DIV 2")
    pairs = items.groupBy("key", *pair_columns).agg(
        *to_named_columns(
            value="struct(max(if(place % 2 = 0, name, NULL)) AS left, max(if(place % 2 = 1, name, NULL)) AS right)",
            text_sha256="max(text_sha256)",
            copies="sum(copies)",
        )
    )
    return pairs.withColumnRenamed("pair", "place")


def _assign_value_ids(items: DataFrame) -> DataFrame:
    """Replace `value` with an integer id (`name`) that is unique to that value.

    Hot values are too frequent for one task, but there are fewer of them than tasks. They get negative ids through
    a broadcast join, so their items are never shuffled.
    """
    items = items.withColumn("route", xxhash64("value"))
    hot_keys = HotKeys(items, ["route"])
    with_ids = _assign_ids_by_sorting(hot_keys.outside(items))
    if hot_keys:
        hot_values = hot_keys.among(items).select("route", "value").distinct()
        hot_value_ids = materialise(
            hot_values.withColumn("name", -1 - monotonically_increasing_id())
        )
        with_ids = with_ids.unionByName(
            items.join(broadcast(hot_value_ids), ["route", "value"])
        )
    return with_ids.drop("route", "value")


def _assign_ids_by_sorting(items: DataFrame) -> DataFrame:
    """Set each item's `name` to the row id of the first item with the same value in sorted order."""
    sorted_items = items.repartition("route").sortWithinPartitions("route", "value")
    numbered = sorted_items.withColumn("serial", monotonically_increasing_id())
    return numbered.selectExpr(
        *items.columns, "min(serial) OVER (PARTITION BY route, value) AS name"
    )
