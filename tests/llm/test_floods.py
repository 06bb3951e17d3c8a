"""Data skew tests on corpora where duplicates of one (id, text) row make up a third of all rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, spark_partition_id

from candlemill.llm import documents
from candlemill.llm.documents import (
    drop_where,
    explode_copies,
    keep_one_where,
    select_keyed_texts,
)
from candlemill.llm.exact_copies import find_exact_duplicates
from candlemill.llm.near_copies import find_near_duplicates
from candlemill.llm.packing import fill_batches, plan_batches
from candlemill.llm.tokens import Tokenizer
from candlemill.llm.url_reputation import judge_urls, create_rule_table
from candlemill.storage.scratch import materialise
from tests.llm.support import collect_row_counts, make_df, generate_text
from tests.llm.test_exact_copies import brute_force

pytestmark = pytest.mark.usefixtures("split_everything", "small_parts")

UNIQUE_ROWS = [(n, generate_text(12, n)) for n in range(400)]
SKEWED_ROWS = [
    row
    for unique_row in UNIQUE_ROWS
    for row in (unique_row, (1000, generate_text(12, 0)), (None, None))
]


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(documents, "COPIES_PER_PART", 7)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def max_file_rows(df):
    """Return the maximum row count per file. An operator's final stage writes one file per task."""
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


def test_exploded_copies_are_numbered_consecutively_and_spread_across_partitions(spark):
    copy_counts = [1, 7, 8, 14, 4000]
    exploded = explode_copies(
        spark.createDataFrame(
            [(count, count) for count in copy_counts], "id long, copies long"
        )
    )
    assert collect_row_counts(exploded) == Counter(
        (count, index + 1) for count in copy_counts for index in range(count)
    )
    assert max_partition_rows(exploded) < 1000


def test_exact_duplicates_match_brute_force(spark):
    result = find_exact_duplicates(make_df(spark, SKEWED_ROWS), block_bytes=40)
    assert collect_row_counts(result) == brute_force(SKEWED_ROWS)
    assert max_file_rows(result) < 400


def test_near_duplicate_link_counts_include_every_duplicate_row(spark):
    result = find_near_duplicates(make_df(spark, SKEWED_ROWS), count_links=True)
    linked = result.where("n_links > 0")
    assert collect_row_counts(linked, "doc_id", "component_id", "n_links") == Counter(
        {(0, 0, 400): 1, (1000, 0, 400): 400}
    )
    assert result.count() == len(SKEWED_ROWS) and max_file_rows(result) < 400


def test_every_duplicate_url_gets_a_verdict(spark, only_sql):
    urls = [
        (page_id, text and f"https://site{page_id}.example/")
        for page_id, text in SKEWED_ROWS
    ]
    pages = make_df(spark, urls, "page_id long, url string")
    rules = create_rule_table(spark, [("block", "site1000.example", "/")])
    result = judge_urls(pages, pages.selectExpr("url", "false AS is_bad"), rules)
    assert collect_row_counts(result, "verdict") == Counter(
        {("block",): 400, ("allow",): 800}
    )
    assert max_file_rows(result) < 400


@pytest.mark.parametrize("doc_id", [1000, None])
def test_keep_and_drop_decisions_apply_to_all_rows_of_hot_key(spark, doc_id):
    docs = make_df(spark, SKEWED_ROWS)
    is_selected = col("key.doc_id").eqNullSafe(doc_id) | expr(
        "(key.doc_id < 100) IS TRUE"
    )
    decisions = materialise(
        select_keyed_texts(docs).select("key", is_selected.alias("is_chosen"))
    )
    selected_rows = {row for row in SKEWED_ROWS if row[0] == doc_id} | set(
        UNIQUE_ROWS[:100]
    )

    deduplicated, remaining = (
        filter_fn(docs, decisions, "is_chosen")
        for filter_fn in (keep_one_where, drop_where)
    )
    assert deduplicated.columns == remaining.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(selected_rows)
    assert collect_row_counts(remaining, "doc_id", "text") == Counter(
        row for row in SKEWED_ROWS if row not in selected_rows
    )
    assert max_partition_rows(remaining) < 200


def test_all_duplicates_are_packed_and_spread_across_batches(spark):
    docs = make_df(spark, SKEWED_ROWS)
    tokenizer = Tokenizer()
    plan = plan_batches(docs, tokenizer, max_length=64, buckets=1, token_budget=2000)
    assignments = plan.where("n_tokens > 0").toPandas()
    assert not assignments.duplicated(["batch_id", "slot"]).any()
    assert (
        assignments[assignments.doc_id == 1000].batch_id.nunique()
        >= assignments.batch_id.nunique() - 1
    )

    batches = fill_batches(plan, docs, tokenizer).collect()
    sequence_counts = Counter(
        tuple(ids[:n])
        for batch in batches
        for n, ids in zip(batch.lengths, batch.input_ids)
    )
    assert sequence_counts == Counter(
        tuple(tokenizer.encode(text)) for _, text in SKEWED_ROWS if text
    )
