from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from candlemill.llm import queries, queries_sql
from candlemill.llm.tables import CORPUS_SCHEMAS
from candlemill.sources.tables import table_path
from candlemill.storage.scratch import materialise
from tests.llm.support import collect_row_counts, perturb_text, make_df
from tests.llm.test_language import SYLLABLES, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_copy_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_tables, query, sql):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(medium_tables, name)}'"
            )
        assert_same_rows(
            query(spark, medium_tables), connection.sql(sql).to_arrow_table()
        )


def test_language_detection_is_accurate_and_rarely_rejects_clean_documents(
    spark, medium_tables
):
    documents, labels = (
        spark.read.parquet(table_path(medium_tables, name))
        for name in ("documents", "labels")
    )
    predictions = (
        queries.detect_document_languages(spark, medium_tables)
        .join(documents, "doc_id")
        .join(labels, "doc_id", "left")
    )
    accuracy, false_rejection_rate = predictions.selectExpr(
        "avg(int(lang_pred = lang)) FILTER (WHERE held_out)",
        "avg(int(rejected)) FILTER (WHERE quality = 1)",
    ).first()
    assert accuracy > 0.97 and false_rejection_rate < 0.01


def write_benchmark(spark, data_dir, *texts):
    make_df(spark, enumerate(texts), CORPUS_SCHEMAS["benchmark"]).write.parquet(
        table_path(data_dir, "benchmark")
    )


def test_pipeline_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path):
    texts = [
        generate_text(SYLLABLES["aa"][0], 20_000 if n == 29 else 200, n)
        for n in range(30)
    ]
    rows = [
        *enumerate(texts),
        (100, None),
        (101, ""),
        (102, "λόγος " * 99),
        (103, texts[0]),
        (1, texts[1]),
    ]
    rows += [(104, perturb_text(texts[2], 1, 0)), (None, texts[3].upper())]
    write_benchmark(spark, tmp_path, " ".join(texts[4].split()[50:70]))
    labelled_rows = [
        (doc_id, text, None if doc_id == 102 else "aa", None, None)
        for doc_id, text in rows
    ]
    docs = make_df(spark, labelled_rows, CORPUS_SCHEMAS["documents"])

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [(100, 101, 102), (0, 1), (104, None), (4,)], strict=True
    ):
        filtered = materialise(stage(spark, docs, str(tmp_path)))
        assert filtered.columns == docs.columns
        assert collect_row_counts(docs, "doc_id") - collect_row_counts(
            filtered, "doc_id"
        ) == Counter((doc_id,) for doc_id in dropped_ids)
        docs = filtered
    assert collect_row_counts(
        packing_stage(spark, docs, str(tmp_path)).filter("token_start = 0"), "doc_id"
    ) == collect_row_counts(docs, "doc_id")


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    make_df(spark, [], CORPUS_SCHEMAS["documents"]).write.parquet(
        table_path(tmp_path, "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
