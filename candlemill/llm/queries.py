"""Queries that run the corpus operators on a data directory. Long outputs are reported as SHA-256 digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.formulas import to_named_columns
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.exact_copies import find_exact_duplicates
from candlemill.llm.language import fit_language_model, identify_languages
from candlemill.llm.near_copies import find_near_duplicates
from candlemill.llm.packing import plan_batches
from candlemill.llm.pii import find_personal_data, fit_span_model
from candlemill.llm.pii_labelers import BASE_KINDS
from candlemill.llm.repeated_bytes import remove_repeated_bytes
from candlemill.llm.repeated_passages import remove_repeated_passages
from candlemill.llm.tables import read_corpus_table
from candlemill.llm.tokens import Tokenizer
from candlemill.llm.url_reputation import judge_urls, label_pages, create_rule_table

# Hold out a quarter of the documents from training to evaluate the language model's accuracy.
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 <=> 2"

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_cols = to_named_columns(
        n_items="CAST(size(item_ids) AS long)",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs_df = _read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(f"NOT ({IS_HELD_OUT})"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def summarise_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all its spans serialised as text."""

    def serialise_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs_df = _read_documents(spark, data_dir)
    count_exprs = {
        f"n_{kind}": f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS long)"
        for kind in BASE_KINDS
    }
    base_spans_expr = serialise_spans_sql("filter(spans, span -> span.is_base)")
    pii_df = find_personal_data(docs_df, fit_span_model(docs_df))
    return pii_df.select(
        "doc_id",
        *to_named_columns(
            **count_exprs,
            base_sha256=f"sha2({base_spans_expr}, 256)",
            spans=serialise_spans_sql("spans"),
        ),
    )


def plan_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token sequence to a length bucket, batch and slot."""
    return plan_batches(_read_documents(spark, data_dir), Tokenizer())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that also occur in a document with a smaller id."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to how many of its host's pages are low quality."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return judge_urls(
        pages_df, label_pages(pages_df), create_rule_table(spark, URL_RULES)
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates, linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), shingle=3, threshold=0.9, count_links=True
    )


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings that occur more than once."""
    deduplicated_df = remove_repeated_bytes(_read_documents(spark, data_dir))
    summary_cols = to_named_columns(
        n_spans="CAST(size(removed) AS long)", kept_sha256="sha2(kept, 256)"
    )
    return deduplicated_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from it."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
