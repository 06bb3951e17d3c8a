"""Pipeline that turns raw documents into training batches.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Filter stages preserve
the input columns. Edge cases are handled as each operator documents: null or empty texts are dropped in the first
stage, duplicate rows are removed in the second, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.decontamination import drop_contaminated
from candlemill.llm.exact_copies import drop_exact_duplicates
from candlemill.llm.language import drop_rejected, fit_language_model
from candlemill.llm.near_copies import drop_near_duplicates
from candlemill.llm.packing import plan_batches
from candlemill.llm.tables import read_corpus_table
from candlemill.llm.tokens import Tokenizer
from candlemill.storage.scratch import leaving_only_result, materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches none of the languages labelled in the corpus."""
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training batches."""
    return plan_batches(docs, Tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in the data directory `sf_dir` and return the batch plan."""
    return _run_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@leaving_only_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Run the stages in order, materialising each result as Parquet in the shared directory for the next to read."""
    for _, stage in STAGES:
        docs = materialise(stage(docs.sparkSession, docs, sf_dir))
    return docs
