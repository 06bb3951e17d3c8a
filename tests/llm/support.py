"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "block",
    "size",
    "words",
    "name",
    "value",
    "n",
    "slot",
    "score",
    "kept",
    "spans",
    "found",
    "host",
    "path",
    "copy",
    "a.b",
)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, appending a string column for each `CONFLICTING_COLUMNS` name not in `schema`."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in struct_type.names
    ]
    return spark.createDataFrame(arrow_table, struct_type).select("*", *extra_columns)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect())


def generate_words(n_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    ]


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(generate_words(n_words, seed, vocabulary))


def perturb_text(text: str, n_edits: int, seed: int) -> str:
    """Apply `n_edits` random word replacements, deletions or duplications to `text`."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[f"new{seed}x{i}"], [], [words[position]] * 2]
        )
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return documents with null, empty, blank and very long texts; null, extreme and duplicate IDs; and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, generate_text(80, 900)),
        (None, generate_text(80, 901)),
        (903, generate_text(80, 901)),
        (904, generate_text(80, 904)),
        (904, generate_text(80, 904)),
        (905, generate_text(80, 905)),
        (905, generate_text(80, 906)),
        (-(2**63), "Ünï\u00a0çödé 文字 😀 \x00\x1c " * 30),
        (2**63 - 1, "one"),
        (906, generate_text(30_000, 907)),
    ]
