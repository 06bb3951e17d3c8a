"""Benchmark decontamination as a prefix-filtered set join, using only DataFrame operations.

Each window of a benchmark item is a set of positional word shingles. A document span that contains enough of them
must contain one from the window's *prefix*: its k + 1 rarest shingles in the corpus, where k is the number allowed
to be missing. Only prefixes are joined with the documents. Candidates that pass the length and positional filters
are then verified shingle by shingle. Shingles are compared as text, so hash collisions cannot affect the result.

A window shared by many items, such as an instruction before every question, is searched for only once.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from candlemill.functions.formulas import comma_separated, to_named_columns
from candlemill.llm.documents import (
    DOC_KEY_EXPR,
    drop_where,
    lower_ascii,
    repartition_if_small,
)
from candlemill.operators.skew import salted_join, estimated_bytes
from candlemill.storage.scratch import leaving_only_result, materialise

# Digits, lowercase ASCII letters and all non-ASCII characters. Java matches this far faster than the negated class.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
WORDS_EXPR = (
    f"""regexp_extract_all({lower_ascii("coalesce(text, '')")}, r'{WORD_PATTERN}', 0)"""
)

# Broadcast threshold for the benchmark's distinct shingles, in Parquet bytes (a few million shingles). It exceeds
# Spark's default because the fallback, a salted join, shuffles every shingle in the corpus.
BROADCAST_BYTES = 64 << 20


@leaving_only_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Find document spans that match `window` consecutive words of a `benchmark` item (`item_id`, `text`).

    A shorter item forms a single window. ASCII case, punctuation and whitespace are ignored. With `containment`
    below 1, only that fraction of a window's shingles must match by position, which also detects edited passages.

    Returns one row per row of `docs`: `doc_id`, `n_words`, `n_hit` (words covered by a match), the merged
    `spans` of those words, the matching `item_ids` as sorted strings, and a `contaminated` flag.

    Null and empty texts have no words, in both documents and items, and texts are never truncated. Rows are
    evaluated independently, so ids may be null or duplicated. Items with the same id count once; an item with a null
    id still matches but is not listed. Other columns are ignored. An empty corpus returns no rows, and an empty
    benchmark flags no documents.
    """
    search = _search_benchmark_windows(docs, benchmark, window, shingle, containment)
    occurrences = materialise(search.occurrences)
    hits = _merge_occurrence_spans(occurrences).join(
        _collect_item_ids(occurrences, search.item_windows), "row"
    )
    return search.rows.join(hits, "row", "left").select(
        *to_named_columns(
            doc_id="key.doc_id",
            n_words="CAST(n_words AS long)",
            n_hit="coalesce(n_hit, 0L)",
            spans="coalesce(spans, array())",
            item_ids="coalesce(item_ids, array())",
            contaminated="n_hit IS NOT NULL",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, preserving all columns."""
    return drop_where(
        docs,
        _flag_contaminated(docs, benchmark, window, shingle, containment),
        "contaminated",
    )


@leaving_only_result
def _flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int, shingle: int, containment: float
) -> DataFrame:
    search = _search_benchmark_windows(docs, benchmark, window, shingle, containment)
    hits = (
        search.occurrences.select("row").distinct().selectExpr("row", "true AS is_hit")
    )
    return search.rows.join(hits, "row", "left").selectExpr(
        "key", "is_hit IS NOT NULL AS contaminated"
    )


class _SearchResult(NamedTuple):
    # Each document's `row` id, `key` and `n_words`.
    rows: DataFrame
    item_windows: DataFrame
    occurrences: DataFrame


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, shingle: int, containment: float
) -> _SearchResult:
    if min(window, shingle) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle must be positive, and containment above 0 and at most 1"
        )
    item_windows = materialise(_extract_item_windows(benchmark, window))
    windows = materialise(
        _build_shingle_sets(
            item_windows, min(shingle, window), Fraction(str(containment))
        )
    )
    vocabulary = materialise(
        windows.selectExpr(
            "explode(shingles) AS shingle", "true AS is_known"
        ).distinct()
    )
    # Safe to collect: there are at most `shingle` distinct widths.
    widths = sorted(row.width for row in windows.select("width").distinct().collect())

    scanned = materialise(_scan(docs, vocabulary, widths or [1]))
    matches = scanned.filter("shingle IS NOT NULL").drop("key")
    occurrences = _find_occurrences(
        matches, materialise(_select_prefix_shingles(windows, matches)), window
    )
    return _SearchResult(
        scanned.filter("key IS NOT NULL").select("row", "key", "n_words"),
        item_windows,
        occurrences,
    )


def _extract_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one (`item_id`, `phrase`) row for each distinct sliding window of each item."""
    items = benchmark.select(
        *to_named_columns(item_id="CAST(item_id AS string)", words=WORDS_EXPR)
    ).filter("size(words) > 0")
    starts_expr = f"sequence(1, greatest(size(words) - {window - 1}, 1))"
    phrases_expr = (
        f"transform({starts_expr}, at -> array_join(slice(words, at, {window}), ' '))"
    )
    return items.selectExpr("item_id", f"explode({phrases_expr}) AS phrase").distinct()


def _build_shingle_sets(
    item_windows: DataFrame, shingle: int, containment: Fraction
) -> DataFrame:
    """Return each distinct `phrase` with its `length`, its `shingles` of `width` words and the match count `needed`."""
    windows = (
        item_windows.select("phrase")
        .distinct()
        .selectExpr("phrase", "split(phrase, ' ') AS words")
    )
    windows = windows.select(
        "*",
        *to_named_columns(length="size(words)", width=f"least(size(words), {shingle})"),
    )
    windows = windows.selectExpr(
        "*",
        "transform(sequence(1, length - width + 1), at -> array_join(slice(words, at, width), ' ')) AS shingles",
    )
    numerator, denominator = containment.as_integer_ratio()
    return windows.selectExpr(
        "*",
        f"(size(shingles) * {numerator}L + {denominator - 1}L) DIV {denominator}L AS needed",
    )


def _scan(docs: DataFrame, vocabulary: DataFrame, widths: list[int]) -> DataFrame:
    """Find the position (`place`) of every benchmark `shingle` in a single pass, emitting each `row`'s `key` once."""
    texts = repartition_if_small(
        docs.selectExpr(f"{DOC_KEY_EXPR} AS key", "text")
    ).withColumn("row", monotonically_increasing_id())
    can_broadcast = estimated_bytes(vocabulary) <= BROADCAST_BYTES
    if not can_broadcast:
        # Row ids must stay stable if a task upstream of the join's shuffle is retried.
        texts = materialise(texts)
    tokenized = texts.selectExpr("row", "key", f"{WORDS_EXPR} AS words")
    shifted = {
        f"word{shift}": f"slice(words, {shift + 1}, size(words))"
        for shift in range(widths[-1])
    }
    tokenized = tokenized.select(
        "row", "key", *to_named_columns(n_words="size(words)", **shifted)
    )
    exploded = tokenized.selectExpr(
        "row",
        "key",
        "n_words",
        f"posexplode_outer(arrays_zip({comma_separated(shifted)})) AS (place, next)",
    )

    # A shingle that would run past the end of its text is null.
    shingle_exprs = [
        "concat({})".format(
            ", ' ', ".join(f"next.{word}" for word in list(shifted)[:n])
        )
        for n in widths
    ]
    if len(widths) == 1:
        shingles = exploded.selectExpr(
            "*", "0 AS variant", f"{shingle_exprs[0]} AS shingle"
        )
    else:
        shingles = exploded.selectExpr(
            "*",
            f"posexplode(array({comma_separated(shingle_exprs)})) AS (variant, shingle)",
        )
    shingles = shingles.selectExpr(
        "row",
        "n_words",
        "place",
        "shingle",
        "if(coalesce(place, 0) = 0 AND variant = 0, key, NULL) AS key",
    )
    if can_broadcast:
        joined = shingles.join(broadcast(vocabulary), "shingle", "left")
    else:
        joined = salted_join(
            shingles, vocabulary, ["shingle"], spread_by="row, place", how="left"
        )
    return joined.filter("is_known OR key IS NOT NULL").selectExpr(
        "row", "key", "n_words", "place", "if(is_known, shingle, NULL) AS shingle"
    )


def _select_prefix_shingles(windows: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each window's prefix shingles with their `offset`, excluding those absent from the corpus."""
    frequencies = matches.groupBy("shingle").agg(
        *to_named_columns(frequency="count(*)")
    )
    tokens = windows.selectExpr("*", "posexplode(shingles) AS (offset, shingle)").join(
        frequencies, "shingle", "left"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY phrase ORDER BY frequency NULLS FIRST, offset)"
    )
    ranked = tokens.selectExpr("*", f"{rank_expr} AS rarity")
    prefixes = ranked.filter(
        "rarity <= size(shingles) - needed + 1 AND frequency IS NOT NULL"
    )
    return prefixes.select(
        "shingle", "offset", "phrase", "length", "shingles", "needed"
    )


def _find_occurrences(
    matches: DataFrame, prefixes: DataFrame, window: int
) -> DataFrame:
    """Return the `row`, `phrase`, `start` and `end` of every verified occurrence of a window."""
    window_spec = f"PARTITION BY row ORDER BY place RANGE BETWEEN {window - 1} PRECEDING AND {window - 1} FOLLOWING"
    with_context = matches.selectExpr(
        "*", f"collect_list(struct(place, shingle)) OVER ({window_spec}) AS context"
    )
    candidates = salted_join(
        with_context, prefixes, ["shingle"], spread_by="row, place"
    )
    length_filter = "n_words >= length AND size(context) >= needed"
    position_filter = "place >= offset AND place - offset + length <= n_words"
    overlap_expr = "size(filter(context, near -> get(shingles, near.place - place + offset) = near.shingle))"
    verified = candidates.filter(
        f"{length_filter} AND {position_filter} AND {overlap_expr} >= needed"
    )
    return verified.selectExpr(
        "row",
        "phrase",
        "place - offset + 0L AS start",
        "place - offset + 0L + length AS end",
    )


def _merge_occurrence_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent occurrences into maximal spans."""
    window_spec = "PARTITION BY row ORDER BY start, end"
    previous_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_start_flags = occurrences.selectExpr(
        "*", f"if(start <= {previous_max_end}, 0, 1) AS opens"
    )
    with_span_ids = with_start_flags.selectExpr(
        "*", f"sum(opens) OVER ({window_spec}) AS span"
    )
    spans = with_span_ids.groupBy("row", "span").agg(
        *to_named_columns(start="min(start)", end="max(end)")
    )
    aggregations = to_named_columns(
        n_hit="sum(end - start)", spans="sort_array(collect_list(struct(start, end)))"
    )
    return spans.groupBy("row").agg(*aggregations)


def _collect_item_ids(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the `item_ids` whose windows occur in each row."""
    matched_items = salted_join(
        occurrences.select("row", "phrase").distinct(),
        item_windows,
        ["phrase"],
        spread_by="row",
    )
    distinct_items = matched_items.select("row", "item_id").distinct()
    return distinct_items.groupBy("row").agg(
        *to_named_columns(item_ids="sort_array(collect_list(item_id))")
    )
