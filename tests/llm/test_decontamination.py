import re
from collections import Counter, defaultdict

from candlemill.llm import decontamination
from candlemill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    collect_row_counts,
    make_df,
    edge_case_documents,
    generate_text,
    generate_words,
)

COLUMNS = "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
QUESTION_WORDS = generate_words(30, 1)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[15:] + generate_words(8, 2))),
    (3, "Solo!"),
    (4, "just two"),
    (5, "seven short words make up this item"),
    (5, "seven short words make up this item"),
    (6, "la " * 14),
    (7, None),
    (8, "?!"),
    (None, "Élan vital"),
    (9, generate_text(40, 3, vocabulary=2)),
    (11, generate_text(80, 904)[:200]),
]
DOCUMENTS = [
    (1, ", ".join(QUESTION_WORDS).upper()),
    (
        2,
        f"{generate_text(20, 4)} {' '.join(QUESTION_WORDS[:10])} {generate_text(5, 5)} {'-'.join(QUESTION_WORDS[18:])}",
    ),
    (3, " ".join(QUESTION_WORDS[:9] + ["gap"] + QUESTION_WORDS[9:18])),
    (4, " ".join(reversed(QUESTION_WORDS))),
    (5, "solo_solo, JUST\ntwo just"),
    (6, "these seven short words make up this item"),
    (7, "seven short words make up this"),
    (8, "la " * 9),
    (9, "la " * 25),
    (10, "élan vital, Élan VITAL"),
    *((20 + n, generate_text(60, n, vocabulary=2)) for n in range(10)),
    *edge_case_documents(),
]


def brute_force(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 9, bool(tokenize(text)))):
            item_ids_by_window[tokenize(text)[start : start + 10]].add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[words[start : start + size]] - {
                        None
                    }
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            ",".join(sorted(map(str, matched_ids))),
            bool(matched_positions),
        ] += 1
    return expected


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def test_matches_brute_force(spark):
    result = find_contamination(
        make_df(spark, DOCUMENTS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_row_counts(result, *COLUMNS) == brute_force(
        DOCUMENTS, BENCHMARK_ITEMS
    )


def test_matches_brute_force_above_broadcast_threshold(
    spark, split_everything, only_sql, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    result = find_contamination(
        make_df(spark, DOCUMENTS), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_row_counts(result, *COLUMNS) == brute_force(
        DOCUMENTS, BENCHMARK_ITEMS
    )


def test_instruction_shared_by_all_items_is_verified_once(spark):
    instruction = generate_text(12, 50)
    items = [(n, f"{instruction} {generate_text(15, 100 + n)}") for n in range(300)]
    rows = [(1, f"please {instruction}"), (2, items[7][1]), (3, generate_text(30, 51))]
    inputs = make_df(spark, rows), make_benchmark_df(spark, items)
    assert collect_row_counts(find_contamination(*inputs), *COLUMNS) == brute_force(
        rows, items
    )
    assert (
        decontamination._search_benchmark_windows(
            *inputs, window=10, shingle=5, containment=1
        ).occurrences.count()
        == 3 + 18
    )


def test_lower_containment_threshold_matches_edited_windows(spark):
    docs = make_df(
        spark,
        [
            (1, "so a b c X e f g h i Y"),
            (2, "a X c X e f g X i j"),
            (3, "c d e f g h i j"),
        ],
    )
    result = find_contamination(
        docs,
        make_benchmark_df(spark, [(1, "a b c d e f g h i j")]),
        shingle=1,
        containment=0.8,
    )
    assert {
        row.doc_id: [tuple(span) for span in row.spans] for row in result.collect()
    } == {1: [(1, 11)], 2: [], 3: []}


def test_drop_contaminated_distinguishes_rows_with_same_id(spark):
    docs = make_df(
        spark, [(1, "solo"), (1, "duet"), (1, "duet"), (None, "a solo"), (None, None)]
    )
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns
    assert collect_row_counts(clean_docs, "doc_id", "text") == Counter(
        [(1, "duet"), (1, "duet"), (None, None)]
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(
        make_df(spark, [(1, "two words")]), make_benchmark_df(spark, [])
    )
    assert collect_row_counts(result, *COLUMNS) == Counter([(1, 2, 0, "", False)])
