import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from candlemill.llm import exact_copies
from candlemill.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import collect_row_counts, make_df, edge_case_documents

# Texts that differ only in the order, count or last byte of their two-byte blocks.
SIMILAR_TEXTS = [
    "ab",
    "abab",
    "ababab",
    "abababab",
    "aba",
    "abba",
    "baab",
    "ab ",
    "Ab",
    "ab\x00",
    "é",
    "e\u0301",
    "aé",
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        keep_index = ids.index(keep_id)
        expected.update(
            (doc_id, keep_id, len(ids), index == keep_index, digest)
            for index, doc_id in enumerate(ids)
        )
    return expected


def test_edge_cases_match_brute_force(spark):
    rows = [
        *edge_case_documents(),
        (907, edge_case_documents()[-1][1]),
        (908, edge_case_documents()[-1][1] + "."),
    ]
    assert collect_row_counts(
        find_exact_duplicates(make_df(spark, rows))
    ) == brute_force(rows)


def test_matches_brute_force_with_preassigned_ids_for_frequent_blocks(
    spark, split_everything
):
    rows = list(enumerate(SIMILAR_TEXTS * 2 + ["abababab"] * 60))
    assert collect_row_counts(
        find_exact_duplicates(make_df(spark, rows), block_bytes=2)
    ) == brute_force(rows)


def test_block_ids_are_unaffected_by_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda column: F.hash(column) % 2)
    rows = list(enumerate(SIMILAR_TEXTS * 2))
    assert collect_row_counts(
        find_exact_duplicates(make_df(spark, rows), block_bytes=2)
    ) == brute_force(rows)


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = make_df(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (2, "b"),
            (None, "b"),
            (None, "c"),
            (3, None),
            (0, ""),
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text", "key") == Counter(
        [(2, "a", "extra"), (2, "b", "extra"), (None, "c", "extra"), (3, None, "extra")]
    )


def test_deduplication_shuffles_each_join_side_once(spark, split_everything, capsys):
    drop_exact_duplicates(make_df(spark, [(1, "a")])).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input(spark):
    assert find_exact_duplicates(make_df(spark, [])).collect() == []
