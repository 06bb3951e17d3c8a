import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import bwt
from candlemill.llm.arrays import lengths_to_bounds
from candlemill.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.support import (
    collect_row_counts,
    perturb_text,
    make_df,
    edge_case_documents,
    generate_text,
)

COLUMNS = "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"


def brute_force(rows, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        text[start : start + min_length]
        for _, text in encoded_docs
        for start in range(len(text) - min_length + 1)
    )
    expected = Counter()
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if substring_counts[text[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected[
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(re.findall(b"x+", removal_mask)),
            kept_bytes,
        ] += 1
    return expected


def make_corpus():
    passage = generate_text(100, 0)
    rows = [
        (
            n,
            f"{generate_text(n % 7 * 9, n)}\n{passage}\t{generate_text(n % 5 * 20, 500 + n)}",
        )
        for n in range(1, 40)
    ]
    rows += [
        (100 + n, perturb_text(generate_text(300, 99), n % 4, n)) for n in range(12)
    ]
    rows += [(200 + n, generate_text(90, n, vocabulary=2)) for n in range(10)]
    boundary_text = generate_text(200, 300)
    rows += [(300, f"<{boundary_text[:400]}>"), (301, f"[{boundary_text[:400]}]")]
    rows += [(302, f"<{boundary_text[-399:]}>"), (303, f"[{boundary_text[-399:]}]")]
    rows += [
        (310, "a" * 401),
        (311, "b" * 400),
        (312, "xyz" * 50_000),
        (313, generate_text(90, 313) + "|" + generate_text(90, 313)),
    ]
    return rows + edge_case_documents()


@pytest.mark.parametrize("length", [2, 23, 400])
def test_matches_brute_force(spark, length):
    result = remove_repeated_bytes(
        make_df(spark, make_corpus()), length, block_bytes=8000
    )
    assert collect_row_counts(result, *COLUMNS) == brute_force(make_corpus(), length)


def test_matches_brute_force_when_skewed_anchors_are_split(
    spark, split_everything, through_relays
):
    rows = make_corpus()[:51]
    result = remove_repeated_bytes(make_df(spark, rows), 60, bucket_bytes=20)
    assert collect_row_counts(result, *COLUMNS) == brute_force(rows, 60)


def test_empty_input(spark):
    assert remove_repeated_bytes(make_df(spark, [])).collect() == []


byte_strings = st.lists(st.sampled_from(b"\x00a\xff"), max_size=25).map(bytes)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 13),
)
def test_merged_bwt_finds_repeated_substrings_across_shards(shards, length):
    transforms = [
        bwt.transform(
            np.frombuffer(b"".join(shard), np.uint8),
            lengths_to_bounds(np.array([*map(len, shard)])),
        )
        for shard in shards
    ]
    is_repeat_start = bwt.find_repeated_starts(
        bwt.merge(transforms, length), length, 25
    )
    texts = [text for shard in shards for text in shard]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    assert is_repeat_start.tolist() == [
        [substring_counts[text[start : start + length]] > 1 for start in range(25)]
        for text in texts
    ]


def test_full_merge_equals_bwt_of_combined_shards():
    def build_bwt(*texts):
        return bwt.transform(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_bounds(np.array([*map(len, texts)])),
        )

    shards = [
        build_bwt(b"banana", b"ananas"),
        build_bwt(b"bandana"),
        build_bwt(b"nab", b"banana"),
    ]
    interleaved = np.concatenate([shard.symbols for shard in shards])[
        bwt.merge(shards, 8).interleave
    ]
    assert (
        interleaved.tolist()
        == build_bwt(
            b"banana", b"ananas", b"bandana", b"nab", b"banana"
        ).symbols.tolist()
    )
    assert (
        bytes(
            max(symbol - 1, ord("$"))
            for symbol in build_bwt(b"banana").symbols.tolist()
        )
        == b"annb$aa"
    )
