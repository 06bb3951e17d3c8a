"""Substring deduplication: remove passages that already occur in an earlier document.

An exact group-by over every window would shuffle 24 bytes per word. Instead, the first pass shuffles only a
sparse count-min sketch of each block, about four bytes per window. The merged sketch can overestimate a count but
never underestimates it, so the second pass can group only the candidate duplicates without false negatives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.arrays import (
    HASH_BASES,
    TokenizedTexts,
    lengths_to_bounds,
    segment_indices,
    merge_spans,
    hash_to_bucket,
    mix64,
    hash_spans,
    is_run_start,
)
from candlemill.llm.blocks import BLOCK_BYTES, BlockPartitioner, lookup_key_counts
from candlemill.llm.documents import select_keyed_texts
from candlemill.llm.exchange import ShardedQuery

# This sketch depth and width give a false positive rate of about 1% on unique windows.
SKETCH_ROWS = 3
CELLS_PER_WINDOW = 4
TYPICAL_WORD_BYTES = 6

RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs_df: DataFrame, window_size: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window_size` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and not normalised; windows are compared by 128-bit fingerprints of the
    original input. Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` ranges of
    word indices, and `kept_text`, the remaining words joined by single spaces.

    Null and empty texts have no words. Texts are never truncated. Null ids sort last. Matches within a document or
    between rows with the same id, including duplicate rows, do not count as duplicates.
    Other columns are ignored, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    blocks = BlockPartitioner(
        select_keyed_texts(docs_df), "octet_length(text)", block_bytes
    )
    expected_windows = blocks.total_bytes / TYPICAL_WORD_BYTES

    def get_fingerprint_owners(
        rows: pa.Table, estimates: np.ndarray
    ) -> list[np.ndarray]:
        candidates = _Windows(rows, window_size).candidates(estimates)
        return [
            column[candidates.is_first]
            for column in (
                candidates.high,
                candidates.high,
                candidates.low,
                candidates.owners,
            )
        ]

    def deduplicate_block(
        rows: pa.Table, estimates: np.ndarray, has_earlier_match: np.ndarray
    ) -> pa.Table:
        return _Windows(rows, window_size).without_repeats(estimates, has_earlier_match)

    estimates = blocks.count(
        lambda rows: _Windows(rows, window_size).high, count_min, expected_windows
    )
    earlier_match_query = ShardedQuery(
        ["<u8", "<u8", "<i8"], _has_earlier_duplicate, np.minimum.reduceat
    )
    return blocks.map(
        deduplicate_block,
        RESULT_SCHEMA,
        estimates,
        blocks.ask(
            get_fingerprint_owners, earlier_match_query, expected_windows, estimates
        ),
    )


def count_min(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge the blocks' sparse count-min sketches for one shard and return each entry's estimated count."""
    width = CELLS_PER_WINDOW * len(addresses)
    estimates = np.full(len(addresses), 255, np.uint32)
    for row in range(SKETCH_ROWS):
        cells = hash_to_bucket(mix64(addresses + np.uint64(row << 32)), width)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts.astype(np.uint32))
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _has_earlier_duplicate(
    high: np.ndarray, low: np.ndarray, owner_ids: np.ndarray
) -> np.ndarray:
    """Flag entries whose fingerprint also occurs with a smaller owner id."""
    order = _argsort_fingerprints(high, low)
    is_first = is_run_start(high[order], low[order])
    min_owner_ids = np.empty_like(owner_ids)
    min_owner_ids[order] = np.minimum.reduceat(
        owner_ids[order], np.flatnonzero(is_first)
    )[is_first.cumsum() - 1]
    return owner_ids > min_owner_ids


def _argsort_fingerprints(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return indices that sort by fingerprint. The slower two-key sort is only needed when high halves collide."""
    order = np.argsort(high)
    if (is_run_start(low[order]) & ~is_run_start(high[order])).any():
        return np.lexsort((low, high))
    return order


class _Candidates(NamedTuple):
    """Candidate duplicate windows, sorted by fingerprint. `owners` holds the block's minimum id per fingerprint."""

    starts: np.ndarray
    doc_ids: np.ndarray
    high: np.ndarray
    low: np.ndarray
    owners: np.ndarray
    is_first: np.ndarray


class _Windows:
    """All sliding word windows in a block, with the high 64 bits of their fingerprints."""

    def __init__(self, rows: pa.Table, length: int):
        self._length = length
        self._doc_ids = pc.struct_field(rows["key"], "doc_id")
        self._words = TokenizedTexts.of(rows["text"])
        self._hashes = self._words.hashes()
        self._texts, offsets = segment_indices(
            np.maximum(np.diff(self._words.bounds) - length + 1, 0)
        )
        self._starts = self._words.bounds[self._texts] + offsets
        self.high = hash_spans(self._hashes[0], self._starts, length, HASH_BASES[0])

    def candidates(self, estimates: np.ndarray) -> _Candidates:
        indices = np.flatnonzero(lookup_key_counts(self.high, estimates) > 1)
        low = hash_spans(
            self._hashes[1], self._starts[indices], self._length, HASH_BASES[1]
        )
        order = _argsort_fingerprints(self.high[indices], low)
        indices, low = indices[order], low[order]
        is_first = is_run_start(self.high[indices], low)
        doc_ids = self._doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self._texts[indices]
        ]
        owner_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[
            is_first.cumsum() - 1
        ]
        return _Candidates(
            self._starts[indices], doc_ids, self.high[indices], low, owner_ids, is_first
        )

    def without_repeats(
        self, estimates: np.ndarray, has_earlier_match: np.ndarray
    ) -> pa.Table:
        candidates = self.candidates(estimates)
        duplicate_starts = candidates.starts[
            (candidates.doc_ids > candidates.owners)
            | (has_earlier_match[candidates.is_first.cumsum() - 1] > 0)
        ]
        is_removed, removed_spans = merge_spans(
            duplicate_starts, duplicate_starts + self._length, self._words.bounds
        )
        kept_bounds = lengths_to_bounds(~is_removed)[self._words.bounds]
        kept_words = pa.ListArray.from_arrays(
            kept_bounds, self._words.values.filter(~is_removed)
        )
        n_words = np.diff(self._words.bounds)
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_words": n_words,
                "n_removed": n_words - np.diff(kept_bounds),
                "removed": removed_spans,
                "kept_text": pc.binary_join(kept_words, " "),
            }
        )
