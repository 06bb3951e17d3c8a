"""NumPy helpers shared by the operators within a task: tokenization, hashing and ragged array operations."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers for polynomial hashes modulo 2**64, one for each half of a 128-bit fingerprint.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. Text i consists of `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize on ASCII whitespace: the space character and bytes 0x09 to 0x0D."""
        tokens = pc.ascii_split_whitespace(texts.combine_chunks())
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_bounds(is_word)[tokens.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, as an array of shape (2, number of words)."""
        encoded = self.values.dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest, encoded.dictionary.cast(pa.binary()).to_pylist()
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_bounds(lengths)[segment_ids],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent spans within each text delimited by `bounds`.

    Returns a mask of covered positions and each text's merged spans, relative to the start of that text.
    """
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_ids = np.searchsorted(bounds, starts, side="right") - 1
    is_span_start = is_run_start(text_ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    text_ids = text_ids[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=bounds[-1]
    )
    is_covered = np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
    spans = pa.StructArray.from_arrays(
        [starts - bounds[text_ids], ends - bounds[text_ids]], ["start", "end"]
    )
    return is_covered, pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(bounds))), spans
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to bucket ids in `[0, num_buckets)`, preserving their order."""
    return ((hashes >> 32) * np.asarray(num_buckets).astype(np.uint64) >> 32).astype(
        np.int64
    )


def powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: int | np.ndarray, base: int
) -> np.ndarray:
    """Compute a position-independent polynomial hash for each span of `values`."""
    prefix_sums = np.cumulative_sum(
        values * powers(base, len(values)), include_initial=True
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * powers(pow(base, -1, 1 << 64), len(values))[starts]
    )


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into one element of an Arrow binary array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binaries(
    column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flattened values and row offsets. The inverse of `to_binaries`."""
    values = np.frombuffer(b"".join(column.cast(pa.binary()).to_pylist()), dtype)
    return values, lengths_to_bounds(
        pc.binary_length(column).to_numpy() // values.itemsize
    )


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode texts to Python strings. Nulls become empty strings, and malformed UTF-8 becomes U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )
