"""Vectorised word tokenization and 64-bit hashing, computed on Arrow buffers inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_WHITE_SPACE = b"\t\n\x0b\x0c\r"
_PUNCTUATION = string.punctuation.encode()
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()

# Byte translation tables for text normalisation. After translation, space is the only word delimiter.
VERBATIM = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE = VERBATIM.translate(bytes.maketrans(_UPPER, _LOWER))
LOWER_CASE_NO_PUNCTUATION = LOWER_CASE.translate(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """The flattened words of a batch of texts. Text `i` spans the words from `offsets[i]` to `offsets[i + 1]`.

    A null text has no words. `starts` and `ends` are byte offsets into `data`, the normalised buffer.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes = VERBATIM
    ):
        raw = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
        # Pad with trailing spaces so that an eight-byte load from any word stays in bounds.
        self.data = b" ".join([b"", *raw, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = 1 + counts_to_offsets(
            np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, deterministic across tasks."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of `width` words within a single text."""
        hashes = RollingHash(self.hashes).windows(width)
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[width - 1 :])
        return starts, hashes[starts]

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


class RollingHash:
    """Karp-Rabin rolling hash, modulo 2^64, over a sequence of hashes. Any span is hashed in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(_HASH_BASE, -1, 1 << 64), len(values))

    def windows(self, width: int) -> np.ndarray:
        """Hash every sliding window of `width` values."""
        sums = self._sums[width:] - self._sums[:-width]
        return mix64(sums * self._inverses[: len(sums)])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given spans, which must be non-empty."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of `data`, eight bytes at a time. At least seven bytes must follow each span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `size` bytes or items of `column`, to bound memory use."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = pc.fill_null(length_fn(batch[column]), 0).to_numpy()
        starts = run_starts(counts_to_offsets(sizes)[:-1] // size)
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def coverage_mask(n_words: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask over `n_words` positions, true where any span covers the position."""
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        ends, minlength=n_words + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array in which row `i` holds the next `counts[i]` values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
