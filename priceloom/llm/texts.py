"""NumPy-backed text and word buffers for operators that process raw bytes inside Spark tasks.

Each task processes texts in chunks of a few megabytes. Texts are never split, so task memory
depends on the chunk size or the longest text rather than on the partition size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Word separators, matched after lower-casing A-Z. All other bytes, including non-ASCII, form words.
WHITESPACE = r"[\x20\x09-\x0D]"
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class TextBuffer:
    """Newline-terminated UTF-8 texts in one buffer. Text `i` starts at offset `bounds[i]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TextBuffer:
        return cls(
            b"\n".join([*texts, b""]),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, separator: str) -> WordBuffer:
        """Lower-case A-Z and split the texts into words on the character class `separator`."""
        lowered = self.data.lower()
        word_mask = ~match_byte_class(lowered, separator)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return WordBuffer(
            lowered, word_mask, starts, ends, np.searchsorted(starts, self.bounds)
        )

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within their texts."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        starts = self.bounds[find_segment_indices(self.bounds, positions)]
        num_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(starts)
        return positions - starts - num_continuations


@dataclass(frozen=True)
class WordBuffer:
    """Tokenised texts. Word `j` is `data[starts[j]:ends[j]]`; text `i` starts at word `bounds[i]`."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each `size`-word sliding window.

        A shorter text yields a single window, and a text without words yields none.
        """
        lengths = np.minimum(self.counts, size)
        window_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        return (
            text_indices,
            concat_ranges(self.bounds[:-1], window_counts),
            lengths[text_indices],
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their ids and the vocabulary."""
        packed = np.frombuffer(self.data, np.uint8)[self.inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(packed),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def map_texts(
    text: Column | str,
    func: Callable[[TextBuffer], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column in chunks, giving one value per text. Null is treated as empty.

    Unless the session already sets a limit, Arrow batches are capped at a few chunks, because both
    the JVM and the Python workers retain the memory of the largest batch they have processed.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_BYTES, conf.get(_BATCH_BYTES, str(4 * CHUNK_BYTES)))

    @F.arrow_udf(return_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for texts in _iter_text_chunks(batch, chunk_bytes)]
        )

    return process_batch(F.concat_ws("", text, F.lit("\n")).cast("binary"))


def match_byte_class(data: bytes, pattern: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match the character class `pattern`."""
    class_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
    return np.frombuffer(
        data.translate(bytes(byte in class_bytes for byte in range(256))), np.bool_
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position; see `lengths_to_offsets`."""
    return offsets.searchsorted(positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists(values: pa.Array, parent_indices: np.ndarray, num_lists: int) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(num_lists + 1)), values
    )


def iter_chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of as many segments as fit `max_size`, at least one; see `lengths_to_offsets`."""
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, find_segment_indices(offsets, offsets[start] + max_size))
        yield slice(start, end)
        start = end


def _iter_text_chunks(batch: pa.Array, chunk_bytes: int) -> Iterator[TextBuffer]:
    batch = batch.cast(pa.large_binary())
    _, offsets, data = batch.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        batch.offset : batch.offset + len(batch) + 1
    ]
    for chunk in iter_chunk_slices(offsets, chunk_bytes):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        yield TextBuffer(
            data[chunk_offsets[0] : chunk_offsets[-1]].to_pybytes(),
            chunk_offsets - chunk_offsets[0],
        )
