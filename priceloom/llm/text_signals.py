"""Document-level text quality signals for any language with whitespace-delimited words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from priceloom.llm.texts import (
    WHITESPACE,
    TextBuffer,
    WordBuffer,
    match_byte_class,
    map_texts,
)

# Byte classes. All non-ASCII bytes count as letters.
_BYTE_CLASS_PATTERNS = {
    "letters": r"[A-Za-z\x80-\xFF]",
    "capitals": r"[A-Z]",
    "digits": r"[0-9]",
    "stops": r"[.!?]",
    "commas": r"[,;:]",
    "symbols": r"""[^A-Za-z0-9\x80-\xFF\s.!?,;:'"()-]""",
}
_REPETITION_NGRAM_SIZES = (1, 2, 4, 8)

SIGNALS = (
    "log_words",
    "log_words_per_line",
    "log_word_bytes",
    "short_words",
    "long_words",
    *(f"bytes_that_are_{kind}" for kind in _BYTE_CLASS_PATTERNS),
    *(f"words_with_{kind}" for kind in _BYTE_CLASS_PATTERNS),
    "short_plain_words",
    "doubled_words",
    "commonest_word",
    *(f"repeated_runs_of_{size}" for size in _REPETITION_NGRAM_SIZES),
)


def text_signals(text: Column | str) -> Column:
    """Return a text's `SIGNALS` as an array. All values except the log features are fractions."""

    def compute_signal_arrays(texts: TextBuffer) -> pa.Array:
        matrix = compute_signals(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(SIGNALS), matrix.ravel()
        )

    return map_texts(text, compute_signal_arrays, "array<float>")


def compute_signals(texts: TextBuffer) -> np.ndarray:
    """Return one row of `SIGNALS` per text. Texts without words get all zeros."""
    words = texts.words(WHITESPACE)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    line_counts = np.diff(
        np.flatnonzero(match_byte_class(texts.data, r"\n")).searchsorted(texts.bounds)
    )
    mean_word_bytes = mean_per_word(words.lengths)
    class_counts = {
        kind: np.add.reduceat(
            match_byte_class(texts.data, pattern), words.starts, dtype=np.int32
        )
        for kind, pattern in _BYTE_CLASS_PATTERNS.items()
    }
    columns = [
        np.log1p(words.counts),
        np.log1p(words.counts / line_counts),
        np.log1p(mean_word_bytes),
        mean_per_word(words.lengths <= 3),
        mean_per_word(words.lengths > 15),
        *(
            mean_per_word(counts) / np.maximum(mean_word_bytes, 1)
            for counts in class_counts.values()
        ),
        *(mean_per_word(counts > 0) for counts in class_counts.values()),
        mean_per_word(
            (words.lengths <= 3) & (class_counts["letters"] == words.lengths)
        ),
        *(
            counts / np.maximum(words.counts, 1)
            for counts in _compute_repetition_stats(words, text_indices)
        ),
    ]
    return np.column_stack(columns).astype(np.float32)


def _compute_repetition_stats(
    words: WordBuffer, text_indices: np.ndarray
) -> list[np.ndarray]:
    """Count adjacent duplicate words, top-word occurrences and repeated n-grams in each text."""
    num_texts = len(words.counts)
    word_ids, vocabulary = words.numbered()
    ngram_ids = _factorize(text_indices * len(vocabulary) + word_ids)
    adjacent_repeats = np.bincount(
        text_indices[1:], ngram_ids[1:] == ngram_ids[:-1], num_texts
    )
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, text_indices, np.bincount(ngram_ids)[ngram_ids])

    # An n-gram repeats only if both its halves do, so each pass prunes the candidate positions.
    stats = [adjacent_repeats, top_word_counts]
    positions = np.arange(len(ngram_ids))
    for size in _REPETITION_NGRAM_SIZES:
        is_first = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
        stats.append(
            np.bincount(text_indices[positions[~is_first]], minlength=num_texts)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        id_by_position = np.full(len(text_indices) + size, -1)
        id_by_position[positions[is_repeated]] = ngram_ids[is_repeated]
        positions = positions[is_repeated]
        positions = positions[id_by_position[positions + size] >= 0]
        positions = positions[text_indices[positions] == text_indices[positions + size]]
        ngram_ids = _factorize(
            id_by_position[positions] * len(text_indices)
            + id_by_position[positions + size]
        )
    return stats


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer ids, in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()
