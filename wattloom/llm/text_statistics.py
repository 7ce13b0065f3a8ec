"""Text statistics for distinguishing prose from junk in any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import (
    get_utf8_bytes,
    deduplicate_pairs,
    get_list_lengths,
    lengths_to_parent_indices,
)

# ASCII character classes. "symbols" are punctuation characters that rarely appear in prose.
_CHARACTER_CLASSES = {
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "exclamations": "!?",
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
}

STATISTICS = (
    *_CHARACTER_CLASSES,
    "stutter",
    "repeated_phrases",
    "repeated_lines",
    "repeated_words",
    "word_length",
    "log_words",
)

# Smoothing terms added to the denominators so that one unusual word in a short text does not inflate a ratio.
_EXTRA_WORDS = 10
_EXTRA_BYTES = 60
_EXTRA_LINES = 2


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, without truncation. All values are 0 for text with no words."""
    data, n_bytes = get_utf8_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        class_lookup[list(characters.encode())] = class_id
    positions = np.flatnonzero(class_lookup[data])
    char_rows = np.searchsorted(np.cumsum(n_bytes), positions, side="right")
    char_classes = class_lookup[data[positions]]

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    def count_duplicates(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return count_per_text(row_indices) - count_per_text(
            deduplicate_pairs(row_indices, values)[0]
        )

    word_rows, word_ids = _encode_segments(pc.ascii_split_whitespace(texts))
    line_rows, line_ids = _encode_segments(pc.split_pattern(texts, "\n"))
    is_adjacent_repeat = (word_ids[1:] == word_ids[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    trigram_hashes = (
        (word_ids[:-2] * 1_000_003 + word_ids[1:-1]) % 2_147_483_647 * 998_244_353
        + word_ids[2:]
    ) % 2_147_483_647
    is_valid_trigram = word_rows[2:] == word_rows[:-2]

    n_words = count_per_text(word_rows)
    symbols, exclamations, capitals, digits = (
        count_per_text(char_rows[char_classes == class_id]) for class_id in range(1, 5)
    )
    ratios = [
        symbols / (n_words + _EXTRA_WORDS),
        exclamations / (n_words + _EXTRA_WORDS),
        capitals / (n_bytes + _EXTRA_BYTES),
        digits / (n_bytes + _EXTRA_BYTES),
        count_per_text(word_rows[1:][is_adjacent_repeat]) / (n_words + _EXTRA_WORDS),
        count_duplicates(
            word_rows[2:][is_valid_trigram], trigram_hashes[is_valid_trigram]
        )
        / (n_words + _EXTRA_WORDS),
        count_duplicates(line_rows, line_ids)
        / (count_per_text(line_rows) + _EXTRA_LINES),
        count_duplicates(word_rows, word_ids) / (n_words + _EXTRA_WORDS),
    ]
    word_length = np.where(n_words > 0, n_bytes / np.maximum(n_words, 1), 0)
    return np.column_stack(
        [
            *np.sqrt(np.minimum(ratios, 1)),
            np.log1p(word_length) / 4,
            np.log1p(n_words) / 10,
        ]
    )


def _encode_segments(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and dictionary-encoded ID of each non-empty segment in an array of split texts."""
    flat = segments.flatten()
    is_non_empty = pc.binary_length(flat).to_numpy() > 0
    return lengths_to_parent_indices(get_list_lengths(segments))[
        is_non_empty
    ], flat.dictionary_encode().indices.to_numpy()[is_non_empty].astype(np.int64)
