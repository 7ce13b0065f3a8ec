"""Locality-sensitive hash (LSH) keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word decodes to the unique codeword, out of 4,096, within Hamming distance 3. If two words differ in one
bit, each word's decoded codeword is among the other's six nearest codewords. A word's *fuzzy indices* are the index of
its decoded codeword plus any lower indices among those six, so the two words share at least the lower decoded index.

Each fingerprint is split into three segments. If two fingerprints are within Hamming distance 3, then either every
segment differs in exactly one bit, or one segment is equal and another differs in at most one bit. Each case has its
own key type of at least 33 bits, so there are no false negatives and few false positives.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12

# The bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns for the nearest codeword and the five codewords at distance 4.

    Only words at distance 3 from their nearest codeword have those five. Other rows repeat the first pattern.
    """
    table = np.zeros((1 << _CHECK_BITS, 6), np.int64)
    for weight in range(1, 5):
        error_patterns = np.array(
            [
                sum(1 << bit for bit in bits)
                for bits in combinations(range(_WORD_BITS), weight)
            ]
        )
        syndromes = _compute_syndromes(error_patterns)
        if weight < 4:
            table[syndromes] = error_patterns[:, None]
        else:
            table[np.unique(syndromes), 1:] = error_patterns[
                np.argsort(syndromes, kind="stable")
            ].reshape(-1, 5)
    return table


_CORRECTION_TABLE = _build_correction_table()


def find_nearest_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the six codewords nearest to each 23-bit word, with the decoded codeword first."""
    return (
        words[:, None] ^ _CORRECTION_TABLE[_compute_syndromes(words)]
    ) >> _CHECK_BITS


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and LSH keys, with about 50 keys per fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    nearest_codewords = [find_nearest_codewords(segment) for segment in segments]

    def extend_keys(
        row_ids: np.ndarray, keys: np.ndarray, segment: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = nearest_codewords[segment][row_ids]
        rows, columns = np.nonzero((indices < indices[:, :1]) | (np.arange(6) == 0))
        return row_ids[rows], keys[rows] << _INDEX_BITS | indices[rows, columns]

    all_rows = np.arange(len(fingerprints))
    all_fuzzy = all_rows, np.zeros_like(all_rows)
    for segment in range(len(segments)):
        all_fuzzy = extend_keys(*all_fuzzy, segment)
    key_sets = [
        all_fuzzy,
        *(
            extend_keys(all_rows, segments[exact], fuzzy)
            for exact, fuzzy in permutations(range(3), 2)
        ),
    ]
    row_ids = np.concatenate([row_ids for row_ids, _ in key_sets])
    return row_ids, np.concatenate(
        [keys * len(key_sets) + key_type for key_type, (_, keys) in enumerate(key_sets)]
    )
