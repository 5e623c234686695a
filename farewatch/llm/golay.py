"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding a word and its 23 one-bit neighbours yields either one or six distinct codewords. Two words
within Hamming distance 2 share a neighbour, and therefore a codeword.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
MAX_TOLERANCE = 2
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_NEARBY_CODEWORDS = 6


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - CHECK_BITS))
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks of its nearby codewords, nearest first, padded with -1."""
    bit_masks = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [sum(bits) for n in range(4) for bits in combinations(bit_masks.tolist(), n)]
    )
    correction = errors[np.argsort(syndromes(errors))]
    table = np.full((len(correction), _NEARBY_CODEWORDS), -1)
    neighbour_corrections = (
        bit_masks
        ^ correction[np.arange(len(correction))[:, None] ^ syndromes(bit_masks)]
    )
    for syndrome, masks in enumerate(neighbour_corrections.tolist()):
        distinct = list(dict.fromkeys([int(correction[syndrome]), *masks]))
        table[syndrome, : len(distinct)] = distinct
    return table


_CORRECTIONS = _build_correction_table()


def fuzzy_keys(words: np.ndarray, tolerance: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate keys such that any two words within Hamming distance ``tolerance`` share one.

    Returns two parallel arrays of word indices and keys. For a tolerance of 0 the key is the word
    itself; for 1 and 2 the keys are indices of nearby codewords.
    """
    if tolerance == 0:
        return np.arange(len(words)), words
    corrections = _CORRECTIONS[syndromes(words)]
    indices = (words[:, None] ^ corrections) >> CHECK_BITS
    keep_mask = corrections >= 0
    if tolerance == 1:
        # One-bit neighbours each generate the other's nearest codeword, so the higher one suffices.
        keep_mask &= indices >= indices[:, :1]
    return np.nonzero(keep_mask)[0], indices[keep_mask]
