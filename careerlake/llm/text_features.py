"""Word-level quality signals and hashed features for batches of texts, computed on raw bytes.

Words are split on ASCII whitespace, and all non-ASCII characters count as lowercase letters.
"""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from careerlake.llm.arrays import (
    flatten_bytes,
    hash_to_buckets,
    offsets_to_row_indices,
    row_sums,
)

FEATURE_BITS = 18

# The most common function words of English, French, German and Spanish.
STOP_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    au avec dans de des du elle en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el las lo los no para por se su una y
""".split()

SIGNALS = (
    "words",
    "mean_word_bytes",
    "symbol_share",
    "capital_share",
    "plain_word_share",
    "letterless_word_share",
    "exclaimed_word_share",
    "stop_word_share",
    "stutter_share",
    "seen_pair_share",
)

SMALL, CAPITAL, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL = (1 << bit for bit in range(6))
_BYTE_CLASS_BITS = 6

_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
_BYTE_CLASSES[128:] = SMALL
for _kind, _signs in {
    0: string.whitespace,
    SMALL: string.ascii_lowercase,
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    PUNCTUATION: ".,;:?'\"()-",
    EXCLAMATION: "!",
}.items():
    _BYTE_CLASSES[list(_signs.encode())] = _kind


class HashedWords:
    """The words in a batch of texts, each with a case-insensitive hash and a byte-class bitmask."""

    def __init__(self, texts: pa.Array):
        data, self._byte_bounds = flatten_bytes(texts)
        self._byte_kinds = _BYTE_CLASSES[data]
        casefolded = np.where(self._byte_kinds > 0, data | 0x20, 0).astype(np.uint32)
        prev_bytes = np.concatenate([np.zeros(1, np.uint32), casefolded])
        prev_bytes[self._byte_bounds] = 0
        word_starts = np.flatnonzero((casefolded > 0) & (prev_bytes[:-1] == 0))
        # A word's hash is the sum of the hashes of its adjacent byte pairs. Whitespace contributes 0.
        pair_hashes = (prev_bytes[:-1] << 8 | casefolded) * np.uint32(0x9E3779B1)
        pair_hashes = (pair_hashes ^ pair_hashes >> 15) * casefolded
        self.bounds = np.searchsorted(word_starts, self._byte_bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = offsets_to_row_indices(self.bounds).astype(np.uint64)
        self.hashes = np.add.reduceat(pair_hashes, word_starts, dtype=np.uint32).astype(
            np.uint64
        )
        self.kinds = np.bitwise_or.reduceat(self._byte_kinds, word_starts)

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word within each text, using 0 for the first word."""
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[self.bounds] = 0
        return shifted[:-1]

    @cached_property
    def stutters(self) -> np.ndarray:
        """Boolean mask of the words that repeat the previous word."""
        return self.hashes == self._before(self.hashes)

    @cached_property
    def seen_pairs(self) -> np.ndarray:
        """Number of word bigrams in each text that duplicate an earlier bigram."""
        bigrams = hash_to_buckets(self._before(self.hashes) << 32 | self.hashes, 40)
        bigrams = np.sort(self.text_of << 40 | bigrams)
        duplicate_rows = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 40
        return np.bincount(duplicate_rows.astype(np.int64), minlength=len(self.counts))

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the `SIGNALS` for each text."""

        def count_bytes(byte_classes: int) -> np.ndarray:
            return row_sums((self._byte_kinds & byte_classes) > 0, self._byte_bounds)

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return row_sums(mask, self.bounds) / word_counts

        word_counts = np.maximum(self.counts, 1)
        non_space_bytes = count_bytes(0xFF)
        non_plain_classes = DIGIT | EXCLAMATION | SYMBOL
        values = (
            self.counts.astype(float),
            non_space_bytes / word_counts,
            count_bytes(EXCLAMATION | SYMBOL) / np.maximum(non_space_bytes, 1),
            count_bytes(CAPITAL) / np.maximum(count_bytes(SMALL | CAPITAL), 1),
            word_fraction(self.kinds & (SMALL | non_plain_classes) == SMALL),
            word_fraction(self.kinds & (SMALL | CAPITAL) == 0),
            word_fraction(self.kinds & EXCLAMATION > 0),
            word_fraction(
                np.isin(self.hashes, HashedWords(pa.array(STOP_WORDS)).hashes)
            ),
            word_fraction(self.stutters),
            self.seen_pairs / word_counts,
        )
        return dict(zip(SIGNALS, values, strict=True))

    def hashed_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one sparse row per text in CSR form: bucket indices, values and row offsets.

        The features are word unigrams, unigrams and bigrams of the words' byte classes, and
        repetition. Each value is the square root of the feature count divided by the word count, so
        it is independent of text length.
        """
        word_classes = self.kinds.astype(np.uint64)
        duplicate_rows = np.repeat(
            np.arange(len(self.counts), dtype=np.uint64), self.seen_pairs
        )
        feature_groups = (
            (self.text_of, self.hashes),
            (self.text_of, word_classes << 1 | self.stutters),
            (
                self.text_of,
                self._before(word_classes) << _BYTE_CLASS_BITS | word_classes,
            ),
            (duplicate_rows, np.zeros_like(duplicate_rows)),
        )
        flat_indices = [
            rows << FEATURE_BITS
            | hash_to_buckets(keys * len(feature_groups) + group_id, FEATURE_BITS)
            for group_id, (rows, keys) in enumerate(feature_groups)
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices).astype(np.int64), return_counts=True
        )
        rows, buckets = np.divmod(flat_indices, 2**FEATURE_BITS)
        values = np.sqrt(counts / self.counts[rows]).astype(np.float32)
        return (
            buckets.astype(np.int32),
            values,
            np.searchsorted(rows, np.arange(len(self.bounds))),
        )
