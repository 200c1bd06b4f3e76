"""Word shingles and their b-bit MinHash signatures (Li and Koenig, WWW 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode_slices,
    split_by_bytes,
    get_utf8_bytes,
)

SUB_BATCH_BYTES = 2 << 20
# An odd multiplier: the fractional part of the golden ratio in 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `shingle_size` words.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `shingle_size`
    words produces a single shingle, and a text without words produces none.
    """
    shingle_sets = []
    for chunk in split_by_bytes(texts, SUB_BATCH_BYTES):
        word_hashes, word_counts = _hash_words(chunk)
        # Zero-pad each text so that its last shingles do not cross into the next text.
        padded = np.insert(
            word_hashes, np.repeat(np.cumsum(word_counts), shingle_size), 0
        )
        shingles = padded.copy()
        for shift in range(1, shingle_size):
            shingles[:-shift] = shingles[:-shift] * GOLDEN_GAMMA + padded[shift:]
        shingles = _mix64(shingles)
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        for start, count in zip(
            lengths_to_offsets(word_counts + shingle_size).tolist(),
            shingle_counts.tolist(),
        ):
            ordered = np.sort(shingles[start : start + count])
            shingle_sets.append(
                np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            )
    return shingle_sets


@dataclass(frozen=True)
class BBitMinHash:
    """b-bit MinHash with LSH banding.

    Computes `hashes` MinHash values per set and keeps the low `bits` bits of each as the signature. Bucket
    keys come from `bands` bands of `band_rows` values each.

    With the defaults, a signature takes 64 bytes. The probability that two sets share no bucket is 2 in
    100,000 at a Jaccard similarity of 0.75, and 1 in 8 million at 0.8.
    """

    hashes: int = 256
    bits: int = 2
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            32 % self.bits
            or self.hashes * self.bits % 64
            or self.bands * self.band_rows > self.hashes
        ):
            raise ValueError(
                "Signatures must fill whole 64-bit words, and the bands must fit into the minima."
            )

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed signatures and per-band bucket keys as two int64 matrices with one row per set."""
        minhashes = self._minima(shingle_sets)
        low_bits = (minhashes & np.uint64(2**self.bits - 1)).reshape(
            len(shingle_sets), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        banded = minhashes[:, : self.bands * self.band_rows].reshape(
            len(shingle_sets), self.bands, self.band_rows
        )
        return signatures.view(np.int64), banded.sum(axis=2).view(np.int64)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random collisions in the low bits."""
        mismatches = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> np.uint64(2**step)
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=-1) / self.hashes
        return (match_rate - self.chance) / (1 - self.chance)

    def standard_error(self, similarity: float) -> float:
        """Return the standard error of the estimate for two sets with the given true similarity."""
        match_rate = self.chance + (1 - self.chance) * similarity
        return (match_rate * (1 - match_rate) / self.hashes) ** 0.5 / (1 - self.chance)

    @property
    def chance(self) -> float:
        """The probability that two different MinHash values collide in their low bits."""
        return 0.5**self.bits

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = _mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        min_values = np.empty((self.hashes, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, (mask, multiplier) in zip(
            min_values, seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier | np.uint32(1)
            np.minimum.reduceat(permuted, starts, out=row)
        minhashes = np.zeros((len(shingle_sets), self.hashes), np.uint64)
        # The low bits of a product depend only on the low bits of its factors, so mix the minima again.
        minhashes[sizes > 0] = _mix64(min_values.T + seeds)
        return minhashes


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    data, text_offsets = get_utf8_bytes(pc.ascii_lower(texts))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] != is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_space[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    word_ids, vocabulary = dictionary_encode_slices(
        data, starts, boundaries[1:][is_word]
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[word_ids], np.diff(np.searchsorted(starts, text_offsets))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
