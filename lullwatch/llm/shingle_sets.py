"""Word shingle sets, MinHash sketches and Jaccard similarity thresholds."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lullwatch.llm import texts

PARITY_LONGS = 16
# Bytes stored per MinHash value in the signature.
SYMBOL_BYTES = 2

_SUMMARY_SCHEMA = "doc_id long, size long, digest binary, parity array<long>"


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity. Checks are exact and accept both NumPy arrays and Columns."""

    least: Fraction

    def is_met(self, intersection_size, size_sum):
        """Return whether two sets meet the threshold, given their overlap and sum of sizes."""
        numerator, denominator = self.least.as_integer_ratio()
        return intersection_size * (numerator + denominator) >= size_sum * numerator

    def allows(self, difference_size, size_sum):
        """Return whether two sets can meet the threshold with this symmetric difference size."""
        return self.is_met(size_sum - difference_size, 2 * size_sum)


def sketches(docs: DataFrame, shingle_words: int, num_hashes: int) -> DataFrame:
    """Compute each document's set `size`, 128-bit `digest`, `parity` bits and MinHash `signature`.

    Each shingle flips one parity bit. Shared shingles cancel out, so the Hamming distance between
    two parity bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    multipliers = (
        texts.mixed(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def sketch_chunk(chunk):
        shingles, offsets = _compute_distinct_shingles(chunk["text"], shingle_words)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.zeros((chunk.num_rows, num_hashes), np.uint32)
        for i, multiplier in enumerate(multipliers):
            min_hashes[non_empty_rows, i] = np.minimum.reduceat(
                high_bits * multiplier, offsets[non_empty_rows]
            )
        symbols = (min_hashes ^ min_hashes >> 16).astype(f"u{SYMBOL_BYTES}").ravel()
        signatures = texts.pack_binary_array(
            np.arange(chunk.num_rows + 1) * num_hashes, symbols
        )
        return chunk["doc_id"], *_summary(shingles, offsets), signatures

    return texts.map_chunks(
        texts.select_id_and_text(docs),
        sketch_chunk,
        f"{_SUMMARY_SCHEMA}, signature binary",
    )


def build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Like `sketches`, but return all `shingles` as 64-bit hashes instead of the signature."""

    def shingle_chunk(chunk):
        shingles, offsets = _compute_distinct_shingles(chunk["text"], shingle_words)
        shingle_lists = texts.lists(offsets, shingles.view(np.int64))
        return chunk["doc_id"], *_summary(shingles, offsets), shingle_lists

    return texts.map_chunks(
        texts.select_id_and_text(docs),
        shingle_chunk,
        f"{_SUMMARY_SCHEMA}, shingles array<long>",
    )


def _compute_distinct_shingles(
    values: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = texts.split_words(pc.ascii_lower(values))
    sizes = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    shingles = words.shingles(width)[texts.concat_ranges(words.offsets[:-1], sizes)]
    offsets = texts.sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return (
        shingles[is_first_occurrence],
        texts.sizes_to_offsets(is_first_occurrence)[offsets],
    )


def _summary(shingles: np.ndarray, offsets: np.ndarray) -> tuple:
    sizes = np.diff(offsets)
    num_bits = 64 * PARITY_LONGS
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    bit_indices = np.repeat(np.arange(len(sizes)) * num_bits, sizes) + (
        shingles.view(np.int64) & num_bits - 1
    )
    parity = np.zeros(len(sizes) * PARITY_LONGS, np.int64)
    np.bitwise_xor.at(parity, bit_indices >> 6, 1 << (bit_indices & 63))
    return sizes, digests, texts.lists(np.arange(len(offsets)) * PARITY_LONGS, parity)
