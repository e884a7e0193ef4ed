"""Hashed word shingle sets and their exact pairwise intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from riskloom.llm.batches import sizes_to_offsets, concat_ranges
from riskloom.llm.sorted_hashes import HASH_MULTIPLIER

COLUMNS_PER_PRODUCT = 1024


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Texts must be non-null, and are lowercased and split on whitespace. A text with fewer than
    ``shingle_size`` words, including an empty one, produces a single shingle.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = pc.dictionary_encode(tokens.flatten())
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    ).take(encoded.indices.to_numpy())
    lengths = tokens.value_lengths().to_numpy()
    word_hashes = np.insert(
        word_hashes,
        np.repeat(np.cumsum(lengths), np.maximum(shingle_size - lengths, 0)),
        0,
    )
    offsets = sizes_to_offsets(np.maximum(lengths, shingle_size))

    hashes = word_hashes.copy()
    for shift in range(1, shingle_size):
        hashes *= HASH_MULTIPLIER
        hashes[:-shift] += word_hashes[shift:]
    starts = offsets[:-1]
    stops = offsets[1:] - (shingle_size - 1)
    for start, stop in zip(starts.tolist(), stops.tolist()):
        hashes[start:stop].sort()
    keep_mask = hashes != np.roll(hashes, 1)
    keep_mask[starts] = True
    keep_mask[concat_ranges(stops, offsets[1:] - stops)] = False
    return hashes[keep_mask], sizes_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


def count_shared_shingles(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each ``left`` and ``right`` set. Counts for self-pairs are not valid.

    Shingles that occur in exactly the same sets are collapsed into one weighted column of an incidence
    matrix, so a passage shared by many near-duplicates needs only one column. The counts are then
    computed as a matrix product.
    """
    sizes = np.diff(offsets)
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    encoded = pc.dictionary_encode(hashes)
    shingle_ids = encoded.indices.to_numpy()
    # Fingerprint the sets containing each shingle by summing a random 64-bit value per set.
    fingerprints = np.zeros(len(encoded.dictionary), np.uint64)
    np.add.at(
        fingerprints, shingle_ids, np.random.PCG64(0).random_raw(len(sizes))[set_ids]
    )
    repeated_ids = np.flatnonzero(np.bincount(shingle_ids) > 1)
    _, first_indices, weights = np.unique(
        fingerprints[repeated_ids], return_index=True, return_counts=True
    )
    shingle_to_column = np.full(len(fingerprints), -1, np.int32)
    shingle_to_column[repeated_ids[first_indices]] = np.arange(len(first_indices))
    columns = shingle_to_column[shingle_ids]
    set_ids = set_ids[columns >= 0]
    columns = columns[columns >= 0]

    shared_counts = np.zeros((len(left), len(right)))
    for start in range(0, len(weights), COLUMNS_PER_PRODUCT):
        chunk_weights = weights[start : start + COLUMNS_PER_PRODUCT]
        in_chunk = (columns >= start) & (columns < start + len(chunk_weights))
        incidence = np.zeros((len(sizes), len(chunk_weights)))
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        shared_counts += (incidence[left] * chunk_weights) @ incidence[right].T
    return shared_counts
