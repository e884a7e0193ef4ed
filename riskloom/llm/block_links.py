"""Exact Jaccard similarity matching within size-limited blocks of texts processed by a single task.

A large cluster of near duplicates has too many pairs to compare. Let C be its consensus, the shingles present
in a majority of members. For a set missing m of them and with x extra, define its deviation at threshold t as
m + t x. Two sets share at least |C| - m - m' shingles, so they match if their deviations sum to at most
(1 - t) |C|. Sets that deviate by at most half of that therefore form a clique, called the cluster's *core*.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from riskloom.llm.shingles import count_shared_shingles, compute_shingle_sets

CORES_SCHEMA = "node long, copies long, core long"
LINKS_SCHEMA = "node long, root long, links long"


def find_core(
    table: pa.Table, threshold: float, shingle_size: int, chained: bool
) -> pa.Table:
    """Return a block's core nodes and, if ``chained``, all nodes reachable from them within the block.

    The core id is the hash of the consensus, so blocks of the same cluster agree on it without coordination.
    """
    hashes, offsets = compute_shingle_sets(table["text"].combine_chunks(), shingle_size)
    unique_hashes, inverse, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_common = 2 * doc_freqs > len(table)
    consensus = unique_hashes[is_common]
    overlaps = np.add.reduceat(is_common[inverse], offsets[:-1], dtype=np.int64)
    deviations = len(consensus) - overlaps + threshold * (np.diff(offsets) - overlaps)
    in_core = 2 * deviations <= (1 - threshold) * len(consensus)
    if chained and in_core.any() and not in_core.all():
        adjacency = _build_adjacency_matrix(
            hashes, offsets, np.flatnonzero(~in_core), np.arange(len(table)), threshold
        )
        in_core = _find_reachable(adjacency, np.flatnonzero(in_core))
    core_ids = np.full(len(table), xxh3_64_intdigest(consensus), np.uint64).view(
        np.int64
    )
    return pa.table(
        {"node": table["node"], "copies": table["copies"], "core": core_ids}
    ).filter(in_core)


def verify_blocks(table: pa.Table, threshold: float, shingle_size: int) -> pa.Table:
    """Return the match count and component root of each node with matches within a block or across a block pair.

    Matches within a core are excluded because they can be derived from the core's size.
    """
    nodes, copies, blocks = (
        table[name].to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == table[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = _build_adjacency_matrix(
        *compute_shingle_sets(table["text"].combine_chunks(), shingle_size),
        left,
        right,
        threshold,
    )
    core_members = np.flatnonzero(table["core"].is_valid())
    core_ids = table["core"].drop_null().to_numpy()
    adjacency[np.ix_(core_members, core_members)] &= core_ids[:, None] != core_ids

    roots = np.full(len(nodes), -1)
    for start in np.argsort(nodes):
        if roots[start] < 0:
            roots[_find_reachable(adjacency, np.array([start]))] = nodes[start]
    match_counts = np.array([copies[neighbours].sum() for neighbours in adjacency])
    return pa.table({"node": nodes, "root": roots, "links": match_counts}).filter(
        match_counts > 0
    )


def _build_adjacency_matrix(
    hashes: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Build the symmetric adjacency matrix of ``left`` and ``right`` sets with Jaccard similarity >= ``threshold``."""
    overlaps = count_shared_shingles(hashes, offsets, left, right)
    sizes = np.diff(offsets)
    adjacency = np.zeros((len(sizes), len(sizes)), bool)
    adjacency[np.ix_(left, right)] = (
        overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    return adjacency


def _find_reachable(adjacency: np.ndarray, frontier: np.ndarray) -> np.ndarray:
    visited = np.zeros(len(adjacency), bool)
    while len(frontier):
        visited[frontier] = True
        frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & ~visited)
    return visited
