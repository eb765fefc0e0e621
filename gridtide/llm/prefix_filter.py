"""Prefix filter bounds and an exact, single-task set similarity join over a bounded tile."""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

from gridtide.errors import ConfigError
from gridtide.llm.words import mix64


@dataclass(frozen=True)
class SimilarityParams:
    """Shingle size, Jaccard threshold and number of token orderings used to filter candidates."""

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 1 <= self.percent <= 100
            or not 1 <= self.n_orders <= 30
        ):
            raise ConfigError(
                f"{self} needs a word or more, 1 to 100 percent and 1 to 30 orders"
            )

    def is_reached(self, overlap, size, other_size):
        """Check whether the overlap meets the Jaccard threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-size * self.percent // 100)

    def prefix_length(self, size: int, n_shared: int = 1) -> int:
        """Return the prefix length covering the first ``n_shared`` common tokens in any order."""
        return size - self.least_overlap(size) + n_shared


class _Tile:
    """Rows of ``node`` and ``shingles`` sorted by node. Row sets are stored as integer bitsets."""

    def __init__(self, rows: pa.Table, similarity: SimilarityParams):
        rows = rows.sort_by("node")
        sets = rows["shingles"].combine_chunks()
        self.nodes = rows["node"].to_pylist()
        self.sizes = sets.value_lengths().to_pylist()
        shingles, inverse, counts = np.unique(
            sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        shingle_ids = np.split(inverse, np.cumsum(self.sizes)[:-1])
        self.candidates = _find_candidates(shingle_ids, shingles, counts, similarity)
        self._shared = _shared_shingle_bitsets(shingle_ids, counts > 1)
        self._similarity = similarity

    def verify(self, row: int, other: int) -> float | None:
        """Return the Jaccard similarity of two rows, or None if it is below the threshold."""
        overlap = (self._shared[row] & self._shared[other]).bit_count()
        if self._similarity.is_reached(overlap, self.sizes[row], self.sizes[other]):
            return overlap / (self.sizes[row] + self.sizes[other] - overlap)
        return None


def spanning_links(rows: pa.Table, similarity: SimilarityParams) -> pa.Table:
    """Return (``node``, ``root``) edges that span each connected component in a tile.

    Rows with the same ``node`` are treated as already connected. The traversal expands from each
    set to its matches and skips visited sets, so a thousand near-duplicates take a thousand
    verifications instead of half a million.
    """
    tile = _Tile(rows, similarity)
    rows_by_node = defaultdict(int)
    for row, node in enumerate(tile.nodes):
        rows_by_node[node] |= 1 << row

    unvisited, edges = (1 << len(tile.nodes)) - 1, []
    while unvisited:
        root = tile.nodes[_lowest_set_bit(unvisited)]
        frontier = rows_by_node[root]
        unvisited &= ~frontier
        while frontier and unvisited:
            row = _lowest_set_bit(frontier)
            frontier &= frontier - 1
            pending = tile.candidates[row] & unvisited
            while pending:
                if tile.verify(row, other := _lowest_set_bit(pending)):
                    edges.append({"node": tile.nodes[other], "root": root})
                    frontier |= rows_by_node[tile.nodes[other]]
                    unvisited &= ~frontier
                pending &= (pending - 1) & unvisited
    node = rows.schema.field("node").type
    return pa.Table.from_pylist(edges, pa.schema({"node": node, "root": node}))


def all_links(rows: pa.Table, similarity: SimilarityParams) -> pa.Table:
    """Return all matching pairs in a tile as ``node`` (the smaller), ``other`` and ``jaccard``."""
    tile = _Tile(rows, similarity)
    edges = {"node": [], "other": [], "jaccard": []}
    for row, candidates in enumerate(tile.candidates):
        pending = candidates >> row + 1 << row + 1
        while pending:
            if jaccard := tile.verify(row, other := _lowest_set_bit(pending)):
                edges["node"].append(tile.nodes[row])
                edges["other"].append(tile.nodes[other])
                edges["jaccard"].append(jaccard)
            pending &= pending - 1
    node_type = rows.schema.field("node").type
    return pa.table(
        edges,
        schema=pa.schema(
            {"node": node_type, "other": node_type, "jaccard": pa.float64()}
        ),
    )


def _lowest_set_bit(rows: int) -> int:
    return (rows & -rows).bit_length() - 1


def _find_candidates(
    shingle_ids: list[np.ndarray],
    shingles: np.ndarray,
    counts: np.ndarray,
    similarity: SimilarityParams,
) -> list[int]:
    """Return a bitset per set of the rows whose prefixes overlap its own under every ordering."""
    frequency_bits = np.log2(counts).astype(np.uint64) << np.uint64(58)
    candidates = [-1] * len(shingle_ids)
    for order in range(similarity.n_orders):
        rank = frequency_bits | mix64(
            shingles.view(np.uint64) + np.uint64(order)
        ) >> np.uint64(6)
        prefixes = [
            np.sort(rank[ids])[: similarity.prefix_length(len(ids))].tolist()
            for ids in shingle_ids
        ]
        inverted_index = defaultdict(int)
        for row, prefix in enumerate(prefixes):
            bit = 1 << row
            for token in prefix:
                inverted_index[token] |= bit
        for row, prefix in enumerate(prefixes):
            candidates[row] &= reduce(or_, map(inverted_index.get, prefix))
    return candidates


def _shared_shingle_bitsets(
    shingle_ids: list[np.ndarray], is_shared: np.ndarray
) -> list[int]:
    """Encode each set as a bitset of its shingles that also occur elsewhere in the tile."""
    bit_positions = np.cumsum(is_shared) - 1
    n_shared = int(is_shared.sum())
    bitsets = []
    for ids in shingle_ids:
        flags = np.zeros(n_shared, bool)
        flags[bit_positions[ids[is_shared[ids]]]] = True
        bitsets.append(int.from_bytes(np.packbits(flags).tobytes()))
    return bitsets
