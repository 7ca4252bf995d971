"""SentencePiece segmentation lattice with a forward Viterbi pass and backward A* search."""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    sizes_to_offsets,
    flatten_strings,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from rollbook.llm.piece_model import PieceModel


class Lattice:
    """Lattice over non-empty chunks: nodes are byte offsets and edges are pieces within a chunk.

    The forward pass is vectorised across chunks. For each node, it computes the best and
    second-best path scores from the start of the node's chunk.
    """

    def __init__(self, model: PieceModel, chunks: pa.Array):
        self._model = model
        self._data, self.bounds = flatten_strings(chunks)
        self._chunk_of = offsets_to_row_indices(self.bounds)
        self._starts, self._ends, self._pieces = self._find_edges()
        self._run_viterbi()

    def best_scores(self) -> np.ndarray:
        """Return the score of each chunk's best path."""
        return self._best[self.bounds[1:]]

    def regrets(self) -> np.ndarray:
        """Return the score gap between each chunk's two best paths, or infinity if it has only one."""
        return self.best_scores() - self._second[self.bounds[1:]]

    def best_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on the best paths and each chunk's offsets into them."""
        on_path = np.zeros(len(self._best), bool)
        nodes = self.bounds[1:]
        chunk_starts = self.bounds[:-1]
        while len(nodes):
            on_path[nodes] = True
            nodes = self._starts[self._best_edge[nodes]]
            nodes, chunk_starts = (
                nodes[nodes > chunk_starts],
                chunk_starts[nodes > chunk_starts],
            )
        return self.spell(self._best_edge[on_path])

    def paths(
        self, start_chunk: int, stop_chunk: int
    ) -> Iterator[tuple[float, list[int]]]:
        """Yield (score gap, edges) for each path through ``[start_chunk, stop_chunk)``, best first.

        The A* search extends paths backwards from the end. A node's forward score is an exact
        heuristic for the rest of the path, so paths complete in score order with no wasted
        expansions. Ties are broken in favour of the path closest to completion.
        """
        forward_scores, incoming_edges, incoming_offsets = self._search_tables
        goal = int(self.bounds[start_chunk])
        end = int(self.bounds[stop_chunk])
        tiebreaker = count()
        frontier = [(-forward_scores[end], end, next(tiebreaker), 0.0, None)]
        while frontier:
            priority, node, _, score, tail = heapq.heappop(frontier)
            if node == goal:
                edges = []
                while tail:
                    edge, tail = tail
                    edges.append(edge)
                yield forward_scores[end] + priority, edges
                continue
            node_edges = incoming_edges[
                incoming_offsets[node] : incoming_offsets[node + 1]
            ]
            for edge, start, edge_score in node_edges.tolist():
                total = score + edge_score
                entry = (
                    -forward_scores[start] - total,
                    start,
                    next(tiebreaker),
                    total,
                    (edge, tail),
                )
                heapq.heappush(frontier, entry)

    def spell(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert edges covering whole chunks to piece ids and the offsets of each chunk's path.

        Out-of-vocabulary characters use byte fallback if the model has byte pieces.
        """
        starts = self._starts[edges]
        ids = self._pieces[edges]
        sizes = np.ones(len(edges), np.int64)
        if self._model.byte_ids is not None:
            is_unknown = ids == self._model.unknown_id
            sizes[is_unknown] = (self._ends[edges] - starts)[is_unknown]
            ids = np.repeat(ids, sizes)
            unknown_bytes = self._data[
                concat_ranges(starts[is_unknown], sizes[is_unknown])
            ]
            ids[np.repeat(is_unknown, sizes)] = self._model.byte_ids[unknown_bytes]
        is_chunk_start = np.append(starts == self.bounds[self._chunk_of[starts]], True)
        return ids.astype(np.int32), sizes_to_offsets(sizes)[is_chunk_start]

    def _find_edges(self) -> list[np.ndarray]:
        """Walk the trie from every character at once, adding unknown edges for out-of-vocabulary ones."""
        model, data = self._model, self._data
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        chunk_ends = self.bounds[self._chunk_of + 1]
        is_piece = np.zeros(len(data), bool)
        edges = []
        starts = char_starts
        ends = char_starts
        nodes = np.zeros_like(char_starts)
        while len(starts):
            nodes = model.step(nodes, data[ends])
            ends = ends + 1
            pieces = model.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                (
                    match_starts := starts[matches],
                    match_ends := ends[matches],
                    pieces[matches],
                )
            )
            is_piece[match_starts[char_ends[match_starts] == match_ends]] = True
            active = np.flatnonzero((nodes > 0) & (ends < chunk_ends[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        unknown_starts = char_starts[~is_piece[char_starts]]
        edges.append(
            (
                unknown_starts,
                char_ends[unknown_starts],
                np.full(len(unknown_starts), model.unknown_id),
            )
        )
        return [np.concatenate(column) for column in zip(*edges)]

    def _run_viterbi(self) -> None:
        """Relax edges in batches of equal depth and length, so no two in a batch share an end node."""
        depths = self._starts - self.bounds[self._chunk_of[self._starts]]
        lengths = self._ends - self._starts
        batch_keys = depths * (lengths.max(initial=0) + 1) + lengths
        order = np.argsort(
            batch_keys.astype(np.min_scalar_type(batch_keys.max(initial=0))),
            kind="stable",
        )
        self._best, self._second = best, second = np.full(
            (2, len(self._data) + 1), -np.inf
        )
        self._best_edge = np.zeros(len(best), np.int64)
        for batch_start, batch_end in pairwise(find_run_offsets(batch_keys[order])):
            edges = order[batch_start:batch_end]
            starts = self._starts[edges]
            ends = self._ends[edges]
            edge_scores = self._model.scores[self._pieces[edges]]
            candidate_best = edge_scores
            candidate_second = -np.inf
            if depths[edges[0]]:
                candidate_best = best[starts] + edge_scores
                candidate_second = second[starts] + edge_scores
            current_best = best[ends]
            second[ends] = np.maximum(
                np.minimum(current_best, candidate_best),
                np.maximum(second[ends], candidate_second),
            )
            is_better = candidate_best > current_best
            best[ends[is_better]] = candidate_best[is_better]
            self._best_edge[ends[is_better]] = edges[is_better]

    @cached_property
    def _search_tables(self) -> tuple[list[float], np.ndarray, list[int]]:
        """Forward scores accumulated across chunks, and edges grouped by end node with their offsets."""
        prefix_scores = np.cumsum(self.best_scores()) - self.best_scores()
        forward_scores = np.append(0.0, self._best[1:] + prefix_scores[self._chunk_of])
        order = np.argsort(self._ends, kind="stable")
        edge_scores = self._model.scores[self._pieces[order]]
        incoming_edges = np.asarray(
            np.rec.fromarrays([order, self._starts[order], edge_scores])
        )
        incoming_offsets = sizes_to_offsets(
            np.bincount(self._ends, minlength=len(forward_scores))
        )
        return forward_scores.tolist(), incoming_edges, incoming_offsets.tolist()
