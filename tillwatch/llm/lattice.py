"""Tokenization lattices over a SentencePiece vocabulary, with Viterbi and n-best search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from tillwatch.llm.arrays import sizes_to_offsets, to_byte_buffer

# Scores are fixed-point log-probabilities in units of 1e-6. Integer addition is exact, so ties compare exactly.
SCORE_UNIT = 1e-6

UNREACHABLE_COST = 1 << 60

# Sentinel symbol between segments. It never occurs in a piece.
SEPARATOR = 256


@dataclass(frozen=True)
class PieceVocabulary:
    """An array-backed vocabulary. The last entry of ``sizes`` and ``scores`` is a sentinel for id -1 (no piece).

    ``steps`` encodes the edges of a byte trie as ``node * 257 + byte``. Edge n leads to node n + 1, where the piece
    ``piece_at[n + 1]`` ends. ``byte_ids`` holds the byte fallback ids for out-of-vocabulary characters.
    """

    sizes: np.ndarray
    scores: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray
    byte_ids: np.ndarray


class Lattice:
    """The concatenated lattices of a batch of segments. Nodes are positions between bytes, and edges are pieces."""

    def __init__(self, segments: pa.Array, vocab: PieceVocabulary):
        self.pieces = vocab
        data, offsets = to_byte_buffer(segments)
        self.starts = offsets[:-1] + np.arange(len(segments))
        self.ends = self.starts + np.diff(offsets)
        self.arriving = self._edges(
            np.insert(data.astype(np.int64), offsets[1:], SEPARATOR)
        )
        self.forward = np.zeros(self.arriving.shape[1], np.int64)
        self._run_viterbi()

    def best_paths(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each segment's Viterbi path, its score, and its margin over the second-best path."""
        best_pieces = np.full(len(self.forward), -1, np.int32)
        margins = np.full(len(self.ends), UNREACHABLE_COST)
        segments = np.arange(len(self.ends))
        nodes = self.ends
        while len(nodes):
            losses = self.forward[nodes] - self._scores_via_edges(nodes)
            best_edges = losses.argmin(axis=0)
            best_pieces[nodes] = self.arriving[best_edges, nodes]
            losses[best_edges, np.arange(len(nodes))] = UNREACHABLE_COST
            margins[segments] = np.minimum(margins[segments], losses.min(axis=0))
            nodes = nodes - self.pieces.sizes[best_pieces[nodes]]
            is_active = nodes > self.starts[segments]
            segments = segments[is_active]
            nodes = nodes[is_active]
        offsets = sizes_to_offsets(best_pieces >= 0)[
            np.append(self.starts, len(best_pieces))
        ]
        return (
            pa.ListArray.from_arrays(offsets, best_pieces[best_pieces >= 0]),
            self.forward[self.ends],
            margins,
        )

    def losses(self) -> np.ndarray:
        """Return, for each node and incoming edge, the node's best score minus the best score via that edge."""
        return np.ascontiguousarray(
            (self.forward - self._scores_via_edges(np.arange(len(self.forward)))).T
        )

    def ranked_paths(
        self, first: int, last: int, losses: np.ndarray
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the loss and per-segment pieces of each path through segments ``first`` to ``last``, best first.

        Uses backward A* search (Soong and Huang, 1991). A partial path's score plus the forward score of its current
        node equals the score of its best completion, so complete paths are popped from the heap in order.
        """
        starts = set(self.starts[first : last + 1].tolist())
        tiebreaker = count()
        goal = min(starts)
        heap = [(0, int(self.ends[last]), 0, None)]
        while heap:
            loss, node, _, suffix = heapq.heappop(heap)
            if node == goal:
                yield loss, _unroll_path(suffix)
                continue
            if node in starts:
                node, suffix = node - 1, (None, suffix)
            for piece, edge_loss in zip(
                self.arriving[:, node].tolist(), losses[node].tolist()
            ):
                if piece < 0:
                    break
                prev_node = node - self.pieces.sizes.item(piece)
                heapq.heappush(
                    heap,
                    (loss + edge_loss, prev_node, next(tiebreaker), (piece, suffix)),
                )

    def _edges(self, symbols: np.ndarray) -> np.ndarray:
        """Return the ids of the pieces that end at each node, one column per node, padded with -1."""
        vocab, matches = self.pieces, []
        is_char_start = (symbols & 0xC0 != 0x80) | (symbols == SEPARATOR)
        starts = np.flatnonzero(is_char_start)
        needs_fallback = symbols != SEPARATOR
        character_size = np.zeros(len(symbols), np.int64)
        character_size[starts[:-1]] = np.diff(starts)
        nodes, size = np.zeros(len(starts), np.int64), 0
        while len(starts):
            nodes = (
                vocab.steps.get_indexer(
                    nodes * (SEPARATOR + 1) + symbols[starts + size]
                )
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            size = size + 1
            ids = vocab.piece_at[nodes]
            match_starts = starts[ids >= 0]
            matches.append((match_starts + size, ids[ids >= 0]))
            needs_fallback[match_starts[character_size[match_starts] == size]] = False
        fallback_positions = np.flatnonzero(
            needs_fallback[np.flatnonzero(is_char_start)[np.cumsum(is_char_start) - 1]]
        )
        matches.append(
            (fallback_positions + 1, vocab.byte_ids[symbols[fallback_positions]])
        )

        incoming_edges = np.full((len(matches), len(symbols)), -1, np.int32)
        in_degree = np.zeros(len(symbols), np.int64)
        for ends, ids in matches:
            incoming_edges[in_degree[ends], ends] = ids
            in_degree[ends] += 1
        return incoming_edges[: max(in_degree.max(initial=0), 1)]

    def _run_viterbi(self) -> None:
        """Compute the best score from each segment's start to each of its nodes, vectorized across segments."""
        nodes, ends = self.starts + 1, self.ends
        while len(nodes):
            self.forward[nodes] = self._scores_via_edges(nodes).max(axis=0)
            is_active = nodes < ends
            nodes = nodes[is_active] + 1
            ends = ends[is_active]

    def _scores_via_edges(self, nodes: np.ndarray) -> np.ndarray:
        edges = self.arriving.take(nodes, axis=1)
        return self.forward.take(
            nodes - self.pieces.sizes.take(edges)
        ) + self.pieces.scores.take(edges)


def _unroll_path(path: tuple | None) -> list[list[int]]:
    segments = [[]]
    while path:
        piece, path = path
        if piece is None:
            segments.append([])
        else:
            segments[-1].append(piece)
    return segments
