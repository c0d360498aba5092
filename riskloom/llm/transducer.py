"""A weighted finite-state transducer from bytes to pieces, with shortest-path decoding.

The lexicon is a byte trie whose final states emit a piece and return to the root. Composing it
with an input gives a lattice with one state per byte position and one arc per matching piece.
Weights are in the tropical semiring: they add along a path, and the minimum-cost path is chosen.

In a unigram model, a piece's weight is its negative log probability. A BPE model's scores are merge
ranks, so summing them is meaningless. Its encoding is instead the unique sequence in which every
adjacent pair, encoded on its own, yields the same two pieces. BPE pieces therefore have weight 0,
and the lattice is composed with a grammar whose state is the previous piece and whose arcs have
weight 0 for valid pairs and infinity otherwise.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from riskloom.llm.arrays import find_equal_runs, lengths_to_offsets, concat_ranges
from riskloom.llm.piece_model import PieceType, PieceModel

# This byte never occurs in valid UTF-8, so it terminates every trie traversal.
_END_MARKER = 0xFF

_UNKNOWN_PENALTY = 10.0
_CACHE_BITS = 21

# Below this many arcs per position (across all inputs), a scalar loop beats vectorized relaxation.
_SMALL_ARC_COUNT = 48


class Transducer:
    """Array representation of a model's lexicon, fallback arcs and grammar.

    Arcs are labelled with a piece id, or with ``n_pieces + b`` for byte b of an out-of-vocabulary
    character. ``ids`` maps these fallback labels to byte pieces or to the unknown piece.
    """

    def __init__(self, model: PieceModel):
        self.n_pieces = len(model.surfaces)
        normal_ids = np.flatnonzero(model.kinds == PieceType.NORMAL).tolist()
        vocab = {model.surfaces[piece_id]: piece_id for piece_id in normal_ids}
        self._grammar = _MergeGrammar(model, vocab) if model.is_bpe else None
        self._compile_lexicon(self._grammar.reachable if self._grammar else vocab)

        fallback_ids = np.full(256, np.argmax(model.kinds == PieceType.UNKNOWN))
        for piece_id in np.flatnonzero(model.kinds == PieceType.BYTE):
            fallback_ids[model.surfaces[piece_id][0]] = piece_id
        self.ids = np.concatenate([np.arange(self.n_pieces), fallback_ids]).astype(
            np.int32
        )
        self._lengths = np.array([*map(len, model.surfaces), *[1] * 256])
        unk_weights = (
            _UNKNOWN_PENALTY - model.scores[normal_ids].min()
        ) * _is_utf8_start_byte(np.arange(256))
        self._weights = np.concatenate([-model.scores, unk_weights]) * (
            not model.is_bpe
        )

    def cut_points(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of bytes before which the input can be split and encoded independently."""
        can_split = _is_utf8_start_byte(data)
        can_split[1:] &= ~self._inside_pieces[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        return can_split

    def shortest_paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the inputs delimited by ``offsets``; return flat piece ids and their offsets.

        All lattices are relaxed together, position by position. One backpointer per position is
        enough: without a grammar only the cheapest path matters, and with one only one is valid.
        """
        data = np.insert(data, offsets[1:], _END_MARKER)
        sizes = np.diff(offsets) + 1
        state_offsets = lengths_to_offsets(sizes)
        sources, labels = self._compose(data)
        targets = sources + self._lengths[labels]
        depth_dtype = np.min_scalar_type(sizes.max(initial=0))
        depths = concat_ranges(np.zeros_like(sizes), sizes).astype(depth_dtype)
        order = np.argsort(depths[targets], kind="stable")
        arcs = sources[order], targets[order], labels[order]

        costs = np.full(len(data), np.inf)
        last_labels = np.full(len(data), self.n_pieces + _END_MARKER)
        costs[state_offsets[:-1]] = 0
        starts, counts = find_equal_runs(depths[arcs[1]])
        n_vectorized = np.count_nonzero(counts >= _SMALL_ARC_COUNT)
        for start, count in zip(starts[:n_vectorized], counts[:n_vectorized]):
            self._relax_together(
                costs, last_labels, *(arr[start : start + count] for arr in arcs)
            )
        self._relax_in_turn(
            costs, last_labels, *(arr[counts[:n_vectorized].sum() :] for arr in arcs)
        )

        # Backtrack by pointer doubling, which takes O(log(path length)) steps.
        backpointers = np.maximum(
            np.arange(len(data)) - self._lengths[last_labels] * (depths > 0), 0
        )
        on_path = np.zeros(len(data), bool)
        on_path[state_offsets[1:] - 1] = True
        while not on_path[state_offsets[:-1]].all():
            on_path[backpointers[on_path]] = True
            backpointers = backpointers[backpointers]
        on_path[state_offsets[:-1]] = False
        return (
            self.ids[last_labels[on_path]],
            lengths_to_offsets(on_path)[state_offsets],
        )

    def _compile_lexicon(self, vocab: dict[bytes, int]) -> None:
        """Build the trie's transition table.

        Each state has a row spanning its minimum to maximum byte, followed by a no-match sentinel.
        """
        transitions, outputs = {}, {}
        self._inside_pieces = np.zeros(1 << 16, bool)
        self._inside_pieces[
            [a << 8 | b for surface in vocab for a, b in pairwise(surface)]
        ] = True
        for surface, piece_id in vocab.items():
            state = 0
            for byte in surface:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            outputs[state] = piece_id
        sources, labels = np.divmod(np.fromiter(transitions, np.int64), 256)
        lower = np.full(len(transitions) + 1, _END_MARKER)
        upper = np.zeros(len(transitions) + 1, np.int64)
        np.minimum.at(lower, sources, labels)
        np.maximum.at(upper, sources, labels + 1)
        self._least, self._widths = np.array(
            [lower, np.maximum(upper - lower, 0)], np.uint8
        )
        self._rows = lengths_to_offsets(self._widths + 1)
        self._moves, self._emits = np.zeros(self._rows[-1], np.int64), np.full(
            len(lower), -1
        )
        self._moves[self._rows[sources] + labels - lower[sources]] = list(
            transitions.values()
        )
        self._emits[list(outputs)] = list(outputs.values())

    def _compose(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source position and label of every lattice arc, shortest arcs first."""
        char_starts = np.flatnonzero(_is_utf8_start_byte(data))
        char_widths = np.diff(char_starts, append=len(data))
        unk_widths = np.zeros(len(data), np.int64)
        unk_widths[char_starts] = char_widths * (data[char_starts] != _END_MARKER)
        sources = char_starts
        states = np.zeros_like(char_starts)
        depth = 0
        arcs = []
        while len(sources):
            columns = np.minimum(
                data[depth:][sources] - self._least[states], self._widths[states]
            )
            states = self._moves[self._rows[states] + columns]
            depth = depth + 1
            active_idx = np.flatnonzero(states > 0)
            sources = sources[active_idx]
            states = states[active_idx]
            outputs = self._emits[states]
            final_idx = np.flatnonzero(outputs >= 0)
            arcs.append((match_starts := sources[final_idx], outputs[final_idx]))
            unk_widths[match_starts[unk_widths[match_starts] == depth]] = 0
        unk_positions = np.flatnonzero(unk_widths > 0)
        unk_positions = concat_ranges(unk_positions, unk_widths[unk_positions])
        arcs.insert(
            0, (unk_positions, self.n_pieces + data[unk_positions].astype(np.int64))
        )
        return tuple(map(np.concatenate, zip(*arcs)))

    def _relax_together(self, costs, last_labels, sources, targets, labels) -> None:
        path_costs = costs[sources] + self._weights[labels]
        if self._grammar:
            path_costs += self._grammar.weights(last_labels[sources], labels)
        np.minimum.at(costs, targets, path_costs)
        best_idx = np.flatnonzero(path_costs == costs[targets])
        last_labels[targets[best_idx]] = labels[best_idx]

    def _relax_in_turn(self, costs, last_labels, sources, targets, labels) -> None:
        costs = memoryview(costs)
        last_labels = memoryview(last_labels)
        weights = self._weights
        cache = {}
        for source, target, label in zip(*map(memoryview, (sources, targets, labels))):
            if (pair := (last_labels[source], label)) not in cache:
                pair_weight = (
                    self._grammar.weights(*np.array(pair)[:, None])[0]
                    if self._grammar
                    else 0
                )
                cache[pair] = float(weights[label] + pair_weight)
            if (path_cost := costs[source] + cache[pair]) <= costs[target]:
                costs[target], last_labels[target] = path_cost, label


class _MergeGrammar:
    """Bigram grammar of valid BPE piece pairs. Arcs are expanded lazily and cached.

    For each piece, it stores the score of every internal merge and the leftmost and rightmost
    symbols before that merge. A pair is valid if no merge across the boundary between the two
    pieces ever takes priority over the next merge on either side.
    """

    def __init__(self, model: PieceModel, vocab: dict[bytes, int]):
        self._n_labels = len(model.surfaces) + 256
        shape = (self._n_labels, max(len(surface.decode()) for surface in vocab))
        self._next_scores = np.full(shape, -np.inf, np.float32)
        self._left_edges, self._right_edges = np.full(
            (2, *shape), self._n_labels - 1, np.int32
        )
        scores = {
            surface: float(model.scores[piece_id])
            for surface, piece_id in vocab.items()
        }
        self.reachable, merges = {}, {self._n_labels**2: -np.inf}
        for surface, piece_id in vocab.items():
            symbols = [char.encode() for char in surface.decode()]
            for step in range(len(symbols)):
                self._left_edges[piece_id, step] = vocab.get(
                    symbols[0], self._n_labels - 1
                )
                self._right_edges[piece_id, step] = vocab.get(
                    symbols[-1], self._n_labels - 1
                )
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_scores[piece_id, step], i = best_score, pair_scores.index(
                    best_score
                )
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            if len(symbols) == 1:
                self.reachable[surface] = piece_id
            for i in range(1, len(surface)):
                if surface[:i] in vocab and surface[i:] in vocab:
                    merges[self._key(vocab[surface[:i]], vocab[surface[i:]])] = scores[
                        surface
                    ]
        self._joints, self._joint_scores = map(np.array, zip(*sorted(merges.items())))
        self._cache = None

    def weights(self, left_labels: np.ndarray, right_labels: np.ndarray) -> np.ndarray:
        """Return 0 for each valid label pair and infinity for each invalid one."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1)
        keys = self._key(left_labels, right_labels)
        slots = (keys * 0x1E3779B97F4A7C15 >> 64 - _CACHE_BITS) & (len(self._cache) - 1)
        entries = self._cache[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        new_keys, inverse = np.unique(keys[misses], return_inverse=True)
        new_entries = new_keys << 1 | self._merge_across(
            *np.divmod(new_keys, self._n_labels)
        )
        self._cache[slots[misses]] = entries[misses] = new_entries[inverse]
        return np.array([0, np.inf])[entries & 1]

    def _key(self, left, right):
        return left * self._n_labels + right

    def _merge_across(
        self, left_labels: np.ndarray, right_labels: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that BPE would merge across their boundary.

        Replays both pieces' merges in score order, breaking ties by the leftmost merge.
        """
        has_cross_merge = np.zeros(len(left_labels), bool)
        pending = np.arange(len(left_labels))
        left_steps, right_steps = np.zeros((2, len(left_labels)), np.int64)
        while len(pending):
            left_idx = left_labels[pending], left_steps[pending]
            right_idx = right_labels[pending], right_steps[pending]
            keys = self._key(
                self._right_edges[left_idx].astype(np.int64),
                self._left_edges[right_idx],
            )
            merge_idx = np.searchsorted(self._joints, keys)
            cross_scores = np.where(
                self._joints[merge_idx] == keys, self._joint_scores[merge_idx], -np.inf
            )
            left_scores = self._next_scores[left_idx]
            right_scores = self._next_scores[right_idx]
            has_cross_merge[pending] = (cross_scores > left_scores) & (
                cross_scores >= right_scores
            )
            left_steps[pending] += left_scores >= right_scores
            right_steps[pending] += left_scores < right_scores
            has_next_merge = np.maximum(left_scores, right_scores) > -np.inf
            pending = pending[has_next_merge & ~has_cross_merge[pending]]
        return has_cross_merge


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
