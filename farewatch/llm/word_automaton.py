"""An array-backed Aho-Corasick automaton over word ids that matches all n-grams of a set of texts.

The n-grams overlap, so an explicit trie would need ten nodes per input word. Nodes are implicit
instead. A state is a *path* (the position where its word sequence first occurs in the texts) and a
*depth* (the length of that sequence). Continuing along the same text needs no edge, and each
position adds at most one edge, where its path branches from an earlier one. A failure link drops
the state's first word, so it leads to the path of the next position. Total memory is under 40 bytes
per word.

State depth never exceeds the n-gram size, so a long text can be split into lanes that overlap by
one window and are scanned in parallel with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Delimits each text on both sides. During a scan it also represents out-of-vocabulary words.
SEPARATOR_ID = 0
_WINDOWS_PER_LANE = 8
_PATH_BITS = 31


@dataclass(frozen=True)
class WordAutomaton:
    """Matches the ``width``-word n-grams of the texts in ``words``; shorter texts match in full.

    A path shares its first ``forks`` words with its parent path in ``parents``. ``edges`` holds
    the sorted keys of the branching transitions, and ``targets`` their destination paths.
    ``patterns`` holds the sorted keys of the accepting states, repeated for each text that contains
    the pattern, and ``owners`` the corresponding text indices.
    """

    width: int
    alphabet: int
    words: np.ndarray
    forks: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    patterns: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, width: int) -> WordAutomaton:
        """Build the automaton breadth-first. Word ids must be contiguous and start at 1."""
        vocab_size = int(words.max()) + 1
        separators = np.flatnonzero(words == SEPARATOR_ID)
        paths, parents, forks = (np.zeros(len(words), np.int32) for _ in range(3))
        active = np.flatnonzero(words != SEPARATOR_ID).astype(np.int32)
        edges, accepting_states = [], []
        for depth in range(width):
            edge_keys = (
                _state_keys(paths[active], depth) * vocab_size + words[active + depth]
            )
            _, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            next_paths = active[first_idx][inverse_idx]
            is_fork = (next_paths == active) & (paths[active] != active)
            edges.append((edge_keys[is_fork], active[is_fork]))
            paths[active] = next_paths
            shared = active[next_paths != active]
            parents[shared], forks[shared] = paths[shared], depth + 1

            has_ended = words[active + depth + 1] == SEPARATOR_ID
            is_whole_text = has_ended & (words[active - 1] == SEPARATOR_ID)
            starts = active if depth + 1 == width else active[is_whole_text]
            text_ids = (np.searchsorted(separators, starts) - 1).astype(np.int32)
            accepting_states.append((_state_keys(paths[starts], depth + 1), text_ids))
            active = active[~has_ended]
        forks[0] = -1
        return cls(
            width,
            vocab_size,
            words,
            forks,
            parents,
            *_sort_by_key(edges),
            *_sort_by_key(accepting_states),
        )

    def matches(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and pattern key of every match in ``word_ids``."""
        paths, depths = self._states(word_ids)
        ends = np.arange(1, len(word_ids) + 1)
        results = [(np.empty(0, np.int64),) * 3]
        min_pattern_length = self.patterns[0] >> _PATH_BITS
        while (is_candidate := depths >= min_pattern_length).any():
            paths = paths[is_candidate]
            depths = depths[is_candidate]
            ends = ends[is_candidate]
            keys = _state_keys(paths, depths)
            is_match = self.patterns[np.searchsorted(self.patterns, keys)] == keys
            results.append(((ends - depths)[is_match], ends[is_match], keys[is_match]))
            paths, depths = self._fail(paths, depths)
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def texts_with(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the texts that contain any of the given patterns."""
        unique_keys = np.unique(keys)
        starts, stops = (
            np.searchsorted(self.patterns, unique_keys, side)
            for side in ("left", "right")
        )
        text_ids = [
            self.owners[start:stop] for start, stop in zip(starts, stops, strict=True)
        ]
        return np.unique(np.concatenate(text_ids))

    def _states(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state (path and depth) after each word."""
        lane_length = self.width * _WINDOWS_PER_LANE
        overlap = self.width - 1
        num_lanes = -(-len(word_ids) // lane_length)
        padded = np.zeros(overlap + num_lanes * lane_length, np.int32)
        padded[overlap : overlap + len(word_ids)] = word_ids
        current_states = np.zeros((2, num_lanes), np.int32)
        states = np.empty((2, num_lanes, overlap + lane_length), np.int32)
        for step in range(overlap + lane_length):
            self._advance(*current_states, padded[step::lane_length][:num_lanes])
            states[:, :, step] = current_states
        return tuple(states[:, :, overlap:].reshape(2, -1)[:, : len(word_ids)])

    def _advance(
        self, paths: np.ndarray, depths: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """Advance every lane by one word, in place. The root has an edge for every known word."""
        paths[word_ids == SEPARATOR_ID] = depths[word_ids == SEPARATOR_ID] = 0
        lanes = np.flatnonzero(word_ids != SEPARATOR_ID)
        while len(lanes):
            path = paths[lanes]
            depth = depths[lanes]
            word = word_ids[lanes]
            edge_keys = _state_keys(path, depth) * self.alphabet + word
            edge_idx = np.searchsorted(self.edges, edge_keys)
            extends_path = (depth < self.width) & (self.words[path + depth] == word)
            has_transition = extends_path | (self.edges[edge_idx] == edge_keys)
            paths[lanes], depths[lanes] = (
                np.where(extends_path, path, self.targets[edge_idx]),
                depth + 1,
            )
            lanes = lanes[~has_transition]
            paths[lanes], depths[lanes] = self._fail(
                path[~has_transition], depth[~has_transition]
            )

    def _fail(
        self, paths: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        depths = depths - 1
        paths = np.where(depths > 0, paths + 1, 0)
        while len(shared := np.flatnonzero(depths <= self.forks[paths])):
            paths[shared] = self.parents[paths[shared]]
        return paths, depths


def _state_keys(paths: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
    """Pack states into keys that sort by depth, giving the most-used edges good cache locality."""
    return (np.int64(depths) << _PATH_BITS) + paths


def _sort_by_key(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate and sort keys and values, adding a sentinel to keep binary searches in bounds."""
    sentinel = (np.array([np.iinfo(np.int64).max]), np.zeros(1, np.int32))
    keys, values = map(np.concatenate, zip(*chunks, sentinel, strict=True))
    order = np.argsort(keys)
    return keys[order], values[order]
