"""Minimal acyclic acceptors and their composition with a single-edit transducer.

All operations run within a single task and are vectorised over the states of each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from freightdock.llm.tasks import sizes_to_offsets, concat_ranges

# Every string ends with one of these sentinels, both outside the Unicode range. END_OF_PIECE
# marks a word fragment, to which no letter may be appended.
END_OF_WORD, END_OF_PIECE = 0x110000, 0x110001

_SYMBOL_BITS = 21
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_FINAL = 0


class Acceptor(NamedTuple):
    """Minimal deterministic automaton for multiple string sets, each with its own initial state.

    An arc's ``key`` packs its source state into the high bits and its symbol into the low bits.
    Arcs are sorted by key, and a state's arcs start at ``first_arc[state]``. Only state 0 is final.

    States are shared between strings, so a state does not identify a string. Instead, summing
    ``skipped`` along a path gives the string's rank within its set.
    """

    initial: np.ndarray
    first_arc: np.ndarray
    key: np.ndarray
    target: np.ndarray
    skipped: np.ndarray

    @classmethod
    def build(
        cls, set_ids: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> Acceptor:
        """Build an acceptor from the strings concatenated in ``symbols``.

        String ``i`` starts at ``offsets[i]`` and belongs to ``set_ids[i]``. Set IDs must be
        contiguous from 0. The tries are minimised in order of height (Revuz, 1992), merging states
        whose arcs have the same symbols and targets.
        """
        arc_offsets, symbol, child, height = _build_tries(set_ids, symbols, offsets)
        node_states = np.zeros(len(height), np.int64)
        suffix_counts = np.ones(len(height), np.int64)
        by_height = np.split(
            np.argsort(height, kind="stable"), np.cumsum(np.bincount(height))
        )
        arcs, num_states = [], 1
        for nodes in by_height[1:-1]:
            degrees = arc_offsets[nodes + 1] - arc_offsets[nodes]
            out_arcs = concat_ranges(arc_offsets[nodes], degrees)
            starts = sizes_to_offsets(degrees)
            targets = node_states[child[out_arcs]]
            rank_offsets = sizes_to_offsets(suffix_counts[child[out_arcs]])
            classes, representatives = _factorize_runs(
                targets << _SYMBOL_BITS | symbol[out_arcs], starts
            )
            node_states[nodes], suffix_counts[nodes] = num_states + classes, np.diff(
                rank_offsets[starts]
            )

            retained_idx = concat_ranges(
                starts[representatives], degrees[representatives]
            )
            node_idx = np.repeat(representatives, degrees[representatives])
            keys = (
                node_states[nodes[node_idx]] << _SYMBOL_BITS
                | symbol[out_arcs[retained_idx]]
            )
            arcs.append(
                (
                    keys,
                    targets[retained_idx],
                    rank_offsets[retained_idx] - rank_offsets[starts[node_idx]],
                )
            )
            num_states += len(representatives)
        key, target, skipped = map(np.concatenate, zip(*arcs))
        first_arc = sizes_to_offsets(np.bincount(key >> _SYMBOL_BITS))
        return cls(node_states[: set_ids.max() + 1], first_arc, key, target, skipped)

    def symbol(self, arcs: np.ndarray) -> np.ndarray:
        return self.key[arcs] & _SYMBOL_MASK

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of ``states`` as (indices into ``states``, arc indices)."""
        degrees = self.first_arc[states + 1] - self.first_arc[states]
        return np.repeat(np.arange(len(states)), degrees), concat_ranges(
            self.first_arc[states], degrees
        )

    def common_arcs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Match each state pair's arcs by symbol and return (pair index, left arc, right arc)."""
        pair_idx, left_arcs = self.arcs_from(left)
        lookup_keys = right[pair_idx] << _SYMBOL_BITS | self.symbol(left_arcs)
        right_arcs = np.searchsorted(self.key, lookup_keys).clip(max=len(self.key) - 1)
        is_match = self.key[right_arcs] == lookup_keys
        return pair_idx[is_match], left_arcs[is_match], right_arcs[is_match]


class _Level(NamedTuple):
    """Outgoing arcs at one depth of a composition, sorted by ``source``.

    ``skipped`` has one row for the input string and one for the output string.
    """

    source: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    accepts: np.ndarray


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find all pairs of strings in the same set with an edit distance of 1.

    Composes ``acceptor``, the single-edit transducer and ``acceptor`` again, and yields the set IDs
    and string rank pairs of the accepting paths. The second string is the first with one symbol
    deleted or replaced by a greater one. Insertions and the remaining substitutions are the
    inverses of these edits, so each pair is yielded once.
    """
    levels = _trim_levels(list(_compose_levels(acceptor)))
    set_ids = states = np.arange(len(acceptor.initial))
    ranks = np.zeros((2, len(set_ids)), np.int64)
    for level in levels:
        start, end = (
            np.searchsorted(level.source, states, side) for side in ("left", "right")
        )
        paths = np.repeat(np.arange(len(states)), end - start)
        arcs = concat_ranges(start, end - start)
        set_ids = set_ids[paths]
        ranks = ranks[:, paths] + level.skipped[:, arcs]
        accepted = level.accepts[arcs]
        yield set_ids[accepted], ranks[:, accepted]
        set_ids, ranks, states = (
            set_ids[~accepted],
            ranks[:, ~accepted],
            level.target[arcs[~accepted]],
        )


def _compose_levels(acceptor: Acceptor) -> Iterator[_Level]:
    """Expand the composition breadth-first. Each state is two acceptor states and an edit flag."""
    left = right = acceptor.initial
    edited = np.zeros(len(left), bool)
    state_radix = len(acceptor.first_arc)
    while len(left):
        unedited = np.flatnonzero(~edited)
        match_sources, *match_arcs = acceptor.common_arcs(left, right)
        substitution_sources, *substitution_arcs = _substitution_arcs(
            acceptor, left[unedited]
        )
        deletion_sources, deleted_arcs, *next_arcs = _deletion_arcs(
            acceptor, left[unedited]
        )

        source = np.concatenate(
            [match_sources, unedited[substitution_sources], unedited[deletion_sources]]
        )
        arcs = np.hstack([match_arcs, substitution_arcs, next_arcs])
        skipped = acceptor.skipped[arcs]
        skipped[0, len(source) - len(deleted_arcs) :] += acceptor.skipped[deleted_arcs]
        has_edit = np.append(
            edited[match_sources], np.ones(len(source) - len(match_sources), bool)
        )

        next_left, next_right = acceptor.target[arcs]
        state_keys, target = np.unique(
            (next_left * state_radix + next_right) * 2 + has_edit, return_inverse=True
        )
        order = np.argsort(source, kind="stable")
        accepts = has_edit & (next_left == _FINAL)
        yield _Level(source[order], target[order], skipped[:, order], accepts[order])
        (left, right), edited = (
            np.divmod(state_keys >> 1, state_radix),
            state_keys & 1 == 1,
        )


def _substitution_arcs(
    acceptor: Acceptor, states: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (state index, lower arc, higher arc) for each pair of letter arcs leaving a state."""
    state_idx, lower_arcs = acceptor.arcs_from(states)
    num_higher = acceptor.first_arc[states[state_idx] + 1] - lower_arcs - 1
    higher_arcs = concat_ranges(lower_arcs + 1, num_higher)
    is_letter = acceptor.symbol(higher_arcs) < END_OF_WORD
    return (
        np.repeat(state_idx, num_higher)[is_letter],
        lower_arcs.repeat(num_higher)[is_letter],
        higher_arcs[is_letter],
    )


def _deletion_arcs(acceptor: Acceptor, states: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each deletion's state index, deleted arc, and next matching input and output arcs.

    Only the last letter in a repeated run is deleted, since deleting any gives the same string.
    """
    state_idx, deleted_arcs = acceptor.arcs_from(states)
    match_idx, input_arcs, output_arcs = acceptor.common_arcs(
        acceptor.target[deleted_arcs], states[state_idx]
    )
    next_symbols = acceptor.symbol(input_arcs)
    allowed = (next_symbols != acceptor.symbol(deleted_arcs[match_idx])) & (
        next_symbols != END_OF_PIECE
    )
    return (
        state_idx[match_idx[allowed]],
        deleted_arcs[match_idx[allowed]],
        input_arcs[allowed],
        output_arcs[allowed],
    )


def _trim_levels(levels: list[_Level]) -> list[_Level]:
    """Prune arcs that are not on an accepting path."""
    trimmed, live_states = [], np.empty(0, np.int64)
    for level in reversed(levels):
        is_live = level.accepts | np.isin(level.target, live_states)
        trimmed.append(_Level(*(column[..., is_live] for column in level)))
        live_states = trimmed[-1].source
    return trimmed[::-1]


def _build_tries(
    set_ids: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build one trie per set and return (node arc offsets, arc symbols, children, node heights).

    The roots are numbered first, by set ID.
    """
    nodes = set_ids.astype(np.int64)
    cursors = offsets[:-1]
    num_nodes = set_ids.max() + 1
    levels = []
    while len(cursors):
        keys, child_idx = np.unique(
            nodes << _SYMBOL_BITS | symbols[cursors], return_inverse=True
        )
        levels.append(
            (
                keys >> _SYMBOL_BITS,
                keys & _SYMBOL_MASK,
                num_nodes + np.arange(len(keys)),
            )
        )
        has_next = symbols[cursors] < END_OF_WORD
        nodes = num_nodes + child_idx[has_next]
        cursors = cursors[has_next] + 1
        num_nodes = num_nodes + len(keys)
    height = np.zeros(num_nodes, np.int64)
    for parents, _, children in reversed(levels):
        np.maximum.at(height, parents, height[children] + 1)
    parent, symbol, child = map(np.concatenate, zip(*levels))
    return (
        sizes_to_offsets(np.bincount(parent, minlength=num_nodes)),
        symbol,
        child,
        height,
    )


def _factorize_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode runs of ``values``. Return each run's code and each code's first index."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    codes = runs.dictionary_encode().indices.to_numpy()
    return codes, np.unique(codes, return_index=True)[1]
