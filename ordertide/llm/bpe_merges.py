"""Vectorised byte-pair encoding: greedy matching, verification, and a fallback to standard merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. The encoder therefore proposes the longest matching tokens, verifies all adjacent
pairs at once, and applies merges one by one only to words that contain an invalid pair.

Words are concatenated in flat arrays. ``word_ids`` holds the index of each element's word.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from ordertide.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

Tokens = tuple[np.ndarray, np.ndarray]  # (token ids, word ids)

NO_MERGE = 2**30
# Words longer than this are merged with a heap, as one pass per merge would take quadratic time.
LONG_WORD_THRESHOLD = 64


class MergeTable:
    """A vocabulary's merge rules, and a trie of the tokens that they can produce.

    Args:
        alphabet: the ids of the base tokens that make up words before any merge.
        merges: (left, right, merged) token ids, in priority order.
    """

    def __init__(
        self, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        token_symbols = {symbol: (symbol,) for symbol in alphabet}
        for left, right, token in merges:
            if (
                token in token_symbols
                or left not in token_symbols
                or right not in token_symbols
            ):
                raise ValueError(
                    "Each token must come from one merge of earlier tokens"
                )
            token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._left << 32 | self._right)
        self._made_at = np.full(max(token_symbols) + 1, -1)
        self._made_at[self._merged] = np.arange(len(merges))
        self._build_trie(token_symbols)

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Encode each word's symbols into a list of token ids. Words must be non-empty."""
        ids, word_ids = self.propose(symbols, lengths)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(lengths), bool)
        failed[
            word_ids[
                pair_starts[~self.compatible(ids[pair_starts], ids[pair_starts + 1])]
            ]
        ] = True
        merged_ids, local_word_ids = self.merge(
            symbols[np.repeat(failed, lengths)], lengths[failed]
        )
        is_valid = ~failed[word_ids]
        fallback_tokens = merged_ids, np.flatnonzero(failed)[local_word_ids]
        ids, word_ids = _concat_in_word_order(
            [(ids[is_valid], word_ids[is_valid]), fallback_tokens]
        )
        return to_list_array(
            ids.astype(np.int32), np.bincount(word_ids, minlength=len(lengths))
        )

    def propose(self, symbols: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Tokenise each word from left to right by greedy longest-prefix matching."""
        offsets = lengths_to_offsets(lengths)
        word_ids = lengths_to_parent_indices(lengths)
        word_end = offsets[1:][word_ids]
        longest_match = symbols.copy()
        match_end = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 32 | symbols[starts + depth]) + 1
            depth += 1
            tokens = self._token_at[nodes]
            matched = starts[tokens >= 0]
            longest_match[matched], match_end[matched] = (
                tokens[tokens >= 0],
                matched + depth,
            )
            active = (nodes > 0) & (starts + depth < word_end[starts])
            starts, nodes = starts[active], nodes[active]

        selected = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            selected[starts] = True
            starts = match_end[starts[match_end[starts] < word_end[starts]]]
        return longest_match[selected], word_ids[selected]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding the text of each token pair reproduces that pair.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible
        if, at any step, a merge across the boundary would take priority over the one just undone.
        Rank ties go to the leftmost merge.
        """
        result = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE)
        while len(pair_indices):
            crosses_boundary = self._ranks(left, right) < rank_limit
            result[pair_indices[crosses_boundary]] = False
            undo_left = self._made_at[left] > self._made_at[right]
            undo_rank = self._made_at[np.where(undo_left, left, right)]
            active = ~crosses_boundary & (undo_rank >= 0)
            pair_indices = pair_indices[active]
            undo_left = undo_left[active]
            undo_rank = undo_rank[active]
            left = np.where(undo_left, self._right[undo_rank], left[active])
            right = np.where(undo_left, right[active], self._left[undo_rank])
            rank_limit = undo_rank + ~undo_left
        return result

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Encode words with standard BPE: apply the lowest-rank merge until none applies."""
        offsets = lengths_to_offsets(lengths)
        word_ids = lengths_to_parent_indices(lengths)
        is_short = (lengths <= LONG_WORD_THRESHOLD)[word_ids]
        parts = self._merge_together(symbols[is_short], word_ids[is_short])
        for word_id in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            ids = self._merge_alone(symbols[offsets[word_id] : offsets[word_id + 1]])
            parts.append((ids, np.full(len(ids), word_id)))
        return _concat_in_word_order(parts)

    def _merge_together(self, ids: np.ndarray, word_ids: np.ndarray) -> list[Tokens]:
        """Apply one merge per word in each vectorised pass. Later passes skip finished words."""
        finished = [(ids[:0], word_ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks = self._ranks(ids, np.roll(ids, -1))
            ranks[starts - 1] = NO_MERGE
            positions = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
                & 0xFFFFFFFF
            )
            has_merge = ranks[positions] < NO_MERGE
            active = np.repeat(has_merge, np.diff(starts, append=len(ids)))
            finished.append((ids[~active], word_ids[~active]))
            positions = positions[has_merge]
            ids[positions], active[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            ids, word_ids = ids[active], word_ids[active]
        return finished

    def _merge_alone(self, symbols: np.ndarray) -> np.ndarray:
        """Encode one word in O(n log n), using a linked list of tokens and a min-heap of merges."""
        ids = [*symbols.tolist(), -1]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        ranks = self._ranks(symbols[:-1], symbols[1:])
        heap = np.sort((ranks << 32 | np.arange(len(ranks)))[ranks < NO_MERGE]).tolist()
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            right_pos = next_pos[pos]
            if ids[pos] != self._left[rank] or ids[right_pos] != self._right[rank]:
                continue
            ids[pos], ids[right_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for start in (prev_pos[pos], pos):
                if (
                    start >= 0
                    and (pair := ids[start] << 32 | ids[next_pos[start]]) in self._pairs
                ):
                    heapq.heappush(heap, int(self._pairs.get_loc(pair)) << 32 | start)
        return np.array([token for token in ids if token >= 0], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, NO_MERGE, ranks)

    def _build_trie(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the token trie. Node 0 is the root, and edge n leads to node n + 1.

        A token whose own text encodes to different tokens is unreachable and is excluded.
        """
        symbols = np.array(
            [symbol for sequence in token_symbols.values() for symbol in sequence]
        )
        _, word_ids = self.merge(
            symbols, np.array([len(s) for s in token_symbols.values()])
        )
        edges: dict[int, int] = {}
        node_to_token = {}
        for (token, sequence), num_tokens in zip(
            token_symbols.items(), np.bincount(word_ids)
        ):
            if num_tokens == 1:
                node = 0
                for symbol in sequence:
                    node = edges.setdefault(node << 32 | symbol, len(edges) + 1)
                node_to_token[node] = token
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[list(node_to_token)] = list(node_to_token.values())


def _concat_in_word_order(parts: list[Tokens]) -> Tokens:
    ids, word_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(word_ids, kind="stable")
    return ids[order], word_ids[order]
