"""BPE encoding of a piece of text by dynamic programming over its prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields that pair. Each prefix therefore has a unique last
token: the only one ending there that is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton over the vocabulary lists the tokens that are suffixes of each prefix,
longest first, and backtracking through the last tokens yields the ids. No merges are replayed,
and the running time is linear in the text length.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from tunetally.llm.batches import flatten_bytes

_NO_MERGE = (1 << 31) - 1
# Advancing all pieces one byte at a time only pays off while at least this many are active.
_MIN_VECTORIZED_BATCH = 100


class PrefixEncoder:
    """BPE encoder built from each token's bytes and a list of `(left, right, token)` merges."""

    def __init__(self, vocab: list[bytes], merges: list[tuple[int, int, int]]) -> None:
        self._sizes = np.array([len(token_bytes) for token_bytes in vocab], np.int32)
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        # Maps each token that BPE can produce to (rank, left, right). Single bytes have rank -1.
        self._origins = {
            token: (-1, 0, 0) for token in np.flatnonzero(self._sizes == 1).tolist()
        }
        if len(self._origins) != 256:
            raise ValueError("A byte-level vocabulary needs one token for every byte")
        for rank, (left, right, token) in enumerate(merges):
            if {left, right} <= self._origins.keys() and self._is_compatible(
                left, right, rank
            ):
                self._origins.setdefault(token, (rank, left, right))
        self._origin_table = np.zeros((3, len(vocab)), np.int64)
        self._origin_table[:, list(self._origins)] = np.array(
            list(self._origins.values())
        ).T
        self._pairs = pd.Index(list(self._ranks), np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), _NO_MERGE])
        self._build_automaton({vocab[token]: token for token in self._origins})

    def _build_automaton(self, tokens: dict[bytes, int]) -> None:
        """Build the Aho-Corasick automaton. Each state is a token prefix; 0 is the empty prefix."""
        prefixes = sorted(
            {text[:end] for text in tokens for end in range(len(text) + 1)}, key=len
        )
        state_ids = {text: state for state, text in enumerate(prefixes)}
        edges = [state_ids[text[:-1]] << 8 | text[-1] for text in prefixes[1:]]
        self._edges = pd.Index([-1, *edges])
        fallback, longest = [0], [-1]
        for text in prefixes[1:]:
            suffix = text[1:]
            while suffix not in state_ids:
                suffix = suffix[1:]
            fallback.append(state_ids[suffix])
            longest.append(tokens.get(text, longest[fallback[-1]]))
        self._fallback, self._longest = np.array(fallback), np.array(longest)
        token_states = [state_ids[text] for text in tokens]
        self._next_shorter = np.full(len(self._sizes), -1)
        self._next_shorter[list(tokens.values())] = self._longest[
            self._fallback[token_states]
        ]

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the list of token ids for each piece."""
        data, offsets = flatten_bytes(pieces)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        ends = offsets[longest_first + 1]
        # The last token of the prefix ending at each offset, and whether it is in the output.
        last = np.zeros(len(data) + 1, np.int64)
        is_used = np.zeros(len(data) + 1, bool)

        for start, end in zip(
            starts[:_MIN_VECTORIZED_BATCH], ends[:_MIN_VECTORIZED_BATCH]
        ):
            last[start + 1 : end + 1] = self._last_tokens(data[start:end])
            while end > start:
                is_used[end] = True
                end -= self._sizes[last[end]]

        starts = starts[_MIN_VECTORIZED_BATCH:]
        ends = ends[_MIN_VECTORIZED_BATCH:]
        self._fill_last_tokens(
            last, np.frombuffer(data, np.uint8), starts, ends - starts
        )
        while (active := ends > starts).any():
            starts, ends = starts[active], ends[active]
            is_used[ends] = True
            ends = ends - self._sizes[last[ends]]

        token_ends = np.flatnonzero(is_used)
        list_offsets = np.searchsorted(token_ends, offsets, "right").astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, last[token_ends].astype(np.int32))

    def _last_tokens(self, piece: bytes) -> list[int]:
        """Return the last token of each prefix of `piece`."""
        last, state, compatibility_cache = [], 0, {}
        for byte in piece:
            while state << 8 | byte not in self._edges:
                state = self._fallback.item(state)
            state = self._edges.get_loc(state << 8 | byte)
            token = self._longest.item(state)
            while 1 < (size := self._sizes.item(token)) <= len(last):
                if (pair := (last[-size], token)) not in compatibility_cache:
                    compatibility_cache[pair] = self._is_compatible(*pair)
                if compatibility_cache[pair]:
                    break
                token = self._next_shorter.item(token)
            last.append(token)
        return last

    def _is_compatible(self, left: int, right: int, limit: int = _NO_MERGE) -> bool:
        """Return True if no merge ranked below `limit` crosses the boundary between the tokens.

        Undoes both tokens' merges in reverse order. On equal ranks, the leftmost applies first.
        """
        while self._ranks.get(left << 32 | right, _NO_MERGE) >= limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, limit = left_tail, left_rank
            elif right_rank >= 0:
                right, limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _fill_last_tokens(
        self,
        last: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Fill `last` with a vectorized `_last_tokens`. Pieces must be sorted longest first."""
        states = np.zeros(len(starts), np.int64)
        for length in range(1, lengths.max(initial=0) + 1):
            ends = starts[: np.count_nonzero(lengths[: len(states)] >= length)] + length
            states = self._advance(states[: len(ends)], data[ends - 1])
            tokens = self._longest[states]
            while len(ends):
                last[ends], sizes = tokens, self._sizes[tokens]
                tested = np.flatnonzero((1 < sizes) & (sizes < length))
                rejected = tested[
                    self._clash(last[ends[tested] - sizes[tested]], tokens[tested])
                ]
                ends = ends[rejected]
                tokens = self._next_shorter[tokens[rejected]]

    def _advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(states << 8 | data)
        if len(missing := np.flatnonzero(next_states < 0)):
            next_states[missing] = self._advance(
                self._fallback[states[missing]], data[missing]
            )
        return next_states

    def _clash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that `_is_compatible` would reject."""
        ranks, heads, tails = self._origin_table
        incompatible = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        limit = _NO_MERGE
        while len(pairs):
            crosses_boundary = (
                self._pair_ranks[self._pairs.get_indexer(left << 32 | right)] < limit
            )
            incompatible[pairs[crosses_boundary]] = True
            left_rank, right_rank = ranks[left], ranks[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~crosses_boundary & (undo_left | (right_rank >= 0)))
            limit = np.maximum(left_rank, right_rank + 1)[active]
            left = np.where(undo_left, tails[left], left)[active]
            pairs = pairs[active]
            right = np.where(undo_left, right, heads[right])[active]
        return incompatible
