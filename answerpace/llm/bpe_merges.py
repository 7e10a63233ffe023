"""Byte-pair encoding of words using speculative tokenization and verification.

A token sequence is the byte-pair encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that the two tokens are the encoding of their own bytes (Berglund and van der
Merwe, 2023). A cheap candidate encoding can therefore be verified without replaying any merges.
"""

import heapq
from itertools import chain, pairwise

import numpy as np

_NO_MERGE_RANK = np.iinfo(np.int64).max


class MergeTable:
    """A byte-level vocabulary and its merge rules, given as token id pairs in rank order."""

    def __init__(self, tokens: dict[int, bytes], merges: list[tuple[int, int]]):
        vocab = {token: token_id for token_id, token in tokens.items()}
        merged_ids = [vocab[tokens[left] + tokens[right]] for left, right in merges]
        self._byte_ids = [vocab[bytes([byte])] for byte in range(256)]
        self._merges = {
            pair: (rank, merged_ids[rank]) for rank, pair in enumerate(merges)
        }
        self._size = max(tokens) + 1

        # Rank of the merge that produces each token; single-byte tokens need no merge and get -1.
        ranks = np.arange(len(merges))
        self._born = np.full(self._size, -1)
        self._born[merged_ids] = ranks
        self._lefts, self._rights = np.array(merges, np.int64).reshape(-1, 2).T
        max_input_ranks = np.maximum(self._born[self._lefts], self._born[self._rights])
        if len(set(merged_ids)) < len(merged_ids) or (max_input_ranks >= ranks).any():
            raise ValueError(
                "Each token must be made by one merge, after the merges of its parts"
            )
        keys = self._lefts * self._size + self._rights
        self._keys = np.append(np.sort(keys), _NO_MERGE_RANK)
        self._key_ranks = np.append(np.argsort(keys), _NO_MERGE_RANK)

        # Only tokens that encode to themselves are proposed. Other token prefixes map to -1.
        valid_ids = set(self._byte_ids)
        for rank in np.flatnonzero(self.compatible(self._lefts, self._rights, ranks)):
            if valid_ids.issuperset(merges[rank]):
                valid_ids.add(merged_ids[rank])
        self._prefixes = {
            token[:end]: -1 for token in vocab for end in range(1, len(token))
        }
        self._prefixes.update((tokens[token_id], token_id) for token_id in valid_ids)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Return each word's token ids, falling back to :meth:`merge` if verification fails."""
        encoded = [self.propose(word) for word in words]
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        word_indices = np.repeat(
            np.arange(len(words)), [len(word_ids) for word_ids in encoded]
        )
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        incompatible_starts = pair_starts[
            ~self.compatible(ids[pair_starts], ids[pair_starts + 1])
        ]
        for index in np.unique(word_indices[incompatible_starts]).tolist():
            encoded[index] = self.merge(words[index])
        return encoded

    def propose(self, word: bytes) -> list[int]:
        """Tokenize a word using greedy longest-prefix matching."""
        ids = []
        start = 0
        lookup_prefix = self._prefixes.get
        while start < len(word):
            for end in range(start + 1, len(word) + 1):
                token_id = lookup_prefix(word[start:end])
                if token_id is None:
                    break
                if token_id >= 0:
                    match_id, match_end = token_id, end
            ids.append(match_id)
            start = match_end
        return ids

    def compatible(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge ranked below ``rank_limit`` crosses.

        The merges that produced the two tokens are undone in reverse order. At each step, the
        tokens at the boundary must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        while len(pair_indices):
            keys = left_ids * self._size + right_ids
            positions = np.searchsorted(self._keys, keys)
            crosses_boundary = (self._keys[positions] == keys) & (
                self._key_ranks[positions] < rank_limit
            )
            is_compatible[pair_indices[crosses_boundary]] = False

            last_ranks = np.maximum(self._born[left_ids], self._born[right_ids])
            active = ~crosses_boundary & (last_ranks >= 0)
            pair_indices = pair_indices[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            last_ranks = last_ranks[active]
            # Equal-rank merges apply left to right, so a boundary merge precedes the right token's.
            split_right = self._born[right_ids] == last_ranks
            left_ids = np.where(split_right, left_ids, self._rights[last_ranks])
            right_ids = np.where(split_right, self._lefts[last_ranks], right_ids)
            rank_limit = last_ranks + split_right
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Apply merges to a word in rank order, breaking ties left to right, in O(n log n) time."""
        ids = [self._byte_ids[byte] for byte in word] + [None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        get_merge = self._merges.get
        heap = [
            (candidate, pos)
            for pos, candidate in enumerate(map(get_merge, pairwise(ids)))
            if candidate
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_merge((ids[left], ids[right])) != merge:
                continue
            ids[left], ids[right] = merge[1], None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            if candidate := get_merge((ids[prev_pos[left]], ids[left])):
                heapq.heappush(heap, (candidate, prev_pos[left]))
            if candidate := get_merge((ids[left], ids[next_pos[left]])):
                heapq.heappush(heap, (candidate, left))
        return [token_id for token_id in ids if token_id is not None]
