"""Vectorized byte-pair encoding (BPE) merge loop for batches of text pieces.

Pieces of similar length form the rows of a padded matrix. In each iteration, every row merges its
leftmost lowest-rank pair and shifts the remaining tokens left. Rows with no mergeable pair are
removed from the matrix.
"""

import heapq
from collections.abc import Mapping

import numpy as np

from touchline.llm.batches import offsets, concat_ranges

# Sentinel for row padding and for the rank of a pair that is not in the vocabulary.
NO_RANK = np.iinfo(np.int32).max

_PADDED_WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class PairRankTable:
    """Linear-probing hash table that maps a token pair to the rank of its merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        splits = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(splits, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(splits) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
            slots = self._next(slots[~is_inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left.ravel(), right.ravel())
        stored_keys = self._keys.take(slots)
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            stored_keys = self._keys.take(slots[pending])
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
        return self._ranks.take(slots).reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - self._bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class PairMerger:
    """Rank-based BPE encoder: adjacent tokens merge if their concatenated bytes have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRankTable(ranks)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all pieces and the token count per piece.

        A piece that is already in the vocabulary is not split. IDs are written in place from each
        piece's start offset, which is safe because a piece never has more tokens than bytes.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = offsets(lengths)[:-1]
        counts = np.zeros_like(lengths)
        ids = self._byte_ids.take(np.frombuffer(b"".join(pieces), np.uint8))

        piece_ranks = np.array(
            [self._ranks.get(piece, NO_RANK) for piece in pieces], np.int32
        )
        is_token = (piece_ranks != NO_RANK) & (lengths > 0)
        ids[starts[is_token]], counts[is_token] = piece_ranks[is_token], 1

        buckets = np.where(is_token, -1, np.searchsorted(_PADDED_WIDTHS, lengths))
        for bucket, width in enumerate(_PADDED_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width + 1), NO_RANK, np.int32)
            is_filled = np.arange(width + 1) < lengths[rows, None]
            matrix[is_filled] = ids[concat_ranges(starts[rows], lengths[rows])]
            merged = self._merge_rows(matrix)
            counts[rows] = (merged != NO_RANK).sum(axis=1)
            ids[concat_ranges(starts[rows], counts[rows])] = merged[merged != NO_RANK]
        for row in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
            merged = self._merge_long(pieces[row])
            ids[starts[row] : starts[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return ids[concat_ranges(starts, counts)], counts

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of a padded token matrix.

        Every row must end in padding, which acts as the neighbor of its first and last tokens.
        """
        result = np.full_like(tokens, NO_RANK)
        rows = np.arange(len(tokens))
        ranks = self._pairs.lookup(tokens, np.roll(tokens, -1, axis=1))
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            can_merge = min_ranks != NO_RANK
            result[rows[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            min_ranks = min_ranks[can_merge]
            tokens = tokens[can_merge]
            ranks = ranks[can_merge]

            is_unshifted = np.arange(tokens.shape[1] - 1) <= merge_pos[:, None]
            tokens = np.where(is_unshifted, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(is_unshifted, ranks[:, :-1], ranks[:, 1:])
            row_idx = np.arange(len(rows))
            tokens[row_idx, merge_pos] = min_ranks
            ranks[row_idx, merge_pos - 1] = self._pairs.lookup(
                tokens[row_idx, merge_pos - 1], min_ranks
            )
            ranks[row_idx, merge_pos] = self._pairs.lookup(
                min_ranks, tokens[row_idx, merge_pos + 1]
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges using a heap, since the matrix method is quadratic in piece length."""
        size = len(piece)
        end_by_start = dict(zip(range(size), range(1, size + 1)))
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if None not in (start, end) and piece[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = end_by_start.get(start)
            if end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), end)
                push_candidate(start, end_by_start.get(end))
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]
