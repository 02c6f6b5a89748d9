"""Pack documents into token windows using Karmarkar-Karp multiway differencing.

Each task tokenizes and packs the documents in its partition, one bounded pool of pieces at a time.
There is no shuffle, so a large source or group of duplicates cannot introduce key skew.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.llm.rows import sanitize_text
from freightdock.llm.tasks import Batches, map_batches, split_batches
from freightdock.llm.tokens import ID_TYPE, Vocabulary

_PIECE_FIELDS = ("doc_id", "doc_row", "doc_tokens", "start", "length", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)
_SEQUENCES_PER_BATCH = 1024
_SEQUENCE_BITS = 33


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_row: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        num_bytes = length * ID_TYPE.itemsize
        tail = self._replace(start=self.start + length, ids=self.ids[num_bytes:])
        return self._replace(ids=self.ids[:num_bytes]), tail


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    *,
    end_id: int = 0,
    max_padding: float = 0.01,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` (little-endian 32-bit
    integers, zero-padded to the capacity) and ``pieces``, which ``explode_pieces`` expands to rows.

    Each document is encoded as its token ids followed by ``end_id``. It fills as many complete
    sequences as possible, and the remainders are bin-packed ``pool_pieces`` at a time. They are not
    split if that increases the sequence count by at most the fraction ``max_padding``; see
    ``fill_windows``.

    Null or empty text is encoded as just the end id. Every input row is packed, even with a null or
    duplicate ``doc_id``; ``doc_row`` distinguishes such rows. Extra columns are ignored, and empty
    input produces no sequences. Which pieces share a sequence depends on the input partitioning.
    A long text is encoded in full by one worker and spans as many sequences as it needs.
    """
    if capacity < 1 or pool_pieces < 1 or max_padding < 0:
        raise ValueError(
            "capacity and pool_pieces must be positive, max_padding not negative"
        )

    def generate_windows(batches: Batches) -> Iterator[list[Piece]]:
        pool: list[Piece] = []
        for piece in _tokenize_into_pieces(batches, vocabulary, capacity, end_id):
            if piece.length == capacity:
                yield [piece]
                continue
            pool.append(piece)
            if len(pool) == pool_pieces:
                yield from fill_windows(pool, capacity, max_padding)
                pool = []
        yield from fill_windows(pool, capacity, max_padding)

    def pack_partition(batches: Batches) -> Batches:
        numbered = zip(
            count(TaskContext.get().partitionId() << _SEQUENCE_BITS),
            generate_windows(batches),
        )
        while chunk := dict(islice(numbered, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(chunk, capacity)

    row_id = F.monotonically_increasing_id().alias("doc_row")
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), row_id, sanitize_text()),
        pack_partition,
        _SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and its token ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids",
        F.expr(
            f"substring(ids, int(offset) * {bytes_per_id} + 1, int(length) * {bytes_per_id})"
        ),
    )


def balance_lengths(
    lengths: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Split ``lengths`` into at most ``num_bins`` bins with near-equal sums, as (sum, indices) pairs.

    Each length starts as its own partial partition. The two partitions with the greatest spread
    are merged, pairing the largest bin of one with the smallest of the other, until one remains.
    A partition is a heap of its non-empty bins, so the cost of a merge scales with the smaller side.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, index, max_sum, bins = heapq.heappop(partitions)
        _, _, other_max_sum, other_bins = heapq.heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort(reverse=True)
        for rank in range(num_bins - len(bins), len(other_bins)):
            total, members = heapq.heappop(bins)
            other_bins[rank] = (
                total + other_bins[rank][0],
                members + other_bins[rank][1],
            )
        for merged in other_bins:
            heapq.heappush(bins, merged)
        max_sum = max(max_sum, other_max_sum, max(other_bins)[0])
        min_sum = bins[0][0] if len(bins) == num_bins else 0
        heapq.heappush(partitions, (min_sum - max_sum, index, max_sum, bins))
    return partitions[0][3] if partitions else []


def fill_windows(
    pieces: list[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Balance ``pieces`` across the minimum number of windows, adding more while any overflows.

    The window count may grow by the fraction ``max_padding``. Windows that still overflow are split
    at the capacity, and the overflow is repacked with the pieces from the underfilled windows.
    """
    max_extra = int(max_padding * sum(piece.length for piece in pieces) / capacity)
    while pieces:
        lengths = [piece.length for piece in pieces]
        min_windows = -(-sum(lengths) // capacity)
        extra = 0
        while (
            max(bins := balance_lengths(lengths, min_windows + extra))[0] > capacity
            and extra < max_extra
        ):
            extra = min(2 * extra + 1, max_extra)
        all_fit, remaining = max(bins)[0] <= capacity, []
        for total, members in bins:
            window = [pieces[index] for index in sorted(members)]
            if all_fit:
                yield window
            elif total < capacity:
                remaining += window
            else:
                remaining += _split_off_overflow(window, total - capacity)
                yield window
        pieces = remaining


def _split_off_overflow(window: list[Piece], excess: int) -> list[Piece]:
    """Remove ``excess`` tokens from the end of ``window`` in place and return them as pieces."""
    overflow = []
    while excess:
        piece = window.pop()
        if piece.length > excess:
            head, piece = piece.cut(piece.length - excess)
            window.append(head)
        overflow.append(piece)
        excess -= piece.length
    return overflow


def _tokenize_into_pieces(
    batches: Batches, vocabulary: Vocabulary, capacity: int, end_id: int
) -> Iterator[Piece]:
    for batch in split_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        columns = (batch["doc_id"].to_pylist(), batch["doc_row"].to_pylist())
        for doc_id, doc_row, doc_start, doc_end in zip(
            *columns, offsets.tolist(), offsets[1:].tolist()
        ):
            for start in range(doc_start, doc_end, capacity):
                token_bytes = ids[start : min(start + capacity, doc_end)].tobytes()
                yield Piece(
                    doc_id, doc_row, doc_end - doc_start, start - doc_start, token_bytes
                )


def _build_sequence_batch(
    windows: dict[int, list[Piece]], capacity: int
) -> pa.RecordBatch:
    token_counts, ids, layouts = [], [], []
    for window in windows.values():
        offset, layout = 0, []
        for piece in window:
            layout.append((*piece[:-1], piece.length, offset))
            offset += piece.length
        token_counts.append(offset)
        layouts.append(layout)
        padding = bytes((capacity - offset) * ID_TYPE.itemsize)
        ids.append(b"".join([*(piece.ids for piece in window), padding]))
    return pa.record_batch(
        {
            "sequence_id": pa.array(list(windows), pa.int64()),
            "n_tokens": pa.array(token_counts, pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "pieces": pa.array(layouts, _PIECES_TYPE),
        }
    )
