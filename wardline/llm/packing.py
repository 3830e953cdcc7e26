"""Pack tokenised documents into training sequences with the minimum bin slack heuristic.

Each full window of a document becomes its own sequence, and the remainder is buffered in a pool.
Every other sequence starts with the longest piece in the pool and is filled as tightly as possible
by solving subset-sum over the remaining lengths (Fleszar and Hindi, "New heuristics for
one-dimensional bin-packing", 2002). Each task packs its own documents using a bounded pool, so no
tokens are shuffled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, count, groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.functions.columns import to_column
from wardline.llm.pretokens import TOKEN_TYPE, broadcast_tokenizer, worker_encoder
from wardline.llm.workers import Batches, map_batches, iter_slices, text_bytes

SEQUENCE_CAPACITY = 1024

_BYTES_PER_TOKEN = TOKEN_TYPE.itemsize
_IDS_PER_PARTITION = 1 << 33
_PIECES_PER_BATCH = 1024
_PIECE_COLUMNS = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, "
    "row_id long, token_ids binary"
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: Any
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _BYTES_PER_TOKEN

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * _BYTES_PER_TOKEN : stop * _BYTES_PER_TOKEN],
        )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return how many pieces of each length best fill ``capacity`` without exceeding it.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Lengths are tried in bundles of
    1, 2, 4 and so on, longest first so that short pieces are saved for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= capacity), reverse=True
    ):
        remaining = min(length_counts[length], capacity // length)
        bundle_size = 1
        while remaining:
            bundle_size = min(bundle_size, remaining)
            history.append((length, bundle_size, reachable))
            reachable |= (reachable << length * bundle_size) & capacity_mask
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, bundle_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += bundle_size
            total -= length * bundle_size
    return selected


class PiecePool:
    """A buffer of unpacked pieces shorter than a full sequence, indexed by length."""

    def __init__(self, capacity: int, max_slack: int):
        self._capacity = capacity
        self._max_slack = max_slack
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        self._counts: Counter = Counter()
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        self._pieces[piece.length].append(piece)
        self._counts[piece.length] += 1
        self.tokens += piece.length

    def drain(self, max_remaining: int) -> Iterator[list[Piece]]:
        """Yield packed sequences until at most ``max_remaining`` tokens are left in the pool."""
        while self.tokens > max_remaining:
            sequence = [self._take(max(self._counts))]
            fill_counts = solve_subset_sum(
                self._counts, self._capacity - sequence[0].length
            )
            sequence += map(self._take, fill_counts.elements())
            pattern = Counter(piece.length for piece in sequence)
            slack = self._capacity - sum(pattern.elements())
            if slack > self._max_slack and self.tokens:
                # No buffered piece fits the gap, so split the longest, which is hardest to pack.
                longest = self._take(max(self._counts))
                self.add(longest.part(slack, longest.length))
                yield [*sequence, longest.part(0, slack)]
                continue
            yield sequence
            for _ in range(
                min(self._counts[length] // n for length, n in pattern.items())
            ):
                yield [self._take(length) for length in pattern.elements()]

    def _take(self, length: int) -> Piece:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._counts[length]
        self.tokens -= length
        return self._pieces[length].pop()


def pack_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    """Pack a document stream into sequences. Only the last may have slack above ``max_slack``."""
    pool = PiecePool(capacity, max_slack)
    for document in documents:
        remainder_start = document.length - document.length % capacity
        for start in range(0, remainder_start, capacity):
            yield [document.part(start, start + capacity)]
        if remainder_start < document.length:
            pool.add(document.part(remainder_start, document.length))
        if pool.tokens > pool_tokens:
            yield from pool.drain(max(pool_tokens // 4, capacity))
    yield from pool.drain(0)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
    max_slack: int = 8,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenised and terminated with ``end_id``, so a null or empty text is one token.
    Every token belongs to exactly one piece. Apart from its full windows, a document is split only
    when the best fill would leave more than ``max_slack`` tokens of padding. Each task buffers
    ``pool_tokens`` tokens at a time.

    The output columns are the id (which may be null or duplicated), ``start`` in the document,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``row_id`` (which
    distinguishes duplicate rows) and ``token_ids`` (little-endian uint32). Sequence ids are unique
    but not consecutive. Packing is deterministic for the same input partitions, so a retried task
    produces the same output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        to_column(id_col).alias("id"), text_bytes(text_col).alias("text")
    )
    schema = f"id {texts.dtypes[0][1]}, {_PIECE_COLUMNS}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    end_token = np.array([end_id], TOKEN_TYPE).tobytes()

    def encode_documents(batches: Batches, row_ids: Iterator[int]) -> Iterator[Piece]:
        encoder = worker_encoder(tokenizer.value)
        for batch in batches:
            encoded = (
                ids
                for chunk in iter_slices(batch["text"])
                for ids in encoder.encode_texts(chunk)
            )
            for doc_id, ids in zip(batch["id"].to_pylist(), encoded):
                ids = ids.as_py() + end_token
                yield Piece(doc_id, next(row_ids), len(ids) // _BYTES_PER_TOKEN, 0, ids)

    def pack_partition(batches: Batches) -> Batches:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            first_id = partition_id * _IDS_PER_PARTITION
            sequences = pack_sequences(
                encode_documents(partition_batches, count(first_id)),
                capacity,
                max_slack,
                pool_tokens,
            )
            for rows in batched(_piece_rows(sequences, first_id), _PIECES_PER_BATCH):
                yield pa.record_batch(
                    [list(values) for values in zip(*rows)], schema=arrow_schema
                )

    ordered = texts.sortWithinPartitions(F.xxhash64("id", "text"))
    ordered = ordered.withColumn("partition", F.spark_partition_id())
    return map_batches(ordered, pack_partition, schema).withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame,
    *,
    id_col: str = "doc_id",
    capacity: int = SEQUENCE_CAPACITY,
    pad_id: int = 0,
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and
    ``token_ids``. Token ids are padded to ``capacity`` with ``pad_id``, unless ``n_tokens`` is a
    power of two.
    """
    piece = F.struct("offset", to_column(id_col).alias("id"), "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("parts"),
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array([pad_id], TOKEN_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(
            token_ids, (padded_length * _BYTES_PER_TOKEN).cast("int"), padding
        ).alias("token_ids"),
    )


def _piece_rows(sequences: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            position_fields = (
                piece.start,
                piece.length,
                piece.doc_tokens,
                sequence_id,
                offset,
            )
            yield piece.doc_id, *position_fields, piece.row_id, piece.ids
            offset += piece.length
