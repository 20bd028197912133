"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides how full sequences can get, so the plan
is made on that histogram, which never has more entries than a sequence has tokens. A
plan entry covers many equal sequences at once; a join then gives every piece its place.

The plan first applies Martello and Toth's dominance criterion: where the longest piece
left has a partner that is at least as good as any other company it could get, the two
are fixed together for good. Best fit places the rest, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged
from courtside.llm.tokenizers import batches_by_bytes, encoder

SEQUENCE_TOKENS = 2048
#: The id that closes every document.
END_ID = 0
#: Pieces of one length that one task numbers.
NUMBERED_TOGETHER = 100_000

#: Pieces rank_from.. of one length go, ``copies`` to a sequence, to ``sequences``
#: sequences from ``sequence_from`` on, the first of them at ``offset``.
SLOTS = "length int, rank_from long, rank_to long, copies long, sequence_from long, offset long"


def pieces(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """The pieces to pack: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and END_ID. One longer than ``capacity`` is cut so that
    every piece but the first is full. A null text is an empty one: END_ID alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist()
            for a, b in batches_by_bytes(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[a:b], encode(texts[a:b])):
                    ids = np.append(ids, END_ID).astype("<u4")
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [
                        (doc_id, k, s, e - s, zlib.crc32(ids[s:e])) for k, (s, e) in enumerate(zip(edges, edges[1:]))
                    ]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class _Plan:
    """Open sequences by free room, and the slots given out so far."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {w: n for w, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.next_rank = dict.fromkeys(self.left, 0)
        self.capacity = capacity
        self.sequences = 0
        self.open: list[tuple[int, int, int]] = []  # free room, first sequence, how many
        self.slots: list[tuple[int, ...]] = []

    def place(self, length: int, first: int, bins: int, copies: int, room: int) -> int:
        """Give ``bins`` sequences with ``room`` left ``copies`` pieces each; returns the new room."""
        rank = self.next_rank[length]
        self.slots.append((length, rank, rank + bins * copies, copies, first, self.capacity - room))
        self.next_rank[length] += bins * copies
        self.left[length] -= bins * copies
        if not self.left[length]:
            self.lengths.remove(length)
        return room - copies * length

    def new(self, bins: int) -> int:
        self.sequences += bins
        return self.sequences - bins

    def dominated(self, w: int) -> int | None:
        """A partner that no other company of a piece of length w can beat; 0: it stays alone."""
        room = self.capacity - w
        others = [x for x in self.lengths if x != w or self.left[w] > 1]
        k = bisect_left(others, room + 1)
        if not k:
            return 0
        best, least = others[k - 1], others[0]
        second = least if self.left[least] - (least == w) > 1 else (others[1] if len(others) > 1 else room)
        # An exact fit, or no room for two pieces: whatever else could go there fits the partner's place.
        return best if best == room or least + second > room else None

    def reduce(self) -> None:
        """Fix dominating sets, longest piece first, until the criterion fails for it."""
        for w in sorted(self.left, reverse=True):
            while self.left[w] and (partner := self.dominated(w)) is not None:
                bins = self.left[w] if not partner else self.left[w] // 2 if partner == w else min(self.left[w], self.left[partner])
                first = self.new(bins)
                room = self.place(w, first, bins, 2 if partner == w else 1, self.capacity)
                if partner and partner != w:
                    self.place(partner, first, bins, 1, room)

    def best_fit(self) -> None:
        """Put each piece where the least room stays, longest first, equal sequences together."""
        for w in sorted(self.lengths, reverse=True):
            while self.left[w]:
                at = bisect_left(self.open, (w, -1, -1))
                if at < len(self.open):
                    room, first, bins = self.open.pop(at)
                else:
                    room, bins = self.capacity, -(-self.left[w] // (self.capacity // w))
                    first = self.new(bins)
                copies = min(room // w, self.left[w])
                used = min(bins, self.left[w] // copies)
                if used < bins:
                    insort(self.open, (room, first + used, bins - used))
                insort(self.open, (self.place(w, first, used, copies, room), first, used))


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Rows of SLOTS that place ``counts[length]`` pieces of every length.

    Each length splits at most one group of equal sequences, so there are at most a few
    thousand groups with some tens of lengths each, whatever the number of pieces.
    """
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.slots


def pack(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Every piece of ``documents`` (doc_id, text; other columns are ignored) with its place.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Pieces fill
    each sequence from offset 0 without gaps. Rows that repeat a doc_id are packed each.
    """
    spark = documents.sparkSession
    cut = staged(pieces(documents, capacity, tokenizer), "pieces")
    counts = {r.length: r["count"] for r in cut.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = spark.createDataFrame(plan_slots(counts, capacity), SLOTS)
    shards = -(-max(counts.values(), default=1) // NUMBERED_TOGETHER)
    dealt = cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    before = dealt.groupBy("length", "shard").count().selectExpr(
        "length", "shard", "sum(count) OVER (PARTITION BY length ORDER BY shard) - count AS before"
    )
    ranked = dealt.selectExpr(
        "*", "row_number() OVER (PARTITION BY length, shard ORDER BY doc_id, piece, ids_crc32) - 1 AS own"
    ).join(before, ["length", "shard"]).withColumn("rank", F.col("own") + F.col("before"))
    p, s = ranked.alias("p"), F.broadcast(slots).alias("s")
    place = F.col("rank") - F.col("rank_from")
    return p.join(s, F.expr("p.length = s.length AND rank >= rank_from AND rank < rank_to")).select(
        "doc_id",
        "piece",
        "start",
        "p.length",
        "ids_crc32",
        (F.col("sequence_from") + F.floor(place / F.col("copies"))).alias("sequence_id"),
        (F.col("offset") + place % F.col("copies") * F.col("p.length")).alias("offset"),
    )


def pack_query(spark: SparkSession, root: str) -> DataFrame:
    """Pack every whole document into sequences of 2048 tokens."""
    return pack(read_table(spark, root, "documents"))
