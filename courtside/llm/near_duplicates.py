"""Near-duplicate documents by collisions of MinHash signature coordinates.

A document's set holds its distinct five-word shingles, as 64-bit hashes. Each of the
signature's coordinates is the least value of its own hash function over the set, so two
documents agree in a coordinate about as often as their sets are similar. Documents are
posted under every (coordinate, value) pair, as in an inverted index. Two documents of
the wanted similarity agree in at least ``MIN_MATCHES`` coordinates, which lets most
postings go unread:

- values held by one document alone can't match, and a document with fewer than
  ``MIN_MATCHES`` other values has no partner;
- of the s values left, a document is posted only under its s - MIN_MATCHES + 1 rarest.
  Partners must meet in one of those, and the long postings of common passages are
  skipped.

Documents that meet in a posting are then compared in blocks of bounded size: first by
counting equal coordinates, then, from the match threshold up, on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.blocks import all_blocks, block_places
from courtside.llm.components import connected_components
from courtside.llm.tables import read_table, staged
from courtside.llm.words import WHITE_SPACE, byte_classes, lower_ascii, mix, slices_by_bytes, text_bytes, word_spans

SHINGLE_WORDS = 5
#: Similarity from which documents link, in hundredths of intersection over union.
MIN_SIMILARITY = 75
#: Coordinates of a signature, at most 64. At similarity 0.75, 24 of 32 agree on average;
#: a pair with fewer than 14 equal ones occurs about once in ten thousand.
COORDINATES = 32
MIN_MATCHES = 14
#: Documents and shingles that a comparing task holds from one side of a block.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000
#: 64-bit words of the filter that keeps texts without a possible partner out of shuffles.
FILTER_WORDS = 1 << 18

_STEP = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Similarity components of ``documents`` (doc_id, text; other columns are ignored).

    Returns one row per document: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id reachable by links) and kept (whether that is its own). Words are split
    at ASCII white space and compared with A-Z in lower case. A text of fewer than five
    words is one shingle; a null text or one without words has none and links with nothing.
    Rows that repeat a doc_id share its component. A row without a doc_id is kept unless
    it copies another document.
    """
    sketches = staged(
        documents.select("doc_id", "text").mapInArrow(
            _sketch, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"
        ),
        "sketches",
    )
    identity = ["n_shingles", "set_a", "set_b"]
    texts = staged(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*identity)
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")),
        "texts",
    )
    components = connected_components(_links(texts, documents))
    classes = texts.join(components, "node", "left").select(*identity, F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        sketches.drop("signature")
        .join(classes, identity, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
    )


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    return near_duplicates(read_table(spark, root, "documents"))


def _links(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Verified links that connect every component; texts: one row per different set."""
    values = texts.select("node", "n_shingles", F.explode("signature").alias("value"))
    held = values.groupBy("value").agg(F.count("*").alias("holders")).filter("holders > 1")
    shared = (
        values.join(held, "value")
        .groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("ranked"), F.sum("holders").alias("weight"))
        .filter(F.size("ranked") >= MIN_MATCHES)
    )
    postings = staged(
        shared.select(
            "node",
            "n_shingles",
            "weight",
            F.explode(F.slice("ranked", F.lit(1), F.size("ranked") - (MIN_MATCHES - 1))).alias("p"),
        ).select("node", "n_shingles", "weight", "p.value"),
        "postings",
    )
    # The most typical document of a posting leads it. Postings with one leader merge into one group.
    leaders = (
        postings.groupBy("value")
        .agg(F.count("*").alias("n"), F.max(F.struct("weight", "node")).alias("top"))
        .filter("n > 1")
        .select("value", F.col("top.node").alias("leader"))
    )
    members = staged(postings.join(leaders, "value").select("leader", "node", "n_shingles").distinct(), "members")
    blocks = _blocks(members)
    # The few other rows that pass drop out of the join with blocks.
    sets = _likely_rows(
        documents.select(F.col("doc_id").cast("long"), "text"), members.select(F.col("node").alias("doc_id"))
    ).mapInArrow(_full_sets, "node long, shingles binary, signature binary")
    return (
        blocks.join(sets, "node")
        .groupBy("leader", "i", "j")
        .applyInArrow(_compare, "a long, b long")
    )


def _likely_rows(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``documents`` with a wanted doc_id, and few others, found without a shuffle.

    A Bloom filter with one hash function, as a table of ``FILTER_WORDS`` rows at most, so
    its broadcast has a fixed bound. The more ids are wanted, the more other rows pass.
    """
    word = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS)).alias("_word")
    bit = F.expr("shiftleft(1L, CAST(shiftrightunsigned(xxhash64(doc_id), 58) AS INT))")
    bits = wanted.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    return (
        documents.withColumn("_word", word)
        .join(F.broadcast(bits), "_word")
        .filter(F.col("_bits").bitwiseAND(bit) != 0)
        .select(*documents.columns)
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Deal each group's members to blocks: every two parts meet in one block, the leader is in all."""
    sizes = members.groupBy("leader").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (
        members.join(sizes, "leader")
        .withColumn("part", part)
        .select(
            "leader",
            "node",
            "part",
            F.explode(F.when(F.col("leader") == F.col("node"), all_blocks()).otherwise(block_places())).alias("at"),
        )
        .select("leader", "node", "part", "at.i", "at.j")
    )


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set, as sorted distinct 64-bit hashes."""
    data, offsets = text_bytes(texts)
    _, _, words, first = word_spans(data, offsets, _CLASSES, _FOLD)
    count = max(len(words) - SHINGLE_WORDS + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * _STEP + words[k : k + count]
    rolled = mix(rolled)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            s = np.sort(rolled[a : b - SHINGLE_WORDS + 1])
            yield s[np.concatenate([[True], s[1:] != s[:-1]])]
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                whole = whole * _STEP + w
            yield mix(whole)
        else:
            yield words[:0]


_CLASSES = byte_classes(WHITE_SPACE)
_FOLD = lower_ascii()


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash, its last six bits replaced by the coordinate."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least & ~np.uint64(63)) | np.arange(COORDINATES, dtype=np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0), 0
        for texts in slices_by_bytes(batch.column(1)):
            sets = [
                (len(s), s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + _STEP)) if len(s) else 0, _signature(s))
                for s in _shingle_sets(texts)
            ]
            n, a, b, signatures = zip(*sets) if sets else ((), (), (), ())
            flat = np.concatenate(signatures).view(np.int64) if sets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(at, len(texts)),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(a, np.uint64).view(np.int64)),
                    pa.array(np.array(b, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES, flat),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )
            at += len(texts)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0), 0
        for texts in slices_by_bytes(batch.column(1)):
            sets = list(_shingle_sets(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(at, len(texts)),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([_signature(s).tobytes() for s in sets], pa.binary()),
                ],
                ["node", "shingles", "signature"],
            )
            at += len(texts)


def _compare(block: pa.Table) -> pa.Table:
    """Links that connect whatever the block's similar documents connect.

    Two documents that earlier links already join are not compared again, nor are two of
    one part outside that part's own block.
    """
    i, j, leader = (block.column(c)[0].as_py() for c in ("i", "j", "leader"))
    nodes, parts = (block.column(c).to_numpy() for c in ("node", "part"))
    order = np.lexsort((nodes, nodes != leader))
    nodes, parts = nodes[order], parts[order]
    sets = [np.frombuffer(block.column("shingles")[int(k)].as_py(), np.uint64) for k in order]
    signatures = np.array([np.frombuffer(block.column("signature")[int(k)].as_py(), np.uint64) for k in order])
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(nodes)), []
    for k in range(len(nodes) - 1):
        rest = np.arange(k + 1, len(nodes))
        new = group[rest] != group[k]
        if i != j and k:
            new &= parts[rest] != parts[k]
        rest = rest[new]
        rest = rest[(signatures[rest] == signatures[k]).sum(axis=1) >= MIN_MATCHES]
        if not len(rest):
            continue
        elements = np.concatenate([sets[r] for r in rest])
        place = np.minimum(np.searchsorted(sets[k], elements), sizes[k] - 1)
        common = np.add.reduceat(sets[k][place] == elements, np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        for r in rest[100 * common >= MIN_SIMILARITY * (sizes[k] + sizes[rest] - common)]:
            if group[r] != group[k]:
                group[group == group[r]] = group[k]
                links.append((nodes[k], nodes[r]))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
