"""Near-duplicate embeddings by cross-polytope hashing.

A hash turns a vector by three rounds of random signs and a fast Hadamard transform, and
names the axis, with its sign, that comes closest. Each table joins several hashes into a
bucket. A vector is filed in one bucket per table and also looks into those where one hash
takes its second-closest axis, which finds most pairs with few tables. Whatever meets in a
bucket is compared by cosine, in blocks of bounded size, and each link counts once: in the
first bucket that its two vectors share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.blocks import block_places
from courtside.llm.components import connected_components
from courtside.llm.tables import read_table, staged
from courtside.llm.vectors import as_matrix, usable, widened

MIN_COSINE = 0.9
#: With 64 dimensions, twelve tables of three hashes find about 98 of 100 pairs of cosine
#: 0.9 and nearly all from 0.95. Three hashes make some two million buckets per table.
TABLES = 12
HASHES = 3
PART_VECTORS = 512
#: Bucket entries that one task compares, on average.
TASK_ENTRIES = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row; their length is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows / width**0.5


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers, shaped vectors x TABLES x (1 + HASHES): the own one, then those looked into."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    vectors, signs = widened(vectors, width), np.random.default_rng(17)
    rows, keys = np.arange(len(vectors)), np.empty((len(vectors), TABLES, 1 + HASHES), np.int64)
    for table in range(TABLES):
        axes = np.empty((2, HASHES, len(vectors)), np.int64)
        for h in range(HASHES):
            turned = vectors
            for _ in range(3):
                turned = hadamard(turned * signs.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            for place in range(2):
                axis = size.argmax(axis=1)
                axes[place, h] = 2 * axis + (turned[rows, axis] > 0)
                size[rows, axis] = -1
        for probe in range(1 + HASHES):
            key = np.full(len(vectors), table, np.int64)
            for h in range(HASHES):
                key = key * 2 * width + axes[int(probe == h + 1), h]
            keys[:, table, probe] = key
    return keys


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding; other columns are ignored).

    Returns per row vec_id, n_links (others of cosine MIN_COSINE or more that were found),
    component_id (the smallest vec_id reachable by links) and kept (whether that is its
    own). Null, empty and zero vectors and those with null or non-finite components link
    with nothing. Equal vectors are compared once for all and link with each other. A row
    without a vec_id takes no part, and is kept.
    """
    value = F.col("embedding")
    linkable = usable(value) & F.exists(value, lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.when(linkable, value).alias("embedding")).select(
        "vec_id", "embedding", F.xxhash64(F.lit(1), "embedding").alias("value_a"), F.xxhash64(F.lit(2), "embedding").alias("value_b")
    )
    identity = ["value_a", "value_b"]
    distinct = (
        rows.filter("embedding IS NOT NULL")
        .groupBy(*identity)
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    filed = staged(distinct.select("node", "copies", *identity, "embedding").mapInArrow(_file, _FILED), "buckets")
    compared = staged(_compare_buckets(filed), "vector-links")
    links = compared.filter("other IS NOT NULL").select("node", "other")
    counts = compared.filter("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        filed.select("node", "copies", *identity)
        .join(counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            *identity,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    keys = [F.when(F.col("embedding").isNotNull(), F.col(c)).alias(c) for c in identity]
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id", *keys)
        .join(found, identity, "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )


def similar_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return similar_vectors(read_table(spark, root, "embeddings"))


_FILED = "node long, copies long, value_a long, value_b long, vector binary, keys binary, buckets array<long>"


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, with their bucket numbers."""
    for batch in batches:
        values = as_matrix(batch.column(4))
        values = values / np.abs(values).max(axis=1, keepdims=True)
        values = values / np.linalg.norm(values, axis=1, keepdims=True)
        keys = buckets(values)
        each = keys[0].size if len(keys) else 0
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:4],
                pa.array([v.tobytes() for v in values], pa.binary()),
                pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * each, keys.ravel()),
            ],
            ["node", "copies", "value_a", "value_b", "vector", "keys", "buckets"],
        )


def _compare_buckets(filed: DataFrame) -> DataFrame:
    """Per task and node: links counted there, and another node that it is connected to, or null."""
    entries = filed.select("node", F.explode("buckets").alias("bucket"))
    shared = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .select("bucket", F.ceil(F.col("n") / PART_VECTORS).cast("int").alias("parts"))
    )
    members = staged(
        entries.join(shared, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .select("node", "bucket", "part", F.explode(block_places()).alias("at"))
        .select("node", "bucket", "part", "at.i", "at.j"),
        "bucket-members",
    )
    tasks = max(1, members.count() // TASK_ENTRIES)
    return (
        members.withColumn("task", F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(tasks)))
        .join(filed.select("node", "copies", "vector", "keys"), "node")
        .groupBy("task")
        .applyInArrow(_compare, "node long, links long, other long")
    )


def _compare(task: pa.Table) -> pa.Table:
    """Compare the members of every block in one task's share."""
    node, bucket, part, i, j, copies = (task.column(c).to_numpy() for c in ("node", "bucket", "part", "i", "j", "copies"))
    order = np.lexsort((node, j, i, bucket))
    vectors, keys = task.column("vector").combine_chunks(), task.column("keys").combine_chunks()
    change = np.flatnonzero(np.any([np.diff(x[order]) != 0 for x in (bucket, i, j)], axis=0)) + 1
    out = []
    for rows in np.split(order, change):
        values = [np.frombuffer(vectors[int(r)].as_py()) for r in rows]
        width = max(map(len, values))
        unit = np.array([np.pad(v, (0, width - len(v))) for v in values])
        a, b = np.nonzero(np.triu(unit @ unit.T >= MIN_COSINE, 1))
        if i[rows[0]] != j[rows[0]]:  # pairs within a part belong to that part's own block
            across = part[rows[a]] != part[rows[b]]
            a, b = a[across], b[across]
        if not len(a):
            continue
        near = np.unique(np.concatenate([a, b]))
        filed = np.zeros((len(rows), TABLES, 1 + HASHES), np.int64)
        filed[near] = [np.frombuffer(keys[int(rows[n])].as_py(), np.int64).reshape(TABLES, -1) for n in near]
        counted = _first_shared(filed, a, b) == bucket[rows[0]]
        weight = copies[rows]
        links = np.bincount(a[counted], weight[b[counted]], len(rows)) + np.bincount(b[counted], weight[a[counted]], len(rows))
        group = np.arange(len(rows))
        while True:
            low = np.minimum(group[a], group[b])
            if (group[a] == low).all() and (group[b] == low).all():
                break
            np.minimum.at(group, a, low)
            np.minimum.at(group, b, low)
        out.append((node[rows[near]], links[near].astype(np.int64), node[rows[group[near]]]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("node", "links", "other"), columns)))


def _first_shared(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bucket in which each pair (a, b) counts: the least one of the first table where they meet.

    Vectors meet in every bucket that each is filed in or looks into.
    """
    first = np.full(len(a), -1, np.int64)
    for table in range(TABLES):
        open_ = np.flatnonzero(first < 0)
        if not len(open_):
            break
        one, two = keys[a[open_], table], keys[b[open_], table]
        none = np.iinfo(np.int64).max
        met = np.where((one[:, :, None] == two[:, None, :]).any(axis=2), one, none).min(axis=1)
        first[open_] = np.where(met < none, met, -1)
    return first
