"""Secrets in texts: known formats, and random-looking strings found by their entropy.

Known formats are assignments to names such as ``password``, cloud access keys and long
hexadecimal strings. Keys of no known format are found by how evenly their characters are
spread: a window slides over every long unbroken string, and the Shannon entropy of the
characters in it is kept up to date from their counts as one enters and one leaves. Strings
that only look random, such as file names made of words, are let off by an allow list.
"""

from __future__ import annotations

import re
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table

#: Kinds of spans, in the order in which those of equal start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_VALUE = 8


class CharacterClass(NamedTuple):
    """Strings made of certain characters, and from what entropy on they look random."""

    strings: re.Pattern
    window: int
    bits: float


#: Random strings reach 3.4 bits in windows of 20 hexadecimal digits and 4.1 in windows of 20
#: letters and digits on average; joined words stay below 3.8 with few exceptions.
CLASSES = (
    CharacterClass(re.compile(r"(?<![A-Za-z0-9+/_=-])[0-9a-fA-F]{20,}(?![A-Za-z0-9+/_=-])"), 20, 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 20, 3.8),
)

#: Strings that are never reported for their entropy alone.
ALLOWED = (
    r"[^0-9]*",  # no digit: words, however long
    r"[^A-Za-z]*",  # no letter: numbers, dates, rulers
    r"[-_/+=]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-_/+=]+|$))+",  # words and numbers joined by signs: paths and file names
    r"(?i:[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12})",  # UUIDs name things, they don't open them
    r"(?i:.*(?:example|placeholder|your[-_]?(?:key|token|secret)|0123456789|abcdefghij).*)",  # stand-ins in manuals
)


def random_stretches(string: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Where windows of ``string`` hold at least ``bits`` bits per character, overlapping ones joined.

    A window's entropy is log2(window) minus the mean of log2(count) over its characters, so
    only the sum of count * log2(count) is carried along.
    """
    weight = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    most = window * (log2(window) - bits) + 1e-9
    counts = dict.fromkeys(string, 0)
    found, total = [], 0.0
    for end, character in enumerate(string, 1):
        n = counts[character]
        total += weight[n + 1] - weight[n] if n < window else 0.0
        counts[character] = n + 1
        start = end - window
        if start > 0:
            left = string[start - 1]
            n = counts[left]
            if n <= window:
                total -= weight[n] - weight[n - 1]
            counts[left] = n - 1
        if start >= 0 and total <= most:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """Start, place in KINDS and end of every secret in ``text``, in order.

    Spans of one kind don't overlap. Those found by entropy leave out what a known format
    or an earlier class of characters covers already.
    """
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= SHORTEST_VALUE]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    candidates = [(kind, m) for kind in CLASSES for m in kind.strings.finditer(text)]
    if candidates:
        # A candidate is covered if any span found so far reaches into it.
        covered = bytearray(len(text))
        for start, _, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for (_, window, bits), m in candidates:
            if covered.find(1, m.start(), m.end()) >= 0 or allowed.fullmatch(m[0]):
                continue
            for start, end in random_stretches(m[0], window, bits):
                spans.append((m.start() + start, 3, m.start() + end))
                covered[m.start() + start : m.start() + end] = b"\1" * (end - start)
    return sorted(spans)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The secrets of each whole text: an array of structs of kind, start and end, in code points.

    Ordered by start, then by kind as in KINDS. Null and empty texts have none. Strings that
    a pattern of ``allowed`` matches as a whole aren't reported for their entropy; known
    formats are reported in any case.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find(texts: pa.Array) -> pa.Array:
        let_off = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
        offsets, starts, kinds, ends = [0], [], [], []
        for text in texts:
            for start, kind, end in find_secrets(text.as_py() or "", let_off):
                starts.append(start)
                kinds.append(KINDS[kind])
                ends.append(end)
            offsets.append(len(starts))
        values = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], fields=list(span)
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return find(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every row of ``documents`` (doc_id, text): counts per known format and all spans.

    n_assign, n_access and n_hex count the known formats, base_sha256 is the SHA-256 of their
    list ``kind:start:end,...`` and spans lists all, with those found by entropy. Repeated rows
    are scanned as often as they occur.
    """
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(found, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def scan_secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every whole document."""
    return scan_secrets(read_table(spark, root, "documents"))
