"""Which tokens of one tokenizer cover the same text as which tokens of another.

Two tokenizers cut the same bytes at different places. Where both end a token, the text
falls into groups that can be matched one to one. Such shared ends are found by divide and
conquer: look for the one nearest to the middle by bisection, then go on in both halves; an
interval without one is a group. The groups map token-level data, such as weights or
probabilities, from one vocabulary to the other, and corpus-wide counts of overlapping
tokens tell which token of one stands for a token of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged
from courtside.llm.tokenizers import byte_characters, encoder
from courtside.llm.words import slices_by_bytes

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs of overlapping tokens so frequent that their counts go to every task, at most.
FREQUENT_PAIRS = 1 << 16
#: UTF-8 bytes of texts encoded and aligned at a time.
SLICE_BYTES = 1 << 20

#: A single space between two other characters: no token of either kind reaches across its left side.
_BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
_EDGES = re.compile(r"^[\s\x1c-\x1f]|[\s\x1c-\x1f]$")

GROUPS = "array<struct<a: array<int>, b: array<int>>>"


class Vocabulary(NamedTuple):
    """A tokenizer's encoding of a batch of texts, and the bytes of every token and their number."""

    encode: Callable[[list[str]], list[np.ndarray]]
    token_bytes: list[bytes]
    sizes: np.ndarray


@lru_cache(maxsize=4)
def vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """The vocabulary file ``name``: tokenizers for ``.json`` (byte-level), sentencepiece for ``.model``.

    No tokens are added, and strings of special tokens in a text are plain text. Both
    encode a text as it stands after a space: the second kind adds the space itself.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        token_bytes = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{name} has pieces that reach across a space")

        def encode(texts: list[str]) -> list[np.ndarray]:
            return [np.array(x, np.uint32) for x in model.encode(texts, num_threads=1)]

    else:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tokenizers

        model = tokenizers.Tokenizer.from_file(path)
        model.encode_special_tokens = True
        special = [t.content for t in model.get_added_tokens_decoder().values()]
        fast = encoder(name, folder)  # reads special tokens' strings as such
        byte_of = byte_characters()
        token_bytes = [b""] * model.get_vocab_size()
        for token, i in model.get_vocab().items():
            token_bytes[i] = bytes(byte_of[c] for c in token if c in byte_of)

        def encode(texts: list[str]) -> list[np.ndarray]:
            return [
                np.array(model.encode(" " + t, add_special_tokens=False).ids, np.uint32) if any(x in t for x in special) else ids
                for t, ids in zip(texts, fast([" " + t for t in texts]))
            ]

    return Vocabulary(encode, token_bytes, np.array([len(b) for b in token_bytes]))


def shared_ends(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the token ends that ``b`` holds too.

    Both are increasing byte positions. ``bounds`` are places in ``a``, from 0 to its length,
    that divide it into texts; the last end of each text is shared. All intervals of one
    depth are worked on at once.
    """
    found = [bounds[1:] - 1]
    low, high = bounds[:-1], bounds[1:] - 1
    while (some := low < high).any():
        low, high = low[some], high[some]
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        seeking, step = np.arange(len(low)), 0
        while len(seeking):
            # The nearest places left and right of the middle that weren't tried yet.
            for place in (middle[seeking] - step, middle[seeking] + step):
                inside = (place >= low[seeking]) & (place < high[seeking]) & (cut[seeking] < 0)
                at, place = seeking[inside], place[inside]
                hit = b[np.searchsorted(b, a[place])] == a[place]
                cut[at[hit]] = place[hit]
            step += 1
            seeking = seeking[(cut[seeking] < 0) & ((middle[seeking] - step >= low[seeking]) | (middle[seeking] + step < high[seeking]))]
        split = cut >= 0
        cut = cut[split]
        found.append(cut)
        low, high = np.concatenate([low[split], cut + 1]), np.concatenate([cut, high[split]])
    return np.sort(np.concatenate(found))


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def encode_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of different words, each one's first place and number, and whether they give it back.

    Words are encoded as one text with a space between them. Those with white space at an
    edge stand alone, as do all if the tokenizer changes any.
    """
    edged = np.array([not w or bool(_EDGES.search(w)) for w in words], bool)
    order = np.argsort(edged, kind="stable")
    inner = [words[i] for i in order[: len(words) - edged.sum()]]
    texts = [" ".join(inner)] * bool(inner) + [words[i] for i in order[len(inner) :]]
    want = [b" " + words[i].encode() for i in order]
    ids = np.concatenate([np.empty(0, np.int32), *vocabulary.encode(texts)]).astype(np.int32)
    starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    if b"".join(map(vocabulary.token_bytes.__getitem__, ids.tolist())) == b"".join(want):
        bounds = np.append(0, np.searchsorted(np.cumsum(vocabulary.sizes[ids]), np.cumsum([len(w) for w in want])) + 1)
        exact = np.ones(len(words), bool)
    else:
        single = vocabulary.encode([words[i] for i in order])
        ids = np.concatenate(single).astype(np.int32)
        bounds = np.append(0, np.cumsum([len(x) for x in single]))
        exact = np.empty(len(words), bool)
        exact[order] = [b"".join(vocabulary.token_bytes[i] for i in x) == w for w, x in zip(want, single)]
    starts[order], sizes[order] = bounds[:-1], np.diff(bounds)
    return ids, starts, sizes, exact


def align(texts: list[str], first: Vocabulary, second: Vocabulary) -> pa.ListArray:
    """The groups of every text: arrays of ``first``'s and ``second``'s token ids over the same bytes.

    Tokens of neither side reach across a single space, so each different word is encoded once.
    """
    numbers: dict[str, int] = {}
    words = [[numbers.setdefault(w, len(numbers)) for w in _BOUNDARY.split(t)] if t else [] for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in words], dtype=np.int64)])
    word = np.fromiter((i for x in words for i in x), np.int64, bounds[-1])
    sides = [encode_words(v, list(numbers)) for v in (first, second)]
    # A text that either side doesn't give back byte for byte has no groups.
    changed = np.append(0, np.cumsum(~(sides[0][3] & sides[1][3])[word]))[bounds]
    kept = np.repeat(np.diff(changed) == 0, np.diff(bounds))
    bounds = np.append(0, np.cumsum(kept))[bounds]
    word = word[kept]
    a, b = (_gather(ids, starts[word], sizes[word]) for ids, starts, sizes, _ in sides)
    a_bounds = np.append(0, np.cumsum(sides[0][2][word]))[bounds]
    a_end, b_end = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    cuts = shared_ends(a_end, b_end, np.unique(a_bounds)) if len(a) else np.empty(0, np.int64)
    a_groups = np.append(0, cuts + 1).astype(np.int32)
    b_groups = np.append(0, np.searchsorted(b_end, a_end[cuts]) + 1).astype(np.int32)
    groups = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(o), pa.array(v, pa.int32())) for o, v in ((a_groups, a), (b_groups, b))], ["a", "b"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(a_groups, a_bounds).astype(np.int32)), groups)


def token_groups(text: Column, first: str = FIRST, second: str = SECOND, folder: str | None = None) -> Column:
    """The smallest groups of tokens of both tokenizers that cover the same bytes of each whole text.

    An array of structs of a and b, the ids of ``first``'s and ``second``'s tokens, in order.
    Null and empty texts have no groups, nor do texts that a tokenizer changes.
    """

    @F.arrow_udf(GROUPS)
    def group(texts: pa.Array) -> pa.Array:
        a, b = vocabulary(first, folder), vocabulary(second, folder)
        return pa.concat_arrays(
            [align(part.fill_null("").to_pylist(), a, b) for part in slices_by_bytes(texts, SLICE_BYTES)]
        )

    return group(text)


@lru_cache(maxsize=4)
def _decimals(n: int) -> list[bytes]:
    """Every id below ``n`` in decimal, followed by a comma, by a bar and by a semicolon."""
    return [b"%d%c" % (i, mark) for mark in b",|;" for i in range(n)]


def _link_counts(groups: pa.ListArray, a_size: np.ndarray, b_size: np.ndarray) -> pa.StructArray:
    """The columns of ``text_links`` for some texts' groups."""
    first_group = groups.offsets.to_numpy().astype(np.int64)
    flat = groups.flatten()
    sides = [flat.field(i) for i in (0, 1)]
    (a, a_at), (b, b_at) = (
        (s.flatten().to_numpy(zero_copy_only=False), s.offsets.to_numpy().astype(np.int64) - s.offsets[0].as_py()) for s in sides
    )
    first_group -= first_group[0]
    texts = len(first_group) - 1
    a_first, b_first = a_at[first_group], b_at[first_group]
    # Between two neighbouring ends of either side, one token of each overlaps: a link.
    a_end, b_end = np.cumsum(a_size[a]), np.cumsum(b_size[b])
    ends = np.sort(np.concatenate([a_end, b_end]), kind="stable")  # merges two increasing runs
    ends = ends[np.append(True, ends[1:] != ends[:-1])[: len(ends)]]
    i, j = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
    text = np.searchsorted(a_first, i, side="right") - 1
    links = np.bincount(text, minlength=texts)
    # One sort by text and pair, as one number.
    pair = np.sort((text * len(a_size) + a[i]) * len(b_size) + b[j])
    start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    pair, times = pair[start], np.diff(np.append(start, len(pair)))
    text, pair = np.divmod(pair, len(a_size) * len(b_size))
    pair = (pair // len(b_size) << 32) | pair % len(b_size)
    bounds = pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))
    # All ids in reading order, a group's first side before its second.
    n = max(len(a_size), len(b_size))
    marked = np.empty(len(a) + len(b), np.int64)
    mark_a, mark_b = a.astype(np.int64), b.astype(np.int64)
    mark_a[a_at[1:] - 1] += n
    mark_b[b_at[1:] - 1] += 2 * n
    marked[np.arange(len(a)) + np.repeat(b_at[:-1], np.diff(a_at))] = mark_a
    marked[np.arange(len(b)) + np.repeat(a_at[1:], np.diff(b_at))] = mark_b
    decimal = _decimals(n)
    written = [
        hashlib.sha256(b"".join(map(decimal.__getitem__, marked[s:e].tolist()))[:-1]).hexdigest() if s < e else ""
        for s, e in zip((a_first + b_first)[:-1], (a_first + b_first)[1:])
    ]
    columns = {
        "n_a": pa.array(np.diff(a_first)),
        "n_b": pa.array(np.diff(b_first)),
        "n_groups": pa.array(np.diff(first_group)),
        "n_links": pa.array(links),
        "groups_sha256": pa.array(written, pa.string()),
        "pairs": pa.ListArray.from_arrays(bounds, pa.array(pair)),
        "times": pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def count_links(texts: pa.Array, first: Vocabulary, second: Vocabulary) -> pa.StructArray:
    """The columns of ``text_links``.

    Groups take several times the memory of their texts, so only those of one slice are held at a time.
    """
    parts = slices_by_bytes(texts, SLICE_BYTES)
    return pa.concat_arrays(
        [_link_counts(align(part.fill_null("").to_pylist(), first, second), first.sizes, second.sizes) for part in parts]
    )


def text_links(text: Column, first: str = FIRST, second: str = SECOND, folder: str | None = None) -> Column:
    """What the groups of each whole text hold: token and group counts, a digest, and its links.

    A link is an occurrence of two tokens, one of each side, that share bytes. ``pairs`` holds
    the different id pairs linked (a * 2^32 + b) and ``times`` their numbers of links.
    ``groups_sha256`` is the SHA-256 of all ids written as ``a1,a2|b1;a3|b2``, empty without groups.
    """
    columns = "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, pairs: array<long>, times: array<int>"

    @F.arrow_udf(f"struct<{columns}>")
    def count(texts: pa.Array) -> pa.Array:
        return count_links(texts, vocabulary(first, folder), vocabulary(second, folder))

    return count(text)


def align_tokenizers(documents: DataFrame, first: str = FIRST, second: str = SECOND) -> DataFrame:
    """How the tokens of two tokenizers match in every row of ``documents`` (doc_id, text).

    Per row: n_a, n_b and n_groups; n_links, the pairs of token occurrences that share bytes;
    n_best, those among them whose id pair is linked most often, over all rows, of all pairs
    with that second id; count_sum, the sum over all links of their pair's number of links in
    all rows; and groups_sha256. Rows without groups have zeros and an empty digest. Repeated
    rows count as often as they occur.
    """
    links = documents.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        text_links(F.col("text"), first, second).alias("g"),
    )
    links = staged(links.select("doc_id", "row", "g.*"), "token-links")
    per_pair = links.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times")
    )
    counts = per_pair.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = staged(counts, "token-pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    weights = staged(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-weights")
    # A few pairs make up most links. Theirs are summed where they are; only the others are shuffled.
    frequent = F.broadcast(weights.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS))
    sums = [F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")]
    near = per_pair.join(frequent, "pair").groupBy("row").agg(*sums)
    rare = per_pair.join(frequent, "pair", "left_anti").join(weights, "pair").groupBy("row").agg(*sums)
    total = near.union(rare).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    zero = F.lit(0).cast("long")
    return links.drop("pairs", "times").join(total, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )


def align_tokenizers_query(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every whole document."""
    return align_tokenizers(read_table(spark, root, "documents"))
