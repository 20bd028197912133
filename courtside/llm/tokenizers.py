"""Encoding whole texts with the vocabulary files of public tokenizers.

``encoder(name)`` picks the library by the file's kind: tokenizers for ``.json``,
sentencepiece for ``.model``. Files are looked up on the machine that encodes, in
``folder`` or, by default, in the folder that TOKENIZER_DIR names there.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table

#: Characters from which a longer text is cut, each time at the next safe boundary.
PART_CHARACTERS = 1 << 18
#: UTF-8 bytes of the texts that go to the encoder in one batch.
BATCH_BYTES = 1 << 20

#: How byte-level vocabularies split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One space between two other characters: no token reaches across its left side.
_BOUNDARY = re.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")

Encode = Callable[[list[str]], list[np.ndarray]]


@lru_cache(maxsize=4)
def encoder(name: str, folder: str | None = None) -> Encode:
    """A function from texts to their arrays of token ids, without added special tokens."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [np.array(x, np.uint32) for x in model.encode(texts, num_threads=1)]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tokenizers

    model = tokenizers.Tokenizer.from_file(path)

    def general(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return _byte_level(spec, general) or general


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Such files write a visible character as itself and the other bytes from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _byte_level(spec: dict, general: Encode) -> Encode | None:
    """A faster encoder with equal results for plain byte-level BPE files, else None.

    Texts with characters from U+0280 on go to ``general``, as libraries may class newer
    characters differently.
    """
    kind = spec.get("pre_tokenizer") or {}
    plain = kind.get("type") == "ByteLevel" and kind.get("use_regex", True) and not kind.get("add_prefix_space")
    flags = ("lstrip", "rstrip", "single_word")
    if not plain or spec.get("normalizer") or any(t[f] for t in spec["added_tokens"] for f in flags):
        return None
    import tiktoken

    byte_of = byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    model = tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [
            model.encode_to_numpy(t, allowed_special="all")
            if t.isascii() or np.frombuffer(t.encode(), np.uint8).max() < 0xCA  # first byte of U+0280
            else general([t])[0]
            for t in texts
        ]

    return encode


def safe_parts(text: str, limit: int = PART_CHARACTERS) -> Iterator[str]:
    """Consecutive parts of ``text`` whose encodings join to the encoding of the whole.

    Parts end before a single space between two other characters, at the first such place
    from ``limit`` characters on. This holds for byte-level vocabularies.
    """
    start = 0
    while len(text) - start > limit:
        cut = _BOUNDARY.search(text, start + limit)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def batches_by_bytes(texts: list[str], limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` characters each."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def token_count(text: Column, name: str = "byte_bpe_50k.json", folder: str | None = None) -> Column:
    """Tokens of each whole text as a long; null texts count as empty.

    Only lengths leave the workers. Texts are encoded in batches of even size, and those of
    a byte-level vocabulary that are very long go in parts cut at safe boundaries.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(name, folder)
        cut = safe_parts if name.startswith("byte_") else lambda t: (t,)
        parts, row = [], []
        for i, text in enumerate(texts.fill_null("").to_pylist()):
            for part in cut(text):
                parts.append(part)
                row.append(i)
        sizes = [len(ids) for a, b in batches_by_bytes(parts) for ids in encode(parts[a:b])]
        return pa.array(np.bincount(row, sizes, len(texts)).astype(np.int64))

    return count(text)


def count_tokens(documents: DataFrame, name: str = "byte_bpe_50k.json", limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) per row."""
    return documents.select("doc_id", "text").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), name).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_query(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every whole document."""
    return count_tokens(read_table(spark, root, "documents"))
