"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum, over all ways to cut the word into pieces, of the
product of their probabilities; a forward pass over the word's bytes computes it without
listing the ways. A text's score is the product over its words. The piece probabilities
are learned by expectation maximisation, where each piece counts by its share in all
segmentations of the training words.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.samples import labelled_sample
from courtside.llm.tables import read_table
from courtside.llm.tokenizers import byte_characters
from courtside.llm.words import byte_classes, lower_ascii, slices_by_bytes, text_bytes, word_spans

UNDETERMINED = "und"
VOCABULARY = "byte_bpe_50k.json"
#: Training documents taken of each language at most.
TRAINING_DOCUMENTS = 800
TRAINING_PASSES = 4
#: Length from which a word is scored in parts, in bytes. Longer pieces are left out.
WORD_BYTES = 24
#: Numbers held at a time while words are scored, and bytes of texts worked on at a time.
HELD_NUMBERS = 1 << 19
SLICE_BYTES = 1 << 20
#: A language explains a word unless the word is this many times likelier without one.
DOUBT = 10

_CLASSES = byte_classes(bytes(b for b in range(128) if not chr(b).isalpha()))
_FOLD = lower_ascii()


class Pieces:
    """The vocabulary's lower-case letter pieces as a trie over bytes.

    ``next[node * width + column[byte]]`` is the node one byte further, 0 where no piece goes
    on; node 1 is the root. Bytes that no piece holds share column 0. ``whole`` marks nodes that
    end a piece.
    """

    def __init__(self, pieces: list[bytes]):
        nodes: dict[bytes, int] = {b"": 1}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes) + 1)
        used = sorted({byte for piece in pieces for byte in piece})
        self.width = len(used) + 1
        self.column = np.zeros(256, np.int32)
        self.column[used] = np.arange(1, self.width)
        self.next = np.zeros((len(nodes) + 1) * self.width, np.int32)
        self.whole = np.zeros(len(nodes) + 1, bool)
        for prefix, node in nodes.items():
            if prefix:
                self.next[nodes[prefix[:-1]] * self.width + self.column[prefix[-1]]] = node
        self.whole[[nodes[p] for p in pieces]] = True


@lru_cache(maxsize=2)
def vocabulary(name: str = VOCABULARY, folder: str | None = None) -> Pieces:
    """The letter pieces of a byte-level vocabulary file, and every single byte of letters."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        tokens = json.load(f)["model"]["vocab"]
    byte_of = byte_characters()
    found = {_FOLD[[b]].tobytes() for b in np.flatnonzero(_CLASSES)}
    for token in tokens:
        piece = bytes(byte_of[c] for c in token if c in byte_of).strip()
        if 0 < len(piece) <= WORD_BYTES and _CLASSES[list(piece)].all():
            found.add(_FOLD[list(piece)].tobytes())
    return Pieces(sorted(found))


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of a text column, cut into parts of WORD_BYTES.

    Returns their bytes (one zero-padded row each), the row of every word in reading order,
    each text's first word, and how often every row occurs.
    """
    data, offsets = text_bytes(texts)
    start, end, hashes, first = word_spans(data, offsets, _CLASSES, _FOLD)
    parts = np.maximum(-(-(end - start) // WORD_BYTES), 1)
    if len(start) and parts.max() > 1:
        word = np.repeat(np.arange(len(start)), parts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        hashes = hashes[word] + nth.astype(np.uint64)
        first = np.append(0, np.cumsum(parts))[first]
        start, end = start[word] + nth * WORD_BYTES, np.minimum(start[word] + (nth + 1) * WORD_BYTES, end[word])
    _, at, row, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    start, end = start[at], end[at]
    places = np.minimum(start[:, None] + np.arange(WORD_BYTES), max(len(data) - 1, 0))
    letters = np.where(places < end[:, None], _FOLD[data[places]] if len(data) else 0, 0).astype(np.uint8)
    return letters, row, first, counts


def _steps(pieces: Pieces, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Every piece found in the words: its start, its end, the words that have it, its nodes."""
    lengths = (letters > 0).sum(axis=1)
    columns = pieces.column[letters]
    for s in range(WORD_BYTES):
        words = np.flatnonzero(lengths > s)
        nodes = np.ones(len(words), np.int32)
        for e in range(s + 1, WORD_BYTES + 1):
            nodes = pieces.next[nodes * pieces.width + columns[words, e - 1]]
            going = nodes > 0
            words, nodes = words[going], nodes[going]
            if not len(words):
                break
            ends = pieces.whole[nodes]
            yield s, e, words[ends], nodes[ends]


def word_probabilities(pieces: Pieces, letters: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's summed probability per language.

    ``chance`` has a row per trie node and a column per language. Words are taken in groups, so
    memory doesn't grow with their number or that of the languages.
    """
    group = max(HELD_NUMBERS // ((WORD_BYTES + 1) * chance.shape[1]), 1)
    parts = [_summed(pieces, letters[i : i + group], chance) for i in range(0, len(letters), group)]
    return np.concatenate(parts) if parts else np.empty((0, chance.shape[1]))


def _summed(pieces: Pieces, letters: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """One group of ``word_probabilities``."""
    forward = np.zeros((WORD_BYTES + 1, len(letters), chance.shape[1]))
    forward[0] = 1
    for s, e, words, nodes in _steps(pieces, letters):
        forward[e, words] += forward[s, words] * chance[nodes]
    ends = (letters > 0).sum(axis=1)
    return np.log(np.maximum(forward[ends, np.arange(len(letters))], 1e-300))


def learn(pieces: Pieces, letters: np.ndarray, counts: np.ndarray, passes: int = TRAINING_PASSES) -> np.ndarray:
    """Piece probabilities of one language from its distinct words and their counts."""
    chance = pieces.whole / pieces.whole.sum()
    ends, every = (letters > 0).sum(axis=1), np.arange(len(letters))
    found = list(_steps(pieces, letters))
    for _ in range(passes):
        forward = np.zeros((WORD_BYTES + 1, len(letters)))
        backward = np.zeros((WORD_BYTES + 1, len(letters)))
        forward[0], backward[ends, every] = 1, 1
        for s, e, words, nodes in found:
            forward[e, words] += forward[s, words] * chance[nodes]
        for s, e, words, nodes in reversed(found):
            backward[s, words] += backward[e, words] * chance[nodes]
        weight = counts / np.maximum(forward[ends, every], 1e-300)
        share = np.zeros(len(chance))
        for s, e, words, nodes in found:
            share += np.bincount(nodes, forward[s, words] * chance[nodes] * backward[e, words] * weight[words], len(chance))
        share += 0.1 * pieces.whole  # unseen pieces stay possible
        chance = share / share.sum()
    return chance


def fit_languages(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in a sample (text, label), sorted, and the chance of every piece in each.

    One task learns one language; the sample's bound on documents per label bounds it.
    """

    def fit(rows: pa.Table) -> pa.Table:
        texts = rows.column("text").combine_chunks()
        letters, _, _, counts = distinct_words(texts)
        chance = learn(vocabulary(), letters, counts)
        return pa.table({"label": rows.column("label")[:1], "chance": pa.array([chance.astype("<f4").tobytes()])})

    models = sorted(sample.groupBy("label").applyInArrow(fit, "label string, chance binary").collect())
    return [m.label for m in models], np.array([np.frombuffer(m.chance, "<f4") for m in models]).T


def letter_chances(pieces: Pieces, chance: np.ndarray) -> np.ndarray:
    """How often each byte occurs in the pieces of all languages, each language counting the same."""
    below = chance.mean(axis=1, dtype=float)
    edges = np.flatnonzero(pieces.next)
    nodes = pieces.next[edges]
    order = np.argsort(-nodes)  # a node's number is less than those of the nodes below it
    for parent, node in zip((edges[order] // pieces.width).tolist(), nodes[order].tolist()):
        below[parent] += below[node]
    found = np.bincount(edges % pieces.width, below[nodes], pieces.width)
    return (found / found.sum())[pieces.column]


def explained_words(pieces: Pieces, letters: np.ndarray, single: np.ndarray, per_word: np.ndarray) -> np.ndarray:
    """Whether each language explains each word, given ``per_word``, the word's probabilities in them.

    ``single`` holds the logarithms of ``letter_chances``. The probabilities are held against two
    models that know no language: single letters as frequent as in all languages together, and
    pieces that are all equally likely.
    """
    by_letters = np.where(letters > 0, single[letters], 0).sum(axis=1)
    by_pieces = word_probabilities(pieces, letters, (pieces.whole / pieces.whole.sum())[:, None])[:, 0]
    return per_word >= np.maximum(by_letters, by_pieces)[:, None] - np.log(DOUBT)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the word rows of every text."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
    return total[first[1:]] - total[first[:-1]]


def language(text: Column, names: list[str], chance: np.ndarray, explained: bool = False) -> Column:
    """The likeliest language of each whole text and its share among all languages.

    A struct of lang_pred and score. A null text or one without a letter is ``und`` with
    score 0, as is every text if no language was learned. Equal scores go to the first name.

    The likeliest of the learned languages may still explain next to nothing, as in texts of
    other languages or random letters. With ``explained`` the struct also has that field: the
    share of the text's word bytes that stand in words which lang_pred explains.
    """
    fields = {"lang_pred": UNDETERMINED, "score": 0.0} | ({"explained": 0.0} if explained else {})

    single: list[np.ndarray] = []  # depends on the model alone: each task works it out once

    @F.arrow_udf("lang_pred string, score double" + ", explained double" * explained)
    def judge(texts: pa.Array) -> pa.Array:
        best, share, known = [], [], []
        if explained and not single:
            single.append(np.log(np.maximum(letter_chances(vocabulary(), chance), 1e-300)))
        for part in slices_by_bytes(texts, SLICE_BYTES):
            letters, row, first, _ = distinct_words(part)
            per_word = word_probabilities(vocabulary(), letters, chance)
            scores = _per_text(per_word[row], first)
            best.append(scores.argmax(axis=1))
            share.append(1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1))
            if explained:
                size = (letters > 0).sum(axis=1, keepdims=True)
                found = _per_text((explained_words(vocabulary(), letters, single[0], per_word) * size)[row], first)
                known.append(found[np.arange(len(found)), best[-1]] / np.maximum(_per_text(size[row], first)[:, 0], 1))
        labels = pa.array(names, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([labels, *(pa.array(np.concatenate(c)) for c in (share, known) if c)], list(fields))

    nothing = F.struct(*[F.lit(v).alias(k) for k, v in fields.items()])
    if not names:
        return nothing
    return F.when(text.rlike(r"\p{L}"), judge(text)).otherwise(nothing)


def trained_language(documents: DataFrame, training: Column | None = None) -> tuple[list[str], np.ndarray]:
    """Fit on the rows of ``documents`` (doc_id, text, lang) that meet ``training``."""
    known = documents.filter(F.lit(True) if training is None else training)
    labels = known.select("doc_id", F.col("lang").alias("label"))
    return fit_languages(labelled_sample(documents.select("doc_id", "text"), labels, TRAINING_DOCUMENTS))


def held_out_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of doc_id, as text, falls in ``fold``; false for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of ``documents``.

    Reads doc_id, text and lang; a quarter of the rows, held_out, is never learned from.
    """
    held_out = held_out_fold(4, 2)
    names, chance = trained_language(documents, ~held_out)
    judged = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), names, chance).alias("j"))
    return judged.select("doc_id", "held_out", "j.lang_pred", "j.score")


def identify_languages_query(spark: SparkSession, root: str) -> DataFrame:
    """The language of every whole document."""
    return identify_languages(read_table(spark, root, "documents"))
