"""Spelling variants: rare words grouped under the frequent word they are one edit away from.

All pairs of words one edit apart are found by composing finite-state machines: an acceptor
of the vocabulary, a transducer that makes exactly one edit, and the acceptor again. Acceptors
are minimal, so endings that many words share are walked once per state.

The vocabulary is cut by initial states. If two words differ by one edit, then either the
first half of the longer one or its second half stands unchanged in the other, at the same
edge. Words are therefore dealt by each half, as one that could meet longer or equal words
there; a half's state is where the composition starts, and only the rest of the words is
walked. No task ever sees more than the words of its initial states.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import staged

SHORTEST_WORD = 7
LEAST_COUNT = 2
#: A word's form must be this many times as frequent as the word.
DOMINANCE = 10
#: Different words counted in a task before they are handed on.
HELD_WORDS = 200_000
#: Words dealt to one task's initial states, about.
WORDS_PER_PART = 50_000
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(documents: DataFrame, shortest: int = SHORTEST_WORD, least: int = LEAST_COUNT) -> DataFrame:
    """word and n for every word of at least ``shortest`` letters that occurs ``least`` times or more.

    Reads text. Words are runs of Latin letters (A-Z and U+00C0 to U+00FF), with A-Z in lower case.
    """
    runs = re.compile("[A-Za-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                for run, n in Counter(runs.findall(text.as_py() or "")).items():
                    held[run.translate(_LOWER)] += n
                if len(held) > HELD_WORDS:
                    yield handed_on()
                    held.clear()
        yield handed_on()

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


class Acceptor:
    """Minimal acyclic acceptors of sets of words; equal endings share their states across sets.

    A state is a number; ``moves[state]`` maps a character to the next state, ``final`` tells
    whether a word may end there, and ``lengths`` gives the least and greatest number of
    characters still to come.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.moves: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.lengths: list[tuple[int, int]] = []

    def _state(self, final: bool, moves: list[tuple[str, int]]) -> int:
        key = (final, *moves)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.moves)
            below = [self.lengths[s] for _, s in moves]
            self.moves.append(dict(moves))
            self.final.append(final)
            self.lengths.append(
                (0 if final else 1 + min(low for low, _ in below), 1 + max(high for _, high in below) if below else 0)
            )
        return number

    def add(self, words: list[str]) -> int:
        """The initial state of an acceptor of ``words``, which are different and sorted."""
        # The states along the latest word are open: words to come may still add moves to them.
        open_states: list[tuple[bool, list]] = [(False, [])]
        latest = ""

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                state = self._state(*open_states.pop())
                open_states[-1][1].append((latest[len(open_states) - 1], state))

        for word in words:
            common = 0
            while common < min(len(word), len(latest)) and word[common] == latest[common]:
                common += 1
            close(common)
            open_states += [(False, []) for _ in word[common:]]
            open_states[-1] = (True, open_states[-1][1])
            latest = word
        close(0)
        return self._state(*open_states[0])

    def _shared(self, p: int, q: int) -> Iterator[str]:
        """The endings that lead from both states to the end of a word."""
        stack = [(p, q, "")]
        while stack:
            p, q, ending = stack.pop()
            (p_low, p_high), (q_low, q_high) = self.lengths[p], self.lengths[q]
            if p_low > q_high or q_low > p_high:
                continue
            if self.final[p] and self.final[q]:
                yield ending
            other = self.moves[q]
            stack += [(s, other[c], ending + c) for c, s in self.moves[p].items() if c in other]

    def one_edit_pairs(self, start: int) -> Iterator[tuple[str, str]]:
        """Every pair of words accepted from ``start`` that are exactly one edit apart, once.

        This is the composition with a transducer that copies, edits once and copies on.
        The edit is placed where the two words first differ, so each pair has one path.
        """
        stack = [(start, "")]
        while stack:
            state, before = stack.pop()
            moves = list(self.moves[state].items())
            for i, (c, p) in enumerate(moves):
                stack.append((p, before + c))
                for d, q in moves[i + 1 :]:
                    # c replaced by d
                    for rest in self._shared(p, q):
                        yield before + c + rest, before + d + rest
                # c deleted: the other word goes on from here with another character, or ends.
                if self.final[state] and self.final[p]:
                    yield before + c, before
                after = self.moves[p]
                for d, q in moves:
                    if d != c and d in after:
                        for rest in self._shared(after[d], q):
                            yield before + c + d + rest, before + d + rest


def _near_in_part(rows: pa.Table) -> pa.Table:
    """Near words within every initial state of a part: per word their number and the most frequent one."""
    groups: dict[tuple, dict[str, int]] = {}
    for length, first, word, n in zip(*(rows.column(c).to_pylist() for c in ("length", "first", "word", "n"))):
        half = length // 2
        shared = word[:half] if first else word[len(word) - length + half :]
        groups.setdefault((length, first, shared), {})[word] = n
    acceptor, found = Acceptor(), {}
    for (length, first, shared), counts in groups.items():
        if len(counts) < 2:
            continue
        half = length // 2
        rests = sorted(w[half:] if first else w[: len(w) - len(shared)] for w in counts)
        for a, b in acceptor.one_edit_pairs(acceptor.add(rests)):
            a, b = (shared + a, shared + b) if first else (a + shared, b + shared)
            # Two shorter words meet under their own length, and those with both halves alike under the first.
            if max(len(a), len(b)) < length or (not first and a[:half] == b[:half]):
                continue
            for word, near in ((a, b), (b, a)):
                number, best = found.get(word, (0, None))
                rank = (-counts[near], near)
                found[word] = (number + 1, rank if best is None else min(best, rank))
    return pa.table(
        {
            "word": pa.array(list(found), pa.string()),
            "n_near": pa.array([number for number, _ in found.values()], pa.int64()),
            "near_n": pa.array([-best[0] for _, best in found.values()], pa.int64()),
            "near": pa.array([best[1] for _, best in found.values()], pa.string()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, near and near_n for every row of ``words`` (word, n) with a word one edit away.

    n_near counts them; near is the most frequent one, the first in code-point order on a tie.
    """
    parts = max(1, -(-4 * words.count() // WORDS_PER_PART))
    dealt = words.select(
        "word",
        "n",
        F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("length"),
    ).withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
    half = F.floor(F.col("length") / 2).cast("int")
    own = F.when(F.col("first"), F.substring("word", F.lit(1), half)).otherwise(F.right("word", F.col("length") - half))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("length", "first", own), F.lit(parts)))
    found = dealt.groupBy("part").applyInArrow(_near_in_part, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """word and root: where following ``form`` from word to word ends.

    ``forms`` (word, form) has no null. Each form is DOMINANCE times as frequent as its word, so
    a way has fewer steps than a count has digits. Every round doubles the steps taken.
    """
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = staged(ways.join(onward, "root", "left"), "word-roots")
        if ways.filter("further IS NOT NULL").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(documents: DataFrame) -> DataFrame:
    """Every counted word of ``documents`` (text) with the word it is a variant of.

    word, n and n_near (how many counted words are one edit away); form, the most frequent of
    them, and form_n, if it is at least DOMINANCE times as frequent as the word, else null; root,
    where the chain of forms ends, the word itself if it has none. Null texts have no words;
    repeated rows count as often as they occur.
    """
    words = staged(count_words(documents), "words")
    near = near_words(words).withColumnRenamed("word", "near_word")
    joined = words.join(near, words["word"] == near["near_word"], "left")
    varies = F.col("near_n") >= DOMINANCE * F.col("n")
    formed = staged(
        joined.select(
            "word",
            "n",
            F.when(varies, F.col("near")).alias("form"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(varies, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    ends = roots(formed.filter("form IS NOT NULL"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
