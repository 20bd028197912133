"""License mentions in documents, found by diagonal voting of word pairs.

Every pair of neighbouring words votes for the templates that hold the same pair. The
vote names a diagonal: the pair's place in the document less its place in the template.
Pairs of one intact passage share a diagonal; an added or dropped word moves the rest of
the passage to a neighbouring one. A span is therefore a chain of votes that go forward in
both the document and the template, each on a diagonal close to the last one's, so a pair
that the document repeats counts once. A phrase of the base list must stand word for word.
A longer license text may differ in a fifth of its pairs.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table

#: Phrases that must stand word for word, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Characteristic passages of public license texts, which may differ a little, by label: how
#: a license opens, what it grants and asks for, and how it disclaims warranty and liability.
#: Text that related licenses share is named in SHARED; what tells them apart is short enough
#: to need every pair.
PASSAGES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer",
        "nor the names of its contributors may be used to endorse or promote products derived from this software",
        "any express or implied warranties including but not limited to the implied warranties of merchantability and fitness",
        "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement",
    ],
    "apache": [
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
        "you must cause any modified files to carry prominent notices stating that you changed the files",
        "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind",
    ],
    "gnu": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu",
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of",
        "verbatim copies of the program s source code as you receive it in any medium provided that you conspicuously and appropriately",
        "there is no warranty for the program to the extent permitted by applicable law except when otherwise stated in writing",
    ],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    "agpl": ["gnu affero general public license"],
    "mpl": [
        "this source code form is subject to the terms of the mozilla public license",
        "all distribution of covered software in source code form including any modifications that you create",
        "covered software is provided under this license on an as is basis without warranty of any kind",
    ],
    "cc": [
        "this work is licensed under a creative commons",
        "you must give appropriate credit provide a link to the license and indicate if changes were made",
    ],
    "cc-nc": ["noncommercial means not primarily intended for or directed towards commercial advantage or monetary compensation"],
    "cc-by": ["commons attribution 4 0", "commons attribution 3 0"],
    "cc-by-sa": ["attribution sharealike", "cc by sa"],
    "cc-by-nd": ["attribution noderivatives", "cc by nd"],
    "cc-by-nc": ["attribution noncommercial 4 0", "attribution noncommercial 3 0", "licensed under cc by nc"],
    "cc-by-nc-sa": ["attribution noncommercial sharealike", "cc by nc sa"],
    "cc-by-nc-nd": ["attribution noncommercial noderivatives", "cc by nc nd"],
    "cc0": ["cc0 1 0", "creative commons zero"],
}
#: Labels of text that related licenses share: the license it stands for alone, and those that
#: it stands for if the document names one of them. Later ones see what earlier ones became.
SHARED = {
    "gnu": ("gpl", ["lgpl", "agpl"]),
    "cc-nc": ("cc-by-nc", ["cc-by-nc-sa", "cc-by-nc-nd"]),
    "cc": ("cc-by", ["cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"]),
}
#: Share of a passage's word pairs that a span must hold.
MIN_SHARE = 0.8
#: Diagonals of neighbouring votes in a span are at most this far apart.
MAX_SHIFT = 2

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of every template; their number is fixed by the lists above."""
    rows = []
    passages = [(text, label) for label, texts in PASSAGES.items() for text in texts]
    for number, (text, label) in enumerate([*PHRASES.items(), *passages]):
        words = text.split()
        rows += [
            (a, b, number, k, label, number < len(PHRASES), len(words) - 1) for k, (a, b) in enumerate(zip(words, words[1:]))
        ]
    schema = "first string, second string, template int, at int, label string, base boolean, pairs int"
    return spark.createDataFrame(rows, schema).withColumn("gram", F.xxhash64("first", "second"))


def _longest_span(votes: Column, pairs: Column) -> Column:
    """The most votes (pos, at) that one span can hold; ``votes`` are sorted.

    Only votes at most a template's length back can come before another in a span, so no
    more than those are kept while going through the document.
    """

    def latest(state: Column) -> Column:
        return F.greatest(state["most"], F.get(F.reverse(state["recent"]), F.lit(0))["held"])

    def add(state: Column, vote: Column) -> Column:
        def leads(one: Column) -> Column:
            forward = (one["pos"] < vote["pos"]) & (one["at"] < vote["at"])
            return forward & (F.abs(vote["pos"] - vote["at"] - one["pos"] + one["at"]) <= MAX_SHIFT)

        before = F.array_max(F.filter(state["recent"], leads))["held"]
        held = F.struct((F.coalesce(before, F.lit(0)) + 1).alias("held"), vote["pos"].alias("pos"), vote["at"].alias("at"))
        near = F.filter(state["recent"], lambda one: one["pos"] >= vote["pos"] - pairs - MAX_SHIFT)
        return F.struct(latest(state).alias("most"), F.concat(near, F.array(held)).alias("recent"))

    nothing = F.array().cast("array<struct<held: int, pos: int, at: int>>")
    return F.aggregate(votes, F.struct(F.lit(0).alias("most"), nothing.alias("recent")), add, latest)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License labels of every row of ``documents`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, n_base (places of base phrases), first_word and last_word
    (their least and greatest start, else null), base_labels, labels (those of passages
    too; both sorted and comma-joined, empty if none) and score, the share of pairs that the
    best span holds. Words are runs of ASCII letters, digits and characters outside ASCII.
    A null text is an empty one. Rows that repeat a doc_id are judged each.
    """
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), _SEPARATORS), "")
    split = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    pairs = split.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(F.arrays_zip(F.col("words").alias("a"), following.alias("b")))
    ).select("row", "doc_id", "n_words", "pos", F.col("col.a").alias("a"), F.col("col.b").alias("b"))
    same = (F.xxhash64("a", "b") == F.col("gram")) & (F.col("a") == F.col("first")) & (F.col("b") == F.col("second"))
    # A document's first pair stays without a match too, so that every document has a row.
    votes = (
        pairs.join(F.broadcast(_templates(documents.sparkSession)), same, "left")
        .filter("template IS NOT NULL OR pos IS NULL OR pos = 0")
        .select("row", "doc_id", "n_words", "template", "label", "base", "pairs", "pos", "at")
        .repartition("row")
    )
    # A phrase has a span on each of its diagonals, a passage its longest one.
    diagonal = F.when(F.col("base"), F.col("pos") - F.col("at"))
    passage = F.when(~F.col("base"), F.struct("pos", "at"))
    spans = (
        votes.groupBy("row", "doc_id", "n_words", "template", "label", "base", "pairs", diagonal.alias("start"))
        .agg(F.count("template").alias("votes"), F.array_sort(F.collect_list(passage)).alias("places"))
        .withColumn("held", F.when(F.col("base"), F.col("votes")).otherwise(_longest_span(F.col("places"), F.col("pairs"))))
        .withColumn("share", F.coalesce(F.col("held") / F.col("pairs"), F.lit(0.0)))
    )
    found = F.col("share") >= F.when(F.col("base"), 1.0).otherwise(MIN_SHARE)
    base = F.col("base") & found

    def labels(which: Column) -> Column:
        return F.collect_set(F.when(which, F.col("label")))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(found), ",")

    named = F.col("labels")
    for shared, (alone, related) in SHARED.items():
        known = F.arrays_overlap(named, F.array(*map(F.lit, related)))
        stands_for = F.when(known, F.array().cast("array<string>")).otherwise(F.array(F.lit(alone)))
        named = F.when(F.array_contains(named, shared), F.array_union(F.array_remove(named, shared), stands_for)).otherwise(named)

    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            joined(labels(base)).alias("base_labels"),
            labels(found).alias("labels"),
            F.max("share").alias("score"),
        )
        .withColumn("labels", joined(named))
        .drop("row")
    )


def scan_licenses_query(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every whole document."""
    return scan_licenses(read_table(spark, root, "documents"))
