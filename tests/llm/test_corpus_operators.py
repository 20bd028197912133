"""Corpus operators against brute force, round trips and held-out rows, on small made-up rows."""

import heapq
import math
import os
import random
import re
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm.components import connected_components
from courtside.llm.languages import WORD_BYTES, Pieces, identify_languages, word_probabilities
from courtside.llm.licenses import scan_licenses
from courtside.llm.mixing import apportion, mix_sources
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.packing import pack, plan_slots
from courtside.llm.quality import score_quality
from courtside.llm.revisits import canonical_url, resolve_revisits
from courtside.llm.tokenizers import count_tokens, safe_parts
from courtside.llm.vector_duplicates import hadamard, similar_vectors
from courtside.llm.vector_search import top_k

ENGLISH, GERMAN = "the of and to with that from whole thing which".split(), "der und zu mit für aus ganz über welche ding".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, words, n):
    return " ".join(rng.choice(words) + rng.choice(["", "er", "ing", "heit"]) + str(rng.randrange(30)) for _ in range(n))


def document_rows():
    """Made-up documents: two languages, junk, copies, near copies and odd texts."""
    rng, rows = random.Random(3), []
    for i in range(160):
        words, lang = ((ENGLISH, "en"), (GERMAN, "de"))[i % 2]
        text = "spam! " * 40 if i % 5 == 4 else sentence(rng, words, 60)
        rows.append((i, text, lang, f"s{i % 3}", len(text)))
    base = rows[0][1].split()
    near = " ".join(base[:30] + ["changed"] + base[31:])
    odd = [near, rows[0][1], rows[0][1].upper(), None, "", "  \n ", "12 34 !!", "two words", "Two  words", "<|endoftext|> ɐ 漢字 é",
           "x" * 9000, sentence(rng, ENGLISH, 3000), "Apache License and CC BY-NC, apache license"]
    return rows + [(200 + i, t, None, None, None) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def documents(spark):
    """The rows, with extra columns whose names the operators use themselves."""
    df = spark.createDataFrame(document_rows(), SCHEMA).repartition(3)
    for name in ("kept", "node", "label", "row", "size", "score", "length", "value"):
        df = df.withColumn(name, F.lit("own"))
    return df


def texts():
    return {r[0]: r[1] or "" for r in document_rows()}


def components(links, nodes):
    low = {n: n for n in nodes}
    while True:
        new = dict(low)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_of_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for i, t in texts().items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert len(links) > 5
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*model.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts().items()}
    rows = pack(documents, capacity=256).collect()
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    # No packing needs fewer than all tokens fill, or than there are pieces over half a sequence.
    least = max(-(-sum(ends.values()) // 256), sum(r.length > 128 for r in rows))
    assert max(ends.values()) <= 256 and len(ends) <= least + 1


def test_plan_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 60): rng.randint(1, 9) for _ in range(rng.randint(1, 12))}
        fill, placed = {}, dict.fromkeys(counts, 0)
        for w, low, high, copies, first, offset in sorted(plan_slots(counts, 60), key=lambda s: s[5]):
            assert low == placed[w] or high <= counts[w]
            placed[w] += high - low
            for k in range(high - low):
                s = first + k // copies
                assert fill.get(s, 0) == offset + k % copies * w
                fill[s] = fill.get(s, 0) + w
        assert placed == counts and max(fill.values()) <= 60


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        encode = lambda t: model.encode(t, add_special_tokens=False).ids
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(documents, name).collect()}
    want = {i: (len(t.encode()), len(encode(t))) for i, t in texts().items()}
    assert got == {i: (b, n, n > 512) for i, (b, n) in want.items()}


def test_long_texts_are_cut_where_tokens_end():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices(["a", "it's", " ", "  ", "\n", "é", "9", "?!", "\x1c", " "], k=60))
        parts = list(safe_parts(text, 8))
        assert "".join(parts) == text
        assert sum((model.encode(p).ids for p in parts), []) == model.encode(text).ids


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    votes = {f"p{i:02d}": rng.choice([0, 1, 7, 30, 500, 501]) * 1.0 for i in range(14)}
    for seats in (0, 3, 14, 97):
        queue, want = [(-v, p) for p, v in votes.items()], dict.fromkeys(votes, 0)
        heapq.heapify(queue)
        for _ in range(seats):
            _, p = heapq.heappop(queue)
            want[p] += 1
            heapq.heappush(queue, (-votes[p] / (2 * want[p] + 1), p))
        got = apportion(spark.createDataFrame(list(votes.items()), "p string, v double"), "v", F.lit(seats), [], "n").collect()
        quotient = lambda won: sorted(votes[p] / (2 * k + 1) for p, n in won.items() for k in range(n))
        assert quotient({r.p: r.n for r in got}) == pytest.approx(quotient(want))


def test_mix_reaches_targets_and_reruns_agree(documents):
    rows = mix_sources(documents).collect()
    assert sorted(rows) == sorted(mix_sources(documents.repartition(5)).collect())
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts().items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken = {}
    for r in rows:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(t == pytest.approx(target, abs=64) and target <= 2 * size for (size, target), t in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(sizes.values()))


def test_word_probabilities_sum_all_segmentations():
    rng = np.random.default_rng(6)
    pieces = sorted({b"a", b"b", b"c", b"\xc3", b"\xa9", b"ab", b"bc", b"abc", b"ca", b"\xc3\xa9", b"abcabcabcab", b"cabcabcabcabcabcab"})
    trie = Pieces(pieces)
    chance = np.zeros((len(trie.whole), 2))
    chance[trie.whole] = rng.random((len(pieces), 2))
    node = {}
    for piece in pieces:
        at = 1
        for byte in piece:
            at = trie.next[at * trie.width + trie.column[byte]]
        node[piece] = at

    def listed(word):
        """Every way to cut the word, each with its probability per language."""
        if not word:
            return [np.ones(2)]
        return [chance[node[p]] * rest for p in pieces if word.startswith(p) for rest in listed(word[len(p):])]

    words = [b"a", b"abc", b"abcab", "éabé".encode(), b"abcabcabcabc", b"cabcabcabcabcabcab", b"\xc3\xc3b"]
    letters = np.array([list(w.ljust(WORD_BYTES, b"\0")) for w in words], np.uint8)
    want = np.log([np.sum(listed(w), axis=0) for w in words])
    assert np.allclose(word_probabilities(trie, letters, chance), want)


def test_languages_of_held_out_rows(documents):
    lang = {r[0]: r[2] for r in document_rows() if "spam" not in (r[1] or "")}
    rows = {r.doc_id: r for r in identify_languages(documents).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in rows.items())
    held = [rows[i].lang_pred == lang[i] for i in lang if lang[i] and rows[i].held_out]
    assert len(held) > 20 and np.mean(held) > 0.95
    assert [rows[i].lang_pred for i in (203, 204, 205, 206)] == ["und"] * 4


def test_language_stage_drops_texts_in_no_learned_language(spark, documents):
    rng = random.Random(8)
    # Made up for the test: texts of random letters, and of Polish words, which no labelled row has.
    polish = "nie się że jest przez który oraz być także więc".split()
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)) for n in (5, 20, 200)]
    foreign = [" ".join(rng.choices(polish, k=n)) for n in (5, 20, 200)]
    clean = {r[0]: r[1] for r in document_rows()[:160] if "spam" not in r[1]}
    added = spark.createDataFrame([(500 + i, t, None, None, None) for i, t in enumerate(noise + foreign)], SCHEMA)
    docs = documents.select(*added.columns).union(added)
    kept = {r.doc_id for r in corpus_pipeline.accept_language(spark, docs, "").select("doc_id").collect()}
    assert clean.keys() <= kept and not kept & set(range(500, 506))


def test_quality_of_held_out_rows(spark, documents):
    bad = {r[0]: int("spam" not in r[1]) for r in document_rows()[:160]}
    labels = spark.createDataFrame([*bad.items(), (None, 1), (7, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in score_quality(documents, labels).collect()}
    assert len(rows) == len(texts()) and all(0 <= r.score <= 1 for r in rows.values())
    held = [rows[i].predicted == bad[i] for i in bad if rows[i].held_out]
    assert len(held) > 20 and np.mean(held) > 0.9


def test_license_phrases_equal_brute_force(spark, documents):
    extra = "This program is free software: you can redistribute it and/or modify it under the very terms of the GNU"
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(300, extra), (301, "MIT\nlicense mit-license cc by")], "doc_id long, text string"))
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(rows) == len(texts()) + 2
    found = lambda i: tuple(rows[i])[1:7]
    assert found(212) == (8, 3, 0, 6, "apache,cc-by", "apache,cc-by")
    assert found(301) == (6, 3, 0, 4, "cc-by,mit", "cc-by,mit")
    assert (rows[300].n_base, rows[300].labels) == (0, "gpl") and 0.8 <= rows[300].score < 1
    assert found(203) == (0, 0, None, None, "", "") and rows[203].score == 0


def test_license_passages_need_different_pairs_in_order(spark):
    mpl = "this source code form is subject to the terms of the mozilla public license"
    words = mpl.split()
    # Made up for the test: a repeated pair, a passage in shuffled parts, and whole or slightly changed ones.
    made = {
        1: "CC BY, CC BY, CC BY, CC BY",
        2: "CC BY\n" * 500,
        3: " ".join(words[7:] + words[:7]),
        4: "x " * 50 + mpl + " y" * 50,
        5: " ".join(words[:5] + ["really"] + words[5:]),
        6: "cc by cc by licensed under cc by nc cc by",
    }
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(made.items()), "doc_id long, text string")).collect()}
    assert {i: r.labels for i, r in rows.items()} == {1: "cc-by", 2: "cc-by", 3: "", 4: "mpl", 5: "mpl", 6: "cc-by,cc-by-nc"}
    assert rows[3].score == 6 / 13 and rows[4].score == 1 and rows[5].score == 12 / 13


def test_other_parts_of_license_texts_are_found(spark):
    parts = {
        "mit": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF',
        "bsd": "1. Redistributions of source code must retain the above copyright\n   notice, this list of conditions and the following disclaimer.",
        "apache": 'distributed under the License is distributed on an "AS IS" BASIS,\n WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "gpl": "THERE IS NO WARRANTY FOR THE PROGRAM, TO THE EXTENT PERMITTED BY\nAPPLICABLE LAW. EXCEPT WHEN OTHERWISE STATED IN WRITING",
        "mpl": 'Covered Software is provided under this License on an "as is"\n basis, without warranty of any kind, either expressed, implied',
        "cc-by": "You must give appropriate credit, provide a link to the license, and indicate if changes were made.",
        "cc-by-nc": "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation.",
        "": "This software comes with a warranty of two years, and the terms of the sale are listed below.",
    }
    docs = spark.createDataFrame(list(parts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {label: label for label in parts}


def vectors(spark, rng, n=400, width=16):
    """Made-up vectors with groups of near copies, copies, and rows that can't be used."""
    x = rng.normal(size=(n, width))
    x[100:200] = x[:100] + rng.normal(size=(100, width)) * 0.15
    x[200:260] = x[7]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [None] * width, [float("inf")] * width]
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<float>, score string").repartition(3)


def test_top_k_equals_brute_force(spark):
    rows, df = vectors(spark, np.random.default_rng(1))
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:400] + rows[402:403]}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in top_k(df.filter("vec_id % 50 = 0"), df).collect()} == want


def test_top_k_is_exact_for_components_of_any_size(spark):
    rng = np.random.default_rng(4)
    scales = [1.0, 2e6, 3e6, 1e9, 1e15, 1e300, 0.0]
    rows = [(i, (rng.normal(size=6) * scales[i % 7]).tolist()) for i in range(420)] + [(500, [1.7e308] * 6), (501, [-1.7e308] * 6)]
    most, steps = 2**63 - 1, float(np.finfo(float).max)
    whole = {i: [math.floor(max(min(256 * x, steps), -steps)) for x in v] for i, v in rows}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        products = ((i, sum(a * b for a, b in zip(whole[q], v))) for i, v in whole.items() if i != q)
        scores = sorted((-max(min(s, most), -most), i) for i, s in products)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assert {tuple(r) for r in top_k(df.filter("vec_id % 50 = 0"), df).collect()} == want


def test_similar_vectors_equal_brute_force(spark):
    rows, df = vectors(spark, np.random.default_rng(2))
    x = np.array([v for _, v in rows[:400]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = np.triu(x @ x.T >= 0.9, 1)
    got = {r.vec_id: r for r in similar_vectors(df).collect()}
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values()) / 2
    assert 0.97 * near.sum() <= found <= near.sum()
    want = components(np.argwhere(near).tolist(), range(400))
    assert np.mean([got[i].component_id == want[i] for i in range(400)]) > 0.97
    assert all(tuple(got[i]) == (i, 0, i, True) for i in range(1000, 1006))


def test_every_link_found_between_vectors_is_counted(spark):
    rng, n = np.random.default_rng(5), 1500
    x, y = (v / np.linalg.norm(v, axis=1)[:, None] for v in rng.normal(size=(2, n, 64)))
    y -= (x * y).sum(axis=1)[:, None] * x
    y = 0.901 * x + (1 - 0.901**2) ** 0.5 * y / np.linalg.norm(y, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    joined = [i for i in range(n) if got[n + i].component_id == i]
    assert len(joined) > 0.97 * n
    assert all(got[i].n_links == got[n + i].n_links == (i in set(joined)) for i in range(n))


def test_fast_transform_is_the_hadamard_matrix():
    h = hadamard(np.eye(8)) * 8**0.5
    assert (np.abs(h.round(9)) == 1).all() and np.allclose(h @ h.T, 8 * np.eye(8))


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: datetime(2026, 1, day, hour)
    tag = lambda v, date="d0": [("ETag", v), ("Date", date), ("Content-Type", "text/html")]
    rows = [
        (1, "http://www.A.org/x/?b=2&a=1#top", at(1), "response", tag("1"), "old"),
        (2, "https://a.org/x?a=1&b=2", at(3), "response", tag("2"), "new"),
        (3, "http://a.org:80/x?a=1&b=2", at(2), "revisit", tag('W/1', "d1"), None),
        (4, "http://a.org/x?a=1&b=2", at(3, 5), "revisit", tag("2", "d2"), None),
        (5, "http://a.org/x?a=1&b=2", at(9), "revisit", tag("1"), None),
        (6, "http://a.org/x?a=1&b=2", at(1), "revisit", tag("1"), None),
        (7, None, at(9), "revisit", None, None),
        (8, "http://a.org/x?a=1&b=2", None, "revisit", None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, kind string, headers array<struct<name string, value string>>, body string"
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    none = (None, "no earlier response", None)
    want = {3: (1, "resolved", "old"), 4: (2, "resolved", "new"), 5: (2, "validators differ", None), 6: none, 7: none, 8: none}
    assert {i: (r.refers_to, r.outcome, r.body) for i, r in got.items()} == want
    assert dict(map(tuple, got[4].headers)) == {"ETag": "2", "Date": "d2", "Content-Type": "text/html"}
    assert spark.range(1).select(canonical_url(F.lit(" no address "))).first()[0] == "no address"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for made in (near_duplicates(docs), pack(docs), count_tokens(docs), mix_sources(docs), identify_languages(docs),
                 score_quality(docs, labels), scan_licenses(docs), top_k(empty, empty), similar_vectors(empty)):
        assert made.collect() == []


def test_pipeline_keeps_clean_documents(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    good = [(r[0], int("spam" not in r[1])) for r in document_rows()[:160]]
    spark.createDataFrame(good, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, clean = documents, {i for i, q in good if q}
    for (_, stage), rest in zip(corpus_pipeline.STAGES[:4], (clean, clean, clean, set())):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == documents.columns
        kept = [r.doc_id for r in out.select("doc_id").collect()]
        assert len(rest - set(kept)) <= 2
        docs = out if stage is corpus_pipeline.accept_quality else docs
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
