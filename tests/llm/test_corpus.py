"""The corpus operators against brute-force versions on small texts. All texts
are made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from flowscope.llm import exact_dedup, jaccard_join, licenses, mixing, packing, passages, substrings, token_files, toxicity, vector_links
from flowscope.llm.token_files import EliasFano

SCHEMA = "doc_id long, text string, source string, size string, spans int, digest int, taken string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    out = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=30))
    out += [f"{x}\t{passage}\n{x[:20]}" for x in out[:10]] + out[5:15]
    for x in out[:12]:
        near = x.split(" ")
        near[len(near) // 2] = "changed"
        out.append(" ".join(near))
    return [*out, None, "", "  \n ", "one", "One", "The " * 3000, "a" * 9000, None, "<|endoftext|> don't  stop", "x y 　z"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 9 == 0 else f"s{i % 4}", "x", 1, 2, None) for i, t in enumerate(texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs):
    found = by_id(exact_dedup.deduplicate(docs))
    for i, text in enumerate(texts()):
        same = [j * 3 for j, other in enumerate(texts()) if (other or "") == (text or "")]
        row = found[i * 3]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), max(same) == i * 3)
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_mix_reaches_targets_within_limits(docs):
    rows = mixing.mix_sources(docs, weights=(9, 1), max_epochs=2).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    assert len(rows) == len(texts()) and sum(taken.values()) == pytest.approx(sum(sizes.values()), abs=5)
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 0.5 and r.target <= 2 * sizes[r.source] + 1e-6
    mixed = mixing.take_words(docs, mixing.mix_sources(docs, weights=(9, 1), max_epochs=2))
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.where("doc_id < 180").collect()) == sum(r.taken for r in rows if r.doc_id < 180)


def test_pipeline_keeps_one_row_of_each_text(spark):
    rows = [(1, "one two three", "s"), (1, "one two three", "s"), (1, "another text", "s"), (None, "without a number", "s"), (None, "again and again", "s"), (None, "again and again", "s")]
    kept = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        kept = stage(spark, kept, "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("again and again", None), ("another text", 1), ("one two three", 1), ("without a number", None)]


def test_whole_pipeline(spark, tmp_path):
    """Toxic texts, copies and near copies go; the rest is packed. Columns may
    have any names."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    body = [" ".join(draw.choices(words, k=60)) for _ in range(300)]
    rows = [(i, text + " zonkish" * (i % 5 == 0), f"s{i % 3}", i * 7, 1, "x", 3) for i, text in enumerate(body)]
    rows += [(1000, rows[1][1], "s1", 0, 1, "x", 3), (1001, rows[2][1] + " end", "s2", 0, 1, "x", 3), (1002, None, None, 0, 1, "x", 3)]
    names = "doc_id long, text string, source string, row_id long, row_number int, _words string, _gone int"
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        assert set(docs.columns) >= {x.split()[0] for x in names.split(", ")}
        assert len(docs.columns) == 7 + (number < 3)  # one column numbers the rows
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == {r[0] for r in rows if r[0] % 5 or r[0] == 1000}
    assert len(kept[1] & {1, 1000}) == 1 and len(kept[1]) == len(kept[0]) - 1
    assert len(kept[2] & {2, 1001}) == 1 and len(kept[2]) == len(kept[1]) - 1
    assert all(r.row_id == r.doc_id * 7 for r in docs.where("doc_id < 1000").collect())

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= kept[2] and len({r.sequence_id for r in pieces}) > 1


def test_passages_that_came_first_stay(docs):
    found = by_id(passages.remove_repeated_passages(docs, window=5))
    seen = {}
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 4):
            if seen.setdefault(tuple(words[a : a + 5]), i) < i:
                gone[a : a + 5] = [True] * 5
        row = found[i * 3]
        assert (row.n_words, row.n_removed, row.kept) == (len(words), sum(gone), " ".join(w for w, x in zip(words, gone) if not x))


def test_substrings_that_came_first_stay(docs):
    found = by_id(substrings.remove_repeated_substrings(docs))
    seen = {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 49):
            if seen.setdefault(data[a : a + 50], i) < i:
                gone[a : a + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        row = found[i * 3]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_only_the_text_with_a_repeated_run_is_cut(spark):
    """Texts of different length under one doc_id."""
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(900)]
    text = lambda a, b: " ".join(words[a:b])
    rows = [(1, text(0, 40)), (2, f"{text(100, 110)} {text(0, 40)}"), (2, text(200, 280)), (2, text(110, 113)), (2, f"{text(300, 330)} {text(0, 20)}"), (3, text(400, 480)), (3, text(200, 230)), (3, text(400, 480)), (4, "")]
    gone = [0, 40, 0, 0, 20, 0, 30, 0, 0]
    for partitions in (1, 3):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
        found = passages.remove_repeated_passages(table)
        assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found.collect()) == sorted((i, len(t.split()), n) for (i, t), n in zip(rows, gone))
        found = substrings.remove_repeated_substrings(table)
        spans = [(i, len(t), 0 if n == 0 else len(" ".join(t.split()[-n:])), int(n > 0)) for (i, t), n in zip(rows, gone)]
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()) == sorted(spans)


def test_many_texts_shorter_than_a_window(spark):
    table = spark.createDataFrame([(i, "only three words") for i in range(40)], "doc_id long, text string").coalesce(1)
    assert {(r.n_words, r.n_removed) for r in passages.remove_repeated_passages(table).collect()} == {(3, 0)}


def test_suffix_array_sorts():
    draw = np.random.default_rng(3)
    for size, letters in ((1, 1), (2, 2), (60, 1), (300, 2), (300, 9)):
        text = draw.integers(1, letters + 1, size).astype(np.uint8)
        raw = text.tobytes()
        assert substrings.suffix_array(text, size).tolist() == sorted(range(size), key=lambda i: raw[i:])


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, None), (5, 80, None), (1, 50, None), (5, 80, 9000), (1, 50, 20_000)])
def test_similar_documents(docs, words, percent, tile):
    """Small tiles make blocks of more than one."""
    found = by_id(jaccard_join.link_similar(docs, words, percent, tile or jaccard_join.TILE))
    sets = []
    for text in texts():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert [(found[i * 3].n_shingles, found[i * 3].component_id) for i in range(len(sets))] == [(len(s), c * 3) for s, c in zip(sets, label)]


def test_a_large_group_of_near_copies_is_spread(spark, monkeypatch):
    held, compare = [], jaccard_join._compare

    def count(shipped, *args):
        held.extend(r["count"] for r in shipped.groupBy("task").count().collect())
        return compare(shipped, *args)

    monkeypatch.setattr(jaccard_join, "_compare", count)
    common = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*common[: i % 50 + 5], f"x{i}", *common[i % 50 + 5 :]])) for i in range(400)]
    found = jaccard_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80, tile=100_000).collect()
    assert len(found) == 400 and {r.component_id for r in found} == {0}
    assert max(held) < 100


def test_a_common_phrase_brings_no_texts_together(spark, monkeypatch):
    """Only texts that may be similar are compared, however many share a phrase."""
    held, compare = [], jaccard_join._compare

    def count(shipped, *args):
        held.extend(r.digest for r in shipped.collect())
        return compare(shipped, *args)

    monkeypatch.setattr(jaccard_join, "_compare", count)
    phrase = " ".join(f"common{i}" for i in range(12))
    rows = [(i, " ".join([*(f"w{i}x{k}" for k in range(60 + i % 9)), phrase])) for i in range(300)]
    rows.append((300, rows[7][1].replace("w7x30", "changed")))
    found = jaccard_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 7 if i == 300 else i for i, _ in rows}
    assert len(held) == 2


def expected_ids(name):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer(name))
    encoder.encode_special_tokens = True
    return [encoder.encode(t or "", add_special_tokens=False).ids + [2] for t in texts()]


def test_token_files_round_trip(spark, docs, tmp_out):
    token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), f"{tmp_out}/ids")
    start = 0
    for row, ids in zip(token_files.read_token_files(spark, f"{tmp_out}/ids").orderBy("doc_id").collect(), expected_ids("byte_bpe_50k.json"), strict=True):
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_elias_fano_selects_every_value():
    draw = np.random.default_rng(2)
    for count, limit in ((1, 1), (5, 6), (3000, 100_000), (3000, 40)):
        values = np.sort(draw.integers(0, limit, count))
        coded = EliasFano.encode(values, limit)
        assert coded.decode().tolist() == values.tolist() == [coded.select(i) for i in range(count)]


def test_packed_pieces_cover_every_document_once(docs):
    rows = packing.pack(docs, tokenizer("word_bpe_49k.json"), length=64).collect()
    for i, ids in enumerate(expected_ids("word_bpe_49k.json")):
        pieces = sorted((r for r in rows if r.doc_id == i * 3), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == ids
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1)


def test_sequences_keep_the_mixture_and_small_sources_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEGMENT_SEQUENCES", 4)
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=200)), "large" if i % 4 else "middle") for i in range(400)]
    rows += [(1000 + i, "a short text", f"small {i % 5}") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(table, tokenizer("word_bpe_49k.json"), length=4096).collect()
    assert len({r.sequence_id >> 20 for r in pieces}) > 5
    assert all(r.length == r.doc_tokens for r in pieces if r.doc_id >= 1000)
    source, filled = {i: s for i, _, s in rows}, {}
    for r in pieces:
        filled.setdefault(r.sequence_id, Counter())[source[r.doc_id]] += r.length
    everything = sum(filled.values(), Counter())
    target = everything["middle"] / everything.total()
    full = [x for x in filled.values() if x.total() == 4096]
    assert len(full) > 15 and all(abs(x["middle"] / 4096 - target) < 2 * packing.LEAST_PIECE / 4096 for x in full)


def test_toxic_words_are_learnt(spark):
    draw = random.Random(4)
    plain = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = [(i, " ".join(draw.choices(plain, k=20)) + (" Zonkish, " if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    rows += [(900, None, None), (901, "", 1), (902, "zonked zonkish", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = by_id(toxicity.score_toxicity(table, table.select("doc_id", "toxic").where("doc_id % 8 < 5")))
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores.values())
    assert all((scores[i].score >= 0.3) == bool(toxic) for i, _, toxic in rows[:400])
    assert scores[902].score > 0.5 and scores[902].evidence and scores[900].score < 0.3


def test_examples_with_a_common_phrase_all_count(spark):
    draw = random.Random(6)
    phrase = "this phrase is in all of them"
    rows = [(i, f"{phrase} {' '.join(draw.choices('abcdefgh', k=3))}" + " zonkish" * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = by_id(toxicity.score_toxicity(table, table.select("doc_id", "toxic")))
    assert min(scores[i].score for i in range(0, 400, 4)) > 0.9 and max(scores[i].score for i in range(1, 400, 4)) < 0.1


def test_all_labelled_texts_choose_the_terms(spark, monkeypatch):
    terms, telling = {}, toxicity._telling
    monkeypatch.setattr(toxicity, "_telling", lambda *args: terms.update(telling(*args)) or terms)
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices("abcdefgh", k=12)) + (" zonkish" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score_toxicity(table, table.select("doc_id", "toxic"), max_examples=8)
    assert scores.count() == 400 and "zonkish" in terms


def test_license_with_a_changed_word_is_found(spark):
    text = "intro RELEASED under the  MIT License. more words. Licensed under the Apache Licence, Version 2.0."
    rows = spark.createDataFrame([(1, text), (2, "nothing under the sun"), (3, None), (4, "")], "doc_id long, text string")
    found = licenses.scan_licenses(rows).orderBy("start_word").collect()
    assert [(r.doc_id, r.license, r.start_word, r.end_word) for r in found] == [(1, "MIT", 1, 6), (1, "Apache-2.0", 8, 15)]
    assert found[1].coverage == pytest.approx(6 / 7)


def licenses_in(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(rows).collect()
    return [[r.license for r in found if r.doc_id == i] for i in range(len(texts))]


def test_sibling_licenses_are_told_apart(spark):
    later = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "This work is licensed under the GNU General Public License, version 9.": [],
        later.format("General", "2"): ["GPL-2.0"],
        later.format("General", "3").replace("GNU General", "GNU\n * General"): ["GPL-3.0"],
        later.format("Lesser General", "2.1"): ["LGPL-2.1"],
        later.format("Lesser General", "3"): ["LGPL-3.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
    }
    assert licenses_in(spark, texts) == list(texts.values())


def test_common_licenses_are_known(spark):
    bsd = licenses._BSD
    texts = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Released under CC0 1.0.": ["CC0-1.0"],
        "subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "Licensed under the ISC License.": ["ISC"],
        "Released under the Unlicense.": ["Unlicense"],
        f"{bsd} distribution. THIS SOFTWARE IS PROVIDED BY THE AUTHOR": ["BSD-2-Clause"],
        f"{bsd} distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE AUTHOR": ["BSD-3-Clause"],
        bsd[:140]: ["BSD-2-Clause OR BSD-3-Clause"],
    }
    assert licenses_in(spark, texts) == list(texts.values())


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 40)  # more than one tile
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + draw.normal(size=8) * 0.12).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, rows[3][1], 1) for i in range(4)] + [(300, None, 1), (301, [], 1), (302, [0.0] * 8, 1), (303, [float("nan")] * 8, 1), (304, rows[3][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
    good = [(i, np.float32(v).astype(float), label) for i, v, label in rows if i < 300]
    near = {i: [j for j, w, m in good if j != i and m == label and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98] for i, v, label in good}
    label = {i: i for i, _, _ in rows}
    for _ in good:
        label |= {i: min([label[i], *(label[j] for j in others)]) for i, others in near.items()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (len(near.get(i, [])), c, c == i) for i, c in label.items()}


def test_empty_tables(spark, docs, tmp_out):
    none = docs.limit(0)
    token_files.write_token_files(none, tokenizer("byte_bpe_50k.json"), f"{tmp_out}/ids")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (
        exact_dedup.deduplicate(none),
        mixing.mix_sources(none),
        passages.remove_repeated_passages(none),
        substrings.remove_repeated_substrings(none),
        jaccard_join.link_similar(none),
        packing.pack(none, tokenizer("word_bpe_49k.json")),
        token_files.read_token_files(spark, f"{tmp_out}/ids"),
        toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")),
        licenses.scan_licenses(none),
        vector_links.link_vectors(vectors),
    ):
        assert result.count() == 0
