"""Vector search, vector clusters and phrases against brute-force versions. All
rows are made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from flowscope.llm import centroids, collocations, vector_search

VECTORS = "vec_id long, embedding array<float>, label int, score string, tile string, cluster int"


def vectors(width, count=300, seed=3):
    """Random vectors around a few centres, with equal ones, zeros and odd rows."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    out = [[x + draw.gauss(0, 0.05) for x in draw.choice(centres)] for _ in range(count)]
    out += [out[5]] * 40 + [[0.0] * width] * 3 + [[9e9] + [0.0] * (width - 1)]
    return out + [None, [], [None] + [0.1] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.5] * (width + 1)]


def table(spark, rows):
    order = list(enumerate(rows))
    random.Random(1).shuffle(order)
    return spark.createDataFrame([(i * 5, x, None, "x", "y", 1) for i, x in order], VECTORS).repartition(3)


def whole(spark, rows, scale):
    """The vectors that count, in whole numbers. Spark rounds them to floats."""
    read = table(spark, rows).select("vec_id", "embedding").collect()
    limit = 1 << 25
    return {
        r.vec_id: [max(-limit, min(limit, math.floor(scale * x))) for x in r.embedding]
        for r in read
        if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)
    }


@pytest.mark.parametrize("width, tile", [(64, 1 << 20), (24, 700), (3, 60)])
def test_search_finds_the_highest_inner_products(spark, monkeypatch, width, tile):
    monkeypatch.setattr(vector_search, "TILE", tile)
    rows = vectors(width)
    known = whole(spark, rows, 64)
    expected = set()
    for query in (x for x in known if x % 20 == 0):
        others = [(-sum(a * b for a, b in zip(known[query], v)), i) for i, v in known.items() if i != query and len(v) == len(known[query])]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:20], 1)}
    found = vector_search.search_vectors(table(spark, rows), vector_search.F.col("vec_id") % 20 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == expected


def test_search_of_few_or_no_vectors(spark):
    every = vector_search.F.lit(True)
    assert vector_search.search_vectors(table(spark, []), every).count() == 0
    assert vector_search.search_vectors(table(spark, [[1.0], None]), every).count() == 0
    found = vector_search.search_vectors(table(spark, [[1.0], [2.0], [2.0]]), every, nearest=5, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 5, 2), (0, 2, 10, 2), (5, 1, 10, 4), (5, 2, 0, 2), (10, 1, 5, 4), (10, 2, 0, 2)]


@pytest.mark.parametrize("width, clusters, shard", [(64, 40, 1 << 16), (5, 7, 90), (4, 1000, 1 << 16)])
def test_clusters_match_plain_rounds(spark, width, clusters, shard):
    rows = vectors(width)
    known = {i: v for i, v in whole(spark, rows, 256).items() if len(v) == width}
    start = sorted(known, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centres = [known[i] for i in start]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(5):
        groups = defaultdict(list)
        for v in known.values():
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(x) for x in zip(*groups[n])] if groups[n] else c for n, c in enumerate(centres)]
    final = {i: nearest(v) for i, v in known.items()}
    inertia = Counter()
    for distance, cluster in final.values():
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = {(i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, (d, c) in final.items()}
    found = centroids.cluster_vectors(table(spark, rows), clusters=clusters, width=width, shard=shard)
    assert {tuple(r) for r in found.collect()} == expected


def test_clusters_of_no_vectors(spark):
    assert centroids.cluster_vectors(table(spark, [])).count() == 0
    assert centroids.cluster_vectors(table(spark, [None, [1.0]])).count() == 0


def corpus():
    """Random texts with fixed phrases, marks inside and between them, repeated
    words and odd rows."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeß", k=draw.randint(1, 3))) for _ in range(60)]
    fixed = ["New York City hall", "ice cream", "a b a b a", "ß é x", "one two three"]
    out = []
    for i in range(160):
        parts = [draw.choice(fixed if draw.random() < 0.3 else words) for _ in range(draw.randint(0, 60))]
        out.append(("".join(x + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", "\x0b"]) for x in parts), draw.choice(["en", "de", None, "und"])))
    return out + [(None, "en"), ("", None), (" .,; ", "fr"), ("word", "es"), ("la " * 2000, "en"), ("x" * 9000, "en")] + out[:9]


def plain_phrases(texts, least, longest=4, cover=80, top=2000):
    count, total = Counter(), Counter()
    for text, lang in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = defaultdict(list)
    many = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    covered = set()
    for (lang, *words), f in many.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner = (lang, *words[i : i + n])
                if 100 * f >= cover * count[inner]:
                    covered.add(inner)
    for phrase, a in many.items():
        lang, *words = phrase
        if phrase not in covered:
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])], k) for k in range(1, len(words))]
            score, _, l, r = min((math.floor(Fraction(2_000_000 * a, l + r)), k, l, r) for l, r, k in cuts)
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize("least, top, shard, bits", [(30, 2000, 8 << 20, 1 << 26), (5, 25, 900, 1 << 26), (3, 2000, 3000, 1 << 7)])
def test_phrases_match_plain_counts(spark, least, top, shard, bits):
    """Also with many small shards, and with a filter that rules out little."""
    docs = spark.createDataFrame([(t, x, 1, "y", 2) for t, x in corpus()], "text string, lang string, f int, phrase string, words int").repartition(4)
    expected = plain_phrases(corpus(), least, top=top)
    assert expected
    found = collocations.mine_phrases(docs, least=least, top=top, shard=shard, filter_bits=bits)
    assert {tuple(r) for r in found.collect()} == expected


def test_phrases_of_no_text(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.mine_phrases(docs).count() == 0
