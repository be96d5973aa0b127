"""Score texts for toxicity by their nearest labelled examples."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.llm.jaccard_join import shingle_sets
from flowscope.llm.tables import store
from flowscope.llm.texts import LOWER, SPACE, flat, mix, piece_dictionary, ranges, slices, word_bounds
from flowscope.session import work_dir

#: Most labelled texts that choose the terms, and most of those that serve as
#: examples; the examples fit in memory.
MAX_LABELLED = 32_000
MAX_EXAMPLES = 16_000
#: Examples to a block of the index.
BLOCK = 512
NEIGHBOURS = 15
#: Least shingle hashes of an example. One that shares all of them with an
#: earlier example counts as its copy.
SKETCHES = 16
#: Votes of the overall rate of toxic texts, beside those of the neighbours.
PRIOR_VOTES = 0.5
#: Marks that words can begin with and terms can't.
ASCII_MARKS = string.punctuation.replace("_", "")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_examples: int = MAX_EXAMPLES, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Score every whole text: (doc_id, score, evidence), one row per row of
    ``docs``. score estimates the chance that a reader marks the text as
    toxic; evidence lists the nearest examples, closest first.

    ``labels`` has (doc_id, toxic). Of its rows that ``learn_from`` allows, up
    to ``max_labelled``, drawn by a hash of doc_id, choose the terms, and up to
    ``max_examples`` of these are the examples. Rows without a label don't
    count. Terms are words in lower case and the beginnings of words, which
    catch inflected forms. Those that toxic texts have more often than chance
    allows stay, weighted by how many of all ``docs`` have them; TF-IDF vectors
    over them are compared by cosine, exactly, and the nearest examples vote
    with their similarity.

    A text without any such term, an empty or a null one, gets the rate of
    toxic texts among the examples of that kind. Without any usable label
    every score is 0. Other columns are ignored."""
    return _scored(docs, ["doc_id"], labels, learn_from, max_examples, max_labelled).select("row.doc_id", "score", "evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``limit``
    (see ``score_toxicity``). Rows stay where they are: no text is shuffled."""
    return _scored(docs, docs.columns, labels).where(F.col("score") < limit).select("row.*")


def _scored(
    docs: DataFrame, keep: list[str], labels: DataFrame, learn_from: Column | None = None, max_examples: int = MAX_EXAMPLES, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """(row, score, evidence), with the columns ``keep`` of ``docs`` in row."""
    folder = work_dir(docs.sparkSession, "toxicity")
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(F.lit(True) if learn_from is None else learn_from)
    known = known.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("_toxic"))
    order = F.xxhash64("_id"), F.col("_id")
    known = store(known.orderBy(*order).limit(max_labelled), folder, "known")
    texts = docs.select("doc_id", "text")
    labelled = texts.join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("_id", "text", "_toxic")
    labelled = store(labelled, folder, "labelled")
    # copies of one text would make all its words look telling
    single = labelled.mapInArrow(_sketches, "_id long, sketch long").groupBy("sketch").agg(F.min("_id").alias("_id")).select("_id").distinct()
    single = store(single, folder, "single")
    labelled = labelled.join(F.broadcast(single), "_id")
    counts = labelled.mapInArrow(_count_terms, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    counts = store(counts, folder, "terms")
    total = counts.where("term = ''").first()  # stands for every labelled text
    numbers = _telling(counts.where("term != '' and clean + toxic > 2"), total.clean, total.toxic) if total else {}

    # the texts are read once; scores come from the terms found in them
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in keep)).alias("row"), "doc_id", "text")
    many = T.ArrayType(T.IntegerType())
    schema = T.StructType([rows.schema["row"]]).add("doc_id", T.LongType()).add("terms", many).add("times", many)
    found = store(rows.mapInArrow(lambda batches: _find_terms(batches, numbers), schema), folder, "found")
    seen = {x.term: x["count"] for x in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    everything = found.count()
    weights = {term: math.log(1 + everything / n) for term, n in seen.items()}
    drawn = known.join(F.broadcast(single), "_id").orderBy(*order).limit(max_examples)
    examples = found.select("doc_id", "terms", "times").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
    index = Index(sorted(examples.select("doc_id", "_toxic", "terms", "times").collect()), weights)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = T.StructType([rows.schema["row"]]).add("score", T.DoubleType()).add("evidence", T.ArrayType(T.LongType()))
    return found.select("row", "terms", "times").mapInArrow(lambda batches: _score(batches, shared.value), schema)


def _telling(counts: DataFrame, clean: int, toxic: int) -> dict[str, int]:
    """The terms that toxic texts have more often than chance brings about
    among so many terms, with their numbers."""
    everything = clean + toxic
    seen = F.col("clean") + F.col("toxic")
    part = lambda n, rate: F.when(n > 0, n * F.log(n / (seen * rate))).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), toxic / everything) + part(F.col("clean"), clean / everything)) if clean and toxic else F.lit(0.0)
    least = 2 * (math.log(max(counts.count(), 1)) + 3)
    best = counts.withColumn("ratio", ratio).where(F.col("ratio") > least).where(F.col("toxic") * clean > F.col("clean") * toxic)
    return {x.term: i for i, x in enumerate(best.orderBy(F.desc("ratio"), "term").select("term").collect())}


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash of all sketches of each text that has words."""
    for batch in slices(batches):
        keys, bounds = shingle_sets(batch.column("text"), 3)
        full = np.flatnonzero(np.diff(bounds))
        sketch = np.zeros(len(full), np.uint64)
        for turn in range(SKETCHES if len(full) else 0):
            sketch = mix(sketch + np.minimum.reduceat(mix(keys + np.uint64(turn)), bounds[full]))
        yield pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(full)), pa.array(sketch.view(np.int64))], names=["_id", "sketch"])


def _terms(word: str) -> list[str]:
    """A word's terms: itself, and its first 4 to 6 letters."""
    if not word.isalnum():
        word = re.sub(r"^\W+|\W+$", "", word)
    word = word.lower()
    return [word, *(f"{word[:n]}*" for n in (4, 5, 6) if len(word) >= n)] if word else []


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of every word the text it is in and its number; then the distinct words."""
    data, bounds = flat(column)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, bounds)
    codes, distinct = piece_dictionary(data[~SPACE[data]], ends - starts)
    return np.repeat(np.arange(len(column)), np.diff(first)), codes, distinct.cast(pa.large_string())


def _spread(text: np.ndarray, codes: np.ndarray, own: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all words one by one, each with its text. ``own`` lists the
    terms of each distinct word."""
    size = np.array([len(x) for x in own], np.int64)
    start = np.cumsum(size) - size
    every = np.array([x for terms in own for x in terms], np.int64)
    return np.repeat(text, size[codes]), every[ranges(start[codes], size[codes])]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic texts have each term; an empty one stands for
    every text."""
    for batch in slices(batches):
        names: dict[str, int] = {"": 0}
        text, codes, distinct = _words(batch.column("text"))
        own = [[names.setdefault(term, len(names)) for term in _terms(word)] for word in distinct.to_pylist()]
        text, term = _spread(text, codes, own)
        text, term = np.divmod(np.unique(np.append(text * len(names) + term, np.arange(batch.num_rows) * len(names))), len(names))
        toxic = batch.column("_toxic").to_numpy()[text]
        counts = [np.bincount(term[toxic == label], minlength=len(names)) for label in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(list(names), pa.string()), *map(pa.array, counts)], names=["term", "clean", "toxic"])


def _find_terms(batches: Iterator[pa.RecordBatch], numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The known terms of each text, and how often each occurs."""
    heads = pa.array({term[:4] for term in numbers}, pa.large_string())
    for batch in slices(batches):
        text, codes, distinct = _words(batch.column("text"))
        # most words can be told from all terms by their first letters; others
        # than ASCII letters may still change case or be marks to leave out
        head = pc.utf8_slice_codeunits(pc.utf8_ltrim(distinct, ASCII_MARKS), 0, 4)
        likely = pc.or_(pc.is_in(head, heads), pc.not_equal(pc.binary_length(head), pc.utf8_length(head).cast(pa.int64())))
        own: list[list[int]] = [[]] * len(distinct)
        at = np.flatnonzero(likely.to_numpy(zero_copy_only=False))
        for i, word in zip(at.tolist(), distinct.take(pa.array(at)).to_pylist()):
            own[i] = [numbers[term] for term in _terms(word) if term in numbers]
        text, term = _spread(text, codes, own)
        key, times = np.unique(text * (len(numbers) + 1) + term, return_counts=True)
        text, term = np.divmod(key, len(numbers) + 1)
        bounds = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, times)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id").cast(pa.int64()), *lists], names=["row", "doc_id", "terms", "times"])


def _vector(terms: list[int], times: list[int], weights: dict[int, float]) -> dict[int, float]:
    """The TF-IDF vector of length 1."""
    vector = {term: (1 + math.log(n)) * weights[term] for term, n in zip(terms, times)}
    length = math.sqrt(sum(x * x for x in vector.values()))
    return {term: x / length for term, x in vector.items()}


class Index:
    """An inverted index of the examples. Each term's postings lie in blocks of
    examples with the largest weight of each block."""

    def __init__(self, examples: list, weights: dict[int, float]):
        self.weights = weights
        totals = [sum(x._toxic == label for x in examples) for label in (0, 1)]
        found = [(x.doc_id, x._toxic, _vector(x.terms, x.times, weights)) for x in examples if x.terms]
        # like examples side by side, so that most blocks hold few terms
        found.sort(key=lambda x: (max(x[2], key=x[2].get), x[0]))
        self.ids = np.array([x[0] for x in found], np.int64)
        self.toxic = np.array([x[1] for x in found], float)
        # the rates over all examples, and over those without any term
        self.rate = totals[1] / max(1, sum(totals))
        rest = [n - m for n, m in zip(totals, [len(found) - self.toxic.sum(), self.toxic.sum()])]
        self.rest = float((rest[1] + self.rate) / (sum(rest) + 1)) if examples else 0.0
        self.postings: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        blocks = len(found) // BLOCK + 1
        self.most: dict[int, np.ndarray] = {}  # only of terms that some example has
        rows: dict[int, list[tuple[int, float]]] = {}
        for i, (_, _, vector) in enumerate(found):
            for term, weight in vector.items():
                rows.setdefault(term, []).append((i, weight))
        for term, posted in rows.items():
            at, weight = np.array([i for i, _ in posted], np.int64), np.array([w for _, w in posted])
            self.most[term] = np.zeros(blocks)
            np.maximum.at(self.most[term], at // BLOCK, weight)
            self.postings[term] = at, weight, np.searchsorted(at, np.arange(blocks + 1) * BLOCK)

    def nearest(self, vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines. Opens the blocks from
        the highest possible cosine down, until none can hold a nearer one. Of
        equally near examples, those in the blocks opened first count."""
        ids, cosines = np.zeros(0, np.int64), np.zeros(0)
        vector = {term: weight for term, weight in vector.items() if term in self.most}
        if not vector:
            return ids, cosines
        bound = np.array(list(vector.values())) @ np.array([self.most[term] for term in vector])
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(ids) == NEIGHBOURS and bound[block] <= cosines[-1] + 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in vector.items():
                at, weights, edges = self.postings[term]
                part = slice(edges[block], edges[block + 1])
                scores[at[part] - block * BLOCK] += weight * weights[part]
            hit = np.flatnonzero(scores)
            ids, cosines = np.append(ids, hit + block * BLOCK), np.append(cosines, scores[hit])
            best = np.lexsort((self.ids[ids], -cosines.round(12)))[:NEIGHBOURS]
            ids, cosines = ids[best], cosines[best]
        return ids, cosines


def _score(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    known: dict[tuple, tuple[float, list[int]]] = {}
    for batch in batches:
        scores, evidence = np.full(batch.num_rows, index.rest), [[]] * batch.num_rows
        terms, times = batch.column("terms"), batch.column("times")
        for i in np.flatnonzero(pc.list_value_length(terms).to_numpy()).tolist():
            vector = _vector(terms[i].as_py(), times[i].as_py(), index.weights)
            key = tuple(vector.items())
            if key not in known:
                ids, cosines = index.nearest(vector)
                votes = (cosines @ index.toxic[ids] + PRIOR_VOTES * index.rate) / (cosines.sum() + PRIOR_VOTES)
                known[key] = float(votes), index.ids[ids].tolist()
            scores[i], evidence[i] = known[key]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], names=["row", "score", "evidence"])
