"""Exact search for the vectors with the highest inner products, pruned by
segment statistics from coarse to fine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import release
from flowscope.session import work_dir

#: Components that a tile of vectors holds.
TILE = 1 << 20
#: Tiles whose bounds a task compares with a tile of queries.
PAGE = 4096
#: Segments of a vector at each resolution, coarse to fine.
SEGMENTS = (4, 16)
#: Largest component after scaling, so that inner products fit a long.
LARGEST = 1 << 25
#: A score that no pair of vectors has.
NONE = -(2.0**63)

FOUND = "query_id long, vec_id long, score long"


def search_vectors(vectors: DataFrame, is_query: Column, nearest: int = 20, scale: int = 64) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` picks,
    the ``nearest`` other rows with the highest inner product: (query_id, rank,
    vec_id, score). With fewer others, all of them. Equal scores go to the
    smaller vec_id.

    Components count as whole numbers, floor(``scale`` * x), and beyond 2^25
    as that. Vectors that are null, empty, or with a null or non-finite
    component take no part, nor do rows without a vec_id, which must be
    unique. Only vectors of equal length are compared. Other columns are
    ignored.

    A vector's segments are described by their mean and deviation. From these
    follows the least distance two vectors can have, and so the highest inner
    product. Vectors with like means lie in one tile of bounded size.

    1. Each query searches its own tile, which gives a score to beat.
    2. Bounds of whole tiles rule out those that hold nothing better.
    3. In the other tiles the segments of single vectors rule out most rows,
       and the rest are compared in full."""
    folder = work_dir(vectors.sparkSession, "vector-search")
    good = vectors.where("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf'))")
    whole = F.expr(f"transform(embedding, x -> cast(greatest(least(floor({int(scale)} * cast(x as double)), {LARGEST}), -{LARGEST}) as int))")
    rows = good.select("vec_id", F.size("embedding").alias("width"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    # the signs of the segment means bring like vectors together
    sums = "aggregate(slice(vector, s * ceil(width / 16) + 1, ceil(width / 16)), 0L, (a, x) -> a + x)"
    rows = rows.withColumn("place", F.expr(f"aggregate(sequence(0, 15), 0, (a, s) -> a * 2 + if({sums} > 0, 1, 0))"))
    stored = store(_tiled(store(rows, folder, "vectors"), "tile"), folder, "tiles")
    queries = stored.where("is_query").drop("is_query")

    near = queries.withColumn("least", F.lit(None).cast("double")).groupBy("width", "tile").cogroup(stored.groupBy("width", "tile"))
    near = store(near.applyInArrow(lambda asked, tile: _search(asked, tile, nearest), FOUND), folder, "near")
    beat = near.groupBy("query_id").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("_found"))
    beat = beat.select(F.col("query_id").alias("vec_id"), F.when(F.col("_found") >= nearest, F.col("least")).alias("least"))
    asked = store(_tiled(queries.withColumnRenamed("tile", "home").join(beat, "vec_id", "left"), "batch"), folder, "queries")

    bounds = stored.groupBy("width", "tile").applyInArrow(_bounds, "width int, tile int, low array<double>, high array<double>")
    bounds = store(bounds.withColumn("page", F.floor(F.col("tile") / PAGE)), folder, "bounds")
    # one row for every TILE components of the queries, and for every PAGE tiles
    batches = store(asked.select("width", "batch").distinct(), folder, "batches")
    pages = store(bounds.select("width", "page").distinct(), folder, "pages")
    task = F.struct("width", "batch", "page").alias("task")
    pairs = asked.join(F.broadcast(pages), "width").groupBy(task).cogroup(bounds.join(F.broadcast(batches), "width").groupBy(task))
    pairs = store(pairs.applyInArrow(_promising, "width int, batch int, tile int"), folder, "pairs")
    task = F.struct("width", "batch", "tile").alias("task")
    other = pairs.select(*(F.col(x).alias(x) for x in pairs.columns))  # Spark tells the two sides apart by this
    far = asked.join(pairs, ["width", "batch"]).where("tile != home").groupBy(task).cogroup(stored.join(other, ["width", "tile"]).groupBy(task))
    far = far.applyInArrow(lambda asked, tile: _search(asked, tile, nearest), FOUND)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.union(far).withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _tiled(rows: DataFrame, name: str) -> DataFrame:
    """Deal stored rows into tiles of about ``TILE`` components, each with
    vectors of one length and like segment means."""
    size = rows.agg(F.sum(F.col("width").cast("long"))).first()[0] or 0
    return rows.repartitionByRange(size // TILE + 1, "width", "place", "vec_id").withColumn(name, F.spark_partition_id())


def _vectors(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def _statistics(points: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled by the root of its length.
    The inner product of two vectors' statistics is never below that of the
    vectors themselves."""
    width = points.shape[1]
    starts = np.unique(np.arange(segments) * width // segments)
    length = np.diff(np.append(starts, width))
    total = np.add.reduceat(points, starts, axis=1)
    spread = np.add.reduceat(points * points, starts, axis=1) - total * total / length
    return np.hstack([total / np.sqrt(length), np.sqrt(np.maximum(0, spread))])


def _slack(one: np.ndarray, other: np.ndarray) -> float:
    """More than rounding can take from a bound."""
    return 0.5 + 1e-12 * float(np.abs(one).max() * np.abs(other).max() * one.shape[1])


def _bounds(table: pa.Table) -> pa.Table:
    found = _statistics(_vectors(table), SEGMENTS[-1])
    ends = [pa.array([x.tolist()]) for x in (found.min(axis=0), found.max(axis=0))]
    return pa.table({"width": table["width"][:1], "tile": table["tile"][:1], "low": ends[0], "high": ends[1]})


def _promising(asked: pa.Table, tiles: pa.Table) -> pa.Table:
    """The tiles that can hold a better result for one of the queries."""
    if not asked.num_rows or not tiles.num_rows:
        return pa.table({x: pa.array([], pa.int32()) for x in ("width", "batch", "tile")})
    own = _statistics(_vectors(asked), SEGMENTS[-1])
    low, high = (np.array(tiles[x].to_pylist()) for x in ("low", "high"))
    least = asked["least"].fill_null(NONE).to_numpy()
    home, number = asked["home"].to_numpy(), tiles["tile"].to_numpy()
    found = np.zeros(len(low), bool)
    for at in range(0, len(own), 1024):
        part = own[at : at + 1024]
        most = np.maximum(part, 0) @ high.T + np.minimum(part, 0) @ low.T + _slack(part, np.maximum(np.abs(low), np.abs(high)))
        found |= ((most >= least[at : at + 1024, None]) & (home[at : at + 1024, None] != number)).any(axis=0)
    tiles = tiles.filter(pa.array(found))
    return tiles.select(["width", "batch", "tile"])


def _search(asked: pa.Table, tile: pa.Table, nearest: int) -> pa.Table:
    """Each query's best rows of a tile, as far as they can reach ``least``."""
    release()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 3]
    if asked.num_rows and tile.num_rows:
        asked = asked.sort_by([("place", "ascending"), ("vec_id", "ascending")])
        own, ids = asked["vec_id"].to_numpy(), tile["vec_id"].to_numpy()
        queries, points = _vectors(asked), _vectors(tile)
        least = asked["least"].fill_null(NONE).to_numpy()
        levels = [(_statistics(queries, n), _statistics(points, n)) for n in SEGMENTS]
        slack = max(_slack(*x) for x in levels)
        if np.abs(queries).max() * np.abs(points).max() * queries.shape[1] >= 2.0**53:
            queries, points = queries.astype(np.int64), points.astype(np.int64)  # slower, but exact
        for at in range(0, len(own), 64):
            part = slice(at, at + 64)
            # the most promising rows set the score to beat
            most = levels[0][0][part] @ levels[0][1].T
            first = np.argpartition(-most, min(nearest, len(ids) - 1), axis=1)[:, : nearest + 1]
            scores = np.einsum("qd,qnd->qn", queries[part], points[first]).astype(np.float64)
            scores[ids[first] == own[part, None]] = NONE
            beat = least[part]
            if first.shape[1] > nearest:
                beat = np.maximum(beat, np.sort(scores, axis=1)[:, -nearest])
            alive = np.arange(len(ids))
            for ours, theirs in levels:
                most = ours[part] @ theirs[alive].T
                alive = alive[(most >= beat[:, None] - slack).any(axis=0)]
            scores = queries[part] @ points[alive].T
            for query, score, limit in zip(own[part].tolist(), scores, beat.tolist()):
                hit = np.flatnonzero((score >= limit - slack) & (ids[alive] != query))
                best = hit[np.lexsort((ids[alive][hit], -score[hit]))[:nearest]]
                found.append((np.full(len(best), query), ids[alive][best], score[best].astype(np.int64)))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, map(np.concatenate, zip(*found))))))
