"""Near-duplicate vectors: exact threshold pairs by dual traversal of cover
trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.tables import store
from flowscope.llm.texts import ranges
from flowscope.operators.graph import components
from flowscope.session import work_dir

#: Vectors of one label that a task holds of each side.
TILE = 8192
#: Covering radii of the tree's levels, each half the one above.
RADII = (1.0, 0.5, 0.25, 0.125)


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``cosine``:
    (vec_id, n_links, component_id, kept), one row per row of ``vectors``
    (vec_id, embedding, label). component_id is the smallest vec_id that links
    lead to, and only that vector is kept.

    A null, empty or zero vector, one with a null or non-finite component, and
    one without a label links with nothing. vec_id must be unique and not
    null. Vectors of different lengths never link. Other columns are ignored.

    Equal vectors become one with a count. Each label's vectors are dealt into
    tiles of bounded size, and a task compares two tiles, so a label with most
    of the rows is spread over many tasks."""
    folder = work_dir(vectors.sparkSession, "vector-links")
    good = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    rows = vectors.select("vec_id", "label", F.when(good, F.expr("transform(embedding, x -> x + 0.0f)")).alias("embedding"))
    size = F.size("embedding").alias("width")
    one = rows.where("embedding is not null").groupBy("label", size, "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    one = store(one, folder, "distinct")
    tiles = store(one.groupBy(F.col("label").alias("_l"), F.col("width").alias("_w")).agg(F.ceil(F.count("*") / TILE).alias("tiles")), folder, "tiles")
    dealt = one.join(tiles, (F.col("label") == F.col("_l")) & (F.col("width") == F.col("_w"))).withColumn("tile", F.pmod(F.xxhash64("first"), "tiles"))
    # tile t takes part in the tasks (t, u) for u >= t and (u, t) for u < t
    sent = dealt.select("label", "width", "first", "copies", "embedding", "tile", F.explode(F.expr("sequence(0L, tiles - 1)")).alias("other"))
    tasks = sent.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).groupBy("label", "width", "low", "high")
    found = store(tasks.applyInArrow(lambda table: _compare(table, cosine), "vec_id long, links long, root long"), folder, "found")
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), folder)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(roots, F.col("vec_id") == F.col("node"), "left")
    links = links.select(F.col("vec_id").alias("_v"), "links", "component")
    groups = one.join(links, F.col("first") == F.col("_v"), "left").select(
        F.col("label").alias("_l"), F.col("embedding").alias("_e"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, (F.col("label") == F.col("_l")) & (F.col("embedding") == F.col("_e")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nested levels of a cover tree, coarse to fine: each node's centre, its
    distance to the farthest point below it, and the bounds of its children in
    the next level. The last level holds the points themselves."""
    members, levels = [np.arange(len(points))], []
    for radius in RADII:
        nodes, counts = [], []
        for group in members:
            before = len(nodes)
            while len(group):  # the next centres, measured against all points left
                near = np.sqrt(np.maximum(0, 2 - 2 * (points[group[:256]] @ points[group].T))) <= radius
                free = np.ones(len(group), bool)
                for centre in range(len(near)):
                    if free[centre]:
                        own = near[centre] & free
                        own[centre] = False
                        nodes.append(np.append(group[centre], group[own]))
                        free[own] = free[centre] = False
                group = group[free]
            counts.append(len(nodes) - before)
        levels.append((members, np.append(0, np.cumsum(counts))))
        members = nodes
    order = np.concatenate(members)
    levels.append((members, np.append(0, np.cumsum([len(x) for x in members]))))
    levels.append(([order[i : i + 1] for i in range(len(order))], np.zeros(0, np.int64)))
    far = lambda x: float(np.sqrt(max(0.0, 2 - 2 * (points[x] @ points[x[0]]).min()))) if len(x) > 1 else 0.0
    return [(np.array([x[0] for x in nodes]), np.array([far(x) for x in nodes]), bounds) for nodes, bounds in levels]


def _pairs(left: list, right: list, a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of points with at least that cosine. A pair of nodes is opened
    unless its centres are farther apart than both covering radii allow."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    stack, found = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))], []
    while stack:
        level, x, y = stack.pop()
        (ca, ra, ba), (cb, rb, bb) = left[level], right[level]
        if len(x) > 1 << 16:
            stack += [(level, x[i : i + (1 << 16)], y[i : i + (1 << 16)]) for i in range(0, len(x), 1 << 16)]
            continue
        dot = np.einsum("ij,ij->i", a[ca[x]], b[cb[y]])
        if level == len(left) - 1:
            found.append((ca[x[dot >= cosine]], cb[y[dot >= cosine]]))
            continue
        open_ = np.sqrt(np.maximum(0, 2 - 2 * dot)) <= ra[x] + rb[y] + reach
        x, y = x[open_], y[open_]
        na, nb = np.diff(ba)[x], np.diff(bb)[y]
        few = na * nb <= 1 << 12
        if few.any():
            pair = np.repeat(np.flatnonzero(few), na[few])
            stack.append((level + 1, np.repeat(ranges(ba[x[few]], na[few]), nb[pair]), ranges(bb[y[pair]], nb[pair])))
        x, y = x[~few], y[~few]
        for i in np.unique(x):  # the children of one node against those of all its partners
            other = y[x == i]
            children = ranges(bb[other], np.diff(bb)[other])
            own = np.arange(ba[i], ba[i + 1])
            (na, fa, _), (nb, fb, _) = left[level + 1], right[level + 1]
            for part in np.array_split(own, len(own) * len(children) // (1 << 22) + 1):
                apart = np.sqrt(np.maximum(0, 2 - 2 * (a[na[part]] @ b[nb[children]].T)))
                p, q = np.nonzero(apart <= fa[part][:, None] + fb[children] + reach)
                if len(p):
                    stack.append((level + 1, part[p], children[q]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between two tiles, or within one: for each vector how many others
    it links with, and the smallest vector of its component."""
    table = table.sort_by("first").combine_chunks()
    first, copies, tile = (table[x].to_numpy() for x in ("first", "copies", "tile"))
    width = table["width"][0].as_py()
    points = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    points /= np.linalg.norm(points, axis=1)[:, None]
    low = np.flatnonzero(tile == tile.min())
    high = np.flatnonzero(tile == tile.max())
    whole = table["low"][0].as_py() == table["high"][0].as_py()
    if not whole and tile.min() == tile.max():
        return pa.table({x: pa.array([], pa.int64()) for x in ("vec_id", "links", "root")})
    tree = _tree(points[low])
    trees = tree, tree if whole else _tree(points[high])
    one, two = _pairs(*trees, points[low], points[high], cosine)
    one, two = low[one], high[two]
    if whole:
        one, two = one[one != two], two[one != two]
    else:
        one, two = np.append(one, two), np.append(two, one)
    links = np.bincount(one, copies[two], len(first)).astype(np.int64)
    root = np.arange(len(first))
    while True:
        new = root.copy()
        np.minimum.at(new, one, root[two])
        new = new[new]
        if (new == root).all():
            break
        root = new
    some = links > 0
    return pa.table({"vec_id": pa.array(first[some]), "links": pa.array(links[some]), "root": pa.array(first[root[some]])})
