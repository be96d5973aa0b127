"""Duration clusters: the bipartite edge list from flow durations to labels,
significant clusters, their sizes and overlaps, and the forward-byte outcomes
reached by joining cluster edges back to flows by label.

A cluster is the set of edges that share a left entity (a duration); it is a
group, not a connected component. ``overlap_components`` computes the
connected components separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.explore import number_rows
from flowscope.operators.graph import components
from flowscope.session import join_path, stored, work_dir

LEFT = "left_entity"
RIGHT = "right_entity"

# Number of salt buckets used to spread a hot join key over many tasks.
DEFAULT_SALTS = 16
# Most frequent entities that are joined where their rows are.
HOT_ENTITIES = 1000
# Children of a node in the tree of values, when medians are looked for.
FANOUT = 16
# Entities of one signature that are joined together, about.
GROUPED = 1000
# Parts in which groups of entities meet all values.
PARTS = 256
# Longest decimal text of a 64-bit integer, sign included.
MAX_LONG_DIGITS = 20


def build_edges(df: DataFrame, left: str = "flow_duration", right: str = "label") -> DataFrame:
    """One edge per row, duplicates kept; rows with a NULL end give no edge."""
    return df.filter(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.col(left).alias(LEFT), F.col(right).alias(RIGHT)
    )


def entity_counts(edges: DataFrame) -> DataFrame:
    """Edges per left entity, most frequent first, then entity ascending."""
    counts = edges.groupBy(LEFT).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc(LEFT))


def significant_entities(edges: DataFrame, min_count: int = 3) -> DataFrame:
    """Left entities with at least ``min_count`` edges, with their counts."""
    counts = edges.groupBy(LEFT).agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") >= min_count)


def threshold_edges(edges: DataFrame, min_count: int = 3) -> DataFrame:
    """Edges whose left entity is significant, matched exactly (a semi join).

    The edges of the ``HOT_ENTITIES`` most frequent entities stay in the tasks
    that read them, since a list of so few keys can be sent to all. Each other
    entity has less than a thousandth of the edges, so these can be shuffled
    without one task getting too many.
    """
    keys = significant_entities(edges, min_count)
    hot = F.broadcast(keys.orderBy(F.desc("count"), LEFT).limit(HOT_ENTITIES).select(LEFT))
    rest = edges.join(hot, LEFT, "left_anti").join(keys.select(LEFT), LEFT, "left_semi")
    return edges.join(hot, LEFT, "left_semi").unionByName(rest)


def _digit_substrings(line: Column, max_len: int) -> Column:
    """Every substring of at most ``max_len`` characters lying inside a run of
    digits and minus signs of ``line`` - the only places a decimal key can match."""
    return F.array_distinct(
        F.flatten(
            F.transform(
                F.regexp_extract_all(line, F.lit("[-0-9]+"), 0),
                lambda run: F.flatten(
                    F.transform(
                        F.sequence(F.lit(1), F.length(run)),
                        lambda i: F.transform(
                            F.sequence(F.lit(1), F.least(F.lit(max_len), F.length(run) - i + 1)),
                            lambda n: run.substr(i, n),
                        ),
                    )
                ),
            )
        )
    )


def threshold_edges_substring(edges: DataFrame, min_count: int = 3) -> DataFrame:
    """Edges whose line (left text, a tab, right text) contains the decimal text
    of any significant entity as a substring - the literal fixed-string match of
    a line-oriented tool. A superset of ``threshold_edges``.

    Instead of testing every edge against every key, each distinct line is
    exploded into its digit substrings (at most 20 characters long, the
    longest decimal text of a long) and equi-joined with the keys; matching
    lines are then semi-joined back to keep duplicates. Cost grows with the
    number of distinct lines, not lines x keys.
    """
    keys = significant_entities(edges, min_count).select(F.col(LEFT).cast("string").alias("_key"))
    lines = edges.select(LEFT, RIGHT).distinct()
    text = F.concat(F.col(LEFT).cast("string"), F.lit("\t"), F.col(RIGHT))
    subs = lines.select(LEFT, RIGHT, F.explode(_digit_substrings(text, MAX_LONG_DIGITS)).alias("_key"))
    matched = subs.join(keys, "_key", "left_semi").select(LEFT, RIGHT).distinct()
    return edges.join(matched, [LEFT, RIGHT], "left_semi")


def counted_edges(edges: DataFrame, min_count: int = 1) -> DataFrame:
    """(left_entity, right_entity, _n): distinct edges with their number, of left
    entities with at least ``min_count`` edges. Edges are counted before their
    entity is looked at, so a frequent one is never gathered."""
    pairs = edges.groupBy(LEFT, RIGHT).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.withColumn("_all", F.sum("_n").over(Window.partitionBy(LEFT))).filter(F.col("_all") >= min_count).drop("_all")


def cluster_sizes(thresholded: DataFrame) -> DataFrame:
    """(left entity, size): edges per left entity of a thresholded edge list."""
    return thresholded.groupBy(LEFT).agg(F.count(F.lit(1)).alias("size"))


def cluster_size_histogram(thresholded: DataFrame) -> DataFrame:
    """Number of clusters of each size."""
    return cluster_sizes(thresholded).groupBy("size").agg(F.count(F.lit(1)).alias("clusters"))


def graph_nodes(edges: DataFrame, min_count: int = 1) -> DataFrame:
    """Per node of the edge graph: side, node text, degree (edges) and
    neighbours (distinct nodes on the other side). Left entities with fewer than
    ``min_count`` edges are left out.

    Edges are first collapsed to distinct pairs with multiplicities, so both
    sides are plain aggregations (no count-distinct over raw edges)."""
    pairs = counted_edges(edges, min_count)
    left = pairs.groupBy(LEFT).agg(F.sum("_n").alias("degree"), F.count(F.lit(1)).alias("neighbours"))
    right = pairs.groupBy(RIGHT).agg(F.sum("_n").alias("degree"), F.count(F.lit(1)).alias("neighbours"))
    return left.select(
        F.lit("duration").alias("side"), F.col(LEFT).cast("string").alias("node"), "degree", "neighbours"
    ).unionByName(
        right.select(F.lit("label").alias("side"), F.col(RIGHT).alias("node"), "degree", "neighbours")
    ).select("side", "node", F.col("degree").cast("long"), F.col("neighbours").cast("long"))


def top_tokens(edges: DataFrame, k: int = 30, col: str = RIGHT, min_count: int = 1) -> DataFrame:
    """The ``k`` most frequent right entities: (token, count, rank), ranked by
    count descending then token ascending (binary order). Only edges of left
    entities with at least ``min_count`` edges count."""
    counts = edges.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if min_count > 1:
        counts = counted_edges(edges, min_count).groupBy(col).agg(F.sum("_n").alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(col)).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc(col))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_token_diff(thresholded: DataFrame, edges: DataFrame, k: int = 30, col: str = RIGHT) -> DataFrame:
    """Tokens in the thresholded top ``k`` but not in the overall top ``k``
    (set difference, planned as a left anti join)."""
    a = top_tokens(thresholded, k, col).select(col)
    b = top_tokens(edges, k, col).select(col)
    return a.join(b, col, "left_anti").distinct()


def label_purity(edges: DataFrame, min_count: int = 1) -> DataFrame:
    """Per left entity with at least ``min_count`` edges: ``edges``, ``labels``
    (distinct right entities), ``top_right`` (the right entity with the most
    edges, ties to the smallest in binary order) and ``top_share``, its share
    of the entity's edges.

    A share near 1 means the cluster is dominated by one label. Edges are
    counted per (left, right) first, and the top entry is the minimum of a
    (-count, right) struct - a plain aggregate, combined map-side, with no
    window over a possibly hot entity."""
    pairs = edges.groupBy(LEFT, RIGHT).agg(F.count(F.lit(1)).alias("_n"))
    top = F.min(F.struct((-F.col("_n")).alias("_k"), F.col(RIGHT).alias("_r")))
    per = pairs.groupBy(LEFT).agg(
        F.sum("_n").alias("edges"), F.count(F.lit(1)).alias("labels"), top.alias("_top")
    )
    return per.filter(F.col("edges") >= min_count).select(
        LEFT,
        F.col("edges").cast("long"),
        F.col("labels").cast("long"),
        F.col("_top._r").alias("top_right"),
        (-F.col("_top._k") / F.col("edges")).cast("double").alias("top_share"),
    )


def _salted_join(left: DataFrame, right: DataFrame, on: list[str], salts: int, spread: str, how: str = "inner") -> DataFrame:
    """Join on ``on``, spreading the left rows of each key over ``salts`` tasks
    by a hash of ``spread``, as one key may hold most of them. The right side is
    repeated once per salt, so it should be aggregated before."""
    left = left.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(salts)).cast("int"))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def edge_signatures(edges: DataFrame, min_count: int = 1) -> DataFrame:
    """(left_entity, _sig): each left entity's edge counts per right entity,
    as the JSON text of a sorted array of (right_entity, count) - an exact
    key that groups and joins as a plain string.

    Two entities with the same signature reach exactly the same multiset of
    values through the label join, so the join and its statistics only need
    computing once per distinct signature. The array holds one entry per
    distinct label of the entity (bounded by the label vocabulary).

    Entities with fewer than ``min_count`` edges are dropped, which applies
    the significance threshold to a raw edge list in the same pass: the
    edges are read once and pre-aggregated per (left, right) map-side."""
    w = edges.groupBy(LEFT, RIGHT).agg(F.count(F.lit(1)).alias("_w"))
    sig = F.to_json(F.array_sort(F.collect_list(F.struct(F.col(RIGHT).alias("k"), F.col("_w").alias("w")))))
    sigs = w.groupBy(LEFT).agg(sig.alias("_sig"), F.sum("_w").alias("_edges"))
    return sigs.filter(F.col("_edges") >= min_count).select(LEFT, "_sig")


def _signature_entries(signatures: DataFrame) -> DataFrame:
    """(_sig, _key, _w): the right entities of each distinct signature with
    their edge counts."""
    entries = F.explode(F.from_json("_sig", "array<struct<k:string,w:long>>")).alias("_e")
    return signatures.select("_sig").distinct().select("_sig", entries).select("_sig", F.col("_e.k").alias("_key"), F.col("_e.w").alias("_w"))


def _value_counts(flows: DataFrame, on: str, value: str) -> DataFrame:
    """(_key, _value, _c): rows per right entity and value, without NULLs."""
    rows = flows.filter(F.col(on).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(F.col(on).alias("_key"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_c"))


def join_outcomes(
    edges: DataFrame,
    flows: DataFrame,
    on: str = "label",
    value: str = "fwd_bytes",
    salts: int = DEFAULT_SALTS,
    min_count: int = 1,
) -> DataFrame:
    """One row per distinct (left entity, value) of the label join of the
    edges of entities with at least ``min_count`` edges, with ``pairs``, the
    number of pairings. The pairs sum to the join's size.

    The join of edges with flows is never materialised: pair counts are
    computed once per distinct edge signature and value. The result can be far
    larger than the input, so it is made where it is returned and never
    shuffled: the entities of a signature come in groups, each value comes with
    its counts per right entity, and all values meet every group."""
    sigs = edge_signatures(edges, min_count)
    sizes = sigs.groupBy("_sig").agg(F.ceil(F.count(F.lit(1)) / GROUPED).alias("_groups"))
    groups = _salted_join(sigs, sizes, ["_sig"], salts, LEFT).withColumn("_group", F.pmod(F.xxhash64(LEFT), F.col("_groups")))
    groups = groups.groupBy("_sig", "_group").agg(F.collect_list(LEFT).alias("_lefts"))
    part = F.pmod(F.xxhash64("_sig", "_group"), F.lit(PARTS)).cast("int")
    groups = groups.select(part.alias("_part"), F.from_json("_sig", "array<struct<k:string,w:long>>").alias("_entries"), "_lefts")
    counts = _value_counts(flows, on, value).groupBy("_value").agg(F.map_from_entries(F.collect_list(F.struct("_key", "_c"))).alias("_counts"))
    counts = counts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    reached = lambda sum_, e: sum_ + e["w"] * F.coalesce(F.try_element_at("_counts", e["k"]), F.lit(0).cast("long"))
    pairs = groups.join(counts, "_part").select("_lefts", "_value", F.aggregate("_entries", F.lit(0).cast("long"), reached).alias("pairs"))
    return pairs.filter(F.col("pairs") > 0).select(F.explode("_lefts").alias(LEFT), F.col("_value").alias(value), "pairs")


def _summarise(values: DataFrame, key: str, v: str, n: str) -> DataFrame:
    """Count, mean and exact median of ``v`` weighted by ``n`` per ``key``.

    Values are first collapsed to one row per (key, value). A running count
    in value order (a window sort, which spills to disk) gives each value the
    range of ranks it covers; the median is the mean of the values at the two
    middle ranks, so an even count averages the two middle values. Everything
    stays in built-in, code-generated expressions: no per-group hash map of
    values is ever held in memory.
    """
    dense = values.groupBy(key, v).agg(F.sum(n).alias("_n"))
    ordered = Window.partitionBy(key).orderBy(v).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dense.withColumn("_cum", F.sum("_n").over(ordered)).withColumn(
        "_tot", F.sum("_n").over(Window.partitionBy(key))
    )
    lower = F.floor((F.col("_tot") + 1) / 2)
    upper = F.floor(F.col("_tot") / 2) + 1
    stats = ranked.groupBy(key).agg(
        F.sum("_n").cast("long").alias("count"),
        (F.sum(F.col(v).cast("double") * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.min(F.when(F.col("_cum") >= lower, F.col(v))).cast("double").alias("_lo"),
        F.min(F.when(F.col("_cum") >= upper, F.col(v))).cast("double").alias("_hi"),
    )
    return stats.select(key, "count", "mean", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def cluster_outcomes(
    edges: DataFrame,
    flows: DataFrame,
    on: str = "label",
    value: str = "fwd_bytes",
    salts: int = DEFAULT_SALTS,
    min_count: int = 1,
) -> DataFrame:
    """Per left entity with at least ``min_count`` edges: count, mean and
    exact median of the values reached by the label join of its edges with
    flows. An entity that reaches no value has count 0 and no mean or median.

    Statistics are computed once per distinct edge signature. Count and mean
    follow from the totals of each label. The distinct values are numbered in
    their order and form a tree with ``FANOUT`` children a node; the middle
    ranks are looked up from its root down, one level at a time, and only nodes
    that hold one are opened. So no table of signatures and values is built,
    however many values there are."""
    folder = work_dir(flows.sparkSession, "cluster-outcomes")
    sigs = stored(edge_signatures(edges, min_count), join_path(folder, "signatures"))
    numbers = stored(sigs.select("_sig").distinct().withColumn("_id", F.monotonically_increasing_id()), join_path(folder, "numbers"))
    entries = _signature_entries(numbers).join(numbers, "_sig").select("_id", "_key", "_w")
    entries = stored(entries, join_path(folder, "entries"))
    values = stored(_value_counts(flows, on, value), join_path(folder, "values"))
    places = number_rows(values.select("_value").distinct().orderBy("_value"), "_place").select("_value", (F.col("_place") - 1).alias("_place"))
    places = stored(places, join_path(folder, "places"))
    placed = stored(values.join(places, "_value").select("_key", "_place", "_c"), join_path(folder, "placed"))

    totals = values.groupBy("_key").agg(F.sum("_c").alias("_c"), F.sum(F.col("_value").cast("double") * F.col("_c")).alias("_s"))
    stats = entries.join(totals, "_key").groupBy("_id").agg(F.sum(F.col("_w") * F.col("_c")).alias("count"), F.sum(F.col("_w") * F.col("_s")).alias("_s"))
    stats = stored(stats.select("_id", "count", (F.col("_s") / F.col("count")).alias("mean")), join_path(folder, "stats"))

    # an even count has two middle ranks
    ranks = F.explode(F.array_distinct(F.expr("array((count + 1) div 2, count div 2 + 1)")))
    sought = stats.select("_id", ranks.alias("_rank")).select("_id", "_rank", F.lit(0).cast("long").alias("_node"), F.col("_rank").alias("_rest"))
    size, depth = places.count(), 1
    while FANOUT**depth < size:
        depth += 1
    for level in reversed(range(depth)):
        below = placed.withColumn("_node", F.expr(f"_place div {FANOUT ** (level + 1)}")).join(sought.select("_node").distinct(), "_node", "left_semi")
        below = below.groupBy("_key", "_node", F.expr(f"_place div {FANOUT**level}").alias("_child")).agg(F.sum("_c").alias("_c"))
        counts = entries.join(sought, "_id").join(below, ["_key", "_node"])
        counts = counts.groupBy("_id", "_rank", "_rest", "_child").agg(F.sum(F.col("_w") * F.col("_c")).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy("_id", "_rank").orderBy("_child").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        counts = counts.withColumn("_before", upto - F.col("_n")).filter((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_n") >= F.col("_rest")))
        sought = counts.select("_id", "_rank", F.col("_child").alias("_node"), (F.col("_rest") - F.col("_before")).alias("_rest"))
        sought = stored(sought, join_path(folder, f"level-{level}"))
    medians = sought.join(places, F.col("_node") == F.col("_place")).groupBy("_id").agg(F.avg(F.col("_value").cast("double")).alias("median"))
    found = _salted_join(sigs, numbers.join(stats, "_id").join(medians, "_id"), ["_sig"], salts, LEFT, "left")
    return found.select(LEFT, F.coalesce("count", F.lit(0)).alias("count"), "mean", "median")


def own_outcomes(
    df: DataFrame, significant: DataFrame, left: str = "flow_duration", right: str = "label", value: str = "fwd_bytes"
) -> DataFrame:
    """Per significant left entity: count, mean and exact median of ``value``
    over its own rows (rows with a non-NULL right entity and value)."""
    rows = df.filter(F.col(left).isNotNull() & F.col(right).isNotNull() & F.col(value).isNotNull())
    rows = rows.select(F.col(left).alias(LEFT), F.col(value).alias("_value"), F.lit(1).alias("_n"))
    rows = rows.join(significant.select(LEFT), LEFT, "left_semi")
    return _summarise(rows, LEFT, "_value", "_n")


def overlap_components(thresholded: DataFrame) -> DataFrame:
    """Connected components of the bipartite edge graph.

    Returns one row per node: side ('duration' or 'label'), node text, and
    component, the smallest label text (binary order) in the node's
    component. Each duration links its labels to the smallest of them, and
    the components of these few links are found in a logarithmic number of
    passes; a duration belongs where its smallest label does.
    """
    folder = work_dir(thresholded.sparkSession, "overlap-components")
    pairs = stored(thresholded.select(LEFT, RIGHT).distinct(), join_path(folder, "pairs"))
    least = pairs.groupBy(LEFT).agg(F.min(RIGHT).alias("_least"))
    links = pairs.join(least, LEFT).select(F.col(RIGHT).alias("a"), F.col("_least").alias("b"))
    found = components(links, join_path(folder, "links")).withColumnRenamed("node", RIGHT)
    labels = pairs.select(RIGHT).distinct().join(found, RIGHT, "left")
    labels = stored(labels.select(RIGHT, F.coalesce("component", RIGHT).alias("component")), join_path(folder, "labels"))
    durations = least.join(labels, F.col("_least") == F.col(RIGHT))
    return durations.select(
        F.lit("duration").alias("side"), F.col(LEFT).cast("string").alias("node"), "component"
    ).unionByName(labels.select(F.lit("label").alias("side"), F.col(RIGHT).alias("node"), "component"))
