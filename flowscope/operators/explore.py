"""Exploration operators: shapes, frequency tables, top-k, previews, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count`` of the input."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def _tie_order(col: str, ties: str) -> list[Column]:
    """Order of equal counts: typed ascending, or the value's text ascending or
    descending (NULL, written as empty text, sorts as the empty string)."""
    if ties == "asc":
        return [F.asc_nulls_last(col)]
    text = F.coalesce(F.col(col).cast("string"), F.lit(""))
    if ties == "text_asc":
        return [text.asc()]
    if ties == "text_desc":
        return [text.desc()]
    raise ValueError(f"unknown tie order: {ties}")


def value_counts(df: DataFrame, col: str, ties: str = "asc", count_col: str = "count") -> DataFrame:
    """Frequency table of ``col``: one row per value (NULL is a value), most
    frequent first. Partial aggregation keeps hot values cheap to shuffle."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.desc(count_col), *_tie_order(col, ties))


def top_values(df: DataFrame, col: str, k: int = 10, ties: str = "asc") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with counts (a top-k sort)."""
    return value_counts(df, col, ties).limit(k)


def ranked_top(df: DataFrame, col: str, k: int = 20, rank_col: str = "rank") -> DataFrame:
    """Rank values by count descending, then value ascending; keep ranks up to ``k``.

    The value breaks ties, so ranks are unique. Only the first ``k`` rows reach
    the ranking window, so it never sees more than ``k`` rows.
    """
    top = value_counts(df, col, "asc").limit(k)
    w = Window.orderBy(F.desc("count"), F.asc_nulls_last(col))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int")).orderBy(rank_col)


def distinct_pairs(df: DataFrame, cols: Sequence[str], as_text: bool = True) -> DataFrame:
    """Distinct combinations of ``cols`` (NULLs are values), ordered as the text
    'a,b' in binary order with NULL written as empty text."""
    out = df.select(*cols).distinct()
    if as_text:
        key = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        out = out.orderBy(key, *cols)
    return out


def skinny_table(df: DataFrame, cols: Sequence[str], as_text: bool = True) -> DataFrame:
    """Project ``cols`` keeping duplicates, sorted by their text, NULLs first."""
    out = df.select(*cols)
    if as_text:
        return out.orderBy(*[F.asc_nulls_first(F.col(c).cast("string")) for c in cols])
    return out.orderBy(*cols)


def head_rows(df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    out = df.orderBy(*[F.asc(c) for c in order_by]).limit(n)
    return out.select(*cols) if cols else out


def tail_rows(df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Last ``n`` rows in ``order_by`` order, returned in ascending order."""
    last = df.orderBy(*[F.desc(c) for c in order_by]).limit(n)
    out = last.orderBy(*[F.asc(c) for c in order_by])
    return out.select(*cols) if cols else out


# Uniform doubles in (0, 1) are built from the low 53 bits of a 64-bit hash.
_TWO_53 = 2**53


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42, key: Sequence[str] = ("flow_id", "ingested_at")) -> DataFrame:
    """A seeded uniform sample of ``min(n, rows)`` rows without replacement.

    Rows are identified by ``key``; rows equal in ``key`` are copies. In
    effect every copy draws an independent uniform ticket and the ``n``
    lowest tickets win, which makes every subset of size ``n`` equally
    likely. A key with ``c`` copies never materialises ``c`` tickets: only its
    ``min(c, n)`` lowest ones can win, and they are generated directly as
    order statistics - the survival ``1 - u_k`` of the k-th lowest of ``c``
    uniforms is the product of ``v_i ** (1 / (c - i + 1))`` for i <= k, a
    running sum of logarithms over at most ``n`` rows per key. The ``v_i``
    come from ``xxhash64(seed, key, i)``, so the draw depends only on the seed
    and the data, never on partitioning. Only narrow key columns are
    shuffled; full rows are fetched for at most ``n`` winning keys, a set
    whose size is bounded by ``n`` and therefore safe to broadcast.
    """
    key = list(key)
    copies = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    def step(j: Column) -> Column:
        h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key], j)
        return F.log((F.pmod(h, F.lit(_TWO_53)).cast("double") + 0.5) / float(_TWO_53)) / (F.col("_copies") - j + 1).cast("double")

    # A key's first ticket is its lowest, so every winner is among the keys with
    # the n lowest first tickets. Each task keeps its n lowest, then they merge.
    first = copies.withColumn("_rank", -F.expm1(step(F.lit(1).cast("long"))))
    able = first.orderBy("_rank", *key).limit(n).drop("_rank")
    tickets = able.withColumn("_j", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("_copies"), F.lit(n)))))
    running = Window.partitionBy(*key).orderBy("_j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tickets.withColumn("_rank", -F.expm1(F.sum(step(F.col("_j"))).over(running)))
    winners = ranked.orderBy("_rank", *key, "_j").limit(n)
    chosen = winners.groupBy(*key).agg(F.count(F.lit(1)).alias("_take"))
    chosen = chosen.select(*[F.col(c).alias(f"_k_{c}") for c in key], "_take")
    # Null-safe key equality: a key with a NULL part still identifies its copies.
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in key]
    one_row = df.join(F.broadcast(chosen), cond, "left_semi").dropDuplicates(key)
    picked = one_row.join(F.broadcast(chosen), cond, "inner")
    return picked.select(
        *[F.col(c) for c in df.columns], F.explode(F.sequence(F.lit(1), F.col("_take"))).alias("_copy")
    ).drop("_copy")


def sort_rows(df: DataFrame, keys: Sequence[str], as_text: bool = False) -> DataFrame:
    """Full sort on ``keys``, by their text (binary order) or by value."""
    if as_text:
        return df.orderBy(*[F.col(k).cast("string") for k in keys])
    return df.orderBy(*keys)


def number_rows(sorted_df: DataFrame, position_col: str = "position") -> DataFrame:
    """Number the rows of an already sorted DataFrame 1, 2, ... in their order.

    This is a distributed row index: each partition's rows are counted, a
    running offset per partition is computed over one row per partition, and
    every row gets ``offset + index within partition``. No single task sees
    all rows. The input is checkpointed first so that both passes read the
    same partitions.
    """
    from flowscope.session import cut_lineage

    stable = cut_lineage(sorted_df)
    with_ids = stable.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    per_part = with_ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_first", "_offset")
    numbered = with_ids.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        position_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    ).drop("_pid", "_mid", "_first", "_offset")
