"""How unusual rows are, measured by how rare each of their values is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions import finite_or_null, magnitude_band

#: Bands of values each time they double.
STEPS = 2
#: Band of values that are NULL, NaN or infinite.
MISSING = -(2**31)


def _bands(df: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """One row per row and feature: (keep, feature, band)."""
    bands = F.array(*(F.coalesce(magnitude_band(finite_or_null(c), STEPS), F.lit(MISSING)) for c in features))
    return df.select(*keep, F.posexplode(bands).alias("feature", "band"))


def learn_rarity(usual: DataFrame, features: Sequence[str]) -> DataFrame:
    """What is usual, as a small table (feature, band, cost): the cost of a value
    is the negative logarithm of the share of rows with a value in its band. The
    row without a band holds the cost of values never seen."""
    counts = _bands(usual, features).groupBy("feature", "band").agg(F.count("*").alias("_n"))
    totals = counts.groupBy("feature").agg((F.sum("_n") + F.count("*") + 1).alias("_all"))
    cost = lambda n: (F.log(F.col("_all").cast("double")) - F.log(n.cast("double"))).alias("cost")
    seen = counts.join(totals, "feature").select("feature", "band", cost(F.col("_n") + 1))
    return seen.unionByName(totals.select("feature", F.lit(None).cast("int").alias("band"), cost(F.lit(1))))


def rarity(df: DataFrame, model: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """(key, score): the costs of a row's values, added up. A higher score means
    a less usual row. ``key`` tells rows apart. With an empty model all scores
    are 0."""
    unseen = model.filter("band is null").select("feature", F.col("cost").alias("_unseen"))
    costs = _bands(df, features, key).join(model, ["feature", "band"], "left").join(unseen, "feature", "left")
    return costs.groupBy(key).agg(F.sum(F.coalesce("cost", "_unseen", F.lit(0.0))).alias("score"))
