"""Classifiers over flow features, trained with Spark MLlib, and a detector that
learns from benign flows alone.

Training data is each flow's latest delivery with a non-NULL label; the
target is the canonical label (or whether it is not BENIGN). Flows whose
flow_id is divisible by 5 are held out for scoring; all others train.
Features are the 78 exporter features (NULL, NaN and infinity as 0) plus the
flow start time, since attack classes occur in fixed time windows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import canonical_label, finite_or_zero
from flowscope.operators.rarity import learn_rarity, rarity
from flowscope.plans.common import flows, materialise, out, output_dir
from flowscope.plans.loads import merge_latest
from flowscope.schema import BENIGN, FEATURE_NAMES

HOLDOUT_MODULUS = 5
#: Most flows of a training task, about.
TASK_ROWS = 500_000
FEATURE_COLUMNS = [*FEATURE_NAMES, "start_seconds", "start_hour"]


def training_frame(records: DataFrame) -> DataFrame:
    """Latest delivery per flow with a label: flow_id, label_key, is_malicious,
    ``test`` flag and the numeric feature columns."""
    latest = merge_latest(None, records).filter(F.col("label").isNotNull())
    start = F.coalesce(F.unix_micros("flow_start"), F.lit(0)).cast("double") / 1e6
    cols = [finite_or_zero(c).alias(c) for c in FEATURE_NAMES]
    key = canonical_label("label")
    return latest.select(
        "flow_id",
        key.alias("label_key"),
        (key != "BENIGN").cast("double").alias("is_malicious"),
        (F.pmod(F.col("flow_id"), F.lit(HOLDOUT_MODULUS)) == 0).alias("test"),
        *cols,
        start.alias("start_seconds"),
        F.pmod(F.floor(start / 3600), F.lit(24)).cast("double").alias("start_hour"),
    )


def stored_frame(records: DataFrame, path: str) -> DataFrame:
    """``training_frame`` stored at ``path`` and read in few tasks of equal size.

    Each task sends its statistics of every tree node, so training in many small
    tasks costs far more than the flows themselves. The memory stays free for
    the flows that training keeps there."""
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // TASK_ROWS))
    return materialise(training_frame(records).repartition(tasks, "flow_id"), path).coalesce(tasks)


def _forest(label_col: str, trees: int, depth: int, seed: int) -> RandomForestClassifier:
    """An untrained forest. With node ids cached, a level of the trees does not send
    every flow through all the levels above it again."""
    return RandomForestClassifier(
        labelCol=label_col, featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed, maxBins=64, cacheNodeIds=True
    )


def train_malicious_model(train: DataFrame, trees: int = 60, depth: int = 12, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, _forest("is_malicious", trees, depth, seed)]).fit(train)


def train_class_model(train: DataFrame, trees: int = 60, depth: int = 14, seed: int = 7) -> PipelineModel:
    indexer = StringIndexer(inputCol="label_key", outputCol="_target", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
    forest = _forest("_target", trees, depth, seed)
    indexer_model = indexer.fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer_model.labels)
    model = Pipeline(stages=[assembler, forest]).fit(indexer_model.transform(train))
    return PipelineModel(stages=[indexer_model, *model.stages, to_label])


def malicious_flow_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a random forest on training flows, save it, and score held-out
    flows: prediction (0/1) and score, the predicted probability of malice."""
    base = output_dir(spark, "malicious_flow_classifier", out_dir)
    frame = stored_frame(flows(spark, data_dir), out(base, "features"))
    model = train_malicious_model(frame.filter(~F.col("test")))
    model.write().overwrite().save(out(base, "model"))
    scored = PipelineModel.load(out(base, "model")).transform(frame.filter("test"))
    return scored.select(
        "flow_id",
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("score"),
    )


def attack_class_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a multi-class random forest on training flows, save it, and
    predict the canonical label of held-out flows."""
    base = output_dir(spark, "attack_class_classifier", out_dir)
    frame = stored_frame(flows(spark, data_dir), out(base, "features"))
    model = train_class_model(frame.filter(~F.col("test")))
    model.write().overwrite().save(out(base, "model"))
    scored = PipelineModel.load(out(base, "model")).transform(frame.filter("test"))
    return scored.select("flow_id", "predicted_label")


def unseen_attack_detector(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from benign training flows alone which feature values are usual,
    save that as the table ``model``, and score how far held-out flows depart
    from it. Attacks have no part in the model, so unknown kinds score high too."""
    base = output_dir(spark, "unseen_attack_detector", out_dir)
    latest = merge_latest(None, flows(spark, data_dir)).filter(F.col("label").isNotNull())
    test = F.pmod(F.col("flow_id"), F.lit(HOLDOUT_MODULUS)) == 0
    benign = latest.filter(~test & (canonical_label("label") == BENIGN))
    model = materialise(learn_rarity(benign, FEATURE_NAMES), out(base, "model"))
    return rarity(latest.filter(test), model, FEATURE_NAMES, "flow_id")
