"""Classify report columns by their values, regardless of their headers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    concat,
    every,
    floor,
    length,
    lit,
    log2,
    mask,
    pmod,
    regexp_replace,
    try_element_at,
    when,
)

from rollbook.contract import NullTokens
from rollbook.functions.arrays import string_array_literal
from rollbook.operators.files import FileSet
from rollbook.settings import ARCHIVE_FOLDER, TOP_FOLDER
from rollbook.storage import materialize
from rollbook.workspace import Workspace

_MIN_VALUES = 5
_NUM_FEATURES = 1 << 13
# Lengths are bucketed on a log scale: short lengths get their own bucket, and similar long ones share one.
_LENGTH_BUCKETS_PER_DOUBLING = 12
# A value is in a column's vocabulary if it occurs more than once and in at least this fraction of rows.
_VOCABULARY_SHARE = 0.02
_SMOOTHING = 0.01


def recognize_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the matching contract column for each column of the top-level reports.

    A naive Bayes model is trained on the archived reports, using headers defined in the contract as
    labels, and saved under ``column_model``. Pass a saved model as ``model_path`` to score without
    training. A ``predicted_name`` that differs from ``column_name`` suggests a renamed or
    mislabelled column; the job report gives the accuracy per label, which shows how reliable that
    signal is. Columns with fewer than five values are excluded.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    folders = [TOP_FOLDER] if model_path else [TOP_FOLDER, ARCHIVE_FOLDER]
    examples = materialize(
        extract_column_features(
            workspace.drops().where(col("folder").isin(folders)), workspace.tokens
        )
    )
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        is_contract_column = array_contains(workspace.contract.raw_names(), col("name"))
        model = train(
            examples.where((col("folder") == ARCHIVE_FOLDER) & is_contract_column)
        )
        if model is not None:
            with workspace.output("column_model").new_version() as version:
                model.save(f"{version.folder}/model")

    predictions = materialize(
        predict(model, examples.where(col("folder") == TOP_FOLDER)).select(
            col("file_id").alias("drop_id"),
            "ordinal",
            col("name").alias("column_name"),
            "value_count",
            "predicted_name",
            "confidence",
        )
    )
    workspace.report(
        "recognize_columns",
        _compute_accuracy(predictions, model.stages[-1].getLabels() if model else []),
    )
    return predictions


def extract_column_features(drops: FileSet, null_tokens: NullTokens) -> DataFrame:
    """Return whole-file value counts and hashed features (``traits``), one row per column of each file.

    Malformed files and columns with too few values are excluded. Features cover value shapes and
    lengths, frequent values, fill rate and cardinality. Hashing bounds the number of features
    regardless of file size and keeps plaintext values out of the model.
    """
    files = drops.outlines().where(col("row_count") >= _MIN_VALUES)
    small_file_cells, large_file_cells = drops.gathered_cells(
        files, null_tokens, "row_count"
    )
    # Aggregate before the union to keep the partitioning that lets small files avoid another shuffle.
    return _aggregate_column_features(small_file_cells, files).unionByName(
        _aggregate_column_features(large_file_cells, files)
    )


def _aggregate_column_features(cells: DataFrame, files: DataFrame) -> DataFrame:
    value, count = col("value"), col("count")
    is_frequent = (count > 1) & (count >= col("row_count") * _VOCABULARY_SHARE)
    features = {
        "shape": _hash_feature("shape", _value_shape(value)),
        "length": _hash_feature(
            "length", floor(log2(length(value)) * _LENGTH_BUCKETS_PER_DOUBLING)
        ),
        "word": when(is_frequent, _hash_feature("word", value)),
    }
    column_features = (
        cells.groupBy("file_id", "row_count", "ordinal", "value")
        .count()
        .withColumns(features)
        .groupBy("file_id", "row_count", "ordinal")
        .agg(
            F.sum(count).alias("value_count"),
            F.count("*").alias("distinct_count"),
            concat(*map(collect_set, features)).alias("traits"),
        )
        .withColumn(
            "sound",
            every(col("ordinal").isNotNull()).over(Window.partitionBy("file_id")),
        )
        .where(col("sound") & (col("value_count") >= _MIN_VALUES))
        .select(
            "file_id",
            "ordinal",
            "value_count",
            "distinct_count",
            concat("traits", _bucket_fill_and_cardinality()).alias("traits"),
        )
    )
    features_with_headers = column_features.join(
        files.select("file_id", "folder", "names").hint("merge"), "file_id"
    )
    return features_with_headers.withColumn(
        "name", try_element_at("names", "ordinal")
    ).drop("names")


def train(examples: DataFrame) -> PipelineModel | None:
    """Train a classifier that predicts the contract column ``name`` from ``traits``; return ``None`` for empty input."""
    labels = sorted(row.name for row in examples.select("name").distinct().collect())
    if not labels:
        return None
    label_index = array_position(string_array_literal(labels), col("name")) - 1
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    classifier = NaiveBayes(smoothing=_SMOOTHING).fit(
        hashing_tf.transform(examples.withColumn("label", label_index))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_name", labels=labels
    )
    return PipelineModel([hashing_tf, classifier, label_converter])


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add ``predicted_name`` and its posterior probability as ``confidence``; both are null without a model."""
    if model is None:
        return examples.selectExpr(
            "*", "string(NULL) AS predicted_name", "double(NULL) AS confidence"
        )
    return model.transform(examples).withColumn(
        "confidence", array_max(vector_to_array("probability"))
    )


def _bucket_fill_and_cardinality() -> Column:
    """Bucket and hash a column's fill rate and distinct ratio. Two fill bucket widths reduce boundary effects."""
    fill_rate = col("value_count") / col("row_count")
    distinct_ratio = col("distinct_count") / col("value_count")
    scaled_ratios = {
        "fifths filled": fill_rate * 5,
        "eighths filled": fill_rate * 8,
        "variety": distinct_ratio * 4,
    }
    return array(
        *(
            _hash_feature(feature_type, floor(scaled_ratio))
            for feature_type, scaled_ratio in scaled_ratios.items()
        )
    )


def _value_shape(value: Column) -> Column:
    """Mask each digit as ``n``, each uppercase letter as ``X`` and each run of lowercase letters as ``x``."""
    return regexp_replace(mask(value), "xx+", "x")


def _hash_feature(feature_type: str, value: Column) -> Column:
    return pmod(F.hash(lit(feature_type), value), lit(_NUM_FEATURES))


def _compute_accuracy(predictions: DataFrame, labels: list[str]) -> DataFrame:
    """Compute the accuracy per label, plus the overall accuracy in a row with a null ``column_name``."""
    is_correct = (col("predicted_name") == col("column_name")).cast("int")
    labelled_predictions = predictions.where(
        col("column_name").isin(labels)
    ).withColumn("right", is_correct)
    return labelled_predictions.rollup("column_name").agg(
        F.count("*").alias("columns"), avg("right").alias("accuracy")
    )
