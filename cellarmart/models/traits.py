"""Encode catalogue entries as categorical traits such as ``type=Red``, and train models on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    lit,
    rint,
    sort_array,
    struct,
    zip_with,
)

from cellarmart.functions.constants import constant_array
from cellarmart.functions.lists import prefix_items
from cellarmart.schemas import LIST_COLUMNS
from cellarmart.workspace import materialize_with_metrics

# Maximum traits with a dedicated feature. Rarer ones are hashed into as many extra features, so none is dropped.
OWN_FEATURES = 1 << 14
# Classifiers with many labels use fewer features to stay within this coefficient limit.
MAX_COEFFICIENTS = 1 << 22
# Maximum cardinality of a label column. Exceeding it fails the job, as does a fit that does not converge.
MAX_VALUES = 1 << 16
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-4


def build_traits_column(*columns: str) -> Column:
    """Build the ``traits`` array: one trait per scalar column (null is its own category) and one per list item."""

    def encode_column(name: str) -> Column:
        if name in LIST_COLUMNS:
            return prefix_items(name)
        value = rint(col(name) * 2) / 2 if name == "abv" else col(name)
        return array(concat_ws("=", lit(name), value.cast("string")))

    return concat(*map(encode_column, columns)).alias("traits")


def _most_frequent_values(values: DataFrame, count: int) -> list[str]:
    """Return the ``count`` most frequent values, breaking ties by value to keep training deterministic."""
    value_counts = values.toDF("value").groupBy("value").count()
    return [
        row.value for row in value_counts.orderBy(desc("count"), "value").take(count)
    ]


def collect_vocabulary(values: DataFrame) -> list[str]:
    """Collect the distinct values of a single-column DataFrame, most frequent first."""
    vocabulary = _most_frequent_values(values, MAX_VALUES + 1)
    if len(vocabulary) > MAX_VALUES:
        raise ValueError(
            f"{values.columns[0]} has over {MAX_VALUES} values, too many to model one by one"
        )
    return vocabulary


def build_multi_hot_stages(
    vocabulary: Sequence[str], features: str = "features"
) -> list[Transformer]:
    """Build the pipeline stage that multi-hot encodes the ``traits`` array over ``vocabulary``."""
    return [
        CountVectorizerModel.from_vocabulary(
            vocabulary, "traits", features, binary=True
        )
    ]


def build_bounded_feature_stages(
    training: DataFrame, labels: int = 1
) -> list[Transformer]:
    """Build the pipeline stages that encode ``traits`` of any cardinality as a vector of bounded length."""
    num_features = min(OWN_FEATURES, MAX_COEFFICIENTS // (2 * labels))
    vocabulary = _most_frequent_values(training.select(explode("traits")), num_features)
    if len(vocabulary) < num_features:
        return build_multi_hot_stages(vocabulary)
    return [
        *build_multi_hot_stages(vocabulary, "common_features"),
        StopWordsRemover(
            inputCol="traits",
            outputCol="rare_traits",
            stopWords=vocabulary,
            caseSensitive=True,
        ),
        HashingTF(
            inputCol="rare_traits", outputCol="rare_features", numFeatures=num_features
        ),
        VectorAssembler(
            inputCols=["common_features", "rare_features"], outputCol="features"
        ),
    ]


def fit_until_converged(
    features: Sequence[Transformer], estimator: Estimator, training: DataFrame
) -> PipelineModel:
    """Fit a pipeline of the ``features`` stages and ``estimator``; raise unless it converges within ``TOLERANCE``."""
    model = Pipeline(
        stages=[*features, estimator.setMaxIter(MAX_ITERATIONS).setTol(TOLERANCE)]
    ).fit(training)
    summary = model.stages[-1].summary
    if (
        summary.numIter if isinstance(estimator, KMeans) else summary.totalIterations
    ) >= MAX_ITERATIONS:
        raise RuntimeError(
            f"{type(estimator).__name__} did not converge in {MAX_ITERATIONS} iterations"
        )
    return model


def predict_ranked_labels(
    training: DataFrame, df: DataFrame, labels: Sequence[str], penalty: float
) -> DataFrame:
    """Add ``likeliest``, an array of all ``labels`` from most to least likely given a row's ``traits``.

    Fits a softmax regression on the (``traits``, ``label``) rows of ``training``. ``labels`` must list every training
    label in order of frequency, which is also the fallback ranking when there are fewer than two classes to learn.
    """
    label_array = constant_array(labels, "string")
    indexed = training.select(
        "traits", (array_position(label_array, col("label")) - 1).alias("label")
    )
    weighted, metrics = materialize_with_metrics(
        indexed.groupBy("traits", "label")
        .count()
        .sortWithinPartitions("traits", "label"),
        size=F.sum("count"),
        last_label=F.max("label"),
    )
    if not metrics["last_label"]:
        return df.withColumn("likeliest", label_array)
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="count",
        regParam=penalty / metrics["size"],
        standardization=False,
    )
    # Labels absent from the training data fall past the end of the probability vector, so they default to zero.
    sort_keys = zip_with(
        vector_to_array("probability"),
        label_array,
        lambda probability, label: struct(
            -coalesce(probability, lit(0.0)), label.alias("label")
        ),
    )
    scored = fit_until_converged(
        build_bounded_feature_stages(weighted, len(labels)), estimator, weighted
    ).transform(df)
    return scored.select(*df.columns, sort_array(sort_keys)["label"].alias("likeliest"))
