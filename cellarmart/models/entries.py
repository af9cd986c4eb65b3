"""Impute the missing values that exclude a wine from the mart, using its catalogue attributes.

Each model scores every applicable wine and holds out those whose id is a multiple of five.
``usage`` marks the holdout rows as ``'test'``, so accuracy can be evaluated directly from the output.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from cellarmart.models.prediction import clip_to_rating_scale
from cellarmart.models.traits import (
    collect_vocabulary,
    build_bounded_feature_stages,
    fit_until_converged,
    predict_ranked_labels,
    build_traits_column,
)
from cellarmart.operators.joins import skew_join
from cellarmart.plans.pairings import with_pairings
from cellarmart.workspace import materialize, materialize_with_metrics

HOLDOUT_MODULUS = 5
# Regularization strengths: each shrinks a coefficient or offset about as much as this many wines with no effect.
FEATURE_PENALTY = 20
LABEL_PENALTY = 2
WINERY_PENALTY = 4

_STYLE_COLUMNS = ("type", "elaborate", "grapes", "abv", "acidity", "country")


def _assign_split(has_label: Column, unlabeled_split: str) -> Column:
    is_holdout = col("wineid") % HOLDOUT_MODULUS == 0
    return (
        when(~has_label, unlabeled_split)
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("usage")
    )


def _filter_training_rows(entries: DataFrame) -> DataFrame:
    return entries.filter(col("usage") == "train")


def estimate_scores(wines: DataFrame, scores: DataFrame) -> DataFrame:
    """Return an ``estimate`` of every wine's score from a ridge regression on its traits plus a per-winery offset.

    The number of wineries grows with the catalogue, so their offsets are joined in rather than fitted as coefficients.
    """
    entries, metrics = materialize_with_metrics(
        wines.join(scores, "wineid", "left").select(
            "wineid",
            _assign_split(isnotnull("avg_rating"), "unrated"),
            "avg_rating",
            "wineryid",
            build_traits_column(*_STYLE_COLUMNS, "body", "regionid", "harmonize"),
        ),
        size=count_if(col("usage") == "train"),
    )
    predictions = entries.withColumn("prediction", lit(None).cast("double"))
    if metrics["size"]:
        estimator = LinearRegression(
            labelCol="avg_rating",
            regParam=FEATURE_PENALTY / metrics["size"],
            standardization=False,
            solver="l-bfgs",
        )
        model = fit_until_converged(
            build_bounded_feature_stages(_filter_training_rows(entries)),
            estimator,
            _filter_training_rows(entries),
        )
        predictions = model.transform(entries).select(
            *predictions.drop("traits").columns
        )
    smoothed_residual = F.sum(col("avg_rating") - col("prediction")) / (
        count("*") + WINERY_PENALTY
    )
    winery_offsets = (
        _filter_training_rows(predictions)
        .groupBy("wineryid")
        .agg(smoothed_residual.alias("winery_offset"))
    )
    estimate = clip_to_rating_scale(col("prediction") + zeroifnull("winery_offset"))
    with_offsets = skew_join(
        predictions, winery_offsets, "wineryid", "left", keys_from=entries
    )
    return with_offsets.select(
        "wineid", "usage", "avg_rating", estimate.alias("estimate")
    )


def predict_bodies(wines: DataFrame) -> DataFrame:
    """Return a ``predicted_body`` for every wine, based on its other attributes."""
    split = _assign_split(isnotnull("body"), "missing")
    entries = materialize(
        wines.select(
            "wineid", split, "body", build_traits_column(*_STYLE_COLUMNS, "harmonize")
        )
    )
    train_df = _filter_training_rows(entries).withColumnRenamed("body", "label")
    ranked = predict_ranked_labels(
        train_df, entries, collect_vocabulary(train_df.select("label")), LABEL_PENALTY
    )
    return ranked.select(
        "wineid", "usage", "body", get("likeliest", 0).alias("predicted_body")
    )


def suggest_pairings(wines: DataFrame, pictures: DataFrame, k: int = 3) -> DataFrame:
    """Rank the top ``k`` food pairings for each unpaired or holdout wine, among foods that have a picture."""
    split = _assign_split(size("pairings") > 0, "unpaired")
    traits = build_traits_column(*_STYLE_COLUMNS, "body")
    entries = materialize(
        with_pairings(wines, pictures).select("wineid", split, "pairings", traits)
    )
    train_df = _filter_training_rows(entries).select(
        "traits", explode("pairings").alias("label")
    )
    foods = collect_vocabulary(
        train_df.select("label").union(pictures.select("snacks"))
    )
    ranked = predict_ranked_labels(
        train_df, entries.filter(col("usage") != "train"), foods, LABEL_PENALTY
    )
    top_pairings = ranked.select(
        "wineid",
        "usage",
        posexplode(F.slice("likeliest", 1, k)).alias("position", "pairing"),
    )
    return top_pairings.withColumn("position", (col("position") + 1).cast("long"))
