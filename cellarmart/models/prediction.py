"""Rating prediction from the user offset, the wine offset and the user's preference for the wine type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from cellarmart.models.offsets import fit_offsets
from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.joins import skew_join
from cellarmart.workspace import materialize

LOWEST_RATING = 1.0
MIDDLE_RATING = 3.0
HIGHEST_RATING = 5.0
# Regularisation: each estimate is shrunk as if it had this many extra ratings with zero effect.
OFFSET_PENALTY = 2
PREFERENCE_PENALTY = 8


def clip_to_rating_scale(estimate: Column) -> Column:
    """Clip the estimate to the rating scale, using the midpoint if it is null."""
    return least(
        greatest(coalesce(estimate, lit(MIDDLE_RATING)), lit(LOWEST_RATING)),
        lit(HIGHEST_RATING),
    )


def predict_ratings(
    training: DataFrame, pairs: DataFrame, wines: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Add a ``prediction`` to each (``userid``, ``wineid``) row of ``pairs``, including those unseen in training.

    Fitting continues until every wine offset is within ``tolerance`` of its optimum. That is a proven worst-case
    bound; the typical error is far smaller and negligible compared with rating noise.
    """
    model = fit_offsets(training, OFFSET_PENALTY, tolerance)
    wine_types = wines.select("wineid", "type")
    residuals = materialize(
        skew_join(
            model.unexplained(), wine_types, "wineid", "left", keys_from=model.cells
        )
        .groupBy("userid", "type")
        .agg(F.sum("n").alias("n"), F.sum("rest").alias("rest"))
    )
    user_offsets = residuals.groupBy("userid").agg(
        (F.sum("rest") / (F.sum("n") + OFFSET_PENALTY)).alias("user_offset")
    )
    catalogue = model.wines.select("wineid", "wine_offset").join(
        wine_types, "wineid", "full"
    )

    joined = skew_join(pairs, catalogue, "wineid", "left")
    joined = skew_join(
        joined, filter_not_null(residuals, "type"), ["userid", "type"], "left"
    )
    joined = skew_join(joined, user_offsets, "userid", "left", keys_from=pairs)
    joined = joined.fillna(0, ["wine_offset", "user_offset", "n", "rest"])
    type_preference = (col("rest") - col("n") * col("user_offset")) / (
        col("n") + PREFERENCE_PENALTY
    )
    estimate = col("wine_offset") + col("user_offset") + type_preference + model.mean
    return joined.select(
        *pairs.columns, clip_to_rating_scale(estimate).alias("prediction")
    )
