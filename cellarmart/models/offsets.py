"""Baseline rating model: global mean plus a user offset (bias) plus a wine offset.

The offsets minimise the squared error with L2 regularisation of strength ``penalty``. Given the wine
offsets, each user offset has a closed form. That leaves one linear system over the wines, which the
preconditioned conjugate gradient method solves in a few iterations. Its vectors are columns of a DataFrame
with one row per wine, and only three scalars per iteration are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from cellarmart.operators.constraints import filter_not_null
from cellarmart.operators.gram import block_count, gram_product, in_blocks
from cellarmart.operators.joins import (
    build_hot_key_predicate,
    repartition_by_size,
    repeated_join,
    skew_join,
)
from cellarmart.plans.scores import aggregate_user_wine_ratings
from cellarmart.workspace import materialize, materialize_with_metrics

MAX_ITERATIONS = 500

_USER_CELL_COLUMNS = ("wineid", "n", "total", "user_n", "user_total")


@dataclass(frozen=True)
class OffsetModel:
    """A fitted offset model. ``cells`` holds the rating count ``n`` and sum ``total`` per user and wine."""

    mean: float | None
    cells: DataFrame
    wines: DataFrame

    def unexplained(self) -> DataFrame:
        """Return ``cells`` with ``rest``, the residual total after subtracting the global mean and wine offset."""
        cells = skew_join(
            self.cells, self.wines.select("wineid", "wine_offset"), "wineid"
        )
        return cells.withColumn(
            "rest", col("total") - col("n") * (col("wine_offset") + self.mean)
        )


@dataclass(frozen=True)
class _UserGroup:
    """The ``cells`` of a subset of users, with the per-user aggregates ``user_n`` and ``user_total``.

    ``coupling`` multiplies a per-wine ``value`` by these users' wine-to-wine coupling matrix and returns ``coupled``.
    """

    cells: DataFrame
    coupling: Callable[[DataFrame], DataFrame]


@contextmanager
def _regular_user_groups(
    cells: DataFrame, blocks: int, penalty: float
) -> Iterator[_UserGroup]:
    """Yield the group of users whose cells fit in one task. The partitioning is reused across iterations."""
    matrix = cells.select(
        col("userid").alias("owner"),
        col("wineid").cast("long").alias("item"),
        "n",
        "total",
    )
    with in_blocks(matrix.withColumnRenamed("n", "weight"), blocks) as blocked:
        window = Window.partitionBy("block", "owner")
        wineid = col("item").cast(cells.schema["wineid"].dataType)
        with_totals = blocked.select(
            wineid,
            "weight",
            "total",
            F.sum("weight").over(window),
            F.sum("total").over(window),
        )
        with gram_product(blocked, blocks, penalty) as multiply:

            def apply_coupling(values: DataFrame) -> DataFrame:
                coupled = multiply(
                    values.select(col("wineid").cast("long").alias("item"), "value")
                )
                return coupled.select(wineid, "product").toDF("wineid", "coupled")

            yield _UserGroup(with_totals.toDF(*_USER_CELL_COLUMNS), apply_coupling)


@contextmanager
def _skewed_user_groups(cells: DataFrame, penalty: float) -> Iterator[_UserGroup]:
    """Yield the few users too large for one task. Cells stay partitioned by wine, and per-user sums are broadcast."""
    n = col("n")
    user_aggs = [F.sum("n").alias("user_n"), F.sum("total").alias("user_total")]
    with_totals = cells.join(
        broadcast(cells.groupBy("userid").agg(*user_aggs)), "userid"
    )
    with repeated_join(cells, "wineid") as join_cells:

        def apply_coupling(values: DataFrame) -> DataFrame:
            joined = join_cells(values)
            shifts = joined.groupBy("userid").agg(
                (F.sum(n * col("value")) / (F.sum(n) + penalty)).alias("shift")
            )
            with_shifts = joined.join(broadcast(shifts), "userid")
            return with_shifts.groupBy("wineid").agg(
                F.sum(n * col("shift")).alias("coupled")
            )

        yield _UserGroup(with_totals.select(*_USER_CELL_COLUMNS), apply_coupling)


def fit_offsets(ratings: DataFrame, penalty: float, tolerance: float) -> OffsetModel:
    """Fit the model until every ``wine_offset`` is guaranteed to be within ``tolerance`` of the optimum."""
    cells = aggregate_user_wine_ratings(
        repartition_by_size(
            filter_not_null(ratings, "userid", "wineid", "rating"), "userid", "wineid"
        )
    ).drop("liked")
    cells, metrics = materialize_with_metrics(
        cells, mean=F.sum("total") / F.sum("n"), size=count("*")
    )
    n, penalty = col("n"), float(penalty)
    regularized_count = F.sum(n) + penalty
    centered_total = F.sum(col("total") - n * metrics["mean"])
    is_hot = build_hot_key_predicate(cells, "userid")
    blocks = block_count(cells, metrics["size"])

    with ExitStack() as stack:
        user_groups = [
            stack.enter_context(
                _regular_user_groups(
                    cells if is_hot is None else cells.filter(~is_hot), blocks, penalty
                )
            )
        ]
        if is_hot is not None:
            user_groups.append(
                stack.enter_context(_skewed_user_groups(cells.filter(is_hot), penalty))
            )

        def apply_coupling(wines: DataFrame, value: Column) -> DataFrame:
            """Multiply a per-wine ``value`` by the wine-to-wine coupling matrix, summed over the user groups."""
            values = wines.select("wineid", value.alias("value"))
            partial_products = reduce(
                DataFrame.union, (group.coupling(values) for group in user_groups)
            )
            return partial_products.groupBy("wineid").agg(
                F.sum("coupled").alias("coupled")
            )

        user_n = col("user_n")
        user_offset = (col("user_total") - user_n * metrics["mean"]) / (
            user_n + penalty
        )
        all_cells = reduce(DataFrame.union, (group.cells for group in user_groups))
        system = (
            all_cells.withColumns(
                {"offset": user_offset, "give": 1 / (user_n + penalty)}
            )
            .groupBy("wineid")
            .agg(
                F.sum(n).alias("rating_count"),
                (F.sum("total") / F.sum(n)).alias("mean_rating"),
                regularized_count.alias("stiffness"),
                (regularized_count - F.sum(col("give") * n * n)).alias("diagonal"),
                (penalty * (1 + F.sum(col("give") * n))).alias("row_sum"),
                (centered_total - F.sum(n * col("offset"))).alias("residual"),
            )
        )
        wines = _solve_conjugate_gradient(
            materialize(system), apply_coupling, tolerance
        )
    return OffsetModel(
        metrics["mean"],
        cells,
        wines.select("wineid", "rating_count", "mean_rating", "wine_offset"),
    )


def _solve_conjugate_gradient(
    state: DataFrame,
    apply_coupling: Callable[[DataFrame, Column], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve with the Chronopoulos and Gear (1989) variant, which computes both dot products in one pass.

    The matrix is diagonally dominant, so the largest ratio of absolute residual to row sum bounds every error.
    """
    residual = col("residual")
    product = col("product")
    preconditioned = residual / col("diagonal")
    state = state.withColumns(
        dict.fromkeys(("wine_offset", "direction", "effect"), lit(0.0))
    )
    prev_rho, alpha = 0.0, 1.0
    for _ in range(MAX_ITERATIONS):
        with_coupling = state.join(apply_coupling(state, preconditioned), "wineid")
        state, metrics = materialize_with_metrics(
            with_coupling.withColumn(
                "product", col("stiffness") * preconditioned - col("coupled")
            ).drop("coupled"),
            size=F.sum(residual * preconditioned),
            curvature=F.sum(product * preconditioned),
            error=F.max(F.abs(residual) / col("row_sum")),
        )
        if not metrics["size"]:
            return state
        beta = metrics["size"] / prev_rho if prev_rho else 0.0
        alpha = metrics["size"] / (
            metrics["curvature"] - beta * metrics["size"] / alpha
        )
        prev_rho = metrics["size"]
        state = state.withColumns(
            {
                "direction": preconditioned + beta * col("direction"),
                "effect": product + beta * col("effect"),
            }
        ).withColumns(
            {
                "wine_offset": col("wine_offset") + alpha * col("direction"),
                "residual": residual - alpha * col("effect"),
            }
        )
        if not metrics["error"] > tolerance:
            return state
    raise ArithmeticError(f"the offsets did not settle within {MAX_ITERATIONS} passes")


def debias_ratings(
    ratings: DataFrame, penalty: float = 10, tolerance: float = 1e-6
) -> DataFrame:
    """Return each wine's raw mean rating and its rating adjusted for user bias."""
    model = fit_offsets(ratings, penalty, tolerance)
    return model.wines.withColumn(
        "adjusted_rating", col("wine_offset") + model.mean
    ).drop("wine_offset")
