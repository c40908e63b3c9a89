"""Locally weighted quadratic regression (LOESS; Cleveland and Devlin, 1988) with a confidence band."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt, try_divide, when

# A quadratic needs three points with nonzero weight, and two more can tie for farthest and get zero weight.
_MIN_NEIGHBORS = 5


def loess(
    points_df: DataFrame, span: float = 0.75, grid_size: int = 80, level: float = 0.95
) -> DataFrame:
    """Smooth an aggregated series with columns `x` and `y`. The `x` values must be unique.

    Returns `grid_no`, `x`, `fit`, `se`, `lo` and `hi` at `grid_size` evenly spaced points over the range of `x`,
    or no rows if the series is too short. Each local fit applies tricube distance weights to the nearest `span`
    fraction of the points. The residual variance is estimated from fits at the observed points.

    The cost is quadratic in the number of points, so use this as the last step after an aggregation, such as
    yearly means.
    """
    weighted_df = _with_coefficients(_neighborhoods(points_df, span, grid_size))
    coefficient = col("coefficient")
    fits_df = weighted_df.groupBy("site", "grid_no", "at", "observed").agg(
        F.sum(coefficient * col("y")).alias("fit"),
        F.sum(coefficient * coefficient).alias("spread"),
        F.sum(when(col("x") == col("at"), coefficient)).alias("leverage"),
    )
    global_window = Window.partitionBy()
    residual_dof = when(
        col("grid_no").isNull(), 1 - 2 * col("leverage") + col("spread")
    )
    squared_residual = F.pow(col("observed") - col("fit"), 2)
    variance = try_divide(
        F.sum(squared_residual).over(global_window),
        F.sum(residual_dof).over(global_window),
    )
    margin = col("se") * NormalDist().inv_cdf((1 + level) / 2)
    return (
        fits_df.select(
            "grid_no",
            col("at").alias("x"),
            "fit",
            sqrt(variance * col("spread")).alias("se"),
        )
        .filter(col("grid_no").isNotNull())
        .withColumns({"lo": col("fit") - margin, "hi": col("fit") + margin})
    )


def _neighborhoods(points_df: DataFrame, span: float, grid_size: int) -> DataFrame:
    """Return one row per evaluation point (`site`) and neighbor with nonzero weight, with its scaled distance `u`."""
    series_df = (
        points_df.selectExpr("double(x) AS x", "double(y) AS y")
        .dropna()
        .agg(expr("sort_array(collect_list(struct(x, y))) AS points"))
        .selectExpr("points", f"int(floor({span}D * size(points))) AS reach")
        .filter(col("reach") >= _MIN_NEIGHBORS)
    )
    eval_points_df = series_df.withColumn(
        "site", expr(f"explode(sequence(-size(points), {grid_size - 1}))")
    ).selectExpr(
        "*",
        "IF(site >= 0, site, NULL) AS grid_no",
        "IF(site >= 0, NULL, element_at(points, site).y) AS observed",
        f"""IF(site >= 0, points[0].x + (element_at(points, -1).x - points[0].x) * site / {grid_size - 1},
               element_at(points, site).x) AS at""",
    )
    radius_expr = "element_at(sort_array(transform(points, point -> abs(point.x - at))), reach) AS radius"
    return (
        eval_points_df.selectExpr("*", radius_expr)
        .selectExpr("site", "grid_no", "at", "observed", "radius", "inline(points)")
        .filter("abs(x - at) < radius")
        .selectExpr(
            "*",
            "(x - at) / radius AS u",
            "pow(1 - pow(abs(x - at) / radius, 3), 3) AS weight",
        )
    )


def _with_coefficients(neighbors_df: DataFrame) -> DataFrame:
    """Add each neighbor's coefficient in the local fit at its evaluation point.

    The quadratic is built from polynomials that are orthogonal under the weights. Unlike the normal equations,
    this is numerically stable at a point far from all its neighbors, such as in the gap after an outlier year.
    """

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("weight") * value).over(Window.partitionBy("site"))

    def quadratic_basis(linear: Column) -> Column:
        return linear * (linear - col("skew") / col("norm1")) - col("norm1") / col(
            "norm0"
        )

    linear = col("u") - col("center")
    linear_at_site = -col("center")
    kernel = (
        1 / col("norm0")
        + linear * linear_at_site / col("norm1")
        + quadratic_basis(linear) * quadratic_basis(linear_at_site) / col("norm2")
    )
    return (
        neighbors_df.withColumns(
            {
                "norm0": weighted_sum(lit(1)),
                "center": weighted_sum(col("u")) / weighted_sum(lit(1)),
            }
        )
        .withColumns(
            {
                "norm1": weighted_sum(F.pow(linear, 2)),
                "skew": weighted_sum(F.pow(linear, 3)),
            }
        )
        .withColumn("norm2", weighted_sum(F.pow(quadratic_basis(linear), 2)))
        .withColumn("coefficient", col("weight") * kernel)
    )
