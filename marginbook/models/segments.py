"""Cluster orders by size, revenue and margin rate with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.runtime.scratch import stage

Centres = list[list[float]]

# Revenue must come first so that sorting the centres orders the segments by revenue.
_FEATURES = {
    "log_revenue": "ln(revenue)",
    "log_size": "ln(items_count)",
    "margin_rate": "greatest(-1D, least(1D, double(margin) / double(revenue)))",
}

# Grid cell width in standard deviations. Orders in the same cell form one weighted training point.
_GRID_STEP = 0.05
# Stop once another iteration would reassign at most this fraction of the orders.
_CONVERGENCE_THRESHOLD = 0.01


def order_segments(
    orders: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a `segment` to each order with positive revenue, numbered from 0 by ascending revenue."""
    columns = ["order_id", "items_count", "revenue", "margin"]
    features = [f"{expression} AS {name}" for name, expression in _FEATURES.items()]
    points = _standardise(
        stage(orders.filter("revenue > 0").selectExpr(*columns, *features), "orders")
    )
    centres = _refine_centres(points, _fit_on_grid(points, num_segments, seed))
    return points.select(*columns, _nearest_centre(sorted(centres)).alias("segment"))


def _standardise(points: DataFrame) -> DataFrame:
    stats = points.selectExpr(
        *[f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES]
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    }
    return points.withColumns(z_scores)


def _fit_on_grid(points: DataFrame, num_segments: int, seed: int) -> Centres:
    grid_coords = ", ".join(
        f"rint({name} / {_GRID_STEP}) * {_GRID_STEP}" for name in _FEATURES
    )
    cells = points.groupBy(F.expr(f"array({grid_coords}) AS features")).count()
    # Sort so that seeded initialisation is deterministic regardless of input partitioning.
    cells = stage(cells.orderBy("features"), "grid-cells")
    first_cells = cells.take(num_segments + 1)
    if len(first_cells) <= num_segments:
        return [cell.features for cell in first_cells] or [[0.0] * len(_FEATURES)]
    kmeans = KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=0.01)
    model = kmeans.fit(cells.withColumn("features", array_to_vector("features")))
    return [centre.tolist() for centre in model.clusterCenters()]


def _refine_centres(points: DataFrame, centres: Centres) -> Centres:
    """Run k-means iterations on the individual orders until segment assignments converge."""
    means, _ = _run_kmeans_step(points, centres, centres)
    while True:
        next_means, reassigned_fraction = _run_kmeans_step(points, means, centres)
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return centres
        centres, means = means, next_means


def _run_kmeans_step(
    points: DataFrame, centres: Centres, prev_centres: Centres
) -> tuple[Centres, float]:
    """Return the updated centres and the fraction of orders reassigned relative to `prev_centres`."""
    segment_stats = (
        points.withColumns(
            {
                "segment": _nearest_centre(centres),
                "earlier": _nearest_centre(prev_centres),
            }
        )
        .groupBy("segment")
        .agg(
            F.array(*[F.avg(name) for name in _FEATURES]).alias("mean"),
            F.expr("count(*) AS orders"),
            F.expr("count_if(segment != earlier) AS moved"),
        )
        .collect()
    )
    means = {row.segment: row.mean for row in segment_stats}
    reassigned_fraction = sum(row.moved for row in segment_stats) / max(
        1, sum(row.orders for row in segment_stats)
    )
    return [
        means.get(segment, centre) for segment, centre in enumerate(centres)
    ], reassigned_fraction


def _nearest_centre(centres: Centres) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {value}D, 2)"
            for name, value in zip(_FEATURES, centre, strict=True)
        )
        for centre in centres
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )
