"""Estimate seller markups, controlling for product mix.

A line's log markup is modelled as a product effect plus a seller effect, with a ridge penalty on
the seller effects. The optimal product effect is its mean residual, so products can be eliminated
from the normal equations, leaving a linear system with one row per seller.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.skew import lookup_join
from marginbook.runtime.scratch import stage

# Up to this many sellers, the system is built in one pass and solved directly (32 MB at most).
MAX_DENSE_SELLERS = 2048

_PRODUCTS_PER_BLOCK = 1024
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000
# Bounds driver memory: the solver stores a few values per seller.
_MAX_SELLERS = 2_000_000


def seller_markup_index(
    lines: DataFrame, penalty: float = 10.0, dense_sellers: int = MAX_DENSE_SELLERS
) -> DataFrame:
    """Compute each seller's `markup_index`: 1.05 means 5% above other sellers for the same products."""
    sku_seller_stats = stage(
        lines.where("revenue > 0 AND cost > 0")
        .groupBy("sku", "seller")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("avg(ln(double(revenue) / double(cost))) AS value"),
        ),
        "markup-cells",
    )
    seller_totals = _sum_seller_residuals(sku_seller_stats)
    if len(seller_totals) <= dense_sellers:
        system_matrix = np.diag(seller_totals.lines + penalty) - _compute_gram_matrix(
            sku_seller_stats, list(seller_totals.index)
        )
        effects = np.linalg.solve(system_matrix, seller_totals.excess)
    else:
        effects = _solve_iteratively(sku_seller_stats, seller_totals, penalty)
    result = pd.DataFrame(
        {"items_count": seller_totals.lines, "markup_index": np.exp(effects)}
    )
    return lines.sparkSession.createDataFrame(
        pa.table(result.reset_index()),
        "seller string, items_count bigint, markup_index double",
    )


def _sum_seller_residuals(sku_seller_stats: DataFrame) -> pd.DataFrame:
    """Return each seller's line count and line-weighted sum of `value` residuals from product means."""
    sku_means = sku_seller_stats.groupBy("sku").agg(
        F.expr("sum(lines * value) / sum(lines) AS mean")
    )
    totals = (
        lookup_join(sku_seller_stats, sku_means, "sku")
        .groupBy("seller")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(lines * (value - mean)) AS excess"),
        )
    )
    totals_table = totals.limit(_MAX_SELLERS + 1).toArrow()
    if len(totals_table) > _MAX_SELLERS:
        raise ValueError(
            f"markups can be compared among at most {_MAX_SELLERS} sellers"
        )
    return totals_table.to_pandas().set_index("seller").sort_index()


def _compute_gram_matrix(sku_seller_stats: DataFrame, sellers: list[str]) -> np.ndarray:
    """Compute the Gram matrix of product-by-seller line counts, weighted by inverse product totals."""
    num_sellers = len(sellers)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_sellers, num_sellers))
        seller_names = pa.array(sellers, pa.string())
        for batch in batches:
            for start in range(0, len(batch), _PRODUCTS_PER_BLOCK):
                products = batch["sales"].slice(start, _PRODUCTS_PER_BLOCK)
                seller, line_counts = products.flatten().flatten()
                row_indices = np.repeat(
                    np.arange(len(products)), products.value_lengths()
                )
                counts = np.zeros((len(products), num_sellers))
                counts[row_indices, pc.index_in(seller, seller_names)] = line_counts
                gram += counts.T @ (counts / counts.sum(axis=1, keepdims=True))
        nonzero_indices = np.flatnonzero(gram)
        yield pa.record_batch(
            [nonzero_indices, gram.flat[nonzero_indices]], names=["position", "overlap"]
        )

    entries = (
        sku_seller_stats.groupBy("sku")
        .agg(F.expr("collect_list(struct(seller, lines)) AS sales"))
        .select("sales")
        .mapInArrow(compute_partial_gram, "position bigint, overlap double")
        .groupBy("position")
        .agg(F.expr("sum(overlap) AS overlap"))
        .toArrow()
    )
    gram = np.zeros((num_sellers, num_sellers))
    gram.flat[entries["position"].to_numpy()] = entries["overlap"].to_numpy()
    return gram


def _solve_iteratively(
    sku_seller_stats: DataFrame, seller_totals: pd.DataFrame, penalty: float
) -> pd.Series:
    """Solve by matrix-free preconditioned conjugate gradients, with matrix-vector products in Spark."""

    def matvec(vector: pd.Series) -> pd.Series:
        vector_df = sku_seller_stats.sparkSession.createDataFrame(
            pa.table(vector.rename("value").reset_index())
        )
        joined = lookup_join(sku_seller_stats.drop("value"), vector_df, "seller")
        return _sum_seller_residuals(joined).excess + penalty * vector

    preconditioner = seller_totals.lines + penalty
    effects = seller_totals.excess * 0
    residual = seller_totals.excess
    direction = residual / preconditioner
    for _ in range(_MAX_ITERATIONS):
        if (residual / preconditioner).abs().max() <= _TOLERANCE:
            return effects
        residual_norm_sq = residual @ (residual / preconditioner)
        matvec_result = matvec(direction)
        step_size = residual_norm_sq / (direction @ matvec_result)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec_result
        direction = (
            residual / preconditioner
            + residual @ (residual / preconditioner) / residual_norm_sq * direction
        )
    raise ArithmeticError(
        f"the seller effects did not converge in {_MAX_ITERATIONS} steps"
    )
