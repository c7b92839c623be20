"""Per-target ridge regression, solved from sufficient statistics aggregated in Spark."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pandas_udf

from flowcast.operators.shipping import register_pickle_by_value
from flowcast.settings import NUM_FEATURES

register_pickle_by_value(__name__)

# A row of the augmented design matrix: a constant for the intercept, the features, then the outcome.
_TERMS = ["1D", *[f"features[{slot}]" for slot in range(NUM_FEATURES)], "outcome"]


def fit_ridge(examples: DataFrame, penalty: float) -> DataFrame:
    """Fit an ``intercept`` and ``coefficients`` per ``target_id`` to predict ``outcome`` from ``features``.

    Minimises the squared errors plus ``penalty`` times the squared coefficients. This needs only the
    sums of pairwise products of the terms, so a target's examples are never shuffled to a single task.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive for the fit to be unique")
    row_indexes, col_indexes = np.triu_indices(len(_TERMS))

    @pandas_udf("array<double>")
    def solve(products: pd.Series) -> pd.Series:
        moments = np.empty((len(products), len(_TERMS), len(_TERMS)))
        moments[:, row_indexes, col_indexes] = moments[:, col_indexes, row_indexes] = (
            np.stack(products)
        )
        penalised = moments[:, :-1, :-1] + np.diag([0.0] + [penalty] * NUM_FEATURES)
        return pd.Series(
            list(np.linalg.solve(penalised, moments[:, :-1, -1:])[:, :, 0])
        )

    product_aggs = ", ".join(
        f"sum({_TERMS[row]} * {_TERMS[column]})"
        for row, column in zip(row_indexes, col_indexes)
    )
    product_sums = examples.groupBy("target_id").agg(
        expr(f"array({product_aggs})").alias("products")
    )
    solution = product_sums.select("target_id", solve("products").alias("solution"))
    return solution.select(
        "target_id",
        col("solution")[0].alias("intercept"),
        F.slice("solution", 2, NUM_FEATURES).alias("coefficients"),
    )


def ridge_prediction() -> Column:
    """Return the linear prediction from a row's ``intercept``, ``coefficients`` and ``features``."""
    return expr(
        " + ".join(
            [
                "intercept",
                *[
                    f"coefficients[{slot}] * features[{slot}]"
                    for slot in range(NUM_FEATURES)
                ],
            ]
        )
    )
