"""Helpers that make Spark evaluate an expensive expression once, however often it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it inside a lambda."""
    return transform(array(value), body)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but use a generator to block predicate pushdown.

    Pushing down a later filter or join condition on the column would duplicate the whole expression
    for every reference in that condition.
    """
    return df.withColumn(name, explode(array(value)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, blocking predicate pushdown like :func:`with_column_no_pushdown`."""
    return (
        df.withColumn("_fields", struct)
        .selectExpr("*", "inline(array(_fields))")
        .drop("_fields")
    )
