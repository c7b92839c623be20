"""Per-target model lookup and feature vector scoring, entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count_if, expr, struct

from flowcast.functions.binding import with_column_no_pushdown
from flowcast.operators.joins import lookup_join
from flowcast.settings import NUM_CLASSES, NUM_FEATURES, NUM_WEIGHTS

_REFERENCE_CLASS_MARGIN = "IF(weights IS NULL, NULL, 0D)"


def is_usable_model() -> Column:
    """Return whether a saved model has the expected shape and only finite weights; never null."""
    return expr(f"""
        (num_features = {NUM_FEATURES} AND num_classes = {NUM_CLASSES} AND size(weights) = {NUM_WEIGHTS}
         AND forall(weights, weight -> abs(weight) < double('inf'))) IS TRUE""")


def join_model_weights(
    entries: DataFrame, saved_models: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join entries to usable models, adding ``weights`` and ``extra_cols``. Many entries may share a model."""
    usable_models = saved_models.filter(is_usable_model()).select(
        "model_path", "weights", *extra_cols
    )
    return lookup_join(entries, usable_models, ["model_path"], "target_id")


def get_latest_entries(registry: DataFrame) -> DataFrame:
    """Return the registry entry with the highest ``publish_id`` for each target."""
    latest = F.max(struct("publish_id", "model_path", "published_at"))
    return (
        registry.groupBy("target_id")
        .agg(latest.alias("latest"))
        .select("target_id", "latest.*")
    )


def get_registered_models(
    registry: DataFrame, saved_models: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each target's latest registered model if it is usable. There is no fallback to older entries."""
    models = join_model_weights(get_latest_entries(registry), saved_models, *extra_cols)
    return models.select(
        "target_id", "model_path", "published_at", "weights", *extra_cols
    )


def score(df: DataFrame, unrolled: bool = True) -> DataFrame:
    """Score each row's ``features`` with its ``weights``, adding ``forecast_class`` and its ``probability``.

    Class 0 has margin zero; every other margin is the dot product of the class's weights and the features.
    The forecast is the argmax, with ties broken by the lowest class. Both results are null without weights.

    ``unrolled`` inlines every product. That is several times faster per row but takes Spark a second or two
    to compile, so use it for scoring historical data rather than single minutes. The results are the same.
    """
    with_margins = _with_unrolled_margins(df) if unrolled else _with_looped_margins(df)
    predicted_class = expr("int(array_position(_margins, _best)) - 1")
    softmax_denominator = " + ".join(
        f"exp(_margins[{class_index}] - _best)" for class_index in range(NUM_CLASSES)
    )
    scored = with_column_no_pushdown(with_margins, "forecast_class", predicted_class)
    return scored.withColumn("probability", expr(f"1 / ({softmax_denominator})")).drop(
        "_margins", "_best"
    )


def count_correct(forecast_col: str = "forecast_class") -> Column:
    """Return an aggregate that counts the examples whose forecast matches the label."""
    return count_if(col(forecast_col) == col("label"))


def _margin_sql(first_weight: int | str) -> str:
    return " + ".join(
        f"get(weights, {first_weight} + {slot}) * features[{slot}]"
        for slot in range(NUM_FEATURES)
    )


def _with_unrolled_margins(df: DataFrame) -> DataFrame:
    margins = ", ".join(
        [
            _REFERENCE_CLASS_MARGIN,
            *map(_margin_sql, range(0, NUM_WEIGHTS, NUM_FEATURES)),
        ]
    )
    # Referencing each margin twice makes it a common subexpression with its own generated method. In a single
    # method the margins are too large for the JIT compiler and run ten times slower.
    return df.withColumns(
        {"_margins": expr(f"array({margins})"), "_best": expr(f"greatest({margins})")}
    )


def _with_looped_margins(df: DataFrame) -> DataFrame:
    other_margins = f"transform(sequence(0, {NUM_WEIGHTS - 1}, {NUM_FEATURES}), start -> {_margin_sql('start')})"
    with_margins = df.withColumn(
        "_margins", expr(f"array({_REFERENCE_CLASS_MARGIN}) || {other_margins}")
    )
    return with_margins.withColumn("_best", array_max("_margins"))
