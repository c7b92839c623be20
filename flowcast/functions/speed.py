"""Column expressions for mean speed, speed classes and congestion."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from flowcast.settings import (
    CLASS_WIDTH,
    NUM_CLASSES,
    MAX_CONGESTED_CLASS,
    MAX_PLAUSIBLE_SPEED,
)


def cell_speed() -> Column:
    """Compute a cell's mean speed in single precision, as saved models expect, then cast it to double."""
    # Multiplying by 1F stops the optimizer from collapsing the float casts into the division's casts to double.
    return expr(
        "double(float(try_divide(float(speed_sum) * 1F, float(car_count) * 1F)))"
    )


def speed_class(speed: Column) -> Column:
    """Bucket a speed into its class, clamping out-of-range speeds to the first or last class."""
    max_class = NUM_CLASSES - 1
    return (
        when(speed < 0, 0)
        .when(speed >= max_class * CLASS_WIDTH, max_class)
        .otherwise((speed / CLASS_WIDTH).cast("int"))
    )


def class_text(class_index: Column) -> Column:
    """Format a speed class for the forecast store, e.g. ``4.0``."""
    return class_index.cast("double").cast("string")


def parse_class(text: Column) -> Column:
    """Parse a speed class in the exact format of :func:`class_text`. Return null for any other string."""
    return when(
        text.isin([f"{class_index}.0" for class_index in range(NUM_CLASSES)]),
        text.try_cast("double").try_cast("int"),
    )


def class_midpoint(class_index: Column) -> Column:
    """Return the midpoint speed of a class."""
    return (class_index + 0.5) * CLASS_WIDTH


def is_congested_class(class_index: Column) -> Column:
    """Check whether a speed class indicates congestion."""
    return class_index <= MAX_CONGESTED_CLASS


def is_congested(speed: Column) -> Column:
    """Check whether a speed falls into a congested class."""
    return speed < (MAX_CONGESTED_CLASS + 1) * CLASS_WIDTH


def road_status(class_index: Column) -> Column:
    """Map a speed class to ``congested`` or ``clear``, preserving nulls."""
    return when(is_congested_class(class_index), "congested").when(
        class_index.isNotNull(), "clear"
    )


def clamp_speed(speed: Column) -> Column:
    """Clamp a speed to between 0 and ``MAX_PLAUSIBLE_SPEED``."""
    return (
        when(speed < 0, 0.0)
        .when(speed > MAX_PLAUSIBLE_SPEED, MAX_PLAUSIBLE_SPEED)
        .otherwise(speed)
    )
