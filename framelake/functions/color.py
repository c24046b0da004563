"""Column expressions that classify the mean colour of a bounding box."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, when

from framelake.functions.predicates import not_null

# Channel thresholds (0 to 255) for colour classification.
BLACK_THRESHOLD = 40
WHITE_THRESHOLD = 215
GRAY_SPREAD_THRESHOLD = 25
WEAK_CHANNEL_THRESHOLD = 100

UNKNOWN = "unknown"


def color_name(red: Column, green: Column, blue: Column) -> Column:
    """Classify an RGB value as black, white, gray, red, green, blue, yellow or other.

    A non-neutral colour is named after its highest channel if the second highest is below
    ``WEAK_CHANNEL_THRESHOLD``; ties resolve to red, then green. Yellow requires red and green to
    tie for the maximum.
    """
    max_channel = greatest(red, green, blue)
    min_channel = least(red, green, blue)
    mid_channel = red + green + blue - max_channel - min_channel
    primary = (
        when(red == max_channel, "red")
        .when(green == max_channel, "green")
        .otherwise("blue")
    )
    return (
        when(max_channel < BLACK_THRESHOLD, "black")
        .when(min_channel > WHITE_THRESHOLD, "white")
        .when(max_channel - min_channel < GRAY_SPREAD_THRESHOLD, "gray")
        .when(mid_channel < WEAK_CHANNEL_THRESHOLD, primary)
        .when(least(red, green) == max_channel, "yellow")
        .when(mid_channel.isNotNull(), "other")
    )


def dominant_color(has_pixels: Column) -> dict[str, Column]:
    """Derive the record's colour columns from ``mean_r``, ``mean_g`` and ``mean_b``.

    Defaults to 0, 0, 0 and ``unknown`` if the box has no pixels or any mean is null.
    """
    has_color = has_pixels & not_null("mean_r", "mean_g", "mean_b")
    channel_cols = {
        f"dom_{channel}": col(f"mean_{channel}").try_cast("int") for channel in "rgb"
    }
    return {
        **{
            name: when(has_color, value).otherwise(0)
            for name, value in channel_cols.items()
        },
        "dominant_color_name": when(
            has_color, color_name(*channel_cols.values())
        ).otherwise(UNKNOWN),
    }
