"""Learn a palette of typical object colours by clustering the detections."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from framelake.functions.color import UNKNOWN
from framelake.operators.kmeans import fit_centres, nearest_centre
from framelake.schema import CHANNELS
from framelake.scratch import materialize


def learn_palette(detections: DataFrame, n_colors: int = 12) -> DataFrame:
    """Return the palette's RGB centres, with the row count and squared error of each cluster.

    Clustering runs on the colour histogram, which has at most 256^3 rows regardless of input size.
    """
    in_range = " AND ".join(f"{channel} BETWEEN 0 AND 255" for channel in CHANNELS)
    valid = detections.filter(in_range).filter(
        ~col("dominant_color_name").eqNullSafe(UNKNOWN)
    )
    counts = valid.groupBy(*CHANNELS).agg(count("*").alias("weight"))
    features = array(*CHANNELS).cast("array<double>").alias("features")
    histogram = materialize(counts.select(features, "weight"))
    centres = fit_centres(histogram, n_colors)

    assigned = histogram.select("weight", nearest_centre(centres).alias("nearest"))
    stats = assigned.groupBy(col("nearest.index").alias("color_id")).agg(
        F.sum("weight").alias("object_count"),
        expr("sum(weight * nearest.squared_distance) AS squared_error"),
    )
    color_ids = pa.array(range(len(centres)), pa.int32())
    columns = ["color_id", "center_r", "center_g", "center_b"]
    palette = pa.table([color_ids, *centres.reshape(-1, 3).T], columns)
    return (
        histogram.sparkSession.createDataFrame(palette)
        .join(stats, "color_id", "left")
        .fillna(0)
    )
