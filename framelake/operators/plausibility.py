"""Validate detector output with class prediction and per-class outlier detection."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    crc32,
    encode,
    expr,
    greatest,
    least,
    lit,
    ln,
    var_pop,
)

from framelake.functions.predicates import not_null
from framelake.operators.duplicates import get_earliest_records
from framelake.schema import CHANNELS
from framelake.scratch import materialize

# One in every N sources is held out from training.
HOLD_OUT_ONE_IN = 5
# A class's covariance matrix is treated as singular if its determinant is at most this value.
DEGENERACY_TOLERANCE = 1e-9

_SHAPE_FEATURES = ("width", "height", "bbox_area_ratio")
_POSITION_AND_COLOR_FEATURES = ("center_x_norm", "center_y_norm", *CHANNELS)


def _safe_log(col_name: str) -> Column:
    return ln(greatest(col_name, lit(1e-9)))


def predict_class(detections: DataFrame) -> DataFrame:
    """Predict each detection's class using only its box's shape, position and colour.

    The training/``held_out`` split is by source to avoid leakage, because neighbouring frames are
    near-duplicates. The model is Gaussian naive Bayes, which trains in one aggregation.
    """
    valid = get_earliest_records(detections).filter(
        not_null("source_id", *_SHAPE_FEATURES, *_POSITION_AND_COLOR_FEATURES)
    )
    log_aspect = _safe_log("width") - _safe_log("height")
    log_size = _safe_log("bbox_area_ratio")
    held_out = crc32(encode("source_id", "UTF-8")) % HOLD_OUT_ONE_IN == 0
    base_cols = ["detection_id", "source_id", "class_name", "held_out"]
    featurized = valid.withColumns(
        {
            "held_out": held_out,
            "features": array(log_aspect, log_size, *_POSITION_AND_COLOR_FEATURES),
        }
    )
    examples = materialize(featurized.select(*base_cols, "features"))
    examples = examples.withColumn("features", array_to_vector("features"))
    training = examples.filter("NOT held_out")
    if training.isEmpty():
        return examples.select(
            *base_cols, lit(None).cast("string").alias("predicted_class")
        )

    indexer = StringIndexer(inputCol="class_name", outputCol="label").fit(training)
    classifier = NaiveBayes(
        modelType="gaussian", probabilityCol="", rawPredictionCol=""
    )
    model = classifier.fit(indexer.transform(training))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(examples)).select(
        *base_cols, "predicted_class"
    )


def find_outlier_boxes(
    detections: DataFrame, max_score: float = 9, min_boxes: int = 30
) -> DataFrame:
    """Find size and aspect ratio outliers within each class by squared Mahalanobis distance."""
    box_cols = ["class_name", "detection_id", *_SHAPE_FEATURES]
    boxes = detections.filter(
        not_null(*box_cols) & (least(*_SHAPE_FEATURES) > 0)
    ).select(*box_cols)
    log_size = ln("bbox_area_ratio")
    log_aspect = ln(col("width") / col("height"))
    by_class = boxes.distinct().groupBy("class_name")
    class_stats = by_class.agg(
        count("*").alias("boxes"),
        avg(log_size).alias("mean_size"),
        avg(log_aspect).alias("mean_aspect"),
        var_pop(log_size).alias("var_size"),
        var_pop(log_aspect).alias("var_aspect"),
        covar_pop(log_size, log_aspect).alias("covariance"),
    )
    determinant = expr("var_size * var_aspect - covariance * covariance")
    valid_stats = class_stats.filter(
        (col("boxes") >= min_boxes) & (determinant > DEGENERACY_TOLERANCE)
    )

    deviations = {
        "s": log_size - col("mean_size"),
        "a": log_aspect - col("mean_aspect"),
    }
    score = (
        expr("var_aspect * s * s - 2 * covariance * s * a + var_size * a * a")
        / determinant
    )
    scored = boxes.join(materialize(valid_stats), "class_name").withColumns(deviations)
    # Deduplicate after filtering, when few rows are left to shuffle.
    return (
        scored.filter(score > max_score)
        .select(*box_cols, score.alias("score"))
        .distinct()
    )
