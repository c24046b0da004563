"""Warehouse audits against the stored box corners, the label dictionary and staging data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from framelake.functions.cells import cell_text
from framelake.functions.color import UNKNOWN, color_name
from framelake.functions.geometry import derived_geometry
from framelake.functions.predicates import has_class, has_frame_size, not_null
from framelake.operators.cleaning import loadable_rows
from framelake.operators.enrich import label_or_fallback
from framelake.operators.ranking import top_per_group
from framelake.schema import CHANNELS, CORNERS, RECORD_TYPES
from framelake.scratch import materialize

# Maximum rows per id that a map task shuffles. Spark pushes down window group limits up to 1,000.
MANY_COPIES = 256
_KEY_COLUMNS = ["source_id", "detection_id"]
_COMPARISON_COLUMNS = ["class_name", *CORNERS]
_OUTCOMES = {
    "only_staged": "NOT stored",
    "only_stored": "NOT staged",
    "matching": "agrees",
    "differing": "staged AND stored AND NOT agrees",
}
_FRAME_RELATIVE_COLUMNS = (
    "bbox_area_ratio",
    "center_x_norm",
    "center_y_norm",
    "position_region",
)


def _matches_expected(name: str, expected: Column, tolerance: float) -> Column:
    """Check that the stored value matches ``expected``. The result is never null."""
    if RECORD_TYPES[name] == "string":
        return col(name).eqNullSafe(expected)
    return (F.abs(col(name).cast("double") - expected) <= tolerance).eqNullSafe(True)


def audit_derived_columns(detections: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """For each derived column, count values that are null or inconsistent with the box corners."""

    def build_column_stats(name: str, expected: Column) -> Column:
        stored = col(name)
        is_correct = _matches_expected(name, expected, tolerance)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("checked_rows"),
            (count("*") - count(stored)).alias("null_rows"),
            (count(stored) - count_if(is_correct)).alias("wrong_rows"),
        )

    geometry = derived_geometry()
    eligible = detections.filter(not_null(*CORNERS) & has_frame_size())
    recomputed = eligible.withColumns(
        {f"true_{name}": value for name, value in geometry.items()}
    )
    column_stats = array(
        *(build_column_stats(name, col(f"true_{name}")) for name in geometry)
    )
    return recomputed.agg(column_stats.alias("lines")).select(inline("lines"))


def audit_class_labels(detections: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare stored class names with the label dictionary: ``ok``, ``mismatch`` or ``unused``."""
    class_counts = (
        detections.filter(not_null("class_id"))
        .groupBy("class_id", "class_name")
        .count()
    )
    label_lookup = labels.select("class_id", col("class_name").alias("label"))
    expected = label_or_fallback("label")
    status = (
        when(col("count").isNull(), "unused")
        .when(col("class_name") == expected, "ok")
        .otherwise("mismatch")
    )
    return class_counts.join(label_lookup, "class_id", "full").select(
        "class_id",
        "class_name",
        expected.alias("expected_name"),
        not_null("label").alias("listed"),
        status.alias("status"),
        zeroifnull("count").alias("row_count"),
    )


def compute_repairs(
    detections: DataFrame, labels: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return corrected versions of the rows whose label or derived columns are missing or stale.

    ``repaired`` lists the changed columns. Each column is recomputed if its own inputs are present
    and left unchanged otherwise. A box without pixels keeps its unknown colour.
    """
    no_pixels = expr(
        f"dominant_color_name <=> '{UNKNOWN}' AND (dom_r | dom_g | dom_b) = 0"
    )
    color = when(not_null(*CHANNELS) & ~no_pixels, color_name(*map(col, CHANNELS)))
    geometry = derived_geometry()
    geometry |= {
        name: when(has_frame_size(), geometry[name]) for name in _FRAME_RELATIVE_COLUMNS
    }
    expected = {
        "class_name": label_or_fallback("label"),
        **geometry,
        "dominant_color_name": color,
    }

    label_lookup = labels.select("class_id", col("class_name").alias("label"))
    labelled = detections.join(label_lookup, "class_id", "left")
    recomputed = labelled.withColumns(
        {f"true_{name}": value for name, value in expected.items()}
    )
    fixes = {
        name: when(
            ~_matches_expected(name, col(f"true_{name}"), tolerance),
            col(f"true_{name}"),
        )
        for name in expected
    }
    changed_cols = concat_ws(
        ",", *(when(fix.isNotNull(), name) for name, fix in fixes.items())
    )
    corrected_cols = {name: coalesce(fix, name) for name, fix in fixes.items()}
    repaired = recomputed.withColumns({**corrected_cols, "repaired": changed_cols})
    return repaired.filter(col("repaired") != "").select(
        *detections.columns, "repaired"
    )


def _union_staged_and_stored(staged: DataFrame, detections: DataFrame) -> DataFrame:
    """Union the key and comparison columns of both sides, with a ``staged`` flag for the origin."""
    columns = [*_KEY_COLUMNS, *_COMPARISON_COLUMNS]
    staged_rows = loadable_rows(staged).select(*columns, lit(True).alias("staged"))
    stored_rows = detections.filter(has_class() & not_null(*_KEY_COLUMNS))
    return staged_rows.union(stored_rows.select(*columns, lit(False)))


def _compare_sorted(records: DataFrame) -> DataFrame:
    """Compare staged and stored records in one shuffle, returning one row per id.

    Sorting by value places a staged record directly after the stored records that match it.
    Ids flagged ``has_many`` reached the row limit, so their other flags are unreliable.
    """
    is_staged = col("staged")
    values = struct(*_COMPARISON_COLUMNS)
    order_by = [*_COMPARISON_COLUMNS, "staged"]
    id_spec = Window.partitionBy(*_KEY_COLUMNS)
    previous_stored = lag(when(~is_staged, values)).over(id_spec.orderBy(*order_by))
    ranked = top_per_group(records, _KEY_COLUMNS, order_by, MANY_COPIES)
    compared = ranked.withColumn(
        "agrees", is_staged & previous_stored.eqNullSafe(values)
    )
    flags = {
        "staged": bool_or(is_staged).over(id_spec),
        "stored": bool_or(~is_staged).over(id_spec),
        "agrees": bool_or("agrees").over(id_spec),
        "has_many": count("*").over(id_spec) == MANY_COPIES,
    }
    return compared.withColumns(flags).filter("rank = 1")


def _compare_by_variant(records: DataFrame) -> DataFrame:
    """Return one comparison row per id, using two shuffles to spread skewed ids across tasks."""
    variants = records.groupBy(*_KEY_COLUMNS, *_COMPARISON_COLUMNS).agg(
        expr("bool_or(staged) AS staged"), expr("bool_or(NOT staged) AS stored")
    )
    return variants.groupBy(*_KEY_COLUMNS).agg(
        expr("bool_or(staged) AS staged"),
        expr("bool_or(stored) AS stored"),
        expr("bool_or(staged AND stored) AS agrees"),
    )


def reconcile(staged: DataFrame, detections: DataFrame) -> DataFrame:
    """Count the staged-only, stored-only, matching and differing ids for each source.

    An id matches if any staged record has the same class and corners as any stored record. Grouping
    the union of both sides avoids a many-to-many join. Skewed ids, with at least ``MANY_COPIES``
    rows, are reread in full in a separate pass so that none of them overloads a task.
    """
    count_exprs = [count_if(expr(rule)).alias(name) for name, rule in _OUTCOMES.items()]
    compared = _compare_sorted(_union_staged_and_stored(staged, detections))
    skewed_id_col = when(col("has_many"), col("detection_id")).alias("detection_id")
    outcome_counts = materialize(
        compared.groupBy("source_id", skewed_id_col).agg(*count_exprs)
    )
    non_skewed_counts = outcome_counts.filter("detection_id IS NULL").drop(
        "detection_id"
    )
    skewed_keys = outcome_counts.filter(not_null("detection_id")).select(*_KEY_COLUMNS)
    if skewed_keys.isEmpty():
        return non_skewed_counts

    skewed_keys = materialize(skewed_keys)
    # Each id is cleaned independently, so only rows with skewed ids need to be parsed again.
    skewed_ids = skewed_keys.selectExpr("detection_id AS _wanted")
    skewed_staged = staged.join(
        skewed_ids, cell_text("detection_id") == col("_wanted"), "left_semi"
    )
    skewed_rows = materialize(
        _union_staged_and_stored(skewed_staged, detections).join(
            skewed_keys, _KEY_COLUMNS, "left_semi"
        )
    )
    skewed_counts = (
        _compare_by_variant(skewed_rows).groupBy("source_id").agg(*count_exprs)
    )
    return (
        non_skewed_counts.union(skewed_counts)
        .groupBy("source_id")
        .agg(*(F.sum(n).alias(n) for n in _OUTCOMES))
    )
