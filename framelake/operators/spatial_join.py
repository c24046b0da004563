"""A grid-based spatial join on bounding box overlap that scales to dense frames."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    explode_outer,
    expr,
    log2,
    struct,
)

from framelake.functions.geometry import extent
from framelake.functions.predicates import has_area
from framelake.schema import CORNERS
from framelake.scratch import materialize

# A group with more boxes than this is partitioned into grid cells.
DENSE_GROUP_THRESHOLD = 64
# A cell with more boxes than this is salted to spread it across tasks.
CELL_BOXES = 2048
# On each axis, a box of level n is longer than 8^(n-1) pixels and at most 8^n.
_BITS_PER_LEVEL = 3
_LEVELS = 12
_CELL_KEY = ("lane_x", "lane_y", "grid_x", "grid_y")


def _grid_level(axis: str) -> Column:
    return ceil(log2(extent(axis)) / _BITS_PER_LEVEL).cast("int")


def _find_dense_groups(
    boxes: DataFrame, keys: Sequence[str], dense_threshold: int
) -> DataFrame:
    """Return groups with more than ``dense_threshold`` boxes, and their grid levels per axis."""
    level_masks = (
        bit_or(F.pow(2, _grid_level(axis)).cast("int")).alias(axis) for axis in "xy"
    )
    groups = boxes.groupBy(*keys).agg(count("*").alias("boxes"), *level_masks)
    level_exprs = (
        f"filter(sequence(0, {_LEVELS}), n -> getbit({axis}, n) = 1) AS levels_{axis}"
        for axis in "xy"
    )
    dense_groups = groups.filter(col("boxes") > dense_threshold)
    return materialize(dense_groups.selectExpr(*keys, *level_exprs, "boxes AS crowd"))


def _explode_to_cells(
    boxes: DataFrame, keys: Sequence[str], dense_groups: DataFrame, side: str
) -> DataFrame:
    """Explode each box to one row per grid cell it overlaps. A non-dense group is a single cell.

    Each pair of levels has its own grid, with the cell size of the larger level. A box therefore
    spans at most two cells per axis, and a few huge boxes never coarsen the grid for small ones.
    """
    value_cols = [name for name in boxes.columns if name not in keys]
    cells = boxes.join(dense_groups, list(keys), "left")
    for axis in "xy":
        level_pairs = cells.withColumn("own", _grid_level(axis))
        level_pairs = level_pairs.withColumn("other", explode_outer(f"levels_{axis}"))
        left_level, right_level = ("own", "other") if side == "a" else ("other", "own")
        first_cell, last_cell = (
            f"IF(other IS NULL, 0, shiftright({edge}, {_BITS_PER_LEVEL} * greatest(own, other)))"
            for edge in (f"bigint({axis}_min)", f"{axis}_max - 1L")
        )
        cells = level_pairs.selectExpr(
            "*",
            f"coalesce({left_level} * {_LEVELS} + {right_level}, 0) AS lane_{axis}",
            f"posexplode(sequence({first_cell}, {last_cell})) AS (step_{axis}, grid_{axis})",
        )
    return cells.select(
        *keys, *_CELL_KEY, struct(*value_cols, "step_x", "step_y").alias(side)
    )


def _salt_skewed_cells(
    a: DataFrame, b: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the left boxes of each skewed cell and replicate its right boxes for each salt value."""
    salt_counts = a.groupBy(*join_keys).agg(
        ceil(count("*") / CELL_BOXES).alias("slices")
    )
    skewed_cells = materialize(salt_counts.filter("slices > 1"))
    if skewed_cells.isEmpty():
        return a, b, join_keys
    a, b = (
        side.join(skewed_cells, join_keys, "left").fillna({"slices": 1})
        for side in (a, b)
    )
    a = a.selectExpr(*join_keys, "a", "pmod(xxhash64(a), slices) AS slice")
    b = b.selectExpr(*join_keys, "b", "explode(sequence(0L, slices - 1)) AS slice")
    # Salted partitions are small but slow to process, so AQE must not coalesce them by size.
    num_partitions = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return a.repartition(num_partitions, *join_keys, "slice"), b, [*join_keys, "slice"]


def _prepare_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], dense_threshold: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the join sides ``a`` and ``b``, and the join keys that match candidate pairs."""
    box_cols = (*keys, *CORNERS)
    join_keys = [*keys, *_CELL_KEY]
    all_boxes = (
        left if right is left else left.select(*box_cols).union(right.select(*box_cols))
    )
    dense_groups = _find_dense_groups(
        all_boxes.filter(has_area()), keys, dense_threshold
    )
    a = _explode_to_cells(left.filter(has_area()), keys, dense_groups, "a")
    b = _explode_to_cells(right.filter(has_area()), keys, dense_groups, "b")
    if dense_groups.filter(col("crowd") > CELL_BOXES).isEmpty():
        return a, b, join_keys
    return _salt_skewed_cells(a, b, join_keys)


def _overlap_length(axis: str) -> Column:
    end = f"least(a.{axis}_max, b.{axis}_max)"
    start = f"greatest(a.{axis}_min, b.{axis}_min)"
    return expr(f"greatest(bigint({end}) - {start}, 0)")


def _intersection_and_union_areas() -> tuple[Column, Column]:
    """Return the intersection and union areas of the boxes ``a`` and ``b``."""
    area_exprs = map(
        "(bigint({0}.x_max) - {0}.x_min) * (bigint({0}.y_max) - {0}.y_min)".format, "ab"
    )
    intersection = _overlap_length("x") * _overlap_length("y")
    return intersection, expr(" + ".join(area_exprs)) - intersection


def overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    dense_threshold: int = DENSE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return one row per left/right box pair with equal ``keys`` and a positive intersection area.

    The result has the keys, the two rows' other columns as the structs ``a`` and ``b``, and their
    ``shared_area`` and ``union_area``. Only boxes that share a grid cell are compared. To avoid
    duplicates, a pair is emitted only by the cell containing its intersection's top-left corner.
    """
    a, b, join_keys = _prepare_join_sides(left, right, keys, dense_threshold)
    intersection, union = _intersection_and_union_areas()
    is_reference_cell = expr(
        "least(a.step_x, b.step_x) = 0 AND least(a.step_y, b.step_y) = 0"
    )
    pairs = a.join(b, join_keys).filter(is_reference_cell & (intersection > 0))
    return pairs.select(
        *keys, "a", "b", intersection.alias("shared_area"), union.alias("union_area")
    )


def overlap_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    dense_threshold: int = DENSE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return distinct left rows ``a`` with an overlapping right row ``b`` that meets ``condition``.

    The semi-join stops at each box's first match, so heavily overlapping boxes generate no pairs.
    """
    a, b, join_keys = _prepare_join_sides(left, right, keys, dense_threshold)
    b = b.selectExpr("b", *(f"{name} AS _{name}" for name in join_keys))
    key_conditions = [col(name) == col(f"_{name}") for name in join_keys]
    matched = a.join(
        b,
        [*key_conditions, _intersection_and_union_areas()[0] > 0, condition],
        "left_semi",
    )
    return matched.select(*keys, "a.*").select(*left.columns).distinct()


def iou() -> Column:
    """Return the intersection over union (IoU) of an overlapping pair."""
    return expr("shared_area / union_area")


def iou_margin(threshold: Fraction) -> Column:
    """Return an integer with the sign of ``IoU(a, b) - threshold``, for exact comparison."""
    intersection, union = _intersection_and_union_areas()
    return intersection * threshold.denominator - union * threshold.numerator
