"""Multi-object tracking that preserves identity across crossings, occlusion and short gaps.

Plain IoU tracking merges objects that cross and splits those that are occluded. This module works
in three steps, each local in time and space:

1. Link boxes in nearby frames into *tracklets* where the match is unambiguous or remains the best
   over many frames. Duplicate detections of an object within a frame are excluded first.
2. Match the end of each tracklet to the start of a later one with similar motion, colour and size.
3. Assign each remaining ambiguous box to the object observed or interpolated at its position.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    regr_slope,
    regr_sxx,
    row_number,
    sqrt,
    when,
)

from framelake.functions.geometry import extent, midpoint
from framelake.functions.predicates import has_area, is_video, not_null
from framelake.operators.components import connected_components, with_component
from framelake.operators.ranking import (
    first_per_group,
    top_per_group,
    with_ordered_id,
    with_rank_in_group,
)
from framelake.operators.spatial_join import iou, overlapping_pairs
from framelake.operators.stretches import link_in_frame_blocks, find_skewed_timelines
from framelake.operators.tracks import BOX_ORDER, TIMELINE_KEY, pairs_in_nearby_frames
from framelake.schema import CHANNELS, CORNERS
from framelake.scratch import materialize

# Exceeds the maximum match cost, so a box in an earlier frame is always preferred.
_COST_PER_FRAME = 3


@dataclass(frozen=True)
class TrackingRules:
    """Thresholds for associating detections with the same object."""

    # Maximum frame gap between consecutive boxes of a tracklet.
    max_step_frames: int = 2
    # Minimum IoU with the object's previous or expected box.
    min_iou: float = 0.2
    # Minimum cost margin over the second-best candidate for a match to be unambiguous.
    min_lead: float = 0.35
    # Minimum boxes in a chain of ambiguous matches to treat it as similar objects moving together
    # rather than crossing.
    min_company_boxes: int = 12
    # Minimum IoU at which two similarly coloured boxes in a frame count as duplicates.
    min_double_iou: float = 0.65
    # Maximum distance between the mean colours of matched boxes, in RGB levels.
    max_color_change: float = 45.0
    # Maximum gap between linked tracklets, in frames.
    max_bridge_frames: int = 50
    # Maximum error in the predicted position after a gap, in box sizes.
    max_drift: float = 1.0
    # Number of boxes at each end of a tracklet used to estimate its velocity and colour.
    motion_boxes: int = 10


def _normalized_color_distance(rules: TrackingRules) -> Column:
    """Return the colour distance of ``a`` and ``b`` divided by its threshold, or 0.5 if unknown."""
    squares = " + ".join(f"pow(double(a.{name}) - b.{name}, 2)" for name in CHANNELS)
    return coalesce(sqrt(expr(squares)) / rules.max_color_change, lit(0.5))


def _score_candidate_matches(
    pairs: DataFrame, rules: TrackingRules, *extra_cols: Column
) -> DataFrame:
    """Filter overlapping pairs by IoU and colour distance, and compute their match ``cost``."""
    candidates = pairs.filter(
        (iou() >= rules.min_iou) & (_normalized_color_distance(rules) <= 1)
    )
    cost = (1 - iou() + _normalized_color_distance(rules)).alias("cost")
    return candidates.select(
        expr("a.box_id AS low"), expr("b.box_id AS high"), cost, *extra_cols
    )


def _mutual_best_matches(
    candidates: DataFrame, min_margin: float = 0.0, suspect_expr: str = "false"
) -> DataFrame:
    """Return each ``low``-``high`` pair that has the lowest ``cost`` for either endpoint.

    A pair ``is_mutual`` if it is the best for both endpoints, and ``is_clear`` if it also beats
    both runners-up by at least ``min_margin`` and ``suspect_expr`` is false. Each task emits only
    the top two candidates per endpoint, which avoids shuffling all pairs in a dense cluster.
    """
    endpoints = candidates.select(
        "*", posexplode(array("low", "high")).alias("end", "node")
    )
    top_two = top_per_group(endpoints, ["end", "node"], ["cost", "low", "high"], 2)
    has_margin = (count("*") == 1) | (F.max("cost") - F.min("cost") >= min_margin)
    best_matches = top_two.groupBy("end", "node").agg(
        min_by("low", "rank").alias("low"),
        min_by("high", "rank").alias("high"),
        (has_margin & ~min_by(expr(suspect_expr), "rank")).alias("is_clear"),
    )
    flags = expr("count(*) = 2 AS is_mutual"), expr(
        "count_if(is_clear) = 2 AS is_clear"
    )
    return materialize(best_matches.groupBy("low", "high").agg(*flags))


def _flag_duplicate_boxes(boxes: DataFrame, rules: TrackingRules) -> DataFrame:
    """Set ``has_twin`` on boxes in the same frame that have a high IoU and similar colours.

    The lower-confidence box is the duplicate and references the other in ``original``.
    """
    frame_pairs = overlapping_pairs(boxes, boxes, [*TIMELINE_KEY, "frame_number"])
    pairs = frame_pairs.filter("a.box_id != b.box_id")
    duplicates = pairs.filter(
        (iou() >= rules.min_double_iou) & (_normalized_color_distance(rules) <= 1)
    )
    rank_a, rank_b = (
        expr(f"({box}.confidence AS sure, -{box}.box_id AS early)") for box in "ab"
    )
    flags = duplicates.groupBy(expr("b.box_id AS box_id")).agg(
        F.min(when(rank_a > rank_b, col("a.box_id"))).alias("original"),
        lit(True).alias("has_twin"),
    )
    return materialize(
        boxes.join(flags, "box_id", "left").fillna(False).drop("confidence")
    )


def _link_by_joins(boxes: DataFrame, rules: TrackingRules) -> DataFrame:
    """Link boxes like ``link_in_frame_blocks``, using joins to spread even one frame across tasks.

    Each box forms its own segment (``piece``).
    """
    boxes = _flag_duplicate_boxes(boxes, rules)
    pairs = pairs_in_nearby_frames(
        boxes.filter("original IS NULL"), rules.max_step_frames
    )
    has_duplicate = expr("a.has_twin OR b.has_twin AS is_suspect")
    candidates = _score_candidate_matches(
        pairs, rules, col("a.frame_gap"), has_duplicate
    )
    cost = expr(f"cost + {_COST_PER_FRAME} * frame_gap")
    matches = _mutual_best_matches(
        candidates.withColumn("cost", cost), rules.min_lead, "is_suspect"
    )

    endpoints = matches.selectExpr("explode(array(low, high)) AS box_id", "is_clear")
    matched = endpoints.groupBy("box_id").agg(bool_or("is_clear").alias("is_clear"))
    ambiguous = matched.filter("NOT is_clear").select("box_id")
    ambiguous_links = matches.filter("is_mutual")
    for endpoint in ("low", "high"):
        ambiguous_links = ambiguous_links.join(
            ambiguous.toDF(endpoint), endpoint, "left_semi"
        )
    links = matches.filter("is_clear").unionByName(ambiguous_links)
    linked = boxes.join(
        links.selectExpr("low AS box_id", "high AS next_piece"), "box_id", "left"
    )
    flagged = linked.join(
        ambiguous.withColumn("is_doubtful", lit(True)), "box_id", "left"
    )
    return flagged.fillna(False).withColumn("piece", col("box_id")).drop("has_twin")


def _link_into_segments(boxes: DataFrame, rules: TrackingRules) -> DataFrame:
    """Link boxes in frame blocks, falling back to joins where skew would overload a task."""
    skewed_keys = materialize(find_skewed_timelines(boxes))
    if skewed_keys.isEmpty():
        return materialize(link_in_frame_blocks(boxes, rules, _COST_PER_FRAME))
    regular = link_in_frame_blocks(
        boxes.join(skewed_keys, TIMELINE_KEY, "left_anti"), rules, _COST_PER_FRAME
    )
    skewed = _link_by_joins(
        materialize(boxes.join(skewed_keys, TIMELINE_KEY, "left_semi")), rules
    )
    return materialize(regular.unionByName(skewed))


def _assign_tracklets(boxes: DataFrame, rules: TrackingRules) -> DataFrame:
    """Add ``tracklet`` and ``is_tangled``, which flags unresolved boxes left as their own tracklet.

    Boxes with only ambiguous matches are linked one-to-one into a chain (``run``). A long chain
    becomes a tracklet. Short chains, such as at crossings, and all duplicate boxes are unresolved.
    """
    boxes = _link_into_segments(boxes, rules)
    chain_id = coalesce("run", "piece")
    edges = boxes.filter("next_piece IS NOT NULL").selectExpr(
        "piece AS low", "next_piece AS high"
    )
    ambiguous_counts = boxes.filter("is_doubtful").groupBy("piece").count()
    components = connected_components(edges).toDF("piece", "run")
    segments = materialize(
        components.join(ambiguous_counts, "piece", "full").withColumn("run", chain_id)
    )
    chains = segments.groupBy("run").agg(F.sum("count").alias("count"))
    labels = materialize(
        segments.drop("count").join(chains, "run").filter("run != piece OR count > 0")
    )
    linked = boxes.join(labels, "piece", "left").withColumn("run", chain_id)
    is_unresolved = expr(
        f"original IS NOT NULL OR (count < {rules.min_company_boxes}) IS TRUE"
    )
    flagged = linked.withColumn("is_tangled", is_unresolved)
    flagged = flagged.drop("count", "piece", "next_piece", "is_doubtful")
    return materialize(
        flagged.withColumn("tracklet", expr("IF(is_tangled, box_id, run)"))
    )


def _tracklet_endpoints(boxes: DataFrame, rules: TrackingRules) -> DataFrame:
    """Return each tracklet's first and last box, with the velocity and mean colour near that end.

    ``evidence`` weights the reliability of the velocity estimate; it is 0 for a single box.
    """
    exploded = boxes.withColumn("is_last", explode(lit([False, True])))
    sort_key = expr("IF(is_last, -box_id, box_id)")
    end_boxes = top_per_group(
        exploded, ["tracklet", "is_last"], [sort_key], rules.motion_boxes
    )
    endpoints = end_boxes.groupBy("tracklet", "is_last", *TIMELINE_KEY).agg(
        *(
            min_by(name, "rank").alias(name)
            for name in ("box_id", "frame_number", *CORNERS)
        ),
        *(avg(name).alias(name) for name in CHANNELS),
        *(
            regr_slope(midpoint(axis), "frame_number").alias(f"speed_{axis}")
            for axis in "xy"
        ),
        regr_sxx("rank", "frame_number").alias("evidence"),
    )
    geometry = {
        "x": midpoint("x"),
        "y": midpoint("y"),
        "size": sqrt(extent("x") * extent("y")),
    }
    return materialize(
        endpoints.withColumns(geometry).fillna(0, ["speed_x", "speed_y"])
    )


def _expand_search_areas(last_boxes: DataFrame, rules: TrackingRules) -> DataFrame:
    """Expand each tracklet's last box to cover the area where the object could reappear."""
    padding = col("size") * rules.max_drift + 1
    bounds = {}
    for axis in "xy":
        extrapolated = col(axis) + col(f"speed_{axis}") * rules.max_bridge_frames
        bounds[f"{axis}_min"] = floor(least(axis, extrapolated) - padding)
        bounds[f"{axis}_max"] = ceil(greatest(axis, extrapolated) + padding)
    return last_boxes.withColumns(bounds)


def _match_tracklets_across_gaps(
    endpoints: DataFrame, rules: TrackingRules
) -> DataFrame:
    """Match each tracklet (``low``) to its continuation (``high``)."""
    bucketed = endpoints.withColumn(
        "block", floor(col("frame_number") / rules.max_bridge_frames)
    )
    search_blocks = expr("explode(array(block, block + 1))")
    search_areas = _expand_search_areas(bucketed.filter("is_last"), rules).withColumn(
        "block", search_blocks
    )
    pairs = overlapping_pairs(
        search_areas, bucketed.filter("NOT is_last"), [*TIMELINE_KEY, "block"]
    )
    gap = expr("bigint(b.frame_number) - a.frame_number")

    def position_error(axis: str) -> Column:
        # Averaging both velocities also handles an object that leaves and returns on the same path.
        weighted_sum = f"a.evidence * a.speed_{axis} + b.evidence * b.speed_{axis}"
        velocity = expr(f"({weighted_sum}) / greatest(a.evidence + b.evidence, 0.5)")
        return velocity * gap - expr(f"b.{axis} - a.{axis}")

    cost_terms = [
        hypot(position_error("x"), position_error("y"))
        / (col("a.size") * rules.max_drift),
        _normalized_color_distance(rules),
        F.abs(log2(expr("a.size / b.size"))),
        gap / rules.max_bridge_frames,
    ]
    # Reversals are allowed but penalized: two objects are more likely to cross than to turn back.
    turn_penalty = expr("hypot(b.speed_x - a.speed_x, b.speed_y - a.speed_y)") / expr(
        "hypot(a.speed_x, a.speed_y) + hypot(b.speed_x, b.speed_y) + 1"
    )
    cost = (sum(cost_terms) + turn_penalty / 4).alias("cost")
    candidates = pairs.filter((gap > 0) & (greatest(*cost_terms) <= 1))
    matches = _mutual_best_matches(
        candidates.select(expr("a.tracklet low"), expr("b.tracklet high"), cost)
    )
    return matches.filter("is_mutual").select("low", "high")


def _interpolate_gap_boxes(gap_links: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Linearly interpolate a box for each frame in a gap, using the preceding tracklet's ID."""
    before = endpoints.filter("is_last").selectExpr("tracklet AS low", "struct(*) AS a")
    after = endpoints.filter("NOT is_last").selectExpr(
        "tracklet AS high", "struct(*) AS b"
    )
    spans = gap_links.join(before, "low").join(after, "high")
    gaps = spans.filter("b.frame_number - a.frame_number > 1")
    frames = expr("explode(sequence(a.frame_number + 1, b.frame_number - 1))")
    fraction = "(frame_number - a.frame_number) / (b.frame_number - a.frame_number)"
    return gaps.withColumn("frame_number", frames).selectExpr(
        "low AS box_id",
        "frame_number",
        *(f"a.{name}" for name in (*TIMELINE_KEY, *CHANNELS)),
        *(
            f"int(a.{name} + (double(b.{name}) - a.{name}) * {fraction}) {name}"
            for name in CORNERS
        ),
    )


def _assign_ambiguous_boxes(
    boxes: DataFrame, interpolated: DataFrame, rules: TrackingRules
) -> DataFrame:
    """Assign unresolved boxes (``high``) to tracklets (``low``) and flag duplicate detections."""
    observed = boxes.filter("NOT is_tangled").withColumn("box_id", col("tracklet"))
    positions = interpolated.selectExpr("*", "false is_seen").union(
        observed.selectExpr(*interpolated.columns, "true")
    )
    join_keys = [*TIMELINE_KEY, "frame_number"]
    unresolved = boxes.filter("is_tangled")
    targets = positions.join(
        materialize(unresolved.select(*join_keys).distinct()), join_keys, "left_semi"
    )
    pairs = overlapping_pairs(materialize(targets), unresolved, join_keys)
    candidates = _score_candidate_matches(
        pairs, rules, col("frame_number"), col("a.is_seen")
    )
    assignments = first_per_group(candidates, ["high"], ["cost", "low"])
    rank = row_number().over(
        Window.partitionBy("low", "frame_number").orderBy("cost", "high")
    )
    is_duplicate = col("is_seen") | (rank > 1)
    return materialize(
        assignments.select("low", "high", is_duplicate.alias("is_double"))
    )


def _group_unassigned_boxes(boxes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Link unassigned duplicates to their original and other unassigned boxes by chain."""
    unassigned = boxes.filter("is_tangled").join(
        assignments, expr("box_id = high"), "left_anti"
    )
    first_in_chain = "min(box_id) OVER (PARTITION BY run)"
    edges = unassigned.selectExpr(
        f"coalesce(original, {first_in_chain})", "box_id", "original IS NOT NULL"
    )
    return materialize(edges.toDF(*assignments.columns))


def track_identities(
    detections: DataFrame, rules: TrackingRules = TrackingRules()
) -> DataFrame:
    """Deduplicate video detections and assign an ``object_number`` within each video and class.

    Objects are numbered from 1 in order of appearance. If an object is detected more than once in
    a frame, all but one of those boxes are flagged ``is_double``.
    """
    valid = detections.filter(
        is_video() & not_null(*BOX_ORDER, "detection_id") & has_area()
    )
    value_cols = [*BOX_ORDER, *CHANNELS, "confidence"]
    records = valid.select("detection_id", "loaded_at", *value_cols)
    earliest = first_per_group(
        records, ["detection_id"], ["loaded_at", *value_cols]
    ).drop("loaded_at")
    boxes = _assign_tracklets(
        with_ordered_id(earliest, [*BOX_ORDER, "detection_id"], "box_id"), rules
    )

    endpoints = _tracklet_endpoints(boxes.filter("NOT is_tangled"), rules)
    gap_links = _match_tracklets_across_gaps(endpoints, rules)
    assignments = _assign_ambiguous_boxes(
        boxes, _interpolate_gap_boxes(gap_links, endpoints), rules
    )
    assignments = assignments.union(_group_unassigned_boxes(boxes, assignments))
    edges = gap_links.union(assignments.drop("is_double"))

    # A tracklet takes the ID of its first box, and an object takes the ID of its first tracklet.
    tracklets = boxes.filter("box_id = tracklet").select(*TIMELINE_KEY, "tracklet")
    components = with_component(tracklets, "tracklet", edges, "object_id")
    objects = components.filter("tracklet = object_id").drop("tracklet")
    object_numbers = with_rank_in_group(
        objects, TIMELINE_KEY, "object_id", "object_number"
    ).drop(*TIMELINE_KEY)
    duplicate_flags = assignments.selectExpr("high AS tracklet", "is_double")
    labels = (
        components.join(object_numbers, "object_id")
        .join(duplicate_flags, "tracklet", "left")
        .fillna(False)
    )
    identity_cols = ("object_number", "is_double")
    labelled = boxes.join(
        materialize(labels.select("tracklet", *identity_cols)), "tracklet"
    )
    return labelled.select("detection_id", *BOX_ORDER, *identity_cols)
