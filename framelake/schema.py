"""Schemas for detection records and related tables."""

from collections.abc import Iterable, Mapping

# The 28 columns of a detection record, in the order used by files and tables.
RECORD_TYPES = {
    "source_type": "string",
    "source_id": "string",
    "frame_number": "int",
    "class_id": "bigint",
    "class_name": "string",
    "confidence": "double",
    "x_min": "int",
    "y_min": "int",
    "x_max": "int",
    "y_max": "int",
    "width": "int",
    "height": "int",
    "area_pixels": "int",
    "frame_width": "int",
    "frame_height": "int",
    "bbox_area_ratio": "double",
    "center_x": "double",
    "center_y": "double",
    "center_x_norm": "double",
    "center_y_norm": "double",
    "position_region": "string",
    "dominant_color_name": "string",
    "dom_r": "int",
    "dom_g": "int",
    "dom_b": "int",
    "timestamp_sec": "double",
    "ingestion_date": "string",
    "detection_id": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)

# Warehouse rows add lineage columns: the staging file, video window and load time.
WAREHOUSE_TYPES = {
    "file_path": "string",
    **RECORD_TYPES,
    "window_10s": "bigint",
    "loaded_at": "timestamp_ntz",
}

# A raw bounding box from a detector run, before enrichment.
RAW_BOX_TYPES = {
    "run_id": "bigint",
    "source_id": "string",
    "frame_number": "int",
    "box_index": "int",
    "source_type": "string",
    "fps": "double",
    "frame_width": "int",
    "frame_height": "int",
    "class_id": "bigint",
    "confidence": "double",
    "x1": "double",
    "y1": "double",
    "x2": "double",
    "y2": "double",
    "mean_b": "double",
    "mean_g": "double",
    "mean_r": "double",
}

FRAME_KEY = ("source_id", "frame_number")
RAW_BOX_KEY = ("run_id", *FRAME_KEY, "box_index")
CORNERS = ("x_min", "y_min", "x_max", "y_max")
RAW_CORNERS = ("x1", "y1", "x2", "y2")
CHANNELS = ("dom_r", "dom_g", "dom_b")

IMAGE = "image"
VIDEO = "video"
PERSON = "person"


def ddl(types: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def require_record_columns(columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any missing record columns. Extra columns are allowed."""
    present = set(columns)
    missing = [name for name in RECORD_COLUMNS if name not in present]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
