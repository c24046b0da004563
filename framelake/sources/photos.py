"""Decode JPEG and PNG files in the JVM using Spark's ``image`` source, with no extra dependencies."""

import struct
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, substring_index, when

from framelake.scratch import materialize, scratch_folder
from framelake.sources.folders import is_plain_uri, resolve_uri, open_file, scan_files
from framelake.sources.storage import StoragePath
from framelake.tasks import flat_map_rows
from framelake.vision.decoding import UnreadableMedia
from framelake.vision.lossless import PNG_SIGNATURE, decode_png

# Spark plans a scan from an in-memory list of paths, so images are scanned in batches.
IMAGES_PER_SCAN = 100_000
# Per-file open cost used when packing images into partitions. With Spark's 4 MB default,
# every 32 images need a new task, which reloads the detector.
IMAGE_COST_BYTES = 8 << 10
TASKS_PER_CORE = 4
# Thumbnail limits: maximum file size, and maximum sum of width and height.
THUMBNAIL_BYTES = 64 << 10
THUMBNAIL_SIDES = 256


def decode_thumbnail(file: dict) -> np.ndarray | None:
    """Decode a PNG directly if it is small enough that Spark's per-file scan overhead dominates.

    Return None to fall back to the Spark scan, which also decides whether a file is corrupt.
    """
    if file["size_bytes"] <= THUMBNAIL_BYTES:
        with open_file(file["uri"]) as stream, suppress(UnreadableMedia, struct.error):
            header = stream.read(24)
            dimensions = struct.unpack(">II", header[16:])
            if header.startswith(PNG_SIGNATURE) and sum(dimensions) <= THUMBNAIL_SIDES:
                return decode_png(header + stream.read())
    return None


def _small_file_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned for many small files, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-wide configs, which both sessions already share.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    min_partitions = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
    session.conf.set("spark.sql.files.openCostInBytes", IMAGE_COST_BYTES)
    # The image source would otherwise rerun codegen for its row encoder on every file.
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    return session


def _copy_to_plain_uris(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        if file["plain_uri"] != file["uri"]:
            (source_fs, source_path), (target_fs, target_path) = resolve_uri(
                file["uri"]
            ), resolve_uri(file["plain_uri"])
            with source_fs.open_input_stream(
                source_path
            ) as reader, target_fs.open_output_stream(target_path) as writer:
                writer.write(reader.read())
        yield file


def scan_photos(
    images_df: DataFrame, batch_size: int = IMAGES_PER_SCAN
) -> tuple[DataFrame, Iterator]:
    """Return the listed images with a unique ``photo`` join key, and the scans that decode them.

    Each scan has ``photo``, ``height``, ``width``, ``nChannels`` and ``data``; the width is negative
    if decoding fails. Files that Spark would skip or misread because of their names, such as
    ``_DSC0042.JPG``, are read from a copy in the shared scratch directory. The scans use a separate
    SparkSession, so materialize any derived DataFrame before joining it to other data.
    """
    spark = images_df.sparkSession
    scratch_dir = StoragePath(spark, scratch_folder(spark, "photos"))
    scratch_dir.make_folder()
    scratch_uri = concat(lit(f"{scratch_dir}/"), sha2("uri", 256))
    copy_plan_df = images_df.withColumn(
        "plain_uri", when(is_plain_uri(), col("uri")).otherwise(scratch_uri)
    )
    schema = "source_type string, source_id string, plain_uri string"
    files_df = materialize(flat_map_rows(copy_plan_df, _copy_to_plain_uris, schema))

    def iter_scans() -> Iterator[DataFrame]:
        session = _small_file_session(spark)
        uris = (uri for (uri,) in files_df.select("plain_uri").toLocalIterator())
        while batch_uris := list(islice(uris, batch_size)):
            decoded_df = scan_files(session, "image", batch_uris).select("image.*")
            yield decoded_df.withColumn("photo", substring_index("origin", "/", -1))

    return (
        files_df.withColumn("photo", substring_index("plain_uri", "/", -1)),
        iter_scans(),
    )
