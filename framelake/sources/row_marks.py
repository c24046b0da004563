"""Deletion vectors that filter rows out of a Parquet scan by file and row position.

An anti join on many keys would shuffle and sort every retained row. With one bit per row, only
keys and positions are shuffled, and full rows go straight from the scan to the writer.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, broadcast, col

from framelake.scratch import materialize

# The deletion vector for a block of 32,768 rows takes 8 KB.
BLOCKS_PER_BROADCAST = 4096
_BLOCK_KEY = ["_part", "_file", "_block"]


def with_row_location(scan_df: DataFrame) -> DataFrame:
    """Add each row's position within its ``_part``, a directory that usually holds a single file."""
    return scan_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_name) AS _file",
        "bitmap_bucket_number(_metadata.row_index + 1) AS _block",
        "bitmap_bit_position(_metadata.row_index + 1) AS _bit",
    )


def build_deletion_vectors(positions_df: DataFrame) -> DataFrame:
    """Aggregate row positions into one bitmap per affected block, stored in ``_bytes``."""
    bitmaps_df = positions_df.groupBy(*_BLOCK_KEY).agg(
        bitmap_construct_agg("_bit").alias("bits")
    )
    # Spark copies a binary value for each row that accesses it, but reads an array in place.
    hex_pairs_expr = "regexp_extract_all(hex(bits), '..', 0)"
    byte_array_expr = (
        f"transform({hex_pairs_expr}, byte -> smallint(conv(byte, 16, 10))) AS _bytes"
    )
    return materialize(bitmaps_df.selectExpr(*_BLOCK_KEY, byte_array_expr))


def batch_deletion_vectors(
    vectors_df: DataFrame,
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield the affected parts and their deletion vectors in batches small enough to broadcast."""
    parts_by_batch = defaultdict(list)
    cumulative_blocks = 0
    for part, num_blocks in sorted(vectors_df.groupBy("_part").count().collect()):
        parts_by_batch[cumulative_blocks // BLOCKS_PER_BROADCAST].append(part)
        cumulative_blocks += num_blocks
    for parts in parts_by_batch.values():
        yield parts, vectors_df.filter(col("_part").between(parts[0], parts[-1]))


def apply_deletion_vectors(df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Filter out the rows whose positions are set in one batch of deletion vectors."""
    joined_df = df.join(broadcast(vectors_df), _BLOCK_KEY, "left")
    return joined_df.filter(
        "_bytes IS NULL OR getbit(_bytes[int(_bit DIV 8)], int(_bit % 8)) = 0"
    )
