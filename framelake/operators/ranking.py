"""Skew-tolerant ranking, row numbering and running totals."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from framelake.scratch import materialize

Order = Sequence[str | Column]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so a skewed
    group shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group. ``dropDuplicates`` would keep an arbitrary row."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_ordered_id(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a unique bigint id that increases in ``order_by`` order but is not consecutive.

    The result is materialized, so the ids are stable across reads.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )


def with_position(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number, collecting only one count per sorted partition."""
    helper_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    partitions = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partitions), initial=1)
    offsets = {
        index: start - first_id
        for (index, first_id, _), start in zip(partitions, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, expr(f"_id + array({offsets_sql})[_slice]")
    ).drop(*helper_cols)


def with_rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    block_size: int = 1 << 16,
) -> DataFrame:
    """Number each group's rows from 1 by ``position_col``, an integer unique within the group.

    Rows are ranked within blocks of positions, so the group-wide window has one row per block.
    """
    blocked = df.withColumn("_block", expr(f"{position_col} DIV {block_size}"))
    block_keys = [*keys, "_block"]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    block_counts = blocked.groupBy(*block_keys).count()
    offsets = block_counts.select(
        *block_keys, (running_count - col("count")).alias("_before")
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    ranked = blocked.withColumn(output_col, rank_in_block).join(offsets, block_keys)
    return ranked.withColumn(output_col, col("_before") + col(output_col)).drop(
        "_block", "_before"
    )
