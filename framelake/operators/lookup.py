"""Skew-aware join against a lookup table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

MAX_BROADCAST_KEYS = 100_000


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Inner-join ``df`` to ``lookup``, which has one narrow row per ``key``.

    The lookup's ``count_col`` holds each key's row count in ``df`` and is dropped from the result.
    At most ``broadcast_keys`` entries are broadcast: the whole table if it fits, otherwise the hot
    keys that each account for more than ``1 / broadcast_keys`` of the rows. Only the remaining rows
    are shuffled, so hot keys cause no skewed partitions, with or without adaptive execution.

    Both inputs may be read more than once, so they should be materialized.
    """
    n_keys, n_rows = lookup.agg(count("*"), F.sum(count_col)).first()
    if n_keys <= broadcast_keys:
        return df.join(broadcast(lookup.drop(count_col)), key)
    is_hot = col(count_col) * broadcast_keys > n_rows
    hot_keys = broadcast(lookup.filter(is_hot).drop(count_col))
    other_keys = lookup.filter(~is_hot).drop(count_col)
    return df.join(hot_keys, key).union(
        df.join(hot_keys, key, "left_anti").join(other_keys, key)
    )
