"""Sample a corpus to meet target token shares on several marginals at once."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from framelake.llm.columns import quoted_col, unique_column_name
from framelake.operators.lookup import join_lookup_table
from framelake.scratch import materialize

_LOG = logging.getLogger(__name__)
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Marginal:
    """Target token shares for the values of a column. Null is treated as a regular value.

    Values in ``shares`` get the given share. The others split the remainder in proportion to their
    token counts raised to ``exponent``: 1 keeps the original distribution and 0 makes it uniform.
    Shares of values missing from the data are dropped, and all shares are normalized to sum to 1.
    """

    column: str
    shares: Mapping[str | None, float] = field(default_factory=dict)
    exponent: float = 1.0


@dataclass(frozen=True)
class RakingConfig:
    """Convergence settings for raking (iterative proportional fitting).

    ``local_cells`` limits how many cells are fitted in memory or broadcast; results are unaffected.
    """

    tolerance: float = 1e-6
    max_sweeps: int = 500
    local_cells: int = 200_000


def _marginal_key(index: int) -> Column:
    """Return a cell's value for one marginal, wrapped in a struct as a null-safe join key."""
    return struct(col("cell")[index].alias("of_cell"))


def _sum_columns(df: DataFrame, *columns: Column) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, columns)).first()]


def _target_share(value_totals: DataFrame, marginal: Marginal) -> Column:
    explicit = lit(None).cast("double")
    for value, share in marginal.shares.items():
        explicit = when(col("value.of_cell").eqNullSafe(value), float(share)).otherwise(
            explicit
        )
    tempered = when(explicit.isNull(), F.pow("supply", marginal.exponent))
    explicit_sum, tempered_sum = _sum_columns(value_totals, explicit, tempered)
    remainder = max(1 - explicit_sum, 0.0) if tempered_sum else 0.0
    return coalesce(explicit, remainder * tempered / (tempered_sum or 1)) / (
        explicit_sum + remainder or 1
    )


def _compute_token_targets(
    cells: DataFrame, index: int, marginal: Marginal, budget: float
) -> DataFrame:
    """Compute each value's token target: its share of ``budget``, capped at its available tokens."""
    value_totals = cells.groupBy(_marginal_key(index).alias("value")).agg(
        F.sum("tokens").alias("supply")
    )
    share = _target_share(value_totals, marginal)
    supply = col("supply")
    scale, next_scale = 0.0, float(budget)
    while next_scale > scale * (1 + 1e-9):
        scale = next_scale
        is_capped = supply < scale * share
        capped_tokens, uncapped_share = _sum_columns(
            value_totals, when(is_capped, supply), when(~is_capped, share)
        )
        next_scale = (
            (budget - capped_tokens) / uncapped_share if uncapped_share else scale
        )
    return value_totals.select(
        "value", least(supply, scale * share).alias(f"target_{index}")
    )


def _with_targets(
    cells: DataFrame, marginals: Sequence[Marginal], budget: float
) -> DataFrame:
    """Add a ``target_<n>`` column per marginal with the token target for each cell's value."""
    result = cells
    for index, marginal in enumerate(marginals):
        targets = _compute_token_targets(cells, index, marginal, budget)
        result = (
            result.withColumn("value", _marginal_key(index))
            .join(targets, "value")
            .drop("value")
        )
    return result


def _rake_in_memory(
    cells: DataFrame, marginal_order: range, raking: RakingConfig
) -> tuple[DataFrame, float]:
    table = cells.orderBy("cell").toArrow()
    tokens = table["tokens"].to_numpy()
    keys = table["cell"].to_pylist()
    values = [
        pd.Series([key[index] for key in keys], dtype=object)
        for index in marginal_order
    ]
    codes = [pd.factorize(column, use_na_sentinel=False)[0] for column in values]
    targets = [table[f"target_{index}"].to_numpy() for index in marginal_order]
    weights, error = np.ones(len(tokens)), math.inf
    for _ in range(raking.max_sweeps):
        error = 0.0
        for code, target in zip(codes, targets):
            weighted_total = np.bincount(code, tokens * np.minimum(weights, 1))[code]
            ratio = np.divide(
                target,
                weighted_total,
                out=np.ones(len(tokens)),
                where=weighted_total > 0,
            )
            weights = np.minimum(weights * ratio, _MAX_WEIGHT)
            error = max(error, np.abs(ratio - 1).max(initial=0.0))
        if error <= raking.tolerance:
            break
    return (
        cells.sparkSession.createDataFrame(table.append_column("weight", [weights])),
        error,
    )


def _rake_distributed(
    cells: DataFrame, marginal_order: range, raking: RakingConfig
) -> tuple[DataFrame, float]:
    cells = cells.withColumn("weight", lit(1.0))
    error = math.inf
    weighted_total = F.sum(col("tokens") * least("weight", lit(1.0))).alias("reached")
    for _ in range(raking.max_sweeps):
        cells = cells.withColumn("error", lit(0.0))
        for index in marginal_order:
            keyed = cells.withColumn("value", _marginal_key(index))
            totals = materialize(keyed.groupBy("value").agg(weighted_total))
            ratio = coalesce(try_divide(f"target_{index}", "reached"), lit(1.0))
            updates = {
                "weight": least(col("weight") * ratio, lit(_MAX_WEIGHT)),
                "error": greatest("error", F.abs(ratio - 1)),
            }
            cells = materialize(
                keyed.join(totals, "value").withColumns(updates).drop("reached")
            )
        error = cells.agg(F.max("error")).first()[0]
        if error <= raking.tolerance:
            break
    return cells, error


def with_sampling_probability(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    fraction: float,
    tokens_col: str = "n_tokens",
    raking: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Add a per-document sampling ``probability`` that satisfies all target marginals.

    Documents with the same marginal values form a cell. Iterative proportional fitting scales the
    cell weights to each marginal in turn. Sampling is without replacement, so effective weights
    are capped at 1 and the other cells compensate. The sample contains ``fraction`` of all tokens.
    A value with too few tokens for its share is included in full, and the shortfall is
    redistributed proportionally. Conflicting marginals log a warning, and the first takes priority.

    Only cell totals are shuffled. If there are too many cells to broadcast, documents in small
    cells are shuffled too, but never those in large cells.

    Null and negative token counts are treated as zero, and a cell with no tokens has probability 0.
    All rows are preserved, and an existing ``probability`` column is overwritten.
    """
    cell = array(
        *(quoted_col(marginal.column).cast("string") for marginal in marginals)
    )
    tokens = greatest(quoted_col(tokens_col), lit(0)).alias("tokens")
    by_cell = docs.select(cell.alias("cell"), tokens).groupBy("cell")
    totals = materialize(
        by_cell.agg(F.sum("tokens").alias("tokens"), count("*").alias("n_docs"))
    )
    cells = totals.where("tokens > 0").drop("n_docs")
    n_cells, total_tokens = _sum_columns(cells, lit(1), col("tokens"))
    rake = _rake_in_memory if n_cells <= raking.local_cells else _rake_distributed
    cells_with_targets = _with_targets(cells, marginals, fraction * total_tokens)
    fitted, error = rake(cells_with_targets, range(len(marginals))[::-1], raking)
    if error > raking.tolerance:
        _LOG.warning(
            "the target shares can't all be met; one is off by %.2g%%", 100 * error
        )

    key_col = unique_column_name(docs, "_cell")
    weight_col = unique_column_name(docs, "_weight")
    weights = totals.drop("tokens").join(
        fitted.select("cell", "weight"), "cell", "left"
    )
    weights = materialize(weights.toDF(key_col, "n_docs", weight_col))
    weighted = join_lookup_table(
        docs.withColumn(key_col, cell), weights, key_col, "n_docs", raking.local_cells
    )
    probability = least(coalesce(weight_col, lit(0.0)), lit(1.0))
    return weighted.withColumn("probability", probability).drop(key_col, weight_col)


def is_sampled(id_col: str = "doc_id", seed: int = 0) -> Column:
    """Return a predicate that samples each row according to its ``probability``.

    The random value is a hash of the id, so the sample is deterministic across retries and
    repartitioning, and duplicate rows are kept or dropped together.
    """
    random_value = shiftrightunsigned(
        xxhash64(lit(seed), quoted_col(id_col)), 11
    ) / float(1 << 53)
    return random_value < col("probability")
