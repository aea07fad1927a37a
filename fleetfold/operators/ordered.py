"""Order-dependent steps that stay spread out when one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive order values handled by one window partition of the fill.
DEFAULT_BLOCK = 4096


def carry_forward(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, per ``keys`` in ``order`` order.

    A window over a whole group sorts the group in one task, so one large file
    (or any hot key) would be a single straggler. Rows are cut instead into
    blocks of ``block`` consecutive ``order`` values:

    1. each block's last non-null value is an aggregate per (keys, block);
    2. the value carried into a block is a window over those block rows, one
       row per block, so a group of N rows sorts only N / ``block`` rows here;
    3. inside a block the fill is a window partitioned by (keys, block), which
       shares the shuffle of the join with step 2 and spreads a hot group over
       as many tasks as it has blocks.

    ``order`` must be an integer column; rows with a null ``order`` get no value.
    """
    blk = "_carry_block"
    val = "_carry_value"
    rows = df.withColumn(blk, F.floor(F.col(order) / F.lit(block))).withColumn(val, value)
    # max_by skips rows whose ordering is null, so only non-null values compete.
    ends = rows.groupBy(*keys, blk).agg(
        F.max_by(val, F.when(F.col(val).isNotNull(), F.col(order))).alias("_block_last")
    )
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *keys, blk, F.last("_block_last", ignorenulls=True).over(before).alias("_carried_in")
    )
    within = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.join(carried, [*keys, blk], "left")
        .withColumn(out, F.coalesce(F.last(val, ignorenulls=True).over(within), F.col("_carried_in")))
        .drop(blk, val, "_carried_in")
    )


def number_runs(df: DataFrame, keys: list[str], block: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based number of the run of equal consecutive ``value`` each row is in.

    Rows are ordered per ``keys`` by (``block``, ``order``); ``block`` is a
    coarse ordering column the caller derives (a time bucket, a line range).
    One window pass over each block numbers the changes inside it. A table with
    one row per block then holds the block's first and last value and its
    inside changes; a window over those rows (one per block, so a group of N
    rows sorts N / block size rows) gives each block the number of runs begun
    before it and whether its first row begins a run. Nulls compare as equal.
    """
    within = Window.partitionBy(*keys, block).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("_first", F.row_number().over(within) == 1).withColumn(
        "_prev", F.lag(value).over(within)
    )
    rows = rows.withColumn("_change", (~F.col("_first") & ~F.col("_prev").eqNullSafe(F.col(value))).cast("long"))
    rows = rows.withColumn("_inside", F.sum("_change").over(upto)).drop("_first", "_prev", "_change")
    o = F.struct(*order)
    blocks = rows.groupBy(*keys, block).agg(
        F.min_by(F.col(value), o).alias("_head"),
        F.max_by(F.col(value), o).alias("_tail"),
        F.max("_inside").alias("_changes"),
    )
    by_block = Window.partitionBy(*keys).orderBy(block)
    starts = (
        (F.row_number().over(by_block) == 1) | ~F.lag("_tail").over(by_block).eqNullSafe(F.col("_head"))
    ).cast("long")
    blocks = blocks.withColumn("_head_starts", starts)
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *keys,
        block,
        "_head_starts",
        F.coalesce(F.sum(F.col("_head_starts") + F.col("_changes")).over(before), F.lit(0)).alias("_offset"),
    )
    return (
        rows.join(blocks, [*keys, block], "left")
        .withColumn(out, F.col("_offset") + F.col("_head_starts") + F.col("_inside"))
        .drop("_offset", "_head_starts", "_inside")
    )
