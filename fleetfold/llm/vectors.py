"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers that one block of vectors holds at most.
BLOCK_VALUES = 1 << 20


def usable_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows with a vector of finite numbers in the table's usual length, and that length.

    Of several lengths the most frequent one counts, of equally frequent ones the
    greatest. Without any vector the table is empty and the length 0.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().agg(F.max(F.struct("count", "length")))
    usual = lengths.first()[0]
    width = usual.length if usual else 0
    return rows.where(F.size(vector) == width), width


def matrix(column: pd.Series, dtype=np.float64) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return np.array(column.tolist(), dtype=dtype)


def _blocks(count: int, width: int, least: int) -> int:
    """How many blocks ``count`` vectors are dealt to: at least ``least``, unless these would be tiny."""
    return max(1, -(-count * width // BLOCK_VALUES), min(least, count // 256))


def search_in_blocks(
    queries: DataFrame,
    rows: DataFrame,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    width: int,
) -> DataFrame:
    """``search`` on blocks of queries and rows, so that every query meets every row exactly once.

    Both tables are dealt to blocks by number, whatever they hold, so a label or a
    group of copies with a large share of the rows does not gather in one task.
    A task holds one block of either table. Pass stored tables: the blocks are
    counted first and must come out alike when a task is repeated.
    """
    # Each block of queries is searched in all blocks of rows, so the rows make up for few queries.
    query_blocks, row_blocks = _blocks(queries.count(), width, 1), _blocks(rows.count(), width, 32)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(own_blocks))
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.withColumn(own, number.cast("int")).withColumn(other, every)

    left = dealt(queries, "_query_block", query_blocks, "_row_block", row_blocks)
    right = dealt(rows, "_row_block", row_blocks, "_query_block", query_blocks)
    keys = ["_query_block", "_row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)


def best_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of each group's ``count`` highest scores, equal scores by smaller id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.empty(0, int)
    place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
    return order[place < count]
