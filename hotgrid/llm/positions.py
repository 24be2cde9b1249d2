"""Gapless positions inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a group that one task numbers.
ROWS_PER_SLICE = 50_000


def numbered_within(df: DataFrame, group: str, slice_by: Column, order: list[str], name: str,
                    rows: int) -> DataFrame:
    """``df`` with each row's position from 0 in its group, as column ``name``.

    A hash of ``slice_by`` deals each group into slices; a row's position is
    its place in its slice plus the sizes of the slices before. So no task
    holds more than a slice, also where one group has most of the ``rows``.
    ``df`` is read twice and should be a written table.
    """
    slices = 1 + rows // ROWS_PER_SLICE
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(slice_by), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_rows")).select(
        group, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(sizes, [group, "_slice"]).withColumn(
        name, (F.col("_before") + F.col("_place")).cast("long")).drop("_slice", "_place", "_before")
