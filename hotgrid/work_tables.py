"""Intermediate tables under the shared work folder.

A table is written once and read back, which cuts the lineage: its files
outlive any executor, and later stages read them instead of computing their
input again. ``work_tables`` removes the tables made inside its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hotgrid.session import new_work_path

# The paths made in the innermost open block of this thread; each thread has its own.
_made: ContextVar[list[str] | None] = ContextVar("work_tables_made", default=None)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Writes ``df`` as a Parquet table in the work folder and reads it back.

    Spark removes the shuffle files of the write as soon as it is done, so a
    job of many steps needs the disk of its largest step, not of their sum.
    """
    spark = df.sparkSession
    path = new_work_path(spark, purpose)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    made = _made.get()
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Deletes tables that ``materialize`` wrote in this run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)


@contextmanager
def work_tables(spark: SparkSession, keep_last: bool = False) -> Iterator[list[str]]:
    """Removes, on exit, the intermediate tables written inside the block.

    Use it around a query and the action that consumes its result::

        with work_tables(spark):
            top_hotspots(spark, tables).write.parquet(target)

    Nothing read after the block may depend on these tables. With
    ``keep_last`` the table written last outlives the block and belongs to the
    enclosing one, if any. Blocks in other threads are not affected.
    """
    made: list[str] = []
    outer = _made.set(made)
    done = False
    try:
        yield made
        done = True
    finally:
        _made.reset(outer)
        if done and keep_last and made:
            enclosing, kept = _made.get(), made.pop()
            if enclosing is not None:
                enclosing.append(kept)
        remove_tables(spark, made)
