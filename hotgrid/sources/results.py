"""Reading earlier result folders (CSV ``id,gi``) back as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.session import folder_names_as_text

RESULT_SCHEMA = "id string, gi double"


def read_result_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every CSV part file under ``root/run_name=<run>/``.

    Returns ``run_name, file_name, id, gi``. The header line of each part
    file is skipped and every data row is kept, the first one included.
    """
    with folder_names_as_text(spark):
        raw = (
            spark.read.schema(RESULT_SCHEMA)
            .option("header", True)
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", False)
            .option("basePath", root)
            .csv(root)
        )
    return raw.select(
        "run_name",
        F.col("_metadata.file_path").alias("file_name"),
        "id", "gi",
    )


def write_result_dirs(rows: DataFrame, root: str) -> None:
    """Writes result rows as CSV folders, one per run, rows in ``row_no`` order."""
    (
        rows.repartition("run_name")
        .sortWithinPartitions("run_name", "file_name", "row_no")
        .select("run_name", "id", "gi")
        .write.mode("errorifexists")
        .option("header", True)
        .partitionBy("run_name")
        .csv(root)
    )
