"""Tables made of parts that change together: a reader finds the last finished set of parts, never half of one.

Parts are written to new folders first.  A commit then lists the folders that now count.  It is a table with one file,
so it is there in full or not at all, and its number can be taken only once: of two writers, one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PARTS = "name string, folder string, number long"


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``, in order; none if it isn't there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def commit(spark: SparkSession, path: str, parts: list[tuple[str, str, int]]) -> None:
    """Make ``parts`` (name, folder and a number of their own) what readers of the table at ``path`` find."""
    last = max((int(name.split("-")[1]) for name in names(spark, f"{path}/commits")), default=0)
    spark.createDataFrame(parts, PARTS).coalesce(1).write.parquet(f"{path}/commits/commit-{last + 1:012d}")


def parts(spark: SparkSession, path: str) -> dict[str, tuple[str, int]]:
    """Folder and number of each part, by name, as of the last finished commit."""
    for last in reversed(names(spark, f"{path}/commits")):
        if "_SUCCESS" in names(spark, f"{path}/commits/{last}"):
            rows = spark.read.schema(PARTS).parquet(f"{path}/commits/{last}").collect()
            return {r["name"]: (r["folder"], r["number"]) for r in rows}
    return {}


def read_folders(spark: SparkSession, folders: list[str], schema: StructType | str) -> DataFrame:
    """The rows in ``folders``; none for no folder."""
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
