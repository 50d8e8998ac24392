"""Writers for the job outputs: Parquet tables, CSV, GeoJSON text, day partitions.

Every writer replaces its target (or, for day partitions, only the partitions
present in the data), so rerunning a job after a failure leaves exactly one
copy of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": CSV_TIME_FORMAT,
    "timestampFormat": CSV_TIME_FORMAT,
    "encoding": "UTF-8",
    # Spark trims blanks around values on write by default; text must survive unchanged.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    Without it every task writes a file for every partition value it holds.
    The rebalance shuffle lets adaptive execution split a hot value over
    several tasks and merge small ones, so files come out near the advisory
    partition size whatever the skew.
    """
    return df.hint("rebalance", *columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing the target; partitioned writes are rebalanced first."""
    if partition_by:
        _rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header line, quotes doubled inside quoted fields, null and empty as empty fields."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("nullValue", "").option("emptyValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with an explicit schema."""
    return (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def write_text(df: DataFrame, column: str, path: str, partition_by: list[str] | None = None) -> None:
    """One line per row holding ``column`` (for example a GeoJSON document).

    Documents are written by the tasks that hold them: they are long, and a
    partition gets few of them.
    """
    cols = [column] + (partition_by or [])
    df.select(*cols).write.mode("overwrite").partitionBy(*(partition_by or [])).text(path)


def write_by_day(df: DataFrame, path: str, ts: str = "reported", day_column: str = "report_day") -> None:
    """Write partitioned by calendar day, replacing only the days present in ``df``."""
    dated = _rebalanced(df.withColumn(day_column, F.to_date(ts)), [day_column])
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_column).parquet(path))
