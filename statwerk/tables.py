"""Reading the warehouse and raw-delivery tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tables that grow with the data, with a unique row key. Everything else is a
# small dimension or log that is broadcast or read once.
LARGE_TABLE_KEYS = {
    "facts_legacy": ["fact_id"],
    "export_lines": ["file_path", "line_no"],
    "office_exports": ["file_path", "line_no"],
    "commuter_lines": ["file_path", "line_no"],
    "wage_sheets": ["file_path", "sheet", "row_no"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other failure to read it is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the folder has a table of this name."""
    return has_files(spark, f"{folder.rstrip('/')}/{name}.parquet")


def spread_narrow_scan(df: DataFrame, key: list[str]) -> DataFrame:
    """Hash-spread a scan that arrives in fewer partitions than the cluster has cores.

    A large table stored as one file with one row group is read by a single
    task, and the CPU-heavy decoding that follows would run on one core. Such a
    scan is hash-partitioned on its unique row key, which places every row
    deterministically, so a retried task after a lost executor sees the same
    rows. A scan that is already wide (any warehouse-sized input spread over
    many files) is returned unchanged and gains no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *key)


class Tables:
    """Lazy access to the named tables of one folder: ``Tables(spark, f).geography``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            df = read_table(self.spark, self.folder, name)
            if name in LARGE_TABLE_KEYS:
                df = spread_narrow_scan(df, LARGE_TABLE_KEYS[name])
            self._cache[name] = df
        return self._cache[name]


def write_fact_table(facts: DataFrame, path: str) -> None:
    """Write a fact table, partitioned by indicator, to the new folder ``path``.

    Rows are rebalanced on indicator and year: adaptive execution splits a hot
    indicator-year into several tasks of the advisory partition size and merges
    small ones, so each indicator lands in few files and no single task carries
    a whole hot indicator. The record cap bounds the size of any one file.
    """
    (facts.hint("rebalance", "indicator_id", "year")
     .write.mode("errorifexists").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("indicator_id").parquet(path))
