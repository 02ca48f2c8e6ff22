"""Read the registry's Parquet tables under their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables folder. Reads go
through ``DataFrame.to(schema)`` so that column order and types are the declared ones while
the scan still prunes columns and takes pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import SCHEMAS, struct_type


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame with its declared schema."""
    return spark.read.parquet(table_path(tables_dir, name)).to(struct_type(name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _is_file(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isFile()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream: files added under it later arrive as new micro-batches.

    A folder is watched as is. A single Parquet file is watched through a glob that matches only
    it, since file streams need a pattern or a folder rather than a file path.
    """
    path = table_path(tables_dir, name)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
