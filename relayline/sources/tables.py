"""Reading the relay's tables from a folder that holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a table folder, e.g. ``pulled_messages`` or ``subscriptions``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema, **options):
    """Stream a table of a table folder with a declared schema.

    A table stored as one file is streamed through its folder with a file-name
    filter, since a file stream needs a directory.
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, value)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
