"""Batch and streaming readers for landed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollwatch import schemas

# Each table is stored at <data_dir>/<name>.parquet, as a single file or a directory of files.
TABLE_SCHEMAS = {
    "call_records": schemas.LANDED_CALL_SCHEMA,
    "call_csv_lines": schemas.LINE_SCHEMA,
    "call_messages": schemas.MESSAGE_SCHEMA,
    "legacy_csv_lines": schemas.LINE_SCHEMA,
    "wide_records": schemas.SWITCH_RECORD_SCHEMA,
    "alert_messages": schemas.MESSAGE_SCHEMA,
    "call_alerts": schemas.STORED_ALERT_SCHEMA,
    "window_alerts": schemas.WINDOW_ALERT_SCHEMA,
    "caller_reviews": schemas.CALLER_REVIEW_SCHEMA,
    "early_reviews": schemas.CALLER_REVIEW_SCHEMA,
    "detection_rules": schemas.SAVED_RULE_SCHEMA,
    "rule_deployments": schemas.RULE_DEPLOYMENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch, using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table listed in ``TABLE_SCHEMAS``. The first micro-batch has all existing data."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, including its subdirectories.

    Each micro-batch reads all unprocessed files, or the oldest ``max_files`` if set.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
