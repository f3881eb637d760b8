"""Readers for call files and switch records in a landing directory, and for archived lines."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    replace,
    unix_micros,
    url_decode,
)

from tollwatch.formats.call_lines import (
    calls_from_lines,
    legacy_calls_from_lines,
    classify_lines,
)
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.operators.ordered import with_running_aggregates
from tollwatch.schemas import CALL_SCHEMA, INGESTED_CALL_SCHEMA, LINE_SCHEMA, conform
from tollwatch.sources.tables import stream_parquet


class LineSource(Protocol):
    """A source of text lines for the ingest jobs."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream new lines with at least ``file_name``, ``read_at`` and ``line_text``."""

    def number(self, lines: DataFrame) -> DataFrame:
        """Return a micro-batch of the stream with ``line_id`` and ``line_no`` assigned."""


@dataclass(frozen=True)
class CsvFolder:
    """A landing directory for UTF-8 ``*.csv`` files. Large files are read in parallel."""

    path: str
    max_files: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return self._lines(reader)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._lines(spark.read)

    def number(self, lines: DataFrame) -> DataFrame:
        """Assign line numbers using a count per file block, to avoid shuffling the lines.

        ``line_id`` is the read time in nanoseconds plus the line's position, oldest file first,
        so it also increases across reads.
        """
        block_keys = ["file_time", "file_name", "block_start"]
        indexed_lines = lines.withColumn("scan_id", monotonically_increasing_id())
        block_counts = indexed_lines.groupBy(*block_keys).agg(
            F.min("scan_id").alias("first_scan_id"), count("*").alias("block_lines")
        )
        aggregates = {"before_block": (F.sum, col("block_lines"))}
        block_offsets = with_running_aggregates(
            block_counts, [], block_keys, aggregates, include_current=False
        ).withColumn(
            "before_file",
            F.min("before_block").over(Window.partitionBy("file_time", "file_name")),
        )
        position = col("before_block") + col("scan_id") - col("first_scan_id")
        return join_skewed_groups(indexed_lines, block_offsets, block_keys).select(
            (unix_micros("read_at") * 1000 + position).alias("line_id"),
            "file_name",
            "read_at",
            (position - col("before_file") + 1).cast("int").alias("line_no"),
            "line_text",
        )

    def _lines(self, reader) -> DataFrame:
        return reader.text(self.path, lineSep="\n", pathGlobFilter="*.csv").select(
            _file_name(),
            col("_metadata.file_modification_time").alias("file_time"),
            col("_metadata.file_block_start").alias("block_start"),
            date_trunc("millisecond", current_timestamp()).alias("read_at"),
            col("value").alias("line_text"),
        )


@dataclass(frozen=True)
class LineArchive:
    """A Parquet archive of lines, replayed with their original ids and read timestamps."""

    path: str
    max_files: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, LINE_SCHEMA, self.max_files)

    def number(self, lines: DataFrame) -> DataFrame:
        return lines


def read_calls(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read and parse a directory of call files, as a batch or a stream."""
    source = CsvFolder(path)
    lines = source.stream(spark) if stream else source.read(spark)
    return conform(calls_from_lines(classify_lines(lines)), INGESTED_CALL_SCHEMA)


def read_legacy_calls(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read a directory of legacy three-column files, setting all other call fields to null."""
    source = CsvFolder(path)
    lines = source.stream(spark) if stream else source.read(spark)
    return conform(
        legacy_calls_from_lines(classify_lines(lines, headers=False)), CALL_SCHEMA
    )


def read_switch_records(
    spark: SparkSession, path: str, stream: bool = False
) -> DataFrame:
    """Read the name and full contents of each ``*.json`` file in a directory."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path, wholetext=True, pathGlobFilter="*.json").select(
        _file_name(), col("value").alias("record_json")
    )


def _file_name() -> Column:
    """Decode Spark's URI-encoded file name, escaping ``+`` so it is not decoded as a space."""
    escaped = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(escaped).alias("file_name")
