"""Plans for raw feed ingestion and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tollwatch.formats.call_lines import (
    classify_lines,
    summarize_file_reads,
    file_readings,
    line_faults,
)
from tollwatch.formats.call_messages import (
    CALL_PAYLOAD,
    dead_letters,
    decode_calls,
    decode_legacy_calls,
    inspect_calls,
)
from tollwatch.formats.switch_records import SWITCH_CALL_SCHEMA, profile_fields
from tollwatch.functions.times import utc_day
from tollwatch.plans.outputs import drain_stream, written
from tollwatch.schemas import INGESTED_CALL_SCHEMA, LEGACY_CALL_SCHEMA
from tollwatch.scratch import create_scratch_dir
from tollwatch.sources.call_files import LineArchive
from tollwatch.sources.tables import read_table, stream_table, table_path
from tollwatch.sources.topics import FolderTopic
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import open_legacy_store
from tollwatch.streaming.ingest import (
    start_ingest,
    start_legacy_ingest,
    switch_record_sink,
)


def csv_to_call_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the call files and return the key and fields of each published message."""
    work_dir = create_scratch_dir(spark, "ingest")
    topic = FolderTopic(f"{work_dir}/call_topic")
    start_ingest(
        spark,
        LineArchive(table_path(data_dir, "call_csv_lines")),
        topic,
        f"{work_dir}/checkpoint",
        quarantine=f"{work_dir}/quarantine",
        ledger=f"{work_dir}/ledger",
        every=None,
    ).awaitTermination()
    published_calls = CALL_PAYLOAD.decode(topic.read(spark), "msg_value")
    return published_calls.select("msg_key", *INGESTED_CALL_SCHEMA.names)


def legacy_csv_to_topic_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the legacy files and return the calls in the topic and the store, tagged by sink."""
    work_dir = create_scratch_dir(spark, "legacy-ingest")
    topic = FolderTopic(f"{work_dir}/call_topic")
    store = open_legacy_store(f"{work_dir}/store")
    start_legacy_ingest(
        spark,
        LineArchive(table_path(data_dir, "legacy_csv_lines")),
        topic,
        store,
        f"{work_dir}/checkpoint",
        quarantine=f"{work_dir}/quarantine",
        ledger=f"{work_dir}/ledger",
        every=None,
    ).awaitTermination()
    published_calls = decode_legacy_calls(topic.read(spark)).select(
        lit("topic").alias("sink"),
        utc_day("store_time").alias("store_day"),
        *LEGACY_CALL_SCHEMA.names,
    )
    return published_calls.unionByName(
        store.read(spark).withColumn("sink", lit("store"))
    )


def wide_records_to_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full switch records to a call table, quarantining malformed files."""
    work_dir = create_scratch_dir(spark, "switch-records")
    sink = switch_record_sink(f"{work_dir}/calls", f"{work_dir}/quarantine")
    sink(read_table(spark, data_dir, "wide_records"), Batch.single())
    return AppendTable(f"{work_dir}/calls", SWITCH_CALL_SCHEMA).read(spark)


def wide_record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every switch record field to detect empty fields and schema drift."""
    return profile_fields(read_table(spark, data_dir, "wide_records"))


def consumed_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingestion ledger with read counts and line outcomes for each call file."""
    lines = read_table(spark, data_dir, "call_csv_lines")
    return written(summarize_file_reads(file_readings(classify_lines(lines))), "ledger")


def call_csv_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write call lines that cannot be fully parsed to a quarantine table, with error reasons."""
    lines = read_table(spark, data_dir, "call_csv_lines")
    return written(line_faults(classify_lines(lines)), "line-faults")


def call_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write call messages that event-time rules would skip to a dead-letter table."""
    return written(
        dead_letters(read_table(spark, data_dir, "call_messages")), "dead-letters"
    )


def inspect_call_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and decode the call topic to inspect the input that rules receive."""
    messages = stream_table(spark, data_dir, "call_messages")
    return drain_stream(inspect_calls(decode_calls(messages)), "inspection")
