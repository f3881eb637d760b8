"""Streaming jobs that ingest call files into the call topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollwatch.formats.call_lines import (
    FILE_READ_SCHEMA,
    REJECTED_LINE_SCHEMA,
    badly_quoted_lines,
    calls_from_lines,
    classify_lines,
    summarize_file_reads,
    file_readings,
    legacy_calls_from_lines,
)
from tollwatch.formats.call_messages import encode_calls, encode_legacy_calls
from tollwatch.formats.switch_records import (
    SWITCH_CALL_SCHEMA,
    decode_switch_records,
    malformed_records,
    switch_calls,
)
from tollwatch.schemas import SWITCH_RECORD_SCHEMA
from tollwatch.sources.call_files import LineSource
from tollwatch.sources.topics import Topic
from tollwatch.stores.appended import AppendTable
from tollwatch.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    TriggerInterval,
    Sink,
    fan_out,
    start,
    with_transform,
)


def start_ingest(
    spark: SparkSession,
    source: LineSource,
    topic: Topic,
    checkpoint: str,
    *,
    quarantine: str,
    ledger: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Publish every call in the incoming files as a JSON message keyed by its record id.

    Lines with malformed quoting are written to ``quarantine``. A file is recorded in ``ledger``
    once its calls have been published.
    """
    topic_sink = with_transform(
        calls_from_lines, with_transform(encode_calls, topic.publish)
    )
    sink = _line_sink(source, [topic_sink], quarantine, ledger, headers=True)
    return start(source.stream(spark), sink, checkpoint, every)


def start_legacy_ingest(
    spark: SparkSession,
    source: LineSource,
    topic: Topic,
    store: AppendTable,
    checkpoint: str,
    *,
    quarantine: str,
    ledger: str,
    every: TriggerInterval = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write every call in legacy three-column files to both the topic and the daily store.

    Input files are never deleted. A retention job can use ``read_ledger`` to find processed files.
    """
    output_sinks = [
        with_transform(
            legacy_calls_from_lines, with_transform(encode_legacy_calls, topic.publish)
        ),
        with_transform(legacy_calls_from_lines, store.append),
    ]
    sink = _line_sink(source, output_sinks, quarantine, ledger, headers=False)
    return start(source.stream(spark), sink, checkpoint, every)


def switch_record_sink(calls_path: str, quarantine: str) -> Sink:
    """Return a sink that writes switch records to a calls table and quarantines malformed files."""
    combined_sink = fan_out(
        with_transform(
            malformed_records, AppendTable(quarantine, SWITCH_RECORD_SCHEMA).append
        ),
        with_transform(
            switch_calls, AppendTable(calls_path, SWITCH_CALL_SCHEMA).append
        ),
    )
    return with_transform(decode_switch_records, combined_sink)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Return one row per fully ingested file."""
    return summarize_file_reads(AppendTable(ledger, FILE_READ_SCHEMA).read(spark))


def _line_sink(
    source: LineSource,
    output_sinks: list[Sink],
    quarantine: str,
    ledger: str,
    headers: bool,
) -> Sink:
    return with_transform(
        lambda lines: classify_lines(source.number(lines), headers),
        fan_out(
            with_transform(
                badly_quoted_lines, AppendTable(quarantine, REJECTED_LINE_SCHEMA).append
            ),
            *output_sinks,
            with_transform(file_readings, AppendTable(ledger, FILE_READ_SCHEMA).append),
        ),
    )
