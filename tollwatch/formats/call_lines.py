"""Parse CSV call files from the current 16-column feed and the legacy 3-column feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tollwatch.functions.csv_text import (
    field_at,
    is_badly_quoted,
    is_blank,
    split_fields,
    starts_with_field,
    strip_trailing_cr,
)
from tollwatch.functions.times import HOME_ZONE, utc_day
from tollwatch.functions.typed import parse_as
from tollwatch.operators.columns import with_column_once
from tollwatch.schemas import (
    BROKER_TIME_COL,
    CALL_SCHEMA,
    CALL_TIME_COL,
    INGEST_TIME_COL,
    LEGACY_CALL_SCHEMA,
    LINE_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)

LINE_KINDS = ("blank", "bad", "header", "call")
_LINE_COUNT_COLUMNS = ["line_count", *(f"{kind}_lines" for kind in LINE_KINDS)]

FILE_READ_SCHEMA = record(
    record(file_name=STRING, read_at=TIMESTAMP),
    **dict.fromkeys(_LINE_COUNT_COLUMNS, LONG),
)
REJECTED_LINE_SCHEMA = record(LINE_SCHEMA, reason=STRING)


def classify_lines(lines: DataFrame, headers: bool = True) -> DataFrame:
    """Add a ``line_kind`` column: blank, bad (invalid quoting), header or call.

    The line transforms below require this column. Files are concatenated upstream, so headers are
    detected by their first field anywhere in a file. Header detection does not apply to the legacy
    feed, which is classified with ``headers=False``.
    """
    text = col("line_text")
    kind = when(is_blank(text), "blank").when(is_badly_quoted(text), "bad")
    if headers:
        kind = kind.when(starts_with_field(text, CALL_SCHEMA.names[0]), "header")
    return lines.withColumn("line_kind", kind.otherwise("call"))


def fill_defaults(calls: DataFrame) -> DataFrame:
    """Replace nulls in the ``op35`` note column with an empty string."""
    return calls.fillna({"op35": ""})


def with_ingest_time(calls: DataFrame, ingest_time: Column) -> DataFrame:
    """Add the event type and set the broker and ingest timestamps to ``ingest_time``."""
    metadata_columns = {
        "event_type": lit("call_record"),
        BROKER_TIME_COL: ingest_time,
        INGEST_TIME_COL: ingest_time,
    }
    return calls.withColumns(metadata_columns)


def calls_from_lines(lines: DataFrame, zone: str = HOME_ZONE) -> DataFrame:
    """Parse call lines, keeping the line metadata and using ``read_at`` as the ingest time."""
    return with_ingest_time(
        fill_defaults(_parse_with_schema(lines, CALL_SCHEMA, zone)), col("read_at")
    )


def legacy_calls_from_lines(lines: DataFrame) -> DataFrame:
    """Parse legacy lines and derive ``store_day`` from the call time, or ``read_at`` if null."""
    calls = _parse_with_schema(lines, LEGACY_CALL_SCHEMA, "UTC")
    return calls.withColumn("store_day", utc_day(coalesce(CALL_TIME_COL, "read_at")))


def badly_quoted_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine because invalid quoting makes field boundaries ambiguous."""
    return lines.where("line_kind = 'bad'").withColumn("reason", lit("bad_quoting"))


def line_faults(lines: DataFrame, zone: str = HOME_ZONE) -> DataFrame:
    """Return one row per error that causes a line to be quarantined or only partially parsed."""

    def build_error(
        name: str, condition: Column, raw_value: Column | None = None
    ) -> Column:
        raw_text = lit(raw_value).cast(STRING)
        return when(
            condition, struct(lit(name).alias("fault"), raw_text.alias("raw_value"))
        )

    raw_fields = {
        name: field_at("fields", position)
        for position, name in enumerate(CALL_SCHEMA.names)
    }
    checks = [
        build_error("too_few_fields", size("fields") < len(CALL_SCHEMA)),
        build_error("too_many_fields", size("fields") > len(CALL_SCHEMA)),
        *(
            build_error(f"missing_{name}", raw_fields[name].isNull())
            for name in ("xdrid", CALL_TIME_COL)
        ),
    ]
    for field in CALL_SCHEMA:
        if field.dataType != STRING:
            raw_field = raw_fields[field.name]
            parse_failed = (
                raw_field.isNotNull()
                & parse_as(raw_field, field.dataType, zone).isNull()
            )
            checks.append(build_error(f"bad_{field.name}", parse_failed, raw_field))
    kind = col("line_kind")
    errors = when(kind == "call", array_compact(array(*checks))).when(
        kind == "bad", array(build_error("bad_quoting", lit(True)))
    )
    return _with_fields(lines).select("line_id", "file_name", "line_no", inline(errors))


def file_readings(lines: DataFrame) -> DataFrame:
    """Count the lines in each file read, in total and by line kind."""
    return lines.groupBy("file_name", "read_at").agg(
        count("*").alias("line_count"),
        *(
            count_if(col("line_kind") == kind).alias(f"{kind}_lines")
            for kind in LINE_KINDS
        ),
    )


def summarize_file_reads(file_reads: DataFrame) -> DataFrame:
    """Aggregate the read count, first and last read times, and line counts for each file."""
    return file_reads.groupBy("file_name").agg(
        count_distinct("read_at").alias("read_count"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
        *(F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS),
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    stripped_lines = lines.withColumn("line_text", strip_trailing_cr(col("line_text")))
    return with_column_once(stripped_lines, "fields", split_fields(col("line_text")))


def _parse_with_schema(lines: DataFrame, schema: StructType, zone: str) -> DataFrame:
    parsed_columns = {
        field.name: parse_as(field_at("fields", position), field.dataType, zone)
        for position, field in enumerate(schema)
    }
    calls = _with_fields(lines.where("line_kind = 'call'")).withColumns(parsed_columns)
    return calls.drop("line_text", "fields", "line_kind")
