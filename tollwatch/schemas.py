"""Schemas for calls, alerts and their raw input feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY_DECIMAL = DecimalType(10, 2)

CALLER_COL = "raw_caller_number"
CALLED_COL = "raw_called_number"
COUNTRY_COL = "paese_destinazione"
CALL_TIME_COL = "event_timestamp"
INGEST_TIME_COL = "ingest_timestamp"
BROKER_TIME_COL = "kafka_timestamp"
# Only present on messages read from a broker, where offsets are per partition.
PARTITION_COL = "msg_partition"


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# Field order matches the column order of a call file.
CALL_SCHEMA = record(
    tenant=STRING,
    val_euro=DOUBLE,
    duration=INT,
    economic_unit_value=DOUBLE,
    other_party_country=STRING,
    routing_dest=STRING,
    service_type__desc=STRING,
    op35=STRING,
    carrier_in=STRING,
    carrier_out=STRING,
    selling_dest=STRING,
    raw_caller_number=STRING,
    raw_called_number=STRING,
    paese_destinazione=STRING,
    event_timestamp=TIMESTAMP,
    xdrid=STRING,
)
INGESTED_CALL_SCHEMA = record(
    CALL_SCHEMA,
    event_type=STRING,
    kafka_timestamp=TIMESTAMP,
    ingest_timestamp=TIMESTAMP,
)
LANDED_CALL_SCHEMA = record(record(msg_offset=LONG), INGESTED_CALL_SCHEMA)
LEGACY_CALL_SCHEMA = record(
    raw_caller_number=STRING, raw_called_number=STRING, event_timestamp=TIMESTAMP
)

LINE_SCHEMA = record(
    line_id=LONG, file_name=STRING, read_at=TIMESTAMP, line_no=INT, line_text=STRING
)
SWITCH_RECORD_SCHEMA = record(file_name=STRING, record_json=STRING)
MESSAGE_SCHEMA = record(
    msg_offset=LONG, msg_key=STRING, msg_value=STRING, broker_time=TIMESTAMP
)

_ALERT_CALL_SCHEMA = record(
    duration=INT,
    raw_caller_number=STRING,
    raw_called_number=STRING,
    alert_timestamp=TIMESTAMP,
    event_time=TIMESTAMP,
)
_ALERT_ORIGIN_SCHEMA = record(
    carrier_in=STRING, carrier_out=STRING, selling_dest=STRING, rule_name=STRING
)
ALERT_SCHEMA = record(
    record(xdrid=STRING, tenant=STRING, val_euro=DOUBLE),
    _ALERT_CALL_SCHEMA,
    _ALERT_ORIGIN_SCHEMA,
)
STORED_ALERT_SCHEMA = record(
    record(xdrid=STRING, tenant=STRING, val_euro=MONEY_DECIMAL),
    record(_ALERT_CALL_SCHEMA, processing_time=TIMESTAMP),
    _ALERT_ORIGIN_SCHEMA,
)
# Maximum lengths, in code points, of the alert table's string columns.
ALERT_MAX_LENGTHS = {
    "xdrid": 36,
    "tenant": 50,
    "raw_caller_number": 20,
    "raw_called_number": 20,
    "carrier_in": 50,
    "carrier_out": 50,
    "selling_dest": 50,
    "rule_name": 100,
}
ALERT_REQUIRED_COLUMNS = ("xdrid", "rule_name")

WINDOW_ALERT_SCHEMA = record(
    caller=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    rule_name=STRING,
    distinct_called_count=LONG,
    tenant=STRING,
    val_euro=DOUBLE,
    duration=LONG,
    economic_unit_value=DOUBLE,
    other_party_country=STRING,
    routing_dest=STRING,
    service_type__desc=STRING,
    carrier_in=STRING,
    carrier_out=STRING,
    selling_dest=STRING,
    paese_destinazione=STRING,
    xdrid=STRING,
)

CALLER_REVIEW_SCHEMA = record(
    review_id=LONG, raw_caller_number=STRING, reviewed_at=TIMESTAMP, is_fraud=BOOLEAN
)
RULE_DEPLOYMENT_SCHEMA = record(deployment_id=LONG, rule_id=LONG, deployed_at=TIMESTAMP)
SAVED_RULE_SCHEMA = record(
    rule_id=LONG,
    rule_name=STRING,
    rule_version=INT,
    is_active=BOOLEAN,
    group_field=STRING,
    window_seconds=INT,
    slide_seconds=INT,
    metric=STRING,
    threshold=LONG,
    filter_field=STRING,
    filter_value=STRING,
)


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Project and cast ``rows`` to ``schema``. Missing columns and failed casts become null."""
    source_types = {field.name: field.dataType for field in rows.schema}

    def conform_column(field: StructField):
        if source_types.get(field.name) == field.dataType:
            return field.name
        source_col = col(field.name) if field.name in source_types else lit(None)
        return source_col.try_cast(field.dataType).alias(field.name)

    return rows.select(*map(conform_column, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform(spark.range(0).drop("id"), schema)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from the given literal values."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)
