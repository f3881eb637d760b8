"""Parse and profile switch records: one multi-line JSON object of about 200 fields per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    posexplode_outer,
    schema_of_variant,
    when,
    zeroifnull,
)
from pyspark.sql.types import MapType, VariantType

from tollwatch.formats.call_lines import fill_defaults
from tollwatch.formats.payloads import JsonPayload
from tollwatch.functions.json_text import parse_object
from tollwatch.operators.columns import with_column_once
from tollwatch.schemas import (
    CALL_SCHEMA,
    CALL_TIME_COL,
    SWITCH_RECORD_SCHEMA,
    STRING,
    record,
)
from tollwatch.scratch import materialize

SWITCH_PAYLOAD = JsonPayload(
    CALL_SCHEMA,
    {
        "economic_unit_value": "economicUnitValue",
        CALL_TIME_COL: "timestamp",
        "xdrid": "xdr_id",
    },
)
SWITCH_CALL_SCHEMA = record(record(file_name=STRING), CALL_SCHEMA)
_VALUE_KINDS = ("null", "string", "number", "other")


def decode_switch_records(records: DataFrame) -> DataFrame:
    """Parse the call fields of each record, keeping ``record_json`` only for malformed records."""
    decoded = fill_defaults(SWITCH_PAYLOAD.decode(records, "record_json"))
    is_malformed = isnull("payload")
    return decoded.select(
        "file_name",
        *CALL_SCHEMA.names,
        is_malformed.alias("malformed"),
        when(is_malformed, col("record_json")).alias("record_json"),
    )


def switch_calls(decoded: DataFrame) -> DataFrame:
    """Return the calls from well-formed records, with their source file names."""
    return decoded.where("NOT malformed").select(*SWITCH_CALL_SCHEMA.names)


def malformed_records(decoded: DataFrame) -> DataFrame:
    """Return malformed records unchanged for quarantine."""
    return decoded.where("malformed").select(*SWITCH_RECORD_SCHEMA.names)


def profile_fields(records: DataFrame) -> DataFrame:
    """Count missing, null, string, numeric and other values for each top-level field.

    Fields are discovered from the data, so the profile shows empty fields, mixed types and
    schema drift before any job relies on them. ``max_length`` is the maximum string length.
    """
    parsed_fields = parse_object(col("record_json"), MapType(STRING, VariantType()))
    valid_records = with_column_once(records, "fields", parsed_fields).where(
        isnotnull("fields")
    )
    field_values = valid_records.select(
        posexplode_outer("fields").alias("position", "field_name", "value")
    )
    typed_values = field_values.withColumn("type", schema_of_variant("value"))

    type_name = col("type")
    kind = (
        when(type_name == "VOID", "null")
        .when(type_name == "STRING", "string")
        .when(
            type_name.isin("BIGINT", "DOUBLE") | type_name.startswith("DECIMAL"),
            "number",
        )
        .otherwise("other")
    )
    string_length = when(type_name == "STRING", length(col("value").cast(STRING)))
    # Count each record once: under its first field, or under a null field name if it has no fields.
    profile = materialize(
        typed_values.withColumn("kind", kind)
        .groupBy("field_name")
        .agg(
            count_if(zeroifnull("position") == 0).alias("records_led"),
            count("*").alias("present_count"),
            *(
                count_if(col("kind") == name).alias(f"{name}_count")
                for name in _VALUE_KINDS
            ),
            F.max(string_length).alias("max_length"),
        )
    )
    record_count = profile.select(F.sum("records_led")).scalar()
    return profile.dropna(subset="field_name").select(
        "field_name",
        (record_count - col("present_count")).alias("missing_count"),
        *(f"{name}_count" for name in _VALUE_KINDS),
        "max_length",
    )
