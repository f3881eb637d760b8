"""Encode and decode JSON payloads, mapping between column names and JSON field names."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_csv, to_json, unix_seconds, when
from pyspark.sql.types import StructType

from tollwatch.functions.json_text import fields_as_written, text_fields
from tollwatch.functions.times import HOME_ZONE
from tollwatch.functions.typed import parse_as
from tollwatch.operators.columns import with_column_once
from tollwatch.schemas import STRING, TIMESTAMP

ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
SQL_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Start of each year in UTC, in epoch seconds.
_YEAR_1_EPOCH_SECONDS = -62_135_596_800
_YEAR_10000_EPOCH_SECONDS = 253_402_300_800


@dataclass(frozen=True)
class JsonPayload:
    """Encoder and decoder for a flat JSON object containing the columns of ``schema``.

    ``spelling`` maps column names to JSON field names where they differ. ``zone`` is the default
    time zone for timestamps without an offset.
    """

    schema: StructType
    spelling: Mapping[str, str] = field(default_factory=dict)
    zone: str = HOME_ZONE

    def decode(
        self, df: DataFrame, json_col: str, exact_numbers: bool = False
    ) -> DataFrame:
        """Add typed columns and a ``payload`` column of raw string fields (null if malformed).

        With ``exact_numbers``, numbers in ``payload`` keep full rather than double precision.
        """
        json_keys = {name: self.spelling.get(name, name) for name in self.schema.names}
        if exact_numbers:
            fields = fields_as_written(col(json_col), json_keys.values())
        else:
            string_keys = [
                json_keys[column.name]
                for column in self.schema
                if column.dataType == STRING
            ]
            fields = text_fields(
                col(json_col), json_keys.values(), verbatim=string_keys
            )
        parsed = with_column_once(df, "payload", fields)
        payload = col("payload")
        return parsed.withColumns(
            {
                column.name: parse_as(
                    payload[json_keys[column.name]], column.dataType, self.zone
                )
                for column in self.schema
            }
        )

    def encode(self, time_format: str = ISO_TIMESTAMP_FORMAT) -> Column:
        """Serialize each row to JSON, including null fields and formatting timestamps in UTC.

        Sentinel dates such as 0001-01-01 can fall outside years 1-9999 when converted to UTC.
        These timestamps are written with an offset that keeps them parseable.
        """
        options = {
            "timestampFormat": time_format,
            "timeZone": "UTC",
            "ignoreNullFields": "false",
        }

        def serialize_row(column_overrides: Mapping[str, Column]) -> Column:
            json_keys = {
                name: self.spelling.get(name, name) for name in self.schema.names
            }
            fields = (
                column_overrides.get(name, col(name)).alias(key)
                for name, key in json_keys.items()
            )
            return to_json(struct(*fields), options)

        def format_safe_timestamp(name: str) -> Column:
            def format_timestamp(**option_overrides: str) -> Column:
                return to_csv(struct(name), {**options, **option_overrides})

            epoch_seconds = unix_seconds(name)
            return (
                when(
                    epoch_seconds < _YEAR_1_EPOCH_SECONDS,
                    format_timestamp(
                        timestampFormat=ISO_TIMESTAMP_FORMAT, timeZone="+18:00"
                    ),
                )
                .when(epoch_seconds < _YEAR_10000_EPOCH_SECONDS, format_timestamp())
                .when(
                    epoch_seconds.isNotNull(),
                    format_timestamp(
                        timestampFormat=ISO_TIMESTAMP_FORMAT, timeZone="-18:00"
                    ),
                )
            )

        timestamp_columns = [
            column.name for column in self.schema if column.dataType == TIMESTAMP
        ]
        out_of_range = (
            ~unix_seconds(name).between(
                _YEAR_1_EPOCH_SECONDS, _YEAR_10000_EPOCH_SECONDS - 1
            )
            for name in timestamp_columns
        )
        fallback_json = serialize_row(
            {name: format_safe_timestamp(name) for name in timestamp_columns}
        )
        return when(reduce(or_, out_of_range, lit(False)), fallback_json).otherwise(
            serialize_row({})
        )
