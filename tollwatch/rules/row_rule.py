"""Row-level rules that evaluate each call independently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tollwatch.schemas import ALERT_SCHEMA, BROKER_TIME_COL, CALL_TIME_COL, conform


@dataclass(frozen=True, eq=False)
class RowRule:
    """Emits one alert per call matching ``where``, using ``time_col`` as its ``event_time``."""

    name: str
    where: Column | str = "true"
    time_col: str = CALL_TIME_COL

    def __post_init__(self):
        if not self.name.strip():
            raise ValueError("a rule needs a name")

    def alerts(self, calls: DataFrame) -> DataFrame:
        alert_fields = {
            "alert_timestamp": col(BROKER_TIME_COL),
            "event_time": col(self.time_col),
            "rule_name": lit(self.name),
        }
        return conform(calls.where(self.where).withColumns(alert_fields), ALERT_SCHEMA)
