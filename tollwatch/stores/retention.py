"""Call store retention: roll up expired partitions into daily totals to bound the store's size."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tollwatch.schemas import COUNTRY_COL, DATE, DOUBLE, LONG, STRING, record
from tollwatch.stores.appended import AppendTable, Batch
from tollwatch.stores.calls import CallStore

_ROUTE_DAY_SCHEMA = record(
    store_day=DATE,
    **dict.fromkeys((COUNTRY_COL, "carrier_out", "routing_dest"), STRING),
)
_TRAFFIC_SCHEMA = record(call_count=LONG, total_value=DOUBLE, total_duration=LONG)
DAILY_TRAFFIC_SCHEMA = record(_ROUTE_DAY_SCHEMA, _TRAFFIC_SCHEMA)


def expire_calls(
    spark: SparkSession,
    store: CallStore,
    summary_path: str,
    today: date,
    keep_days: int = 30,
) -> None:
    """Replace partitions more than ``keep_days`` before ``today`` with totals in ``summary_path``.

    The partitions are sealed first, which removes them from the store and makes them immutable.
    Each is then aggregated exactly once, so the job is idempotent and a rerun completes an
    interrupted run. Late-arriving calls for an expired day are expired as new calls in the next
    run. Once the job has succeeded, the paths in ``superseded_folders`` can be deleted.
    """
    store.table.seal_days(spark, last_day=today - timedelta(keep_days + 1))
    summary_table = AppendTable(summary_path, DAILY_TRAFFIC_SCHEMA)
    for day, generation, calls in store.table.sealed(spark):
        if not summary_table.holds(spark, batch := Batch(f"day{day}", generation)):
            summary_table.append(
                _aggregate_daily_traffic(_to_traffic_rows(calls)), batch
            )


def traffic_by_tier(
    spark: SparkSession, store: CallStore, summary_path: str
) -> DataFrame:
    """Return traffic totals per day and route for the full history.

    ``tier`` is ``summary`` for expired calls and ``live`` otherwise.
    """
    expired_df = (
        AppendTable(summary_path, DAILY_TRAFFIC_SCHEMA)
        .read(spark)
        .withColumn("tier", lit("summary"))
    )
    live_df = _to_traffic_rows(store.read(spark)).withColumn("tier", lit("live"))
    return _aggregate_daily_traffic(expired_df.union(live_df), "tier")


def _to_traffic_rows(calls: DataFrame) -> DataFrame:
    traffic_df = calls.select(*_ROUTE_DAY_SCHEMA.names, lit(1), "val_euro", "duration")
    return traffic_df.toDF(*DAILY_TRAFFIC_SCHEMA.names)


def _aggregate_daily_traffic(traffic_df: DataFrame, *extra_keys: str) -> DataFrame:
    sums = (zeroifnull(F.sum(name)).alias(name) for name in _TRAFFIC_SCHEMA.names)
    return traffic_df.groupBy(*_ROUTE_DAY_SCHEMA.names, *extra_keys).agg(*sums)
