"""Test data builders and result comparison helpers. All phone numbers and names are synthetic."""

import json
import math
import os
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollwatch.plans.expected import load_expected_sql
from tollwatch.schemas import CALL_SCHEMA, LANDED_CALL_SCHEMA
from tollwatch.sources.tables import TABLE_SCHEMAS, stream_parquet, table_path

T0 = datetime(2025, 3, 27, 10, tzinfo=UTC)
_offsets = count(1)


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def call(
    seconds: float | None,
    caller: str | None = "100",
    called: str | None = "200",
    **fields,
):
    """Build a landed call record ``seconds`` after ``T0``. Offsets increase in creation order."""
    offset = next(_offsets)
    arrival_time = at((seconds or 0) + 1)
    return {
        **dict.fromkeys(LANDED_CALL_SCHEMA.names),
        "msg_offset": offset,
        "xdrid": f"{offset:08d}",
        "raw_caller_number": caller,
        "raw_called_number": called,
        "event_timestamp": None if seconds is None else at(seconds),
        "ingest_timestamp": arrival_time,
        "kafka_timestamp": arrival_time,
        "val_euro": 1.0,
        "duration": 60,
        **fields,
    }


def burst(
    start: float, numbers: Iterable[int], caller: str | None = "100", **fields
) -> list[dict]:
    """Build one call to each of ``numbers``, spaced one second apart."""
    return [
        call(start + i, caller, str(number), **fields)
        for i, number in enumerate(numbers)
    ]


def make_csv_line(
    seconds: float, caller: str = "100", called: str = "200", **fields: str
) -> str:
    """Build a CSV line for a call record; ``fields`` are written verbatim."""
    row = {
        **call(seconds, caller, called),
        "event_timestamp": at(seconds).isoformat(),
        **fields,
    }
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in CALL_SCHEMA.names
    )


def call_message(row: Mapping) -> dict:
    """Serialize a landed call record as its source broker message."""
    payload = {**row, "@timestamp": row["ingest_timestamp"]}
    return {
        "msg_offset": row["msg_offset"],
        "msg_key": row["xdrid"],
        "msg_value": json.dumps(payload, default=datetime.isoformat),
        "broker_time": row["kafka_timestamp"],
    }


def make_alert_message(
    offset: int, xdrid: str, rule_name: str | None = "rule", **fields
) -> dict:
    """Build an alert message with a broker timestamp ``offset`` seconds after ``T0``."""
    payload = json.dumps({"xdrid": xdrid, "rule_name": rule_name, **fields})
    return {"msg_offset": offset, "msg_value": payload, "broker_time": at(offset)}


def make_catalog_rule(name: str, **fields) -> dict:
    """Build a rule catalog row. By default it flags callers of multiple numbers in one minute."""
    return {
        "rule_id": next(_offsets),
        "rule_name": name,
        "rule_version": 1,
        "is_active": True,
        "group_field": "raw_caller_number",
        "window_seconds": 60,
        "metric": "distinct_called",
        "threshold": 1,
        **fields,
    }


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema=LANDED_CALL_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


class Feed:
    """A Parquet streaming source that tests append to one file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = LANDED_CALL_SCHEMA
    ):
        folder.mkdir(parents=True, exist_ok=True)
        self.folder = folder
        self._schema = schema
        self._files = count()
        self._created = folder.stat().st_mtime
        self.stream = stream_parquet(spark, str(folder), schema)

    def add(self, rows: Iterable[Mapping]) -> None:
        staging_path = self.folder / "_incomplete"
        pq.write_table(to_arrow_table(rows, self._schema), staging_path)
        # Spark orders files by modification time, so each file needs a distinct one.
        file_index = next(self._files)
        os.utime(staging_path, (0, self._created + file_index))
        staging_path.rename(self.folder / f"{file_index}.parquet")


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = _sorted_tuples(df.select(*columns).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by the jobs that ``action`` runs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_execution_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Sum peak execution memory (sorts and hash tables) over the stages of ``action``, in bytes."""
    return sum(
        stage.peakExecutionMemory() for stage in _collect_stage_metrics(spark, action)
    )


def measure_output_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes written to files by the jobs that ``action`` runs."""
    return sum(stage.outputBytes() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = f"measured-{next(_offsets)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def get_physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert table equality, ignoring row order and floating-point error from summation order."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_tuples(actual)
    expected_rows = _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(plan: Callable, spark: SparkSession, data_dir: str) -> pa.Table:
    """Assert that a plan's result matches its reference SQL in DuckDB, and return the result."""
    actual = plan(spark, data_dir).toArrow()
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(
            actual, connection.sql(load_expected_sql(plan.__name__)).to_arrow_table()
        )
    return actual


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return type(a) is type(b) and a == b


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    sorted_table = table.sort_by(sort_keys, null_placement="at_start")
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))
