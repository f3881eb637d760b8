"""The alert table in a relational database that supports ``MERGE``, such as PostgreSQL 15."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollwatch.schemas import (
    ALERT_REQUIRED_COLUMNS,
    ALERT_MAX_LENGTHS,
    STORED_ALERT_SCHEMA,
    TIMESTAMP,
)
from tollwatch.stores.alerts import (
    RECORD_KEY,
    as_initial_versions,
    as_stored_alerts,
    merge_alert_versions,
    with_alert_versions,
)

# The alert_timestamp column is named timestamp in the database.
_DATABASE_COLUMNS = [
    "timestamp" if name == "alert_timestamp" else name
    for name in STORED_ALERT_SCHEMA.names
]


@dataclass(frozen=True)
class DatabaseAlertTable:
    """The JDBC-backed equivalent of ``AlertTable``.

    Executors write each batch to a staging table using at most ``connections`` connections. A
    single ``MERGE`` statement then applies the batch atomically.
    """

    url: str = field(repr=False)
    name: str = "call_alerts"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    key: ClassVar[tuple[str, ...]] = RECORD_KEY

    def create(self, spark: SparkSession) -> None:
        """Create the empty table with its primary key and column constraints."""
        use_timestamptz = self.url.startswith("jdbc:postgresql:")
        column_defs = []
        for name, column in zip(_DATABASE_COLUMNS, STORED_ALERT_SCHEMA):
            if name in ALERT_MAX_LENGTHS:
                sql_type = f"VARCHAR({ALERT_MAX_LENGTHS[name]})"
            elif column.dataType == TIMESTAMP and use_timestamptz:
                sql_type = "TIMESTAMP WITH TIME ZONE"
            else:
                sql_type = column.dataType.simpleString()
            column_defs.append(
                f'"{name}" {sql_type}{" NOT NULL" if name in ALERT_REQUIRED_COLUMNS else ""}'
            )
        with self._statement(spark) as statement:
            statement.execute(
                f'CREATE TABLE {self.name} ({", ".join(column_defs)}, PRIMARY KEY ("xdrid"))'
            )

    def seed(self, alerts: DataFrame) -> None:
        """Import the rows of an existing table."""
        self._merge(alerts.select(*STORED_ALERT_SCHEMA.names))

    def upsert(self, alerts: DataFrame) -> None:
        """Upsert validated alerts that include ``msg_offset``. Batches must be in topic order."""
        self._merge(
            as_stored_alerts(
                merge_alert_versions(with_alert_versions(alerts), self.key)
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel, with one ``processing_time`` range per connection."""
        options = {**self.properties, "url": self.url, "fetchsize": 10_000}
        bounds_query = (
            'SELECT MIN("processing_time") AS "lowerBound", MAX("processing_time") AS "upperBound" '
            f"FROM {self.name}"
        )
        bounds_df = spark.read.load(format="jdbc", query=bounds_query, **options)
        bounds = bounds_df.select(
            *(col(name).cast("string") for name in bounds_df.columns)
        ).first()
        if bounds.lowerBound is not None:
            options.update(
                bounds.asDict(),
                partitionColumn="processing_time",
                numPartitions=self.connections,
            )
        alerts = spark.read.load(format="jdbc", dbtable=self.name, **options)
        return alerts.toDF(*STORED_ALERT_SCHEMA.names)

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return the current rows as initial versions that any later message supersedes."""
        return as_initial_versions(self.read(spark))

    def maintain(self, spark: SparkSession) -> None:
        """No-op: the database manages its own storage."""

    def _merge(self, alerts: DataFrame) -> None:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        staging_df = alerts.toDF(*_DATABASE_COLUMNS)
        staging_df.write.options(numPartitions=self.connections, batchsize=10_000).jdbc(
            self.url, staging_table, properties=dict(self.properties)
        )
        with self._statement(alerts.sparkSession) as statement:
            try:
                statement.execute(self._merge_statement(staging_table))
            finally:
                statement.execute(f"DROP TABLE {staging_table}")

    def _merge_statement(self, staging_table: str) -> str:
        def build_source_expr(name: str) -> str:
            max_length = ALERT_MAX_LENGTHS.get(name)
            return (
                f'CAST(s."{name}" AS VARCHAR({max_length}))'
                if max_length
                else f's."{name}"'
            )

        update_cols = [
            name
            for name in _DATABASE_COLUMNS
            if name not in ("xdrid", "processing_time")
        ]
        assignments = ", ".join(
            f'"{name}" = {build_source_expr(name)}' for name in update_cols
        )
        columns = ", ".join(f'"{name}"' for name in _DATABASE_COLUMNS)
        values = ", ".join(map(build_source_expr, _DATABASE_COLUMNS))
        return (
            f'MERGE INTO {self.name} t USING {staging_table} s ON t."xdrid" = {build_source_expr("xdrid")} '
            f"WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement on a new connection, for SQL the DataFrame API cannot express."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()
