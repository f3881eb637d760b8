"""Connector tests that run without external services.

JDBC tests use an in-process Derby database. Kafka and OpenSearch are faked with small Python
data sources that accept the connectors' options and store rows in a local directory.
"""

import json
import pickle
import uuid
from decimal import Decimal
from fnmatch import fnmatch
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import (
    make_alert_message,
    assert_same_rows,
    at,
    burst,
    call,
    call_message,
    create_df,
    values,
    write_tables,
)
from tollwatch.formats.alert_messages import check_alerts, valid_alerts
from tollwatch.formats.call_messages import decode_calls
from tollwatch.plans.services import live_service_connectors
from tollwatch.rules.presets import copy_rule, distinct_number_rule, volume
from tollwatch.schemas import MESSAGE_SCHEMA, WINDOW_ALERT_SCHEMA
from tollwatch.sources.topics import FolderTopic, KafkaTopic, open_topic
from tollwatch.stores.addresses import (
    open_alert_table,
    open_call_store,
    open_window_alert_store,
)
from tollwatch.stores.alerts import AlertTable
from tollwatch.stores.appended import Batch
from tollwatch.streaming.detection import start_alert_job
from tollwatch.streaming.loaders import start_alert_loader


@pytest.fixture
def database(spark, tmp_path) -> str:
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def stand_in(spark, tmp_path):
    """Provide a factory that registers a fake data source under a given format name.

    The factory returns a function that lists the (options, row) pairs written so far.
    """
    storage_dir = str(tmp_path)

    def get_written_rows() -> list[tuple[dict, dict]]:
        return [
            pair
            for file in Path(storage_dir).glob("*.rows")
            for pair in pickle.loads(file.read_bytes())
        ]

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            pairs = [(self.options, row.asDict()) for row in rows]
            Path(storage_dir, f"{uuid.uuid4()}.rows").write_bytes(pickle.dumps(pairs))
            return WriterCommitMessage()

    class FakeTopicReader(DataSourceReader):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            rows = (
                row
                for options, row in get_written_rows()
                if options["topic"] == self.topic
            )
            # Assign keyed messages to partition 0 and null-key messages to partition 1.
            offsets = [count(), count()]
            for row in sorted(rows, key=lambda row: row["timestamp"]):
                key = row["key"] and row["key"].encode()
                partition_id = int(row["key"] is None)
                yield key, row["value"].encode(), partition_id, next(
                    offsets[partition_id]
                ), row["timestamp"]

    class FakeIndexReader(DataSourceReader):
        def __init__(self, pattern, schema):
            self.pattern, self.names = pattern, schema.names

        def read(self, partition):
            for options, row in get_written_rows():
                if fnmatch(options["path"].format(**row), self.pattern):
                    yield tuple(row[name] for name in self.names)

    class FakeTopicStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.topic = FakeTopicReader(options["subscribe"])
            self.start = options["startingOffsets"]

        def initialOffset(self):
            return {
                "next": (
                    0 if self.start == "earliest" else len(list(self.topic.read(None)))
                )
            }

        def read(self, start):
            rows = list(self.topic.read(None))
            return iter(rows[start["next"] :]), {"next": len(rows)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.topic.read(None))[start["next"] : end["next"]])

    def register(format_name: str):
        class FakeDataSource(DataSource):
            @classmethod
            def name(cls):
                return format_name

            def schema(self):
                for options, _ in get_written_rows():
                    if fnmatch(
                        options.get("path", ""), self.options.get("path", "none")
                    ):
                        return options["schema"]
                return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

            def reader(self, schema):
                if "path" in self.options:
                    return FakeIndexReader(self.options["path"], schema)
                return FakeTopicReader(self.options["subscribe"])

            def simpleStreamReader(self, schema):
                return FakeTopicStreamReader(self.options)

            def writer(self, schema, overwrite):
                return FakeWriter({**self.options, "schema": schema})

        spark.dataSource.register(FakeDataSource)
        return get_written_rows

    return register


def test_jdbc_upsert_matches_parquet_upsert(spark, database, tmp_path):
    jdbc_table = open_alert_table(database)
    parquet_table = AlertTable(f"{tmp_path}/table")
    jdbc_table.create(spark)
    assert jdbc_table.read(spark).count() == 0
    batches = [
        [
            make_alert_message(i, f"id{i % 20}", val_euro=i / 8, tenant="Ùmbra")
            for i in range(30)
        ],
        [make_alert_message(40, "id1", "later", timestamp="2025-03-27 10:00:00.250")],
    ]
    for batch in (batches[0], batches[1], batches[1]):
        for target in (jdbc_table, parquet_table):
            target.upsert(
                valid_alerts(check_alerts(create_df(spark, batch, MESSAGE_SCHEMA)))
            )
    assert jdbc_table.read(spark).rdd.getNumPartitions() == jdbc_table.connections
    assert_same_rows(
        jdbc_table.read(spark).toArrow(), parquet_table.read(spark).toArrow()
    )


def test_rules_and_loaders_write_alerts_to_database(
    spark, database, configure, tmp_path
):
    configure("spark.tollwatch.jdbc.url", database)
    data_dir = write_tables(
        tmp_path,
        call_messages=map(
            call_message, [*burst(0, range(11), xdrid="raised"), call(605)]
        ),
        alert_messages=[make_alert_message(1, "waiting", val_euro=2)],
        call_alerts=[
            {"xdrid": "stored", "rule_name": "manual", "processing_time": at(0)}
        ],
    )
    alerts_df = live_service_connectors(spark, data_dir)
    assert set(values(alerts_df, "topic_backend", "table_backend")) == {
        ("folder", "jdbc")
    }
    assert values(alerts_df, "xdrid", "val_euro") == [
        ("raised", Decimal(11)),
        ("stored", None),
        ("waiting", Decimal(2)),
    ]


def test_messages_round_trip_through_kafka_connector(spark, stand_in, tmp_path):
    get_written_rows = stand_in("broker")
    topic = KafkaTopic("broker.invalid:9092", "calls", connector="broker")
    message = {**call_message(call(0, tenant="é")), "msg_offset": 0}
    topic.publish(create_df(spark, [message], MESSAGE_SCHEMA), Batch.single())
    [(options, row)] = get_written_rows()
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert json.loads(row["value"])["xdrid"] == row["key"]
    assert values(topic.read(spark), *message) == [tuple(message.values())]

    for start_at, expected_count in (("earliest", 1), ("latest", 0)):
        alert_topic = FolderTopic(f"{tmp_path}/{start_at}")
        checkpoint = f"{tmp_path}/from-{start_at}"
        start_alert_job(
            spark,
            [copy_rule()],
            topic,
            alert_topic,
            checkpoint,
            start_at=start_at,
            every=None,
        ).awaitTermination()
        assert alert_topic.read(spark).count() == expected_count


def test_opensearch_documents_are_indexed_by_date_and_id(spark, stand_in):
    get_written_rows = stand_in("opensearch")
    calls = [
        call(0, xdrid="a"),
        call(1, xdrid="a", tenant="latest"),
        call(2, xdrid=None),
    ]
    call_store = open_call_store("opensearch://search.invalid/calls")
    call_store.upsert(create_df(spark, calls))
    result_df = call_store.search(spark, at(0), at(9))
    assert values(result_df, "tenant", "ingest_timestamp") == [("latest", at(2))]
    [(options, document)] = get_written_rows()
    assert options["path"].format(**document) == "calls-2025.03.27"
    assert (document[options["opensearch.mapping.id"]], document["tenant"]) == (
        "a",
        "latest",
    )
    assert {"@timestamp", "economicUnitValue"} <= document.keys()

    alert = {"caller": "100", "window_start": at(0), "rule_name": "burst"}
    alert_store = open_window_alert_store("opensearch://search.invalid/bursts")
    alert_store.upsert(create_df(spark, [alert], WINDOW_ALERT_SCHEMA))
    [document] = [
        row for options, row in get_written_rows() if options["path"] == "bursts"
    ]
    assert (document["alert_id"], document["rule"]) == ("100_1743069600000", "burst")
    assert values(alert_store.read(spark), *alert) == [tuple(alert.values())]


def test_keeps_latest_alert_across_partitions_despite_lower_offset(
    spark, stand_in, tmp_path
):
    stand_in("broker")
    topic = KafkaTopic("b:1", "alerts", connector="broker")
    table = AlertTable(f"{tmp_path}/table")
    stale_messages = [
        {**make_alert_message(offset, "a", "stale"), "msg_key": "a"}
        for offset in (1, 2, 3)
    ]
    topic.publish(
        create_df(
            spark,
            [*stale_messages, make_alert_message(4, "a", "fresh")],
            MESSAGE_SCHEMA,
        ),
        Batch.single(),
    )
    assert values(topic.read(spark), "msg_partition", "msg_offset")[2:] == [
        (0, 2),
        (1, 0),
    ]
    start_alert_loader(
        spark,
        topic,
        table,
        f"{tmp_path}/work",
        quarantine=f"{tmp_path}/rejects",
        every=None,
    ).awaitTermination()
    assert values(table.read(spark), "rule_name", "processing_time") == [
        ("fresh", at(1))
    ]


def test_same_offset_in_different_partitions_is_not_deduplicated(spark):
    messages_df = create_df(
        spark, [call_message(call(0, xdrid=None))] * 2, MESSAGE_SCHEMA
    )
    calls_df = decode_calls(
        messages_df.selectExpr("*", "explode(array(0, 1)) AS msg_partition")
    )
    rule = distinct_number_rule(more_than=0, details=volume(), skip_replays=True)
    assert values(rule.windows(calls_df), "call_count") == [2]


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:1,b:2/alerts") == KafkaTopic("a:1,b:2", "alerts")
    rate_limited_topic = open_topic(
        "kafka://a:1/calls", {"kafka.fetch.min.bytes": "9"}, per_batch=5
    )
    assert rate_limited_topic.options == {
        "kafka.fetch.min.bytes": "9",
        "maxOffsetsPerTrigger": "5",
    }
    assert open_topic("hdfs://cluster/topics/alerts") == FolderTopic(
        "hdfs://cluster/topics/alerts"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")
