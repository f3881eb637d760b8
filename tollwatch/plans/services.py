"""Smoke test for the connectors against live services.

Three session settings configure the services. Any that is unset falls back to Parquet directories:

    spark.tollwatch.kafka.servers       Kafka bootstrap servers
    spark.tollwatch.opensearch.nodes    OpenSearch cluster nodes
    spark.tollwatch.jdbc.url            database JDBC URL
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tollwatch.scratch import create_scratch_dir
from tollwatch.sources.tables import read_table
from tollwatch.sources.topics import FolderTopic, KafkaTopic
from tollwatch.stores.alerts import AlertTable, WindowAlertStore
from tollwatch.stores.appended import Batch
from tollwatch.stores.calls import CallStore
from tollwatch.stores.database import DatabaseAlertTable
from tollwatch.stores.search_index import CallIndex, SearchCluster, WindowAlertIndex
from tollwatch.streaming.paths import start_consumers


def live_service_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to both topics, run rules and loaders against the services and read the alert table.

    Topics, indexes and the table get unique names so existing resources are not modified. Three
    extra columns report the backends used; ``folder`` means that the service was not tested.
    """
    kafka_servers, opensearch_nodes, jdbc_url = (
        spark.conf.get(f"spark.tollwatch.{setting}", None)
        for setting in ("kafka.servers", "opensearch.nodes", "jdbc.url")
    )
    work_dir = create_scratch_dir(spark, "services")
    prefix = f"trial_{uuid.uuid4().hex[:8]}"

    topics = []
    for name in ("call_messages", "alert_messages"):
        topic = (
            KafkaTopic(kafka_servers, f"{prefix}_{name}")
            if kafka_servers
            else FolderTopic(f"{work_dir}/{name}")
        )
        topic.publish(read_table(spark, data_dir, name), Batch.single())
        topics.append(topic)

    if opensearch_nodes:
        call_store = CallIndex(SearchCluster(opensearch_nodes), f"{prefix}_calls")
        window_alert_store = WindowAlertIndex(
            SearchCluster(opensearch_nodes), f"{prefix}_window_alerts"
        )
    else:
        call_store = CallStore(f"{work_dir}/calls")
        window_alert_store = WindowAlertStore(f"{work_dir}/window_alerts")

    if jdbc_url:
        alert_table = DatabaseAlertTable(jdbc_url, f"{prefix}_alerts")
        alert_table.create(spark)
    else:
        alert_table = AlertTable(f"{work_dir}/alerts")
    alert_table.seed(read_table(spark, data_dir, "call_alerts"))

    start_consumers(
        spark,
        *topics,
        call_store,
        window_alert_store,
        alert_table,
        work_dir,
        every=None,
    )
    backends = {
        "topic_backend": "kafka" if kafka_servers else "folder",
        "index_backend": "opensearch" if opensearch_nodes else "folder",
        "table_backend": "jdbc" if jdbc_url else "folder",
    }
    return alert_table.read(spark).withColumns(
        {name: lit(backend) for name, backend in backends.items()}
    )
