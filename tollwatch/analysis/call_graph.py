"""Link analysis on the call graph."""

from collections import deque
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tollwatch.operators.joins import join_skewed_groups
from tollwatch.schemas import CALLED_COL, CALLER_COL, INT, record
from tollwatch.scratch import ScratchTable, materialize, create_scratch_dir

PHONE_NUMBER = "phone_number"
NEIGHBOURS_PER_SHARD = 1000
EDGES_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096
STEPS_PER_CHECKPOINT = 5


class CallGraph:
    """Undirected graph of phone numbers linked by calls. Callers with an alert are the source vertices.

    Adjacency lists are split into shards of bounded size, which spreads the work for a high-degree
    vertex, such as a robocaller or a service number, across many tasks. Shards are hash-partitioned
    into buckets by phone number, so an iteration that touches few vertices reads few files.
    """

    def __init__(self, calls: DataFrame, alerts: DataFrame):
        bidirectional_edges = array(
            struct(
                col(CALLER_COL).alias(PHONE_NUMBER), col(CALLED_COL).alias("neighbour")
            ),
            struct(
                col(CALLED_COL).alias(PHONE_NUMBER), col(CALLER_COL).alias("neighbour")
            ),
        )
        non_self_calls = calls.where(col(CALLER_COL) != col(CALLED_COL))
        edges = ScratchTable(
            non_self_calls.select(inline(bidirectional_edges)).distinct()
        )

        vertex_rows = edges.rows.select(
            PHONE_NUMBER, lit(False).alias("is_source")
        ).union(alerts.select(CALLER_COL, lit(True)))
        vertices = vertex_rows.groupBy(PHONE_NUMBER).agg(
            F.max("is_source").alias("is_source"),
            count_if(~col("is_source")).alias("neighbour_count"),
        )
        vertex_table = ScratchTable(
            vertices.where("neighbour_count > 0"), counting=col("is_source")
        )
        self.numbers = vertex_table.rows
        self.source_count = vertex_table.count

        hubs = self.numbers.where(col("neighbour_count") > NEIGHBOURS_PER_SHARD)
        shard_id = zeroifnull(pmod(xxhash64("neighbour"), _shard_count()))
        shards = (
            join_skewed_groups(edges.rows, hubs, [PHONE_NUMBER], "left")
            .groupBy(PHONE_NUMBER, shard_id.alias("shard"))
            .agg(collect_list("neighbour").alias("neighbours"))
        )
        num_buckets = min(edges.count // EDGES_PER_BUCKET + 1, MAX_BUCKETS)
        self._bucket = pmod(F.hash(PHONE_NUMBER), lit(num_buckets))
        shards = shards.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        shards_dir = create_scratch_dir(calls.sparkSession, "graph")
        shards.write.mode("append").partitionBy("bucket").parquet(shards_dir)
        self._shards = calls.sparkSession.read.schema(shards.schema).parquet(shards_dir)
        edges.drop()

    def hops(self) -> DataFrame:
        """Return each reachable number's hop count and nearest source, breaking ties by lowest source.

        Runs a multi-source breadth-first search. Each iteration reads only the current frontier's
        buckets and writes the next frontier. The graph is undirected, so any visited neighbour is
        in one of the last two frontiers and no global visited set is needed.
        """
        spark = self.numbers.sparkSession
        frontiers_dir = create_scratch_dir(spark, "hops")
        frontier = self.numbers.where("is_source").selectExpr(
            PHONE_NUMBER, f"{PHONE_NUMBER} AS nearest_source"
        )
        schema = frontier.schema
        recent_frontiers = deque(maxlen=2)
        for hops in count():
            observation = Observation()
            observed_frontier = frontier.observe(
                observation, collect_set(self._bucket).alias("buckets")
            )
            observed_frontier.write.parquet(f"{frontiers_dir}/hops={hops}")
            if not (frontier_buckets := observation.get["buckets"]):
                break
            recent_frontiers.append(
                spark.read.schema(schema).parquet(f"{frontiers_dir}/hops={hops}")
            )
            candidates = (
                self._shards.where(col("bucket").isin(frontier_buckets))
                .join(recent_frontiers[-1], PHONE_NUMBER)
                .select(explode("neighbours").alias(PHONE_NUMBER), "nearest_source")
            )
            # Mark visited vertices with a null source, which sorts first and excludes them below.
            visited_markers = (
                df.select(PHONE_NUMBER, lit(None)) for df in recent_frontiers
            )
            frontier = (
                reduce(DataFrame.union, visited_markers, candidates)
                .groupBy(PHONE_NUMBER)
                .agg(
                    F.min(struct("nearest_source"))["nearest_source"].alias(
                        "nearest_source"
                    )
                )
                .where("nearest_source IS NOT NULL")
            )
        distances = spark.read.schema(record(schema, hops=INT)).parquet(frontiers_dir)
        return distances.select(PHONE_NUMBER, "hops", "nearest_source")

    def risk(self, steps: int = 10, restart_prob: float = 0.15) -> DataFrame:
        """Compute each number's ``risk_score`` using personalized PageRank seeded from the sources."""
        initial_score = when(col("is_source"), 1 / max(self.source_count, 1)).otherwise(
            0.0
        )
        restart_messages = self.numbers.withColumn(
            "message", restart_prob * initial_score
        )
        scores = self.numbers.withColumn("risk_score", initial_score)
        contribution = (1 - restart_prob) * col("risk_score") / col("neighbour_count")
        for step in range(steps):
            if step and step % STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
            scores = (
                restart_messages.unionByName(
                    self._send(scores, contribution), allowMissingColumns=True
                )
                .groupBy(PHONE_NUMBER)
                .agg(
                    F.max("is_source").alias("is_source"),
                    F.max("neighbour_count").alias("neighbour_count"),
                    F.sum("message").alias("risk_score"),
                )
            )
        return scores

    def _send(self, senders: DataFrame, message: Column) -> DataFrame:
        """Return one row per (sender, neighbour) edge, with the neighbour's number and ``message``."""
        shard_id = explode(sequence(lit(0), _shard_count() - 1))
        shard_messages = senders.select(
            PHONE_NUMBER, shard_id.alias("shard"), message.alias("message")
        )
        return shard_messages.join(self._shards, [PHONE_NUMBER, "shard"]).select(
            explode("neighbours").alias(PHONE_NUMBER), "message"
        )


def _shard_count() -> Column:
    return ceil(col("neighbour_count") / NEIGHBOURS_PER_SHARD)
