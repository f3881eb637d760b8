"""Tests that compare the generic operators with plain Python on skewed inputs with one hot key."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id

from tests.support import create_df, records, values
from tollwatch import scratch
from tollwatch.operators import metrics
from tollwatch.operators.chains import find_reachable_nodes
from tollwatch.operators.components import connected_components
from tollwatch.operators.joins import BloomFilter, join_skewed_groups, semi_join
from tollwatch.operators.ordered import (
    SLICE_COL,
    assign_ordered_slices,
    with_running_aggregates,
)
from tollwatch.operators.percentiles import (
    nearest_rank_percentile,
    rank_distinct_values,
)
from tollwatch.schemas import BOOLEAN, DOUBLE, LONG, STRING, record

ROW_SCHEMA = record(key=STRING, position=LONG, value=LONG)


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, None, "", "a", "b", "z"]
    return [
        {
            "key": rng.choice(keys),
            "position": i,
            "value": rng.choice([None, *range(-5, 30)]),
        }
        for i in range(600)
    ]


@pytest.mark.parametrize(
    ("keys", "include_current"), [(["key"], True), (["key"], False), ([], True)]
)
def test_running_aggregates_carry_across_slices(
    spark, as_if_large, skewed, keys, include_current
):
    values_by_key, expected = defaultdict(list), []
    for row in skewed:
        preceding = values_by_key[row["key"] if keys else None]
        current = [] if row["value"] is None else [row["value"]]
        window_values = preceding + current if include_current else preceding
        expected.append(
            (row["position"], sum(window_values), max(window_values, default=None))
        )
        preceding += current
    aggs = {"total": (F.sum, col("value")), "most": (F.max, col("value"))}
    result_df = with_running_aggregates(
        create_df(spark, skewed, ROW_SCHEMA), keys, ["position"], aggs, include_current
    )
    assert values(result_df, "position", "total", "most") == expected


def test_identical_rows_are_split_across_slices(spark, as_if_large):
    duplicates_df = spark.range(8000, numPartitions=16).select(lit("same").alias("key"))
    assert (
        max(
            Counter(
                values(assign_ordered_slices(duplicates_df, ["key"]), SLICE_COL)
            ).values()
        )
        <= 2000
    )


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_every_row_once(spark, request, skewed, large, how):
    if large:
        request.getfixturevalue("as_if_large")
    df = create_df(spark, skewed, ROW_SCHEMA)
    group_sizes = Counter(row["key"] for row in skewed if row["key"] != "a")
    groups_df = df.groupBy("key").count().where("NOT key <=> 'a'")
    expected = [(row["position"], group_sizes.get(row["key"])) for row in skewed]
    joined_df = join_skewed_groups(df, groups_df, ["key"], how)
    assert values(joined_df, "position", "count") == [
        e for e in expected if e[1] or how == "left"
    ]


@pytest.mark.parametrize("having", ["true", "key >= 0"])
def test_skew_join_spreads_matched_or_unmatched_hot_key_across_partitions(
    spark, as_if_large, having
):
    df = spark.range(3200, numPartitions=32).selectExpr("if(id % 2 = 0, -1, id) AS key")
    joined_df = join_skewed_groups(
        df, df.groupBy("key").count().where(having), ["key"], "left"
    )
    key_partitions = values(
        joined_df.withColumn("task", spark_partition_id()), "key", "task"
    )
    assert (
        max(
            Counter(
                partition for key, partition in key_partitions if key == -1
            ).values()
        )
        <= 1600 / 3
    )


def test_semi_join_returns_same_rows_for_small_and_large_inputs(spark, request, skewed):
    df = create_df(spark, skewed, ROW_SCHEMA)
    keys_df = df.where("key IS NULL OR key IN ('hot', 'a')").select("key")
    expected = [row["position"] for row in skewed if row["key"] in ("hot", "a")]
    assert values(semi_join(df, keys_df), "position") == expected
    request.getfixturevalue("as_if_large")
    assert values(semi_join(df, keys_df), "position") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(5000), expected=5000)
    df = spark.range(105_000)
    candidate_ids = values(bloom_filter.possible(df), "id")
    assert (
        candidate_ids[:5000] == list(range(5000)) and len(candidate_ids) < 5000 + 2000
    )
    assert len(candidate_ids) + bloom_filter.excluded(df).count() == 105_000


def test_metrics_with_multiple_distinct_counts(spark, skewed):
    aggs = {
        "values": metrics.distinct_count("value"),
        "rows": metrics.row_count(),
        "residues": metrics.distinct_count("position % 50"),
        "total": metrics.total("value"),
        "mean": metrics.mean("value"),
        "negative": metrics.count_where("value < 0"),
        "least": metrics.least("value"),
    }
    results = records(
        metrics.aggregate(create_df(spark, skewed, ROW_SCHEMA), ["key"], aggs)
    )
    assert len(results) == 6
    for result in results:
        group = [row for row in skewed if row["key"] == result["key"]]
        non_null = [row["value"] for row in group if row["value"] is not None]
        assert result == {
            "key": result["key"],
            "values": len(set(non_null)),
            "rows": len(group),
            "residues": len({row["position"] % 50 for row in group}),
            "total": sum(non_null),
            "mean": pytest.approx(sum(non_null) / len(non_null)),
            "negative": sum(value < 0 for value in non_null),
            "least": min(non_null),
        }


def test_exact_sum_avoids_floating_point_error(spark):
    amounts = {"cents": [0.7, 0.1, 0.205], "huge": [1e300, 1.0], "none": [None]}
    rows = (
        {"key": key, "amount": amount} for key in amounts for amount in amounts[key]
    )
    aggs = {"total": metrics.exact_sum("amount")}
    totals_df = metrics.aggregate(
        create_df(spark, rows, record(key=STRING, amount=DOUBLE)), ["key"], aggs
    )
    assert values(totals_df, "key", "total") == [
        ("cents", 1.005),
        ("huge", 1e300),
        ("none", None),
    ]


def test_percentiles_are_exact(spark, as_if_large, skewed):
    percents = (1, 50, 95, 100)
    ranked_df = rank_distinct_values(
        create_df(spark, skewed, ROW_SCHEMA), ["key"], "value"
    )
    percentiles = array(
        *(nearest_rank_percentile("value", percent) for percent in percents)
    ).alias("found")
    groups = records(ranked_df.groupBy("key").agg(percentiles))
    assert len(groups) == 6
    for group in groups:
        group_values = (row["value"] for row in skewed if row["key"] == group["key"])
        non_null = sorted(value for value in group_values if value is not None)
        assert group["found"] == [
            non_null[math.ceil(len(non_null) * p / 100) - 1] for p in percents
        ]


def test_connected_components_of_long_chain_star_and_cycle(spark, as_if_large):
    chain = random.Random(4).sample(range(100, 200), 100)
    star = [(250, leaf) for leaf in range(200, 300)]
    edges = [*zip(chain, chain[1:]), *star, (1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    edges_df = create_df(
        spark, ({"a": a, "b": b} for a, b in edges), record(a=LONG, b=LONG)
    )
    expected = [
        (2, 1),
        (3, 1),
        *((n, n // 100 * 100) for n in range(101, 300) if n != 200),
    ]
    assert values(connected_components(edges_df), "node", "component") == expected


def test_finds_nodes_reachable_from_start_nodes(spark):
    rng = random.Random(5)
    successors = {node: node + rng.randint(1, 4) for node in range(200)}
    start_nodes, expected = {0, 1, 150}, set()
    for node in start_nodes:
        while node in successors:
            expected.add(node)
            node = successors[node]
    rows = (
        {"id": n, "node": n, "next": dst, "reached": n in start_nodes}
        for n, dst in successors.items()
    )
    nodes_df = create_df(
        spark, rows, record(id=LONG, node=LONG, next=LONG, reached=BOOLEAN)
    )
    assert values(find_reachable_nodes(nodes_df), "id") == sorted(expected)


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.temporary_tables():
        table = scratch.ScratchTable(spark.range(5), counting=col("id") > 2)
        data_file = Path(urlparse(table.rows.inputFiles()[0]).path)
        assert (table.count, table.rows.count()) == (2, 5)
        assert data_file.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
    assert not data_file.exists()
    assert outer_df.count() == 1
