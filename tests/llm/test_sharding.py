from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    uses_python_udf,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tollwatch.llm.sharding import shuffle_into_shards, write_shards

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(3001)]


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    counts = [sizes[shard] for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(documents_df, seed: int) -> list[int]:
        sharded_df = shuffle_into_shards(documents_df, 7, seed, bucket_bytes=40_000)
        assert not uses_python_udf(sharded_df)
        rows = collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id")
        assert_balanced_and_contiguous([row[:2] for row in rows], 7)
        return [row[2] for row in rows]

    baseline_ids = get_shuffled_ids(create_corpus_df(spark, ROWS), seed=1)
    assert baseline_ids == get_shuffled_ids(
        create_corpus_df(spark, ROWS[::-1]).repartition(5), seed=1
    )
    assert sorted(baseline_ids) == list(range(len(ROWS)))
    for other_ids in (
        sorted(baseline_ids),
        np.roll(baseline_ids, 1),
        get_shuffled_ids(create_corpus_df(spark, ROWS), seed=2),
    ):
        assert abs(np.corrcoef(baseline_ids, other_ids)[0, 1]) < 0.07


def test_preserves_edge_case_rows_and_distributes_duplicates_evenly(spark):
    rows = [*ROWS[:900], (None, None), (None, ""), (5, "other"), (6, "é" * 2_000_000)]
    rows += 2500 * [(7, "copy")]
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows))
    sharded_df = shuffle_into_shards(
        documents_df.withColumn("tags", expr("map(1, 2)")), 4
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "text", "bucket") == sort_rows(
        (*row, "mine") for row in rows
    )
    assert_balanced_and_contiguous(
        collect_sorted_tuples(sharded_df, "shard", "slot"), 4
    )
    duplicates_per_shard = Counter(
        collect_sorted_tuples(sharded_df.where("text = 'copy'"), "shard")
    )
    assert list(duplicates_per_shard.values()) == pytest.approx([625] * 4, abs=60)


@pytest.mark.parametrize("count", [0, 2, 500])
def test_writes_rows_in_slot_order(spark, tmp_path, count):
    written_df = write_shards(
        create_corpus_df(spark, ROWS[:count]), f"{tmp_path}/out", 3, bucket_bytes=9000
    )
    assert collect_sorted_tuples(written_df, "doc_id", "text") == ROWS[:count]
    assert_balanced_and_contiguous(
        collect_sorted_tuples(written_df, "shard", "slot"), 3
    )
    for shard_dir in tmp_path.glob("out/shard=*"):
        slots_per_file = [
            pq.read_table(file)["slot"].to_pylist()
            for file in sorted(shard_dir.glob("part-*"))
        ]
        assert sum(slots_per_file, []) == list(range(sum(map(len, slots_per_file))))
