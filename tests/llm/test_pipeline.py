import inspect
import math
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    create_corpus_df,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import records, get_sample_dir
from tollwatch.llm import plans
from tollwatch.llm.tables import default_tokenizer_file
from tollwatch.scratch import materialize

PLANS = [
    plan for _, plan in inspect.getmembers(plans) if inspect.getmodule(plan) is plans
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text(20, 1)
    benchmark_item = generate_text(25, 2)
    long_text = generate_text(50_000, 3)
    rows = [
        (1, f"{generate_text(80, 4)}\n{footer}", "north"),
        (2, f"{generate_text(80, 5, 'south')}\n{footer}", "south"),
        (3, None, "north"),
        (4, "", None),
        (5, "1234 5678", "north"),
        (6, generate_text(80, 4), "north"),
        (7, generate_text(80, 5, "south") + " more", "south"),
        (8, f"{generate_text(40, 6)} {benchmark_item} {generate_text(40, 7)}", "north"),
        (9, long_text, None),
        (9, long_text, None),
        (None, generate_text(60, 8), "north"),
    ]
    data_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_item)])
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows)).selectExpr(
        "*", "0L AS n_chars"
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]
        assert docs_df.dtypes == input_dtypes
    assert doc_ids_by_stage == {
        "language_id": [1, 2, 6, 7, 8, 9, 9, None],
        "line_dedup": [1, 2, 7, 8, 9, 9, None],
        "near_dedup": [1, 2, 8, 9, None],
        "decontamination": [1, 2, 9, None],
    }
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_tuples(docs_df, "text", "n_chars")
    )

    pieces = collect_sorted_tuples(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, data_dir),
        "doc_id",
        "piece",
        "ids",
    )
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    for doc_id, text in {
        1: rows[0][1],
        2: generate_text(80, 5, "south"),
        9: long_text,
    }.items():
        ids = np.frombuffer(
            b"".join(ids for piece_doc_id, _, ids in pieces if piece_doc_id == doc_id),
            "<u4",
        )
        assert (decode(ids[:-1].tolist()), ids[-1]) == (text, 0)


def test_pipeline_retains_most_documents_and_packs_efficiently(spark):
    data_dir = get_sample_dir("sf0.001")
    pieces = records(corpus_pipeline.run(spark, data_dir))
    retention_rate = len({piece["doc_id"] for piece in pieces}) / len(
        read_sample_rows(data_dir, "documents")
    )
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 2048)
    assert 0.8 < retention_rate < 0.96
    assert len({piece["sequence_id"] for piece in pieces}) <= min_sequences + 1


def test_plans_report_sizes_and_checksums(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "é"), (2, None)])
    shards_df = plans.shuffled_shards(spark, data_dir)
    pieces_df = plans.packed_pieces(spark, data_dir)
    assert collect_sorted_tuples(shards_df, "doc_id", "size", "text_crc32", "slot") == [
        (1, 10, zlib.crc32("é".encode()), 0),
        (2, 8, 0, 0),
    ]
    last_piece = collect_sorted_tuples(
        pieces_df, "doc_id", "length", "ids_crc32", "offset"
    )[1]
    assert last_piece == (2, 1, zlib.crc32(bytes(4)), 2)


@pytest.mark.parametrize(
    "plan", [*PLANS, corpus_pipeline.run], ids=lambda plan: plan.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert records(plan(spark, write_corpus(tmp_path))) == []
