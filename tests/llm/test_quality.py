import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LABEL_SCHEMA,
    create_corpus_df,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import records, get_sample_dir
from tollwatch.llm import plans
from tollwatch.llm.buffers import chunk_texts, encode_texts
from tollwatch.llm.byte_network import ByteNetwork, encode_symbols
from tollwatch.llm.quality import train_quality_model, score_quality


def junk(seed: int) -> str:
    """Generate low-quality text by inserting symbols (odd seeds) or repeating words (even seeds)."""
    if seed % 2:
        return "### ".join(words(60, seed))
    return " ".join(word for word in words(8, seed) for _ in range(9))


ROWS = [(n, junk(n) if n % 3 == 0 else generate_text(20 + n, n)) for n in range(120)]
LABELS = [(n, int(n % 3 > 0)) for n in range(120)]


def test_overlapping_chunks_reconstruct_original_text():
    texts = [bytes(range(size)) for size in (0, 1, 16, 17, 28, 29, 100)]
    chunks_by_text = [[] for _ in texts]
    for chunks in chunk_texts(
        encode_texts(pa.array(texts)), width=16, overlap=4, fill=255, limit=3
    ):
        for text_index, content, length in zip(*chunks):
            assert set(content[length:]) <= {255}
            chunks_by_text[text_index].append(content[:length].tobytes())
    for text, parts in zip(texts, chunks_by_text):
        assert parts[0] + b"".join(part[4:] for part in parts[1:]) == text


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in ByteNetwork.initial(rng, prior=0.5)]
    network = ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    symbols = encode_symbols(pa.array([generate_text(150, 1), junk(2), "ab"]))
    labels = np.array([1, 0, 1])

    def compute_loss(model: ByteNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.predict(symbols))).mean()

    for name, param, gradient in zip(
        network._fields, network, network.gradient(symbols, labels)
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_delta = compute_loss(
            network._replace(**{name: param + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_handles_edge_case_documents_and_labels(spark):
    edge_case_rows = [
        ROWS[1],
        (None, "x"),
        (200, None),
        (201, generate_text(150_000, 201)),
    ]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, ROWS + edge_case_rows)
    )
    edge_case_labels = [
        (None, 0),
        (1, None),
        (1, 1),
        (4, 0),
        (200, 1),
        (201, 1),
        (999, 0),
    ]
    network = train_quality_model(
        documents_df,
        create_corpus_df(spark, LABELS + edge_case_labels, LABEL_SCHEMA),
        steps=150,
    )
    clean_text = generate_text(70, 500)
    long_text = generate_text(200_000, 501)
    texts = [
        None,
        "",
        clean_text,
        clean_text,
        junk(502),
        junk(503),
        long_text,
        long_text + 900 * junk(503),
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_corpus_df(spark, enumerate(texts))), network
    )
    scores = [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]
    assert (
        scores[:2] == [0, 0]
        and scores[2] == pytest.approx(scores[3])
        and scores[2] > 0.8
    )
    assert max(scores[4:6]) < 0.2 and 0 <= scores[7] < scores[6] <= 1


def test_scores_are_neutral_without_training_labels(spark):
    network = train_quality_model(
        create_corpus_df(spark, ROWS), create_corpus_df(spark, [], LABEL_SCHEMA)
    )
    assert set(
        collect_sorted_tuples(
            score_quality(create_corpus_df(spark, ROWS), network), "score"
        )
    ) == {(0.5,)}


def test_plan_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out_labels = [
        label for label in LABELS if zlib.crc32(b"%d" % label[0]) % 5 == 0
    ]
    result_df = plans.document_quality(
        spark, write_corpus(tmp_path, documents=ROWS, labels=held_out_labels)
    )
    assert collect_sorted_tuples(result_df.where("held_out"), "doc_id", "score") == [
        (n, 0.5) for n, _ in held_out_labels
    ]


def test_plan_has_high_per_class_recall_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    predictions = records(plans.document_quality(spark, data_dir).where("held_out"))
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in predictions
            if labels_by_id.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) > 0.9
