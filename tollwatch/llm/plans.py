"""Prebuilt pipelines that run the corpus operators on the full tables in a data directory.

Every public function takes ``(spark, data_dir)`` and returns a report with the operator's result
for each row. Models are trained from scratch, with one fold of documents held out for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tollwatch.llm.columns import held_out
from tollwatch.llm.decontamination import find_contamination
from tollwatch.llm.language_id import identify_languages, train_language_profiles
from tollwatch.llm.language_model import train_language_model, build_mixing_scorer
from tollwatch.llm.line_runs import BOILERPLATE_COPIES, delete_repeated_runs
from tollwatch.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tollwatch.llm.packing import tokenize_into_pieces, pack_pieces
from tollwatch.llm.quality import train_quality_model, score_quality
from tollwatch.llm.secret_scan import bootstrap_samples, train_log_ratios, scan_secrets
from tollwatch.llm.sharding import write_shards
from tollwatch.llm.tables import default_tokenizer_file, read_corpus_table
from tollwatch.llm.text_scoring import score_texts
from tollwatch.llm.unigram import unigram_scorer
from tollwatch.llm.vector_duplicates import find_duplicate_vectors
from tollwatch.scratch import create_scratch_dir


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(threshold=0.85))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and context-mixing models trained on a 90% split."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out(10).alias("held_out"), "text"
    )
    is_training = ~col("held_out")
    model = train_language_model(documents.where(is_training))
    word_scorer = unigram_scorer(documents, is_training)
    mixing_scorer = build_mixing_scorer(documents, model)
    return score_texts(documents, word_scorer, mixing_scorer)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a labelled 80% split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    profiles = train_language_profiles(documents.where(~held_out(5)))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify document quality, training on 80% of the labels. Borderline scores count as good."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out(5))
    return score_quality(documents, train_quality_model(documents, labels)).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long or frequent runs of lines that already appeared earlier in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return delete_repeated_runs(
        documents.select("doc_id", "text"),
        count_as="n_deleted_lines",
        min_copies=BOILERPLATE_COPIES,
    )


def duplicate_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine threshold of 0.9, with audited recall."""
    return find_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 24 shuffled shards and return a manifest of the written rows.

    ``law`` records that the shards are balanced by row count. Adding a shard redistributes the rows
    under this strategy, so ``grown_shard`` cannot be predicted and is null.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    written = write_shards(
        documents, f"{create_scratch_dir(spark, 'shards')}/documents", shards=24
    )
    content = coalesce("text", lit(""))
    return written.select(
        "doc_id",
        (octet_length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potential secrets per document, with counts and a checksum of the pattern matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(documents, train_log_ratios(bootstrap_samples(documents)))
    pattern_kinds = ("assign", "access", "hex")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
