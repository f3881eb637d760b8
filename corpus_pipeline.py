"""Clean raw documents and pack them into training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Every stage takes
``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is
the data directory. All stages except the last preserve their input columns, and every stage
accepts an empty DataFrame.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tollwatch.llm.decontamination import drop_contaminated
from tollwatch.llm.language_id import filter_by_language, train_language_profiles
from tollwatch.llm.line_runs import BOILERPLATE_COPIES, delete_repeated_runs
from tollwatch.llm.near_duplicates import drop_near_duplicates
from tollwatch.llm.packing import tokenize_into_pieces, pack_pieces
from tollwatch.llm.tables import default_tokenizer_file, read_corpus_table
from tollwatch.scratch import ScratchTable, temporary_tables
from tollwatch.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Unlabelled documents are filtered by the same criteria as labelled ones.
    """
    return filter_by_language(docs, train_language_profiles(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long or frequent runs of lines, keeping the first occurrence.

    Documents left blank are dropped, and ``n_chars`` is recomputed if the column exists.
    """
    deduped_df = delete_repeated_runs(docs, min_copies=BOILERPLATE_COPIES)
    non_blank_df = deduped_df.where(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return non_blank_df
    return non_blank_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest document id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and short texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token ids, sequence id and offset."""
    pieces_df = tokenize_into_pieces(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(pieces_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``PIPELINE_STAGES`` to the documents in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back by the
    next stage. A stage's input and temporary tables are dropped as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in PIPELINE_STAGES:
        with temporary_tables() as temp_tables:
            output_table = ScratchTable(stage(spark, docs, sf_dir))
            temp_tables.remove(output_table)
        if previous_table:
            previous_table.drop()
        docs = output_table.rows
        previous_table = output_table
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
