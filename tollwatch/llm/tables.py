"""Read corpus tables from a data directory and locate the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from tollwatch.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any additional columns:

    - ``documents``: ``doc_id``, ``text`` and ``lang``
    - ``labels``: ``doc_id`` and ``quality``
    - ``benchmark``: ``item_id`` and ``text``
    - ``embeddings``: ``vec_id`` and ``embedding``
    """
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
