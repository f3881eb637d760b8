"""Document keys and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tollwatch.operators.joins import BloomFilter
from tollwatch.scratch import ScratchTable

# Composite key that works even with null or reused ids. Rows with the same key are duplicates.
DOCUMENT_KEY = ("doc_id", "digest")


def digest(value: Column | str) -> Column:
    """Return the first 16 bytes of a string's SHA-256 hash, or null for null input."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``."""
    return documents.select(*_document_key(), "text")


def fetch_texts(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up ``text`` for each ``digest`` in ``keys``, scanning ``texts`` once.

    ``texts`` is the output of ``select_keyed_texts``. A Bloom filter drops most unmatched texts
    before the shuffle, and the rest are deduplicated map-side.
    """
    table = ScratchTable(keys)
    candidates = BloomFilter(table.rows.select("digest"), table.count).possible(texts)
    return (
        candidates.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(table.rows, "digest")
    )


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the input in a ``row`` struct to avoid name collisions."""
    return documents.select(*_document_key(), struct("*").alias("row"))


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding ``results`` and overwriting columns of the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")


def _document_key() -> list[Column]:
    return [col("doc_id").cast("long"), digest("text").alias("digest")]


def id_sort_key(*extra_cols: str) -> Column:
    """Build a struct that sorts documents by ascending id, with nulls last."""
    return struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, *extra_cols)


def held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as holdout by CRC-32 of the id, plus all null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def hash_to_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def top_k_frequency_threshold(keys: DataFrame, limit: int) -> Column:
    """Return a minimum-frequency predicate on ``uses`` that keeps at most ``limit`` rows."""
    bit_length = length(F.bin("uses"))
    histogram = (
        keys.groupBy(bit_length).count().collect() if keys.count() > limit else []
    )
    for num_bits, count in sorted(histogram, reverse=True):
        if (limit := limit - count) < 0:
            return bit_length > num_bits
    return lit(True)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used in a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]


def explode_range(count: Column | str) -> Column:
    """Generate one row per integer from 0 to ``count - 1``; ``count`` must be positive."""
    count = col(count) if isinstance(count, str) else count
    return explode(sequence(lit(0).cast("long"), count - 1))
