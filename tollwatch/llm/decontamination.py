"""Benchmark contamination detection using MinHash containment, without Python on executors.

A short item inside a long document has a Jaccard index near zero, so fixed-length signatures
cannot detect it. An item's signature is therefore its lowest shingle hashes (min-hashes), and a
document's signature is all its hashes in the same range, so it grows with the document. The
fraction of an item's min-hashes found there estimates containment regardless of document length.

Items and documents are partitioned by size, and each pair of partitions is searched with its own
parameters, as in Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016). Longer documents
match more min-hashes by chance, so they require more hits. Larger items can be missing more
shingles, so more of their min-hashes are probed. Candidates are then verified on exact shingles.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    explode_outer,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tollwatch.llm.columns import fetch_texts, wrap_rows, select_keyed_texts, bind_once
from tollwatch.operators.columns import with_column_once
from tollwatch.operators.joins import BloomFilter, join_skewed_groups
from tollwatch.scratch import ScratchTable, materialize

# Minimum shingle count of each document size partition. The nth partition requires n hits.
DOCUMENT_SIZE_BOUNDS = (1, 256, 4096, 65_536)
# Oversizing the Bloom filter by this factor limits false positives to a few in 100,000.
FILTER_SLACK = 16
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentConfig:
    """A document contains an item if it has at least ``threshold`` of the item's distinct shingles.

    A shingle is ``shingle_words`` consecutive lowercased alphanumeric tokens, so punctuation and
    whitespace are ignored. ``miss_rate`` bounds the false negative rate for a large item exactly
    at the threshold. With the default settings, there are no false negatives for items of up to 63
    shingles or for fully contained items of any size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def signature_length(self, max_shingles: int, hits: int) -> int:
        """Return how many min-hashes to probe for ``hits`` hits in items up to ``max_shingles``."""
        worst_case_length = (
            max_shingles - math.ceil(self.exact_threshold * max_shingles) + hits
        )
        probabilistic_length = next(
            size for size in count(hits) if self._miss(size, hits) <= self.miss_rate
        )
        return min(worst_case_length, probabilistic_length)

    def _miss(self, length: int, hits: int) -> float:
        p_hit, p_miss = self.threshold, 1 - self.threshold
        return sum(
            math.comb(length, n) * p_hit**n * p_miss ** (length - n)
            for n in range(hits)
        )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``containment`` for each input row.

    ``items`` has ``item_id`` and ``text``. ``item_ids`` holds the sorted, distinct ids of matched
    items, and ``containment`` is their highest containment score, or 0. An item with a null id
    flags the document but is not listed. Null texts and texts shorter than one shingle never match,
    on either side. Rows with duplicate ids are evaluated independently on their own texts.
    """
    texts = select_keyed_texts(documents)
    leaks = _find_leaks(texts, items, config)
    return join_skewed_groups(texts.drop("text"), leaks, ["digest"], "left").select(
        "doc_id",
        isnotnull("containment").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    leaks = _find_leaks(select_keyed_texts(documents), items, config).drop("item_ids")
    joined = join_skewed_groups(wrap_rows(documents), leaks, ["digest"], "left")
    return joined.where("containment IS NULL").select("row.*")


def _find_leaks(
    texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    shingled_items = _shingle_items(items, config)
    candidates = materialize(_search(texts, shingled_items, config))
    return (
        _count_shared_shingles(candidates, texts, shingled_items, config.shingle_words)
        .where("shared >= required")
        .groupBy("digest")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(col("shared") / col("size")).alias("containment"),
        )
    )


def _map_shingles(width: int, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each ``width``-word shingle of ``text``; null if there are no shingles."""

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(0), F.size(words) - width)
        shingles = transform(
            starts, lambda i: func(*(words[i + k] for k in range(width)))
        )
        return when(F.size(words) >= width, shingles)

    return bind_once(
        regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0), build_shingles
    )


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _shingle_items(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Compute each item's ``shingles``, ``required`` match count and sorted ``hashes``."""
    width = config.shingle_words
    threshold = config.exact_threshold
    required_expr = (
        f"(size * {threshold.numerator}L - 1) DIV {threshold.denominator} + 1"
    )
    return materialize(
        items.select("item_id", "text")
        .distinct()
        .withColumn("shingles", array_distinct(_map_shingles(width, _join_words)))
        .where("shingles IS NOT NULL")
        .withColumn("size", F.size("shingles"))
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            "size",
            expr(required_expr).alias("required"),
            "shingles",
            sort_array(array_distinct(_map_shingles(width, xxhash64))).alias("hashes"),
        )
    )


def _build_minhash_index(
    shingled_items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return one row per item and min-hash, with the first document partition that probes it.

    Item partitions double in size, and each is tuned for its upper bound.
    """
    partitions = range(1, len(DOCUMENT_SIZE_BOUNDS) + 1)
    signature_lengths = [
        [config.signature_length(2**bits - 1, hits) for hits in partitions]
        for bits in range(1, 32)
    ]
    lengths = element_at(lit(signature_lengths), F.length(F.bin("size")))
    min_hashes = posexplode(F.slice("hashes", 1, array_max("lengths"))).alias(
        "place", "hash"
    )
    too_short = F.filter("lengths", lambda length: length <= col("place"))
    return (
        shingled_items.withColumn("lengths", lengths)
        .select("item", "required", "lengths", min_hashes)
        .select(
            "item", "required", "hash", (F.size(too_short) + 1).alias("from_partition")
        )
    )


def _search(
    texts: DataFrame, shingled_items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Find candidate (``digest``, ``item``) pairs with enough matching min-hashes."""
    index = ScratchTable(_build_minhash_index(shingled_items, config))
    max_hash = index.rows.agg(F.max("hash")).first()[0]
    hashed = with_column_once(
        texts, "hashes", _map_shingles(config.shingle_words, xxhash64)
    )
    signatures = (
        hashed.select("digest", F.size("hashes").alias("size"), "hashes")
        .select("digest", "size", explode_outer("hashes").alias("hash"))
        .where(col("hash") <= lit(max_hash))
    )
    # The Bloom filter drops nearly all hashes, so texts are shingled once regardless of index size.
    prefiltered = BloomFilter(
        index.rows.select("hash"), FILTER_SLACK * index.count
    ).possible(signatures)
    partition = sum(
        (col("size") >= min_size).cast("int") for min_size in DOCUMENT_SIZE_BOUNDS
    )
    return (
        join_skewed_groups(materialize(prefiltered.distinct()), index, ["hash"])
        .withColumn("partition", partition)
        .where("size >= required AND partition >= from_partition")
        .groupBy("digest", "item", least("partition", "required").alias("hits_needed"))
        .count()
        .where("count >= hits_needed")
        .select("digest", "item")
    )


def _count_shared_shingles(
    candidates: DataFrame, texts: DataFrame, shingled_items: DataFrame, width: int
) -> DataFrame:
    """Count the ``shared`` shingles of each candidate pair by exact string comparison."""
    candidate_texts = fetch_texts(candidates.select("digest").distinct(), texts)
    item_shingles = shingled_items.select(explode("shingles").alias("shingle"))
    document_shingles = BloomFilter(item_shingles, item_shingles.count()).possible(
        candidate_texts.select(
            "digest", explode(_map_shingles(width, _join_words)).alias("shingle")
        )
    )
    group_cols = ["digest", "item", "item_id", "size", "required"]
    return (
        candidates.join(shingled_items, "item")
        .select(*group_cols, explode("shingles").alias("shingle"))
        .join(document_shingles.distinct(), ["digest", "shingle"], "semi")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("shared"))
    )
