"""Build suffix and longest common prefix (LCP) arrays over integer sequences using DataFrames.

Prefix doubling ranks the suffixes by their first 1, 2, 4, ... symbols: the rank for twice the span
is derived from a suffix's own rank and that of the suffix one span later. See Manber and Myers,
"Suffix Arrays: A New Method for On-Line String Searches" (1993).
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lead, lit, zeroifnull

from tollwatch.scratch import ScratchTable

_END_SENTINEL = -1


class SuffixArray(NamedTuple):
    """``suffixes`` maps each ``position`` to its ``rank``, the number of smaller suffixes, so equal
    suffixes share a rank. ``prefixes`` maps each ``rank`` to its ``lcp``, the length of its longest
    common prefix with the previous rank."""

    suffixes: DataFrame
    prefixes: DataFrame


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from non-null integer columns ``sequence``, ``position`` and ``symbol``.

    Positions must be globally unique and increase within a sequence. Suffixes do not cross sequence
    boundaries. A sequence is finished once the span covers it, and doubling stops when an iteration
    splits no rank. No step collects all suffixes of a rank, regardless of how many share it.
    """
    sequence_window = Window.partitionBy("sequence")
    pending = ScratchTable(
        symbols.select(
            "sequence",
            "position",
            count("*").over(sequence_window).alias("length"),
            lit(0).cast("long").alias("head"),
            col("symbol").cast("long").alias("tail"),
        )
    )
    block_size = max(math.isqrt(pending.count), 256)
    suffixes = pending.rows
    finished = []
    levels = {}
    span = 0
    while True:
        pair_ranks = ScratchTable(
            _rank_pairs(suffixes, block_size), counting=isnotnull("tail_before")
        )
        if span and not pair_ranks.count:
            finished.append(suffixes)
            break
        levels[span], span = pair_ranks.rows, max(2 * span, 1)
        tail_rank = lead("rank", span, _END_SENTINEL).over(
            sequence_window.orderBy("position")
        )
        paired = suffixes.join(pair_ranks.rows, ["head", "tail"]).select(
            "sequence",
            "position",
            "length",
            col("rank").alias("head"),
            tail_rank.alias("tail"),
        )
        pending = ScratchTable(paired)
        finished.append(pending.rows.where(col("length") < span))
        suffixes = pending.rows.where(col("length") >= span)
    ranked = reduce(DataFrame.union, finished).select(
        "position", col("head").alias("rank")
    )
    return SuffixArray(ranked, _compute_lcp(levels))


def _rank_pairs(suffixes: DataFrame, block_size: int) -> DataFrame:
    """Compute each distinct pair's new ``rank`` and ``tail_before``, its head's previous tail.

    A head can have any number of tails, so counts are summed within blocks and then across blocks.
    """

    def aggregate_preceding(keys: list[str], order_col: str) -> list[Column]:
        window = (
            Window.partitionBy(keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            zeroifnull(F.sum("count").over(window)).alias(f"count_by_{order_col}"),
            F.max("tail").over(window).alias(f"tail_by_{order_col}"),
        ]

    pairs = (
        suffixes.groupBy("head", "tail")
        .count()
        .selectExpr("*", f"tail DIV {block_size} AS block")
    )
    blocks = (
        pairs.groupBy("head", "block")
        .agg(F.sum("count").alias("count"), F.max("tail").alias("tail"))
        .select("head", "block", *aggregate_preceding(["head"], "block"))
    )
    return (
        pairs.join(blocks.hint("merge"), ["head", "block"])
        .select("*", *aggregate_preceding(["head", "block"], "tail"))
        .selectExpr(
            "head",
            "tail",
            "head + count_by_block + count_by_tail AS rank",
            "coalesce(tail_by_tail, tail_by_block) AS tail_before",
        )
    )


def _compute_lcp(levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the LCP of adjacent ranks: the span at which they split plus the LCP of their tails.
    Each lower level halves the two tails and adds its span to the LCP if their heads are equal.
    """
    pairs = None
    for span in sorted(levels, reverse=True):
        pair_ranks = levels[span]
        split = pair_ranks.where("tail_before IS NOT NULL") if span else pair_ranks
        split = split.selectExpr(
            "rank", f"{span}L AS lcp", "tail_before AS lower", "tail AS upper"
        )
        if pairs is not None:
            split = split.union(_refine_lcp(pairs, pair_ranks, span) if span else pairs)
        pairs = split
    return pairs.select("rank", "lcp")


def _refine_lcp(pairs: DataFrame, names: DataFrame, span: int) -> DataFrame:
    for side in ("lower", "upper"):
        halves = names.selectExpr(
            f"rank AS {side}", f"head AS {side}_head", f"tail AS {side}_tail"
        )
        # Give each pair past the end of a sequence a unique join key that matches nothing.
        pairs = pairs.withColumn(side, expr(f"IF({side} >= 0, {side}, -1 - rank)"))
        pairs = pairs.join(halves, side, "left")
    return pairs.selectExpr(
        "rank",
        f"lcp + IF(lower_head = upper_head, {span}, 0) AS lcp",
        "IF(lower_head = upper_head, lower_tail, lower_head) AS lower",
        "IF(lower_head = upper_head, upper_tail, upper_head) AS upper",
    )
