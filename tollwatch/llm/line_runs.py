"""Deduplicate runs of consecutive lines using a suffix array. No Python runs on executors.

Each distinct line is assigned an id, so a document becomes a sequence of ids. A line that occurs
only once cannot be part of a repeat and ends a sequence, which keeps most of a corpus out of the
suffix array. The occurrences of a run form an interval of that array whose longest common prefix
(LCP) is at least as long as the run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tollwatch.llm.columns import (
    DOCUMENT_KEY,
    digest,
    wrap_rows,
    select_keyed_texts,
    bind_once,
    id_sort_key,
)
from tollwatch.llm.suffix_array import build_suffix_array
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.operators.ordered import with_running_aggregates
from tollwatch.scratch import ScratchTable, materialize

# At this many occurrences, even a short line is treated as boilerplate rather than coincidence.
BOILERPLATE_COPIES = 10
_WHITE_SPACE = " \t\n\x0b\x0c\r"
# Blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = r"\n(?=[ \t\x0B\f\r]*+\S)"


def find_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    min_copies: int | None = None,
) -> DataFrame:
    """Find later occurrences of runs with at least ``min_lines`` lines or ``min_chars`` characters.

    If ``min_copies`` is set, a run of any length also qualifies when it occurs at least that many
    times, including the first.

    Returns ``doc_id``, the ``digest`` of its text, the line range [``start``, ``end``), and the
    ``source_id`` and ``source_start`` of the first occurrence. Runs contained in a longer run are
    omitted. Occurrences are ordered by id (nulls last), digest and position, and may overlap.
    Blank lines are not numbered, and trailing whitespace is ignored when comparing lines.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    lines = _find_repeated_lines(documents, min_lines, min_chars, min_copies)
    suffix_array = build_suffix_array(lines)
    suffixes = materialize(
        lines.join(suffix_array.suffixes, "position").select(
            "rank", "remaining", "needed", id_sort_key("start").alias("place")
        )
    )
    matches = suffixes.join(
        _find_lcp_intervals(suffixes, suffix_array.prefixes, min_lines), "rank"
    )
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", desc("end"), "first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.where("place != first")
        .selectExpr("place.*", "CAST(place.start + depth AS int) AS end", "first")
        .withColumn("covered", F.max("end").over(preceding_window))
        .where("covered IS NULL OR end > covered")
        .select(*DOCUMENT_KEY, "start", "end", "first.doc_id", "first.start")
        .toDF(*DOCUMENT_KEY, "start", "end", "source_id", "source_start")
    )


def delete_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 50,
    count_as: str | None = None,
    min_copies: int | None = None,
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``text``, keeping every row.

    A line is deleted if and only if it is in a sufficiently long or frequent run that also starts
    earlier, in the same document or another. Blank lines that follow it are deleted too. If set,
    ``count_as`` names an output column for the number of deleted lines.

    A text with all its lines deleted becomes empty. Null and blank texts are unchanged. Duplicate
    rows count as one document, so they do not match each other and all get the same result.
    """
    runs = find_repeated_runs(documents, min_lines, min_chars, min_copies)
    delete_ranges = runs.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    is_unchanged = isnull("starts")
    text = when(is_unchanged, col("row.text")).otherwise(
        bind_once(_lines("row.text"), _join_retained_lines)
    )
    row = col("row").withField("text", text)
    if count_as:
        row = row.withField(count_as, when(is_unchanged, 0).otherwise(_deleted_count()))
    joined = join_skewed_groups(
        wrap_rows(documents), delete_ranges, DOCUMENT_KEY, "left"
    )
    return joined.select(inline(array(row)))


def _lines(text_col: str) -> Column:
    return split(text_col, _LINE_BREAK_PATTERN)


def _join_retained_lines(lines: Column) -> Column:
    retained_slices = zip_with(
        array_prepend("ends", 0),
        array_append("starts", size(lines)),
        lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
    )
    return array_join(flatten(retained_slices), "\n")


def _deleted_count() -> Column:
    non_overlapping_lengths = transform(
        "ends", lambda end, i: end - greatest(get("starts", i), get("ends", i - 1))
    )
    return aggregate(
        non_overlapping_lengths, lit(0), lambda total, count: total + count
    )


def _find_repeated_lines(
    documents: DataFrame, min_lines: int, min_chars: int, min_copies: int | None
) -> DataFrame:
    """Return the lines that occur more than once, as input for the suffix array.

    ``remaining`` is the number of lines from this one to the end of its sequence. ``needed`` is the
    minimum number of lines for a run starting here to qualify.
    """

    def summarize_line(line: Column) -> Column:
        return struct(digest(line).alias("line"), length(line).alias("chars"))

    trimmed = transform(_lines("text"), lambda line: rtrim(line, lit(_WHITE_SPACE)))
    all_lines = ScratchTable(
        select_keyed_texts(documents)
        .select(*DOCUMENT_KEY, transform(trimmed, summarize_line).alias("lines"))
        .dropDuplicates(DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, posexplode("lines").alias("start", "about"))
        .select(*DOCUMENT_KEY, "start", "about.*")
        .withColumn("position", monotonically_increasing_id())
    )
    lines = all_lines.rows.where("chars > 0")
    symbols = ScratchTable(
        lines.groupBy("line")
        .agg(F.min("position").alias("symbol"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    line_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    required_lines = lit(min_lines)
    for run_length in range(min_lines - 1, 0, -1):
        run_chars = F.sum("chars").over(line_window.rowsBetween(0, run_length - 1))
        required_lines = when(run_chars >= min_chars, run_length).otherwise(
            required_lines
        )
    if min_copies is not None:
        required_lines = when(col("copies") >= min_copies, 1).otherwise(required_lines)
    # Gaps and islands: positions are consecutive within a document, so this difference changes
    # exactly where a line was filtered out.
    sequence_id = col("position") - row_number().over(line_window)
    last_position = F.max("position").over(
        Window.partitionBy(*DOCUMENT_KEY, "sequence")
    )
    repeated_lines = materialize(
        lines.join(symbols.rows, "line")
        .withColumns({"sequence": sequence_id, "needed": required_lines})
        .withColumn("remaining", last_position - col("position") + 1)
        .drop("line", "chars", "copies")
    )
    all_lines.drop()
    symbols.drop()
    return repeated_lines


def _find_lcp_intervals(
    suffixes: DataFrame, prefixes: DataFrame, min_lines: int
) -> DataFrame:
    """For each ``rank``, find the enclosing LCP intervals whose suffixes share a qualifying run.

    ``depth`` is the length of the longest run shared by all suffixes in the interval, and ``first``
    is its earliest occurrence. Splitting the array at each length up to ``min_lines`` is enough,
    because a longer run is covered by the shorter runs it contains.
    """
    ranks = materialize(
        suffixes.groupBy("rank")
        .agg(
            F.count("*").alias("copies"),
            F.min("place").alias("first"),
            F.min("remaining").alias("remaining"),
            F.min("needed").alias("needed"),
        )
        .join(prefixes, "rank")
    )
    lengths = range(1, min_lines + 1)
    start_aggs = {
        f"opened_{n}": (F.max, when(col("lcp") < n, col("rank"))) for n in lengths
    }
    interval_keys = [
        struct(lit(n).alias("cut"), col(f"opened_{n}").alias("opened")) for n in lengths
    ]
    members = materialize(
        with_running_aggregates(ranks, [], ["rank"], start_aggs)
        .select(*ranks.columns, inline(array(*interval_keys)))
        .where("cut BETWEEN needed AND remaining")
    )
    intervals = materialize(
        members.groupBy("cut", "opened")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first").alias("first"),
            F.min(expr("IF(rank = opened, remaining, lcp)")).alias("depth"),
        )
        .where("copies > 1")
    )
    enclosing_intervals = members.select("rank", "cut", "opened").join(
        intervals, ["cut", "opened"]
    )
    return materialize(enclosing_intervals.select("rank", "depth", "first").distinct())
