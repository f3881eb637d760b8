"""Finding credentials in text, by fixed patterns and by how random a token looks.

Two character Markov chains, one of random strings and one of ordinary identifiers, give each long
token a log-likelihood ratio. Training and scanning use built-in functions only, and a scan is a
projection: it shuffles nothing.
"""

import json
import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    from_json,
    get,
    initcap,
    instr,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tollwatch.llm.columns import bind_once, hash_to_uniform

# Assignments to a telling name, cloud access key ids, and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
SECRET_KINDS = ("assign", "access", "hex", "random")
FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# State 0 is the start of a token, or any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1


def train_log_ratios(samples: DataFrame) -> np.ndarray:
    """Train both chains on all ``samples``, which have a ``token`` and a boolean ``is_random``.

    Returns, for each pair of neighbouring characters, how many bits likelier it is in a random
    string. Each chain keeps 2% of its probability for any character, so that one unusual pair
    cannot decide. Rows with a null are ignored, and without samples every ratio is 0.
    """
    pairs = samples.where("is_random IS NOT NULL AND token != ''").select(
        col("is_random").cast("int"), explode(_transitions(col("token"))).alias("pair")
    )
    counts = np.full((2, _NUM_STATES, _NUM_STATES), 0.1)
    for chain, pair, count in pairs.groupBy("is_random", "pair").count().collect():
        counts[chain].flat[pair] += count
    ordinary, random = (
        0.98 * counts / counts.sum(axis=2, keepdims=True) + 0.02 / _NUM_STATES
    )
    return np.log2(random / ordinary)


def bootstrap_samples(
    documents: DataFrame, sample_texts: int = 2000, size: int = 8000
) -> DataFrame:
    """Labelled samples for a corpus that has none: seven ordinary and seven random per ``size``.

    Ordinary samples are pairs of neighbouring words from about ``sample_texts`` documents, spelled
    the ways identifiers and paths are. Random ones are hashes in the usual encodings of keys.
    """
    word_pair = f"(?<!{_TOKEN_CHAR_PATTERN})[A-Za-z][a-z]{{1,30}} [a-z]{{2,30}}(?!{_TOKEN_CHAR_PATTERN})"
    words = (
        documents.where(
            hash_to_uniform("doc_id", "text") * documents.count() < sample_texts
        )
        .select(explode(regexp_extract_all("text", lit(word_pair), 0)).alias("words"))
        .distinct()
        .orderBy(xxhash64("words"))
        .limit(size)
    )
    number = crc32("words").cast("string")
    identifiers = [
        *(translate("words", " ", joint) for joint in ("_", "-", "/", "")),
        upper(translate("words", " ", "_")),
        concat(translate(initcap("words"), " ", ""), right(number, lit(2))),
        concat_ws("-", number, reverse(number)),
    ]
    hexadecimal = sha2(col("id").cast("string"), 256)
    base64 = left(F.base64(unhex(hexadecimal)), lit(32))
    plain = translate(base64, "+/", "")
    keys = [
        left(hexadecimal, lit(32)),
        upper(right(hexadecimal, lit(16))),
        base64,
        translate(reverse(base64), "+/", "-_"),
        plain,
        upper(plain),
        lower(plain),
    ]
    ordinary = words.select(explode(array(*identifiers)), lit(False))
    random = documents.sparkSession.range(size).select(explode(array(*keys)), lit(True))
    return ordinary.union(random).toDF("token", "is_random")


def score_randomness(token: Column, log_ratios: np.ndarray) -> Column:
    """How many bits likelier ``token`` is as a random string than as an identifier."""
    listed = lit(json.dumps(log_ratios.round(3).ravel().tolist()))
    return bind_once(
        from_json(listed, "array<double>"),
        lambda ratios: aggregate(
            _transitions(token), lit(0.0), lambda bits, pair: bits + ratios[pair]
        ),
    )


def scan_secrets(
    documents: DataFrame,
    log_ratios: np.ndarray,
    min_chars: int = 16,
    min_bits: float = 16.0,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding in the whole ``text``.

    The first three of ``KINDS`` are the leftmost matches of the fixed patterns. ``random`` marks
    each token of ``min_chars`` characters whose ``randomness`` reaches ``min_bits``. Findings of
    different kinds may overlap. They are ordered by start and then kind, and count code points from
    0, excluding the end. A null text has no findings, and repeated rows are all returned.
    """
    text = coalesce("text", lit(""))
    found = (
        _find_match_spans(
            text,
            ASSIGNMENT_PATTERN,
            lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS,
        ),
        _find_match_spans(text, ACCESS_KEY_PATTERN, lambda match: lit(True)),
        _find_match_spans(text, HEX_PATTERN, lambda match: lit(True)),
        _find_match_spans(
            text,
            f"{_TOKEN_CHAR_PATTERN}{{{min_chars},}}",
            lambda match: score_randomness(match, log_ratios) >= min_bits,
        ),
    )
    ordered = sort_array(
        concat(*(_with_rank(spans, rank) for rank, spans in enumerate(found)))
    )
    kinds = array(*map(lit, SECRET_KINDS))
    named = transform(
        ordered, lambda span: struct(kinds[span.rank], span.start, span.end)
    )
    return documents.withColumn("secrets", named.cast(FINDINGS_SCHEMA))


def _transitions(token: Column) -> Column:
    states = transform(
        split(token, ""), lambda character: instr(lit(ALPHABET), character)
    )
    return bind_once(
        states,
        lambda states: transform(
            states,
            lambda state, at: zeroifnull(get(states, at - 1)) * _NUM_STATES + state,
        ),
    )


def _with_rank(spans: Column, rank: int) -> Column:
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            lit(rank).alias("rank"),
            span["end"].alias("end"),
        ),
    )


def _find_match_spans(
    text: Column, pattern: str, accept: Callable[[Column], Column]
) -> Column:
    """Where the accepted matches lie: the lengths of all matches and of the gaps are added up."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["size"]
        )
        spans = zip_with(
            _prefix_sums(strides, F.size(matches)),
            matches,
            lambda end, match: when(
                match["accepted"],
                struct((end - match["size"]).alias("start"), end.alias("end")),
            ),
        )
        worthwhile = exists(matches, lambda match: match["accepted"])
        return when(worthwhile, array_compact(spans)).otherwise(array())

    judged = transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda match: struct(
            length(match).alias("size"), accept(match).alias("accepted")
        ),
    )
    return bind_once(judged, locate)


def _prefix_sums(values: Column, count: Column) -> Column:
    """By doubling, as appending to an array would take quadratic time in a text full of keys."""
    return aggregate(
        sequence(lit(0), ceil(log2(count)).cast("int")),
        values,
        lambda sums, level: transform(
            sums,
            lambda own, at: own
            + zeroifnull(get(sums, at - F.pow(2, level).cast("int"))),
        ),
    )
