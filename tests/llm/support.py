"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
SYLLABLES = {
    "north": "sk ul fj or st ein va lk yr".split(),
    "south": "ma ri ño la be zi ta có ne".split(),
    "east": "ка ро ми ст ов на ли же ту".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest count key draw node tile bucket start end position rank first score shard slot"
    " starts keeper containment secrets lang_pred n_tokens known offset"
).split()


def words(count: int, seed: int, lang: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: int, lang: str = "north") -> str:
    return " ".join(words(word_count, seed, lang))


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, ``(doc_id, text, lang)`` by default. Missing fields are null."""
    return spark.createDataFrame(table(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("mine") for name in (*CONFLICTING_COLUMNS, "dotted.name")
    }
    return df.withColumns(extra_columns)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "benchmark": BENCHMARK_ITEM_SCHEMA,
        "labels": LABEL_SCHEMA,
        "embeddings": EMBEDDING_SCHEMA,
    }
    for name, schema in schemas.items():
        pq.write_table(
            table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. ``edges`` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
