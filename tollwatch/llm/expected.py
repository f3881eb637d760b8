"""Independent DuckDB reference queries for testing the results of the corpus pipelines."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
BENCHMARK_LEAKS = (_SQL_DIR / "benchmark_leaks.sql").read_text(encoding="utf-8")
# Covers all ``document_likelihoods`` columns except those from the context-mixing model.
UNIGRAM_SCORES = (_SQL_DIR / "unigram_scores.sql").read_text(encoding="utf-8")
