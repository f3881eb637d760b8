"""Combine the output of multiple rules into a single alert stream."""

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame


class Rule(Protocol):
    """Interface for a named rule that maps calls to rows in the alert schema."""

    name: str

    def alerts(self, calls: DataFrame) -> DataFrame: ...


def run_rules(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run all ``rules`` and union their alerts. ``rule_name`` identifies the source rule."""
    validate_rule_names(rules)
    return reduce(DataFrame.unionByName, (rule.alerts(calls) for rule in rules))


def validate_rule_names(rules: Sequence[Rule]) -> None:
    """Raise ``ValueError`` if ``rules`` is empty or contains duplicate names."""
    names = [rule.name for rule in rules]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"expected one or more rules with different names, not {names}"
        )
