"""Rule predicates written as (field, operator, literal)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, str, int]

_OPS = {
    "=": lambda c, v: c == v,
    "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def rule_name(rule: Rule) -> str:
    field, op, value = rule
    return f"{field} {op} {value}"


def rule_condition(rule: Rule) -> Column:
    """The rule as a predicate; null when the field is null."""
    field, op, value = rule
    return _OPS[op](F.col(field), F.lit(value))


def keep_condition(rules: Sequence[Rule]) -> Column:
    """Conjunction of keep-rules. In a filter, a null in any rule field drops the row."""
    cond = None
    for rule in rules:
        cond = rule_condition(rule) if cond is None else cond & rule_condition(rule)
    return cond


def removed_condition(rules: Sequence[Rule]) -> Column:
    """True when a row would be removed: a rule fails or one of its fields is null."""
    return ~F.coalesce(keep_condition(rules), F.lit(False))
