"""Row-level validation rules."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from tidyledger.functions.text import literal
from tidyledger.operators.frames import comma_join


class Rule(NamedTuple):
    """A validation rule on `column`. A row fails with `code` if the `requirement` predicate is false or null."""

    code: str
    column: str
    requirement: str


def failure_reason(rules: Iterable[Rule]) -> str:
    """Return SQL that joins the codes of all failed rules with '|', in order. It yields '' if all rules pass."""
    codes = comma_join(
        f"if({rule.requirement}, NULL, {literal(rule.code)})" for rule in rules
    )
    return f"concat_ws('|', {codes})"


def failure_codes(reason_expr: str) -> str:
    """Return SQL that splits a failure reason into an array of codes."""
    return f"split({reason_expr}, '[|]')"
