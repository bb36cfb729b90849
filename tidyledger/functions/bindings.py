"""Variable bindings within a SQL expression."""

from __future__ import annotations


def let(body: str, /, **bindings: str) -> str:
    """Return SQL for `body` with each of `bindings` evaluated once. A binding may reference earlier ones.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
