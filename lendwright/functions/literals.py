"""Helpers for safely embedding identifiers and literals in SQL expressions."""

import math
from collections.abc import Sequence


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str | None) -> str:
    """Return a hex-encoded string literal, so that quotes, backslashes and ``${...}`` are never interpreted."""
    return "string(null)" if text is None else f"string(x'{text.encode().hex()}')"


def double_literal(number: float | None) -> str:
    if number is None:
        return "double(null)"
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def text_at(index_expr: str, texts: Sequence[str | None]) -> str:
    """Return SQL that selects an element of ``texts`` by zero-based index."""
    return f"string(array({', '.join(map(text_literal, texts))})[{index_expr}])"
