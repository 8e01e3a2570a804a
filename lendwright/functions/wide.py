"""Helpers for building very large expressions that Spark can plan and execute efficiently."""

from collections.abc import Iterable, Sequence


def balanced_sum_expr(terms: Sequence[str]) -> str:
    """Sum terms as a balanced binary tree to keep the Catalyst expression tree shallow."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return (
        f"({balanced_sum_expr(terms[:middle])} + {balanced_sum_expr(terms[middle:])})"
    )


def double_array_expr(elements: Iterable[str]) -> str:
    return f"cast(array({', '.join(elements)}) as array<double>)"


def without_whole_stage_codegen(expression: str) -> str:
    """Guard an expression with an always-true lambda to exclude its operator from whole-stage codegen.

    Whole-stage codegen emits a long expression as one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Outside it, the operator's code is split into short methods that can be compiled.
    """
    return f"if(exists(array(true), always -> always), {expression}, null)"
