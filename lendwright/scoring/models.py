"""Models and their preprocessing parameters, represented as plain values that fit in one model bank row."""

import hashlib
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

LINEAR, TREES = "linear", "trees"


class Input(NamedTuple):
    """A preprocessed model input.

    A categorical input is 1 where the feature equals ``category`` (null-safe) and 0 otherwise.
    A numeric input is ``(value - center) / spread`` after imputing nulls with ``fill``; if
    ``fill`` is also null, the input is missing. Only linear models have weights.
    """

    input_no: int
    feature: str
    category: str | None = None
    fill: float | None = None
    center: float | None = 0.0
    spread: float | None = 1.0
    weight: float | None = None


class Node(NamedTuple):
    """A leaf, or a split that routes to ``yes_node`` if its input is below the threshold. Node 0 is the root."""

    tree_no: int
    node_no: int
    input_no: int | None = None
    threshold: float | None = None
    yes_node: int | None = None
    no_node: int | None = None
    missing_node: int | None = None
    leaf: float | None = None

    @property
    def successors(self) -> tuple[int, int, int]:
        """The next node for the yes, no and missing branches. A leaf points to itself."""
        return (
            (self.yes_node, self.no_node, self.missing_node)
            if self.leaf is None
            else (self.node_no,) * 3
        )


@dataclass(frozen=True)
class Model:
    """A model whose log-odds of default are the intercept plus the weighted inputs or one leaf value per tree."""

    model_name: str
    model_kind: str
    train_date: date
    intercept: float
    inputs: tuple[Input, ...]
    nodes: tuple[Node, ...] = ()

    def __post_init__(self) -> None:
        if self.model_kind not in (LINEAR, TREES):
            raise ValueError(
                f"{self.model_name} is of the unknown kind {self.model_kind!r}"
            )

    @property
    def trees(self) -> list[dict[int, Node]]:
        trees = {}
        for node in self.nodes:
            trees.setdefault(node.tree_no, {})[node.node_no] = node
        return list(trees.values())

    @property
    def fingerprint(self) -> str:
        """A content hash that distinguishes models saved under the same name."""
        return hashlib.sha256(repr(self).encode()).hexdigest()
