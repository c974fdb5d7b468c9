"""Fitted decision trees as nested tuples, for use outside the training library."""

from __future__ import annotations

import re
from collections.abc import Sequence

# A leaf's value, or feature, limit, tree up to the limit, tree above it.
Tree = float | tuple[int, float, "Tree", "Tree"]


def _read(lines: list[str]) -> Tree:
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read(lines)
    lines.pop(0)  # the matching "Else"
    return int(feature), float(limit), low, _read(lines)


def read_trees(model) -> list[tuple[float, Tree]]:
    """Weight and tree for each tree of a fitted Spark forest or boosted ensemble."""
    parts = re.split(r"\n\s*Tree \d+ \(weight (\S+)\):\n", model.toDebugString)[1:]
    return [(float(w), _read(t.strip("\n").split("\n"))) for w, t in zip(parts[::2], parts[1::2])]


def tree_sql(tree: Tree, features: str) -> str:
    """SQL expression for a tree over an array named ``features``."""
    if not isinstance(tree, tuple):
        return f"{tree!r}D"
    feature, limit, low, high = tree
    return f"if({features}[{feature}] <= {limit!r}D, {tree_sql(low, features)}, {tree_sql(high, features)})"


def tree_value(tree: Tree, features: Sequence[float]) -> float:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree
