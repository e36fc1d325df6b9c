"""Slow but simple row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

from collections import defaultdict
from collections.abc import Callable, Iterable


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate(rows: Iterable[dict]) -> list[dict]:
    """Deduplicate on every field except ``record_id``, keeping the lowest ID and returning rows in ID order."""
    unique_rows = {}
    for row in sorted(rows, key=lambda row: row["record_id"]):
        dedup_key = frozenset(
            (field, value)
            for field, value in row.items()
            if field != "record_id" and value is not None
        )
        unique_rows.setdefault(dedup_key, dict(row))
    return list(unique_rows.values())


def clusters(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components
