"""Reference SQL (DuckDB dialect) stating what each summary query returns, for tests.

The ``.sql`` files next to the modules that compute each query are written
for DuckDB over views named after the source tables.  They share two kinds of building blocks,
expanded here:

* ``{{lane(T, N, S)}}`` — the lane rules as one SQL ``CASE`` over the raw type
  ``T``, name ``N`` and screen ``S`` (``NULL`` for the two-argument form);
* ``{{rows(NAME)}}`` — the full SQL of another reference query, as a sub-query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from lanelens.functions.lanes import lane_rules

PACKAGE = Path(__file__).parent.parent
_LANE = re.compile(r"\{\{lane\(([^,]+),([^,]+),([^)]+)\)\}\}")
_ROWS = re.compile(r"\{\{rows\((\w+)\)\}\}")


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


class _Text:
    """A SQL expression as text, with the operators that the lane rules use."""

    def __init__(self, sql: str) -> None:
        self.sql = sql

    def like(self, pattern: str) -> _Text:
        return _Text(f"{self.sql} LIKE {_quote(pattern)}")

    def isin(self, *values: str) -> _Text:
        return _Text(f"{self.sql} IN ({', '.join(map(_quote, values))})")

    def __eq__(self, value: str) -> _Text:
        return self.isin(value)

    def __and__(self, other: _Text) -> _Text:
        return _Text(f"({self.sql} AND {other.sql})")

    def __or__(self, other: _Text) -> _Text:
        return _Text(f"({self.sql} OR {other.sql})")


def lane_case(t: str, n: str, s: str) -> str:
    """The lane rules as a SQL CASE expression over raw type/name/screen expressions."""
    t, n, s = (x.strip() for x in (t, n, s))
    rules = lane_rules(_Text(t), _Text(n), *(_Text(f"lower({x})") for x in (t, n, s)))
    return f"CASE {' '.join(f'WHEN {condition.sql} THEN {_quote(lane)}' for condition, lane in rules)} ELSE {t} END"


def _path(name: str) -> Path:
    found = sorted(PACKAGE.rglob(f"{name}.sql"))
    if len(found) != 1:
        raise KeyError(f"expected one reference SQL file named {name}.sql, found {len(found)}")
    return found[0]


def names() -> list[str]:
    """Names of all reference queries available."""
    return sorted(p.stem for p in PACKAGE.rglob("*.sql"))


@cache
def reference_sql(name: str) -> str:
    """The expanded reference SQL of query ``name``."""
    text = _path(name).read_text()
    text = _LANE.sub(lambda m: lane_case(*m.groups()), text)
    text = _ROWS.sub(lambda m: "(" + reference_sql(m.group(1)).strip().rstrip(";") + ")", text)
    return text.strip().rstrip(";")
