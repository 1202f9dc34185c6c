"""SQL statements kept beside the operators, each an independent statement of
what one query returns.  They are plain SQL over the input tables by name
(DuckDB dialect) and serve as executable documentation and as test oracles."""

from __future__ import annotations

from importlib import resources


def query_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of the operators."""
    out: dict[str, str] = {}
    for entry in resources.files("estatebook.operators").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
