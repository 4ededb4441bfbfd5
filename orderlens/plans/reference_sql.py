"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file is a DuckDB query over the landing tables,
registered as views under their own names; tests run it and compare it with
the Spark job of the same name.  Files may start with ``-- uses: a, b`` to
prepend shared CTE files (``sql/_a.sql``) that define common relations.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
    ctes = [(SQL_DIR / f"_{p}.sql").read_text().strip().rstrip(",") for p in parts]
    body = "\n".join(text.splitlines()[1:]).strip()
    # The body continues the WITH clause that the shared parts open.
    if body.upper().startswith("WITH "):
        body = body[5:]
        return "WITH " + ",\n".join(ctes) + ",\n" + body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reference_queries() -> dict:
    """Query name to DuckDB SQL text."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = _expand(path.read_text())
    return out
