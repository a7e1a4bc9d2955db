"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` computes what the query of the same name returns,
over the raw tables registered as views under their own names. A first line
``-- uses: a, b`` names other queries the SQL reads as if they were tables;
``reference_sql`` puts them in front as common table expressions. The files
serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Files that only serve as building blocks for other reference SQL.
HELPERS = {"theme_walks", "current_lines", "parsed_pages"}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)


def _body_and_uses(name: str) -> tuple[str, list[str]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        text = rest
    return text.strip().rstrip(";"), uses


def reference_sql(name: str) -> str:
    """Self-contained SQL for query ``name``."""
    return with_dependencies(*_body_and_uses(name))


def with_dependencies(body: str, uses: list[str]) -> str:
    """Put the reference SQL of the queries in ``uses`` (and theirs) in front
    of ``body`` as common table expressions."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        if n in ordered:
            return
        for dep in _body_and_uses(n)[1]:
            visit(dep)
        ordered.append(n)

    for u in uses:
        visit(u)
    if not ordered:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_body_and_uses(n)[0]}\n)" for n in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
