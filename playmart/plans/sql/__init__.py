"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file holds one SELECT over the staged tables (registered as
views under their names) and over other files' results, which it names on a
first line ``-- uses: a, b``. ``reference_sql`` inlines those as CTEs in
dependency order. The SQL is written independently of the Spark code and is
used only to test it.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _read(name: str) -> tuple[list[str], str]:
    text = (_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return uses, text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with its dependencies as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        uses, _ = _read(n)
        for u in uses:
            if u not in order:
                visit(u)
        if n not in order:
            order.append(n)

    visit(name)
    body = _read(name)[1]
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order if n != name]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"
