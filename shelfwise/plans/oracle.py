"""Independent DuckDB statements of what the models return, for testing.

Each ``sql/<name>.sql`` file holds one SELECT, named for what it computes,
over the raw tables (``raw_suppliers`` ... ``raw_store_sales``) or over other
files' results; its first line ``-- uses: a, b`` lists those results.
:func:`statement` inlines them as common table expressions, so every
statement runs on its own once the raw tables are registered as views.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("shelfwise.plans").joinpath("sql", f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0]
    if not first.startswith("-- uses:"):
        raise ValueError("a statement must start with a '-- uses:' line")
    return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]


def _ordered(name: str, seen: dict[str, None]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ordered(dep, seen)
    seen.setdefault(name, None)


def statement(name: str) -> str:
    """A self-contained DuckDB query for result ``name``."""
    order: dict[str, None] = {}
    _ordered(name, order)
    deps = [n for n in order if n != name]
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_text(n)}\n)" for n in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
