"""Reference SQL for DuckDB that states what a query returns.

Each ``sql/<query>.sql`` file is plain SQL over the warehouse tables registered
as views under their own names. Queries over the canonical facts refer to a
relation ``current_facts``; the definition in ``sql/current_facts.sql`` (a
chain of common table expressions) is put in front of them. A file may open
with its own ``WITH``; its expressions are then appended to that chain.
A file may also name other queries it is defined over with a first line
``-- uses: a, b``; each is put in front as a common table expression of that
name holding the other query's complete SQL.
The tests run each file against the DataFrame query of the same name.
"""

from __future__ import annotations

from importlib import resources

_FACTS_CTE = "current_facts.sql"


def _read(name: str) -> str:
    return resources.files("statwerk.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _uses(body: str) -> list[str]:
    """Names listed on ``-- uses:`` lines of the leading comments."""
    names = []
    for line in body.strip().splitlines():
        text = line.strip()
        if not text.startswith("--"):
            break
        if text[2:].strip().startswith("uses:"):
            names += [n.strip() for n in text[2:].strip()[len("uses:"):].split(",") if n.strip()]
    return names


def with_current_facts(body: str) -> str:
    """``body`` preceded by the current-facts expressions and the queries it uses."""
    uses = _uses(body)
    needs_facts = "current_facts" in body
    if not uses and not needs_facts:
        return body
    lines = body.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    stripped = "\n".join(lines).lstrip()
    ctes = [f"{name} AS (\n{_complete(name)}\n)" for name in uses]
    head = _read(_FACTS_CTE).rstrip() if needs_facts else ""
    if ctes:
        head = head + ",\n" + ",\n".join(ctes) if head else "WITH " + ",\n".join(ctes)
    if stripped[:4].upper() == "WITH":
        return head + ",\n" + stripped[4:].lstrip()
    return head + "\n" + stripped


def _complete(name: str) -> str:
    """The complete SQL of one named query."""
    if name == "current_facts":
        return _read(_FACTS_CTE).rstrip() + "\nSELECT * FROM current_facts"
    return with_current_facts(_read(f"{name}.sql"))


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL."""
    out = {}
    folder = resources.files("statwerk.plans").joinpath("sql")
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if not item.name.endswith(".sql"):
            continue
        out[item.name[:-4]] = _complete(item.name[:-4])
    return out
