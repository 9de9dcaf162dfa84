"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file is one query over the extract tables registered as
views under their own names (books, customers, book_orders, order_items,
access_log). ``_layers.sql`` holds the raw-gate and curation steps as common
table expressions that the other files build on.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "_layers.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def oracle_queries() -> dict[str, str]:
    """Job name to a complete SQL statement, prelude included."""
    prelude = _read(PRELUDE).strip().rstrip(",")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name == PRELUDE:
            continue
        body = entry.read_text().strip().rstrip(";")
        name = entry.name[: -len(".sql")]
        out[name] = f"{prelude},\n{body}" if body.lower().startswith("q as") else body
    return out
