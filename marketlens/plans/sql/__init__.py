"""DuckDB SQL stating what the exactly specified jobs return, used to test them.

Each file is named for the job it describes; ``{daily}`` expands to the shared
daily-price CTEs. The SQL reads the landed tables registered as views under
their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    folder = resources.files(__name__)
    text = (folder / f"{name}.sql").read_text()
    if "{daily}" in text:
        text = text.replace("{daily}", (folder / "_daily.sql").read_text())
    return text


def available() -> list[str]:
    folder = resources.files(__name__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
