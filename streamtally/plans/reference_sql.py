"""DuckDB SQL stating what each exactly-defined report returns, used to test the Spark code.

Each ``sql/<report>.sql`` reads the tables as views named after them
(``metric_rows``, ``access_messages``, ...).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of report ``name``."""
    return resources.files("streamtally.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    folder = resources.files("streamtally.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
