"""Reference SQL (DuckDB dialect) stating what a query returns, one file per
query named after it, over views named as the input tables. The test suite
runs each file in DuckDB and compares it with the Spark job."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
