"""SQL statements of query results.

Next to the code of many queries lies a ``<query>.sql`` file: a DuckDB
statement, over the input tables registered as views under their names, of
what that query returns for the default run parameters.  The tests run each
statement and compare its rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("costlens.sources", "costlens.operators", "costlens.plans", "costlens.sinks", "costlens.streaming")


def load_all() -> dict[str, str]:
    """Query name -> SQL text, for every statement in the library."""
    out = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
