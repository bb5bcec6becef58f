"""Reference SQL for the queries whose result SQL can state exactly.

Each ``.sql`` file beside the code that computes the same result is written
for DuckDB over the sheet tables registered as views under their table names
(``revenue_rows``, ``profile_rows``). The test suite runs each file and
compares it with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["edustar.plans", "edustar.operators"]


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the library."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text()
    return out
