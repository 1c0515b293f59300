"""Reference SQL for the reports, for testing them against an independent engine.

Each ``<report>.sql`` file beside an operator module states, in plain
join-then-aggregate DuckDB SQL over the tables as views of the same names,
what that report returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("shelfwise.operators", "shelfwise.plans", "shelfwise.streaming")


def oracle_queries() -> dict[str, str]:
    """Report name -> reference SQL text."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
