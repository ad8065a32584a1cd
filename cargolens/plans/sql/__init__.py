"""Reference SQL, one file per query, stating in DuckDB what each query returns.

Rounding half away from zero is written in integer arithmetic:
``round_half_away(X / Y)`` is ``sign(X) * sign(Y) * ((2|X| + |Y|) // (2|Y|))``,
with ``X / Y`` expressed in hundredths of the output unit.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
