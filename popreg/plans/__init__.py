"""Named jobs of the register and the benchmark.

Each public function takes ``(spark, data_dir)``: it reads the tables it
needs from ``data_dir`` (one Parquet dataset per table) and returns the
result DataFrame without running it, so callers can ``show``, ``write`` or
``explain`` it.  Reference SQL for DuckDB, where a job's result can be
stated in SQL, lives next to the job as ``<job>.sql`` and is read with
:func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states the result of job ``name`` over the raw tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
