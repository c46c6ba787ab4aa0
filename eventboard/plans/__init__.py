"""Jobs: each function takes (spark, data_dir) and returns the job's DataFrame.

``data_dir`` is a folder holding the log and lookup tables as
``<table>.parquet``.  Jobs that write (quarantine folders, partitioned
tables, published topics) write under the session's shared folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, keyed by job name.

    Each statement reads the data folder's tables as views named after them
    and is used to check the Spark job on small data.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
