"""DuckDB SQL that states what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is one query over the input tables registered as
views under their own names.  ``{other}`` inside a file is replaced by the
query of ``sql/other.sql``, so shared steps (parsing the counters, say) are
written once.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def expected_sql(name: str) -> str:
    """The expanded text of ``sql/<name>.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return re.sub(r"\{(\w+)\}", lambda m: expected_sql(m.group(1)), body).strip()
