"""Load the DuckDB reference SQL that is stored alongside the queries and defines their expected results."""

import re
from pathlib import Path

from shelfmetrics.sources.schemas import FEED_IDS

# Maps the default as-of time and the default diff cutoff to their values for the next month's run.
_NEXT_MONTH_TIMESTAMPS = {
    "2025-09-01 00:00:00": "2025-10-01 00:00:00",
    "2025-08-01 15:00:00": "2025-08-31 19:00:00",
}


def _build_next_month_sql(sql: str) -> str:
    for timestamp, next_timestamp in _NEXT_MONTH_TIMESTAMPS.items():
        sql = sql.replace(timestamp, next_timestamp)
    ctes = (
        f"{table} AS (SELECT * EXCLUDE change_id FROM ({statement(f'later_{table}')}))"
        for table in FEED_IDS
    )
    return f"WITH {', '.join(ctes)}\nFROM ({sql})"


def statement(name: str, *extra_dirs: Path) -> str:
    """Load and render ``<name>.sql``, which reads from views named after the source tables.

    Each ``{{other}}`` placeholder expands to the statement of that name as a subquery.
    ``{{later other}}`` expands to the same statement as of one month later, with the change feed applied.
    """

    def expand_placeholder(match: re.Match) -> str:
        sql = statement(match[2], *extra_dirs)
        return f"(\n{_build_next_month_sql(sql) if match[1] else sql})"

    search_dirs = [Path(__file__).parent, *extra_dirs]
    (path,) = (
        path for directory in search_dirs for path in directory.glob(f"*/{name}.sql")
    )
    return re.sub(
        r"\{\{(later )?(\w+)\}\}", expand_placeholder, path.read_text(encoding="utf-8")
    )
