"""Reference SQL for cross-checking job results with DuckDB on small datasets.

A job's query lives in ``sql/<job name>.sql`` next to its module. It expresses the business rule as
directly as possible, with no regard for scale, and may use the CTEs in
``conform/sql/definitions.sql`` and the three parser macros below.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

DEFINITIONS_PATH = Path(__file__).parent / "conform" / "sql" / "definitions.sql"

_PARSER_MACROS = {
    "as_number": "CASE WHEN regexp_full_match(TEXT, '0|[1-9][0-9]{0,8}') THEN try_cast(TEXT AS INTEGER) END",
    "as_amount": "CASE WHEN regexp_full_match(TEXT, '-?[0-9]+([.][0-9]+)?') THEN try_cast(TEXT AS DECIMAL(10, 2)) END",
    "as_time": (
        "CASE WHEN regexp_full_match(TEXT, '[0-9]{4}(-[0-9]{1,2}){2}( [0-9]{1,2}(:[0-5]?[0-9]){2})?')"
        " AND TEXT NOT LIKE '0000%' THEN try_strptime(TEXT, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
    ),
}
_PARSER_CALL_PATTERN = re.compile(rf"\b({'|'.join(_PARSER_MACROS)})\(([\w.\[\]]+)\)")


def statement(query: str) -> str:
    """Build a self-contained SQL statement by prepending the shared CTEs and expanding parser macros."""
    sql = f"WITH {DEFINITIONS_PATH.read_text()}\nSELECT * FROM (\n{query}\n)"
    return _PARSER_CALL_PATTERN.sub(
        lambda match: _PARSER_MACROS[match[1]].replace("TEXT", match[2]), sql
    )


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, or None for a job with no SQL equivalent, such as an estimate."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return statement(path.read_text()) if path.exists() else None
