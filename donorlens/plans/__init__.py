"""Report plans built from the source tables.

Each query also ships, beside its code, a DuckDB statement stating the same
result over the raw tables (`<query>.sql`). The statements are independent
restatements used to check the Spark plans; `reference_sql` fills in the run
parameters.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from donorlens.functions.columns import ReportWindow

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
