"""Franchise renames.

Several franchises changed their names; match records use the name in force
at the time, and sometimes a former one. Canonical names replace each former
name, matched exactly (case and spaces count), by the current one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Former franchise name -> current franchise name.
TEAM_RENAMES = {
    "Kings XI Punjab": "Punjab Kings",
    "Delhi Daredevils": "Delhi Capitals",
    "Royal Challengers Bangalore": "Royal Challengers Bengaluru",
    "Rising Pune Supergiant": "Rising Pune Supergiants",
    "Deccan Chargers": "Sunrisers Hyderabad",
}


def canonical_team(team: Column | str, renames: dict[str, str] | None = None) -> Column:
    """Current franchise name of ``team``; other values and nulls pass through.

    A chain of equality tests compiles to a few string comparisons per row and
    stays in generated code; applying it twice equals applying it once because
    no current name is itself a former name.
    """
    c = F.col(team) if isinstance(team, str) else team
    renames = TEAM_RENAMES if renames is None else renames
    out = None
    for old, new in renames.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)
