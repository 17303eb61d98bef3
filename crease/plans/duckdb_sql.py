"""DuckDB SQL fragments for checking jobs against an independent engine.

The check SQL of a job is a constant next to the job, built from these
fragments. They restate the rules of ``crease.functions`` in plain SQL over
tables registered under their own names (``match_info``, ``deliveries``...),
with a different method where one exists (calendar checks instead of a date
parser), so that an agreement means something.
"""

from __future__ import annotations

from crease.functions.dates import MONTH_NAMES
from crease.functions.scoring import BOWLER_WICKET_KINDS
from crease.functions.teams import TEAM_RENAMES


def canon(col: str) -> str:
    """Canonical franchise name of a column."""
    whens = " ".join(f"WHEN {_q(old)} THEN {_q(new)}" for old, new in TEAM_RENAMES.items())
    return f"(CASE {col} {whens} ELSE {col} END)"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _calendar_day(y: str, m: str, d: str) -> str:
    y, m, d = (f"TRY_CAST({x} AS INTEGER)" for x in (y, m, d))
    return (f"(CASE WHEN {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND "
            f"day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END)")


def _month_number(word: str) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {v}" for k, v in MONTH_NAMES.items())
    return f"(CASE lower({word}) {whens} END)"


def _parts(sep: str) -> tuple[str, str, str]:
    return tuple(f"split_part(_t, '{sep}', {i})" for i in (1, 2, 3))


_A, _B, _C = _parts("-")
_S1, _S2, _S3 = _parts("/")
_N1, _N2, _N3 = _parts(" ")

MATCH_DATE = f"""(CASE
    WHEN regexp_full_match(_t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN {_calendar_day(_A, _B, _C)}
    WHEN regexp_full_match(_t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
      THEN coalesce({_calendar_day(_S3, _S2, _S1)}, {_calendar_day(_S3, _S1, _S2)})
    WHEN regexp_full_match(_t, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN {_calendar_day(_C, _B, _A)}
    WHEN regexp_full_match(_t, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}')
      THEN {_calendar_day(_N3, _month_number(_N2), _N1)}
  END)"""


def dated(source: str) -> str:
    """``source`` (a relation with a ``date`` column) plus ``match_date`` and ``season``."""
    return f"""(SELECT * EXCLUDE (_t),
         CASE WHEN match_date IS NULL THEN 'IPL-UnknownDate'
              ELSE 'IPL-' || CAST(year(match_date) AS VARCHAR) END AS season
  FROM (SELECT *, {MATCH_DATE} AS match_date
        FROM (SELECT *, regexp_replace(CAST(date AS VARCHAR), '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS _t
              FROM {source})))"""


# Newest record of each match (rows equal in match_id and updated_at are equal).
LATEST_MATCHES = """(SELECT * FROM match_info
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1)"""

# Season of each match, from its newest record.
MATCH_SEASONS = f"(SELECT match_id, season FROM {dated(LATEST_MATCHES)})"

LEGAL = "coalesce(wide_runs = 0 AND noball_runs = 0, false)"
CHARGED = "coalesce(bye_runs = 0 AND legbye_runs = 0, false)"
WICKET = "coalesce(dismissal_kind IN (" + ", ".join(_q(k) for k in BOWLER_WICKET_KINDS) + "), false)"


def rate(num: str, den: str, scale: str = "", digits: int = 2) -> str:
    """``num / den * scale`` rounded half-even, 0.0 when ``den`` is 0."""
    expr = f"CAST({num} AS DOUBLE) / {den}{scale}"
    return f"(CASE WHEN {den} = 0 THEN 0.0 ELSE round_even({expr}, {digits}) END)"


def top_k(source: str, order: str, k: int = 10) -> str:
    """Rows of ``source`` ranked 1..k per season by ``order``."""
    return f"""(SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY {order}) AS INTEGER) AS rank
  FROM {source}) WHERE rank <= {k})"""
