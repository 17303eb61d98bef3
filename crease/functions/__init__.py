"""Column expressions shared by the operators."""

from crease.functions.dates import parse_match_date, season_label, strip_outer_space
from crease.functions.teams import TEAM_RENAMES, canonical_team
from crease.functions.scoring import (
    BOWLER_WICKET_KINDS,
    bowler_wicket,
    charged_ball,
    legal_ball,
    rate,
)

__all__ = [
    "parse_match_date",
    "season_label",
    "strip_outer_space",
    "TEAM_RENAMES",
    "canonical_team",
    "BOWLER_WICKET_KINDS",
    "bowler_wicket",
    "charged_ball",
    "legal_ball",
    "rate",
]
