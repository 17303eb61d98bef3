"""Ball-by-ball scoring rules.

* A legal ball has ``wide_runs = 0 AND noball_runs = 0``. A null extra is not
  zero, so such a ball is not legal (SQL three-valued logic gives this for free;
  the predicates are wrapped in ``coalesce(.., false)`` so they can be counted).
* A bowler's wicket is a delivery whose ``dismissal_kind`` is one of the six
  kinds credited to the bowler; run-outs, retirements and obstruction are not.
* Runs conceded by a bowler sum ``total_runs`` over deliveries with no byes
  and no leg-byes; a delivery with either is left out whole, no-ball penalty
  included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds credited to the bowler.
BOWLER_WICKET_KINDS = ("caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket")

# Stands for the kind of every dismissal in a feed that records none; all of these count for the bowler.
UNRECORDED_KIND = "unrecorded"


def legal_ball() -> Column:
    return F.coalesce((F.col("wide_runs") == 0) & (F.col("noball_runs") == 0), F.lit(False))


def bowler_wicket(kinds: tuple[str, ...] = BOWLER_WICKET_KINDS) -> Column:
    return F.coalesce(F.col("dismissal_kind").isin(*kinds, UNRECORDED_KIND), F.lit(False))


def charged_ball() -> Column:
    return F.coalesce((F.col("bye_runs") == 0) & (F.col("legbye_runs") == 0), F.lit(False))


def rate(numerator: Column, denominator: Column, scale: float = 1.0, digits: int = 2) -> Column:
    """``numerator / denominator * scale`` rounded half-even, 0.0 on a zero divisor.

    The division happens before the scaling, the order in which the figures are
    defined, so doubles land on the same side of a rounding boundary.
    """
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if scale != 1.0:
        q = q * F.lit(scale)
    return F.coalesce(F.bround(q, digits), F.lit(0.0))
