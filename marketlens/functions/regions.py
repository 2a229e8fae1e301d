"""Macro-regions of the buyer's state.

Two published definitions exist and both are kept:

* ``sql_region`` compares the state exactly as stored and sends everything it
  does not list (lower case, unknown codes, null) to South/Southeast.
* ``flat_region`` upper-cases the state first, lists the South/Southeast states
  explicitly and sends everything else to Other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# State codes of each macro-region.
NORTH = ["AM", "PA", "RO", "RR", "AC", "AP", "TO"]
NORTHEAST = ["BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE", "AL"]
CENTRAL_WEST = ["GO", "MT", "MS", "DF"]
SOUTH_SOUTHEAST = ["SP", "RJ", "MG", "ES", "PR", "SC", "RS"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sql_region(state: Column | str) -> Column:
    s = _c(state)
    return (
        F.when(s.isin(NORTH), "North")
        .when(s.isin(NORTHEAST), "Northeast")
        .when(s.isin(CENTRAL_WEST), "Central-West")
        .otherwise("South/Southeast")
    )


def flat_region(state: Column | str) -> Column:
    s = F.upper(_c(state))
    return (
        F.when(s.isin(SOUTH_SOUTHEAST), "South/Southeast")
        .when(s.isin(NORTH), "North")
        .when(s.isin(NORTHEAST), "Northeast")
        .when(s.isin(CENTRAL_WEST), "Central-West")
        .otherwise("Other")
    )
