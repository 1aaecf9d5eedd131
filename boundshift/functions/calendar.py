"""Boundary vintages, the periods they serve, and the state coverage rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boundary vintages that served more than their own election year, with the
# years they served. Every other vintage serves only its own year.
VINTAGE_PERIODS: Mapping[int, Sequence[int]] = {
    1949: (1949, 1953, 1957, 1961),
    1965: (1965, 1969, 1972),
    1980: (1980, 1983, 1987),
}

# Vintages up to this year were overlaid on the west-only current layer.
LAST_WEST_ONLY_VINTAGE = 1989


def periods_of_vintage(vintage: str | Column, calendar: Mapping[int, Sequence[int]] = VINTAGE_PERIODS) -> Column:
    """Array of periods served by a vintage (its own year unless listed)."""
    v = F.col(vintage) if isinstance(vintage, str) else vintage
    expr = None
    for year, periods in calendar.items():
        arr = F.array(*[F.lit(p) for p in periods])
        expr = F.when(v == year, arr) if expr is None else expr.when(v == year, arr)
    own = F.array(v)
    return own if expr is None else expr.otherwise(own)


def vintage_of_period(period: str | Column, calendar: Mapping[int, Sequence[int]] = VINTAGE_PERIODS) -> Column:
    """The vintage whose boundaries a period used; the period itself when unlisted."""
    p = F.col(period) if isinstance(period, str) else period
    expr = None
    for year, periods in calendar.items():
        cond = p.isin(*periods)
        expr = F.when(cond, F.lit(year)) if expr is None else expr.when(cond, F.lit(year))
    return p if expr is None else expr.otherwise(p)


def state_voted(state: str | Column, period: str | Column) -> Column:
    """Whether a zone of this state took part in the period's election.

    All states from 1990; state 10 from 1957; states below 10 always; states
    11-16 and zones of unknown state only from 1990. ``state`` is the text
    code, read as a number.
    """
    s = (F.col(state) if isinstance(state, str) else state).try_cast("int")
    p = F.col(period) if isinstance(period, str) else period
    return F.coalesce((p >= 1990) | ((s == 10) & (p >= 1957)) | (s < 10), F.lit(False))


def target_layer_for(vintage: str | Column) -> Column:
    """Name of the current layer a historical vintage is overlaid on."""
    v = F.col(vintage) if isinstance(vintage, str) else vintage
    return F.when(v <= LAST_WEST_ONLY_VINTAGE, F.lit("current_west")).otherwise(F.lit("current"))
