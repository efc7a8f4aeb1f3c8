"""Market phases, defined as named date ranges."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmood.functions.numeric import as_column


class Phase(NamedTuple):
    """A named date range with inclusive bounds."""

    name: str
    first_date: date
    last_date: date


# The three years compared in the study, and the default label for all other dates.
STUDY_PHASES = (
    Phase("Pandemic", date(2020, 1, 1), date(2020, 12, 31)),
    Phase("Optimism", date(2021, 1, 1), date(2021, 12, 31)),
    Phase("Correction", date(2022, 1, 1), date(2022, 12, 31)),
)
OTHER_PHASE = "Other"


def market_phase(
    date_col: Column | str = "quote_date",
    phases: Sequence[Phase] = STUDY_PHASES,
    default: str = OTHER_PHASE,
) -> Column:
    """Return the name of the first phase containing the date, or `default`, as `market_phase`."""
    date_col = as_column(date_col)
    matches = [
        F.when(date_col.between(start, end), name) for name, start, end in phases
    ]
    return F.coalesce(*matches, F.lit(default)).alias("market_phase")


def is_in_phase(
    name: str,
    date_col: Column | str = "quote_date",
    phases: Sequence[Phase] = STUDY_PHASES,
    default: str = OTHER_PHASE,
) -> Column:
    """Check whether `market_phase` equals `name`, adding date bounds so scans can skip files."""
    is_match = market_phase(date_col, phases, default) == name
    matching_phases = [phase for phase in phases if phase.name == name]
    if name == default or not matching_phases:
        return is_match
    start = min(phase.first_date for phase in matching_phases)
    end = max(phase.last_date for phase in matching_phases)
    return as_column(date_col).between(start, end) & is_match
