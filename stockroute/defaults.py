"""Default dates for jobs called from Python without date arguments.

The dates are fixed for reproducibility and describe one twelve-week trading season. The first use of each logs a
warning. The CLI never uses them: it takes dates from its arguments or the system clock.
"""

import logging
from datetime import date
from functools import cache

log = logging.getLogger(__name__)

SEASON_START = date(2023, 11, 6)
SEASON_END = date(2024, 1, 29)

# The default report date is a Friday. Jobs that span the weekend default to the surrounding days.
PEAK_THURSDAY = date(2024, 1, 18)
REPORT_DATE = date(2024, 1, 19)
PEAK_SATURDAY = date(2024, 1, 20)
PEAK_SUNDAY = date(2024, 1, 21)
LAST_MONDAY = date(2024, 1, 22)

# Train/test split dates: models are trained on earlier data and evaluated on the rest.
LAST_FORTNIGHT_START = date(2024, 1, 15)
LAST_FOUR_WEEKS_START = date(2024, 1, 1)

_DEFAULT_DATES = [
    value for value in list(globals().values()) if isinstance(value, date)
]


def warn_if_default(day: date) -> None:
    """Warn once if ``day`` is a default date. Compares by identity, so an equal caller-supplied date does not warn."""
    if any(day is default for default in _DEFAULT_DATES):
        _warn_once(day)


@cache
def _warn_once(day: date) -> None:
    log.warning("A job was given no date, and uses the fixed default %s", day)
