"""Fixed reference dates for the queries: the warehouse starts in October 2024 and is queried on January 1, 2025."""

from datetime import date, datetime

RUN_AT = datetime(2025, 1, 1, 2)
TODAY = RUN_AT.date()
BACKFILL_AT = datetime(2025, 1, 2, 9)

# Queries that demonstrate an incremental run start with an initial run over the loads before December.
EARLIER_RUN_AT = datetime(2024, 11, 30, 2)
DECEMBER_START = date(2024, 12, 1)

FIRST_SCORING_DAY = date(2024, 10, 1)
REPORTING_DAY = date(2024, 11, 1)
HISTORY_AS_OF = datetime(2024, 11, 15, 2)
FORECAST_CUTOFF = date(2024, 7, 1)
