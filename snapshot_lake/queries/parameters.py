"""Fixed dates and timestamps that make the predefined queries reproducible."""

import datetime as dt

AS_OF = dt.date(2025, 7, 31)
NOW = dt.datetime(2025, 7, 31, 12, tzinfo=dt.timezone.utc)
REPORT_DATE = "20250731"
MONTH_ENDS = (dt.date(2025, 5, 31), dt.date(2025, 6, 30), dt.date(2025, 7, 31))
START_OF_JULY = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
START_OF_AUGUST = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
