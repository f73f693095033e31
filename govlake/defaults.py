"""Default reporting dates for the built-in queries."""

from datetime import date, datetime, timezone

QUARTER_END = datetime(2025, 4, 1, tzinfo=timezone.utc)

FEBRUARY_START = datetime(2025, 2, 1, tzinfo=timezone.utc)
FEBRUARY_FIRST_DAY = date(2025, 2, 1)
FEBRUARY_LAST_DAY = date(2025, 2, 28)
MARCH_START = datetime(2025, 3, 1, tzinfo=timezone.utc)
MID_MARCH = datetime(2025, 3, 16, tzinfo=timezone.utc)

AUDIT_START = datetime(2025, 2, 10, 6, tzinfo=timezone.utc)
AUDIT_END = datetime(2025, 2, 17, 18, tzinfo=timezone.utc)

BAD_LOAD_SOURCE = "studio-west"
BAD_LOAD_START = datetime(2025, 3, 20, tzinfo=timezone.utc)
BAD_LOAD_END = datetime(2025, 3, 28, tzinfo=timezone.utc)
