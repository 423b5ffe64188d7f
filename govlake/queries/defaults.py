"""Default dates for the entry points, fixed so that results don't depend on the current time."""

from datetime import UTC, date, datetime

RUN_DATE = date(2025, 4, 13)
PAST_INVENTORY_DATE = date(2025, 2, 18)
NEW_COLUMN_DATE = date(2025, 3, 1)
TRAINING_CUTOFF = date(2025, 3, 17)
DRILL_CUTOFF = datetime(2025, 4, 8, 12, tzinfo=UTC)
