"""Lakehouse-wide policy settings."""

from dataclasses import dataclass

from govlake.layers import forecast, gold


@dataclass(frozen=True)
class Policy:
    """Settings that tables declare as dependencies. A change rebuilds the dependent gold tables."""

    active_days: int = gold.ACTIVE_DAYS
    """Maximum number of days an item can be idle and still count as active."""
    inactive_days: int = gold.INACTIVE_DAYS
    """Maximum number of days an item can be idle without becoming a cleanup candidate."""
    horizon_weeks: int = forecast.HORIZON_WEEKS
    """Capacity forecast horizon, in weeks."""
    keep_skipped: bool = False
    """Whether data source, role and share records stay current when their lookup fails."""

    def __post_init__(self):
        if self.inactive_days < self.active_days:
            raise ValueError("inactive_days must not be below active_days")
        if self.horizon_weeks < 1:
            raise ValueError("horizon_weeks must be at least 1")
