"""Default values for job parameters."""

from datetime import date, timedelta

# Jobs called as functions never read the system clock, so every run is reproducible.
RUN_DATE = date(2025, 3, 31)

# Models hold out the last weeks before the run date for evaluation.
TRAINING_CUTOFF_DATE = RUN_DATE.replace(day=1)
FIRST_FORECAST_WEEK = RUN_DATE - timedelta(days=RUN_DATE.weekday(), weeks=4)

SUPPLIER = "Example Foods"
STATION = "main"

# The inventory organization that sells to customers.
ORGANIZATION_ID = 82


def get_date_defaults(today: date) -> dict[str, date]:
    """Return the defaults the CLI uses instead of the fixed dates above, keyed by option name."""
    return {
        "run_date": today,
        "learn_before": today.replace(day=1),
        "first_week": today - timedelta(today.weekday()),
    }
