"""Default plan parameters for an exported dataset."""

from datetime import datetime

# The start of the exported history and the time at which the export was taken.
HISTORY_START = datetime(2025, 10, 26)
NOW = datetime(2025, 11, 3, 9)

# The dashboard's default airline filter.
SELECTED_AIRLINES = ("Velmoran Air", "T'ollo Air", "Unknown")

# Daily job runs: for a day with existing stats, one with no stats yet, and one with no reports.
DAILY_RUNS = (datetime(2025, 11, 2), datetime(2025, 11, 3), datetime(2025, 11, 5))

# Models train on data before TRAINING_END; the volume forecast covers FORECAST_DAY.
TRAINING_END = datetime(2025, 11, 1)
FORECAST_DAY = datetime(2025, 11, 2)
