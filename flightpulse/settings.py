"""Settings shared by the jobs and the dashboard."""

from datetime import timedelta
from typing import NamedTuple


class BoundingBox(NamedTuple):
    """Inclusive bounds in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The airspace whose reports are stored.
HOME_BOX = BoundingBox(lat_min=33.0, lat_max=39.0, lon_min=124.0, lon_max=132.0)

# UTC offset of local time in the home airspace.
LOCAL_TIME_OFFSET = timedelta(hours=9)

# The address sent by unconfigured transponders, so many aircraft can share it at the same time.
FACTORY_DEFAULT_ADDRESS = "000001"

# How often the position feed is polled.
POLL_INTERVAL = timedelta(seconds=15)

# Retention periods for idle aircraft in the state table and for reports in the history table.
STATE_TTL = timedelta(hours=2)
HISTORY_RETENTION = timedelta(days=3)

# Lookback windows for the live maps and the path panel.
MAP_RANGE = timedelta(minutes=15)
PATH_RANGE = timedelta(hours=1)

# Maximum gap between consecutive reports of a flight leg. A longer gap ends the leg.
MAX_LEG_GAP = timedelta(minutes=15)

# Lower bounds of the velocity map's colour bands, in metres per second.
VELOCITY_BANDS = (0, 50, 100, 200, 300)

# Minimum velocity, in metres per second, at which an aircraft is considered airborne.
MIN_FLYING_VELOCITY = 50.0

# Maximum plausible ground speed (metres per second) and altitude (metres) for an airliner.
MAX_GROUND_SPEED = 400.0
MAX_ALTITUDE = 15_000.0
