"""Generic DataFrame operators: they take column names and know no business rules."""
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.history import (
    current_versions,
    replay_loads,
    scd2_merge,
)
from shelfwise.operators.asof import point_in_time_join
from shelfwise.operators.sizing import fits_broadcast, measured_bytes

__all__ = [
    "latest_per_key",
    "current_versions",
    "replay_loads",
    "scd2_merge",
    "point_in_time_join",
    "fits_broadcast",
    "measured_bytes",
]
