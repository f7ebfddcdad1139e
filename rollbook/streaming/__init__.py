"""Structured Streaming jobs that update tables incrementally as rows and files arrive.

Rows can arrive weeks late and must still be counted, so no job uses a watermark. State is stored
per key rather than per row, and is aggregated before the shuffle. Any row-level state is persisted
in tables alongside the output.
"""

from rollbook.streaming.attendance import stream_zone_attendance
from rollbook.streaming.intake import stream_inbox_dedup, stream_roster_validation
from rollbook.streaming.survey import (
    stream_absence_monitor,
    stream_daily_track_responses,
    stream_first_responses,
    stream_submission_bursts,
)

__all__ = [
    "stream_absence_monitor",
    "stream_daily_track_responses",
    "stream_first_responses",
    "stream_inbox_dedup",
    "stream_roster_validation",
    "stream_submission_bursts",
    "stream_zone_attendance",
]
