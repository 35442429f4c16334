"""Column expressions shared by the jobs: rounding, keys and calendar parts; and how trips are dealt over tasks.

All expressions are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: wall-clock times are
``timestamp_ntz`` and are only ever taken apart field by field.
"""

from tripmart.functions.rounding import round_half_up
from tripmart.functions.timeparts import (
    date_text, hour_start, month_text, timestamp_text, day_name, month_name,
    week_start, minutes_between, seconds_between,
)
from tripmart.functions.keys import fixed6_text, interleaved_bits, row_fingerprint, trip_key
from tripmart.functions.tasks import dealt_by_key, dealt_by_range, enough_tasks, tasks_for

__all__ = [
    "round_half_up", "date_text", "hour_start", "month_text", "timestamp_text",
    "day_name", "month_name", "week_start", "minutes_between", "seconds_between",
    "fixed6_text", "interleaved_bits", "row_fingerprint", "trip_key",
    "dealt_by_key", "dealt_by_range", "enough_tasks", "tasks_for",
]
