"""Strict parsing of event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: a calendar date, 'T' or one space, a clock time
# with seconds, and an optional fraction of one to six digits. No zone.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_event_time(c: Column) -> Column:
    """Parse an ISO-like local time; any other text (or an impossible date)
    gives null instead of failing the job."""
    text = F.regexp_replace(c, "T", " ")
    return F.when(c.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def format_event_time(c: Column) -> Column:
    """Render a timestamp as 'yyyy-MM-ddTHH:mm:ss', adding the fraction only
    when the microseconds are not zero."""
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNotNull(),
                  F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros)))
