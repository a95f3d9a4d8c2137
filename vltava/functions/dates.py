"""Publication-date expressions.

Article dates are written as local wall-clock time with a UTC offset, ``yyyy-MM-ddTHH:mm:ss+01:00`` (or ``+0100``).
Instants are compared for ordering, while years, months and displayed dates use the written local time, so
``2022-01-01T00:30:00+01:00`` belongs to 2022 whatever the session time zone.

Parsing is strict: the whole string must match, with no padding, and the date and time must be valid
(month 13 or 30 February give null). Both outputs are null for anything else. One regular-expression test
validates the shape; the fields are then taken by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by +HH:MM, -HH:MM, +HHMM or -HHMM, nothing around it.
OFFSET_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d[+-]\d{2}:?[0-5]\d\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).try_cast("int")


def _shape_ok(s: Column) -> Column:
    offset_minutes = _int(s, 21, 2) * 60 + F.substring(s, -2, 2).try_cast("int")
    return F.coalesce(s.rlike(OFFSET_DATE_TIME), F.lit(False)) & (offset_minutes <= 18 * 60)


def _local(s: Column) -> Column:
    return F.try_make_timestamp_ntz(
        _int(s, 1, 4), _int(s, 6, 2), _int(s, 9, 2), _int(s, 12, 2), _int(s, 15, 2), _int(s, 18, 2)
    )


def published_local(text) -> Column:
    """Written local date-time (``TIMESTAMP_NTZ``), or null when the string does not parse strictly."""
    s = _col(text)
    return F.when(_shape_ok(s), _local(s))


def published_at(text) -> Column:
    """The instant (local time minus offset) as ``TIMESTAMP``, or null when the string does not parse."""
    s = _col(text)
    zone = F.concat(F.substring(s, 20, 3), F.lit(":"), F.substring(s, -2, 2))
    instant = F.try_make_timestamp(
        _int(s, 1, 4), _int(s, 6, 2), _int(s, 9, 2), _int(s, 12, 2), _int(s, 15, 2), _int(s, 18, 2), zone
    )
    return F.when(_shape_ok(s) & _local(s).isNotNull(), instant)


def format_local(local, pattern: str) -> Column:
    """Format a ``TIMESTAMP_NTZ`` wall-clock value; no session time zone is involved."""
    return F.date_format(_col(local), pattern)
