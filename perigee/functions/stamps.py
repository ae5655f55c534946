"""Load stamps: the text stored in ``ingested_at``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_stamp(stamp: datetime) -> str:
    """ISO-8601 UTC text with six fraction digits, e.g. ``2026-01-02T06:00:00.000000+00:00``.

    A naive datetime is taken to be UTC already; an aware one is converted.
    One stamp is used for a whole load, so task retries write the same text.
    """
    if stamp.tzinfo is not None:
        stamp = stamp.astimezone(timezone.utc).replace(tzinfo=None)
    return stamp.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def utc_now() -> datetime:
    """The current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def stamp_text(time: Column) -> Column:
    """The stamp of a load made at ``time``, a timestamp in UTC without zone."""
    return F.concat(F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
