"""Epoch-second arithmetic that never consults the session time zone.

Times are BIGINT seconds since 1970-01-01 UTC. Calendar days are derived by
integer arithmetic, so results are identical under any
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(epoch: Column | str) -> Column:
    """Whole days since 1970-01-01 (floor division, correct before 1970 too)."""
    return F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int")


def utc_date(epoch: Column | str) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.date_from_unix_date(epoch_day(epoch))


def local_date(epoch: Column | str, offset_seconds: Column | str) -> Column:
    """The calendar date on a clock running ``offset_seconds`` ahead of UTC."""
    return utc_date(_col(epoch) + _col(offset_seconds))


def date_to_epoch(d: Column | str) -> Column:
    """Epoch second of UTC midnight starting a date."""
    return F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY


def local_midnight(d: Column | str, offset_seconds: Column | str) -> Column:
    """Epoch second of local midnight starting date ``d`` on a clock at a fixed offset."""
    return date_to_epoch(d) - _col(offset_seconds)


def seconds_of_day(epoch: Column | str) -> Column:
    return F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def clock_hhmm(epoch: Column | str) -> Column:
    """'HH:MM' of an epoch second on the UTC clock."""
    s = seconds_of_day(epoch)
    return F.concat(_two(F.floor(s / 3600)), F.lit(":"), _two(F.floor(F.pmod(s, F.lit(3600)) / 60)))


def iso_utc(epoch: Column | str) -> Column:
    """Epoch second as 'YYYY-MM-DDTHH:MM:SSZ' in UTC; NULL stays NULL."""
    e = _col(epoch)
    s = seconds_of_day(e)
    return F.concat(
        utc_date(e).cast("string"), F.lit("T"),
        _two(F.floor(s / 3600)), F.lit(":"),
        _two(F.floor(F.pmod(s, F.lit(3600)) / 60)), F.lit(":"),
        _two(F.pmod(s, F.lit(60))), F.lit("Z"),
    )


def epoch_to_instant(epoch: Column | str) -> Column:
    """Epoch second as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(epoch))


def parse_iso_utc(text: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' text as a TIMESTAMP instant; NULL or bad text gives NULL."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")
