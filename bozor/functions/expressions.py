"""Column expressions shared by the operators, built only from Spark built-ins.

Everything here stays inside the JVM and whole-stage code generation; nothing
depends on the session time zone or on the ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions.schemas import MONEY

# Wall-clock text accepted by the extracts: date, `T` or a space, time, an
# optional fraction of up to six digits and no zone.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_PATTERN = r"^[+-]?\d+$"

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_MINUTE = 60_000_000.0
_EPOCH = datetime(1970, 1, 1)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: Column | str) -> Column:
    """Parse wall-clock text to TIMESTAMP_NTZ; anything else, or an impossible date, gives null."""
    text = col_of(text)
    return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast(T.TimestampNTZType()))


def iso_date(text: Column | str) -> Column:
    """Parse `YYYY-MM-DD` text to DATE; anything else gives null."""
    text = col_of(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast(T.DateType()))


def integer_text(text: Column | str) -> Column:
    """Parse integer text to BIGINT; anything else gives null."""
    text = col_of(text)
    return F.when(F.trim(text).rlike(INTEGER_PATTERN), F.trim(text).try_cast(T.LongType()))


def money_text(text: Column | str) -> Column:
    """Parse an amount with optional thousands commas to DECIMAL(18,2); empty or bad text gives null."""
    cleaned = F.regexp_replace(F.trim(col_of(text)), ",", "")
    return F.when(cleaned != "", cleaned.try_cast(MONEY))


def double_text(text: Column | str) -> Column:
    """Parse decimal text to DOUBLE; anything else gives null."""
    cleaned = F.trim(col_of(text))
    return F.when(cleaned != "", cleaned.try_cast(T.DoubleType()))


def wall_clock_to_utc(ts: Column | str, zone: str) -> Column:
    """Read a TIMESTAMP_NTZ as the wall clock of `zone` and express it in UTC, by the zone's rules."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), col_of(ts))


def utc_from_labelled_zone(ts: Column | str, zone_label: Column | str, zones: Iterable[str]) -> Column:
    """Convert the rows whose zone label is exactly one of `zones` to UTC; others pass through.

    Each listed label is converted by its own rules; a null or unlisted label
    keeps the wall clock unchanged.
    """
    ts, zone_label = col_of(ts), col_of(zone_label)
    result = ts
    for zone in reversed(list(zones)):
        result = F.when(zone_label == F.lit(zone), wall_clock_to_utc(ts, zone)).otherwise(result)
    return result


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end`, two TIMESTAMP_NTZ values on the same clock."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end).cast(T.DoubleType()) / F.lit(MICROS_PER_HOUR)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end).cast(T.DoubleType()) / F.lit(MICROS_PER_MINUTE)


def epoch_micros_of_wall_clock(ts: Column | str, zone: str) -> Column:
    """Epoch microseconds of the instant a `zone` wall-clock TIMESTAMP_NTZ stands for."""
    return micros_between(F.lit(_EPOCH).cast(T.TimestampNTZType()), wall_clock_to_utc(ts, zone))


def decimal_map(mapping: Mapping[str, Decimal | int | float], dtype: T.DecimalType = MONEY) -> Column:
    """A literal MAP<STRING, DECIMAL> built from a small rule dictionary."""
    entries: list[Column] = []
    for key, value in mapping.items():
        entries.extend([F.lit(key), F.lit(Decimal(str(value))).cast(dtype)])
    return F.create_map(*entries)


def below_floor(price: Column | str, label: Column | str, floors: Mapping[str, Decimal | int | float]) -> Column:
    """True when the price is strictly below its label's floor; never null.

    An unknown or null label, or a null price, gives false.
    """
    floor = F.try_element_at(decimal_map(floors), col_of(label))
    return F.coalesce(col_of(price) < floor, F.lit(False))
