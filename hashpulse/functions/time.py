"""Post times and hour labels as Spark column expressions.

Posts carry their time as text such as ``Sat Oct 01 06:31:07 +0000 2022``.
The trend engine keeps the written wall-clock time (the offset is read but
not applied) and works on ``timestamp_ntz`` values; the unpadded text labels
(``2022-10-5 6:00``) only appear at the edges, where stores and charts expect
them.  Every expression here is a built-in Spark function, so it runs inside
whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# In the patterns below, (?s) and (?!.) allow nothing after the last character,
# while $ would allow a line feed.

# A well-formed post time: weekday, month, two-digit day, 24-hour time,
# signed four-digit offset and four-digit year, separated by single blanks.
POST_TIME_PATTERN = (
    "(?s)^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}(?!.)"
)

# A stored hour label 'yyyy-M-d H:mm', padded or not.
HOUR_LABEL_PATTERN = "(?s)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(?!.)"

# A stored day label 'yyyy-M-d', padded or not.
DAY_LABEL_PATTERN = "(?s)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?!.)"

HOUR_LABEL_FORMAT = "yyyy-M-d H:00"
DAY_LABEL_FORMAT = "yyyy-M-d"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _post_field(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def _post_month(c: Column) -> Column:
    return ((F.instr(F.lit(MONTHS), F.substring(c, 5, 3)) + 2) / 3).cast("int")


def _post_time(c: Column, with_minutes: bool) -> Column:
    minute, second = _post_field(c, 15, 2), _post_field(c, 18, 2)
    ts = F.try_make_timestamp_ntz(
        _post_field(c, 27, 4), _post_month(c), _post_field(c, 9, 2), _post_field(c, 12, 2),
        minute if with_minutes else F.lit(0), second if with_minutes else F.lit(0))
    well_formed = c.rlike(POST_TIME_PATTERN) & (minute <= 59) & (second <= 59)
    return F.when(well_formed, ts)


def parse_created_at(c: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of a post time, NULL when malformed.

    The fields sit at fixed positions once the text matches
    ``POST_TIME_PATTERN``; impossible dates and times (``Feb 30``, hour 24,
    second 60) give NULL.
    """
    return _post_time(as_column(c), with_minutes=True)


def post_hour(c: Column | str) -> Column:
    """The post time floored to the hour, NULL when malformed."""
    return _post_time(as_column(c), with_minutes=False)


def hour_label(ts: Column | str) -> Column:
    """Unpadded hour label such as ``2022-10-5 6:00``."""
    return F.date_format(as_column(ts), HOUR_LABEL_FORMAT)


def day_label(ts: Column | str) -> Column:
    """Unpadded day label such as ``2022-10-5``."""
    return F.date_format(as_column(ts), DAY_LABEL_FORMAT)


def hour_key(ts: Column | str) -> Column:
    """The hour of the day as the seven-day store keys it, such as ``6:00``."""
    return F.concat(F.hour(as_column(ts)).cast("string"), F.lit(":00"))


def _int_field(c: Column) -> Column:
    return c.try_cast("int")


def parse_hour_label(c: Column | str) -> Column:
    """Hour of a stored label 'yyyy-M-d H:mm' as ``timestamp_ntz``.

    The minutes are validated and the result floored to the hour; anything
    that does not denote a real time gives NULL.  Fields are cut with
    ``substring_index`` (no regular expression per field), after one
    validating match whose pattern Spark compiles once.
    """
    c = as_column(c)
    date, clock = F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    year = F.substring_index(date, "-", 1)
    month = F.substring_index(F.substring_index(date, "-", 2), "-", -1)
    day = F.substring_index(date, "-", -1)
    hour, minute = F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1)
    ts = F.try_make_timestamp_ntz(_int_field(year), _int_field(month), _int_field(day),
                                  _int_field(hour), F.lit(0), F.lit(0))
    return F.when(c.rlike(HOUR_LABEL_PATTERN) & _int_field(minute).between(0, 59), ts)


def parse_day_label(c: Column | str) -> Column:
    """Date of a stored day label 'yyyy-M-d', NULL when it does not parse."""
    c = as_column(c)
    year = F.substring_index(c, "-", 1)
    month = F.substring_index(F.substring_index(c, "-", 2), "-", -1)
    day = F.substring_index(c, "-", -1)
    ts = F.try_make_timestamp_ntz(_int_field(year), _int_field(month), _int_field(day),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(DAY_LABEL_PATTERN), F.to_date(ts))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, as_column(ts))


def ntz_literal(text: str) -> Column:
    """A wall-clock ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm[:ss]`` text."""
    return F.lit(_full_time(text)).cast("timestamp_ntz")


def utc_literal(text: str) -> Column:
    """An instant (``timestamp``) literal for wall-clock text read as UTC."""
    return F.lit(_full_time(text) + "+00:00").cast("timestamp")


def _full_time(text: str) -> str:
    text = text.strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    return text + ":00" if text.count(":") == 1 else text
