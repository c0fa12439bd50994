"""Date expressions: lenient parsing of mixed creation strings, shape flags, epochs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.text import col_, strip

# English month abbreviations, January first (RFC 822 dates).
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)
_RFC822 = (
    r"^(?:[A-Za-z]{3}, )?([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4}) "
    r"([0-9]{2}:[0-9]{2}:[0-9]{2}) (GMT|UTC|Z|[+-][0-9]{4})$"
)
_DMY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def _offset(zone: Column) -> Column:
    """``Z``/``GMT``/``UTC``/empty → ``+00:00``; ``±hhmm`` or ``±hh:mm`` → ``±hh:mm``."""
    z = F.regexp_replace(zone, ":", "")
    return F.when((zone == "") | zone.isin("Z", "GMT", "UTC"), F.lit("+00:00")).otherwise(
        F.concat(F.substring(z, 1, 3), F.lit(":"), F.substring(z, 4, 2))
    )


def parse_timestamp(c: str | Column) -> Column:
    """Parse a creation string to a UTC timestamp by the first shape that matches its
    stripped value; null when none matches or the date is impossible.

    * 13 ASCII digits: epoch milliseconds; 10 digits: epoch seconds;
    * ``yyyy-MM-dd`` with an optional time (``T`` or space, optional seconds and
      fraction, ``Z`` or ``±hh[:]mm``; none means UTC);
    * ``[Ddd, ]d MMM yyyy HH:mm:ss`` with zone GMT, UTC, Z or ``±hhmm``;
    * ``dd/MM/yyyy``.

    Every textual shape is rewritten to one ISO-8601 string with an explicit offset and
    cast once, so the result never depends on the session time zone.
    """
    s = strip(col_(c))
    iso_time = F.regexp_extract(s, _ISO, 2)
    iso = F.concat(
        F.regexp_extract(s, _ISO, 1),
        F.lit("T"),
        F.when(iso_time == "", F.lit("00:00")).otherwise(iso_time),
        F.when(F.regexp_extract(s, _ISO, 3) == "", F.lit(":00")).otherwise(F.regexp_extract(s, _ISO, 3)),
        _offset(F.regexp_extract(s, _ISO, 4)),
    )
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(s, _RFC822, 2))
    rfc = F.concat(
        F.regexp_extract(s, _RFC822, 3),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(F.regexp_extract(s, _RFC822, 1), 2, "0"),
        F.lit("T"),
        F.regexp_extract(s, _RFC822, 4),
        _offset(F.regexp_extract(s, _RFC822, 5)),
    )
    dmy = F.concat(
        F.regexp_extract(s, _DMY, 3), F.lit("-"), F.regexp_extract(s, _DMY, 2), F.lit("-"),
        F.regexp_extract(s, _DMY, 1), F.lit("T00:00:00+00:00"),
    )
    text = (
        F.when(s.rlike(_ISO), iso)
        .when(s.rlike(_RFC822) & (month > 0), rfc)
        .when(s.rlike(_DMY), dmy)
    )
    return (
        F.when(s.rlike("^[0-9]{13}$"), F.timestamp_millis(s.try_cast("bigint")))
        .when(s.rlike("^[0-9]{10}$"), F.timestamp_seconds(s.try_cast("bigint")))
        .otherwise(text.try_cast("timestamp"))
    )


# Accepted starts of a stored date: ISO date, RFC 822 day and date, dd/MM/yyyy, or a
# whole value of 10 to 13 digits; \p{Nd} is any Unicode decimal digit.
DATE_SHAPES = (
    r"^(?:\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}"
    r"|[A-Z][a-z]{2}, \p{Nd}{1,2} [A-Z][a-z]{2} \p{Nd}{4}"
    r"|\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}"
    r"|\p{Nd}{10,13}\z)"
)


def date_shape_ok(c: str | Column) -> Column:
    """True when the stripped value starts like an accepted date shape (no calendar
    check); false for null and ``''``."""
    x = col_(c)
    return F.when(x.isNull() | (x == ""), F.lit(False)).otherwise(strip(x).rlike(DATE_SHAPES))


def format_epoch(c: str | Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, the fraction dropped."""
    secs = F.floor(col_(c)).cast("bigint")
    return F.date_format(F.timestamp_seconds(secs), "yyyy-MM-dd HH:mm:ss")


def run_time(batch_id: str | Column) -> Column:
    """The start of a run named by its ``yyyyMMddHH`` batch id, as a timestamp."""
    return F.to_timestamp(col_(batch_id).cast("string"), "yyyyMMddHH")
