"""Column expressions shared by the reports: time zones, report window, predicates
and exact money arithmetic.

All expressions are built-in Spark functions, so they compile into whole-stage
code and need no Python at run time. Timestamps are TIMESTAMP_NTZ holding UTC;
local times are derived with an explicit zone and never depend on the session
time zone (a UTC session only selects a cheaper exact form).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from donorlens.sources.tables import MONEY

DEFAULT_TZ = "America/New_York"
DEFAULT_START = dt.date(2022, 1, 1)

# Descriptions that mark a one-time gift, compared after lowercasing.
ONE_TIME_DESCRIPTION = "contribution unique"
# Substring that the daily report uses to tell one-time from recurring charges.
UNIQUE_MARKER = "%unique%"
SUCCEEDED = "succeeded"
# One character of white space in the Unicode sense (Java regular expression class).
WHITESPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"


def today_in(tz: str) -> dt.date:
    return dt.datetime.now(ZoneInfo(tz)).date()


@dataclass(frozen=True)
class ReportWindow:
    """Half-open local-time window [start, as_of) in zone `tz`.

    `as_of` is the run date and is excluded; None leaves the window open-ended.
    """

    start: dt.date | None = DEFAULT_START
    as_of: dt.date | None = None
    tz: str = DEFAULT_TZ

    @staticmethod
    def of(start=DEFAULT_START, as_of=None, tz: str = DEFAULT_TZ) -> "ReportWindow":
        return ReportWindow(_as_date(start), _as_date(as_of), tz)

    def cohort_year_start(self) -> dt.date:
        """1 January of the run year, which splits new from existing donors."""
        run = self.as_of or today_in(self.tz)
        return dt.date(run.year, 1, 1)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# Session time zones under which a TIMESTAMP_NTZ holding UTC and a TIMESTAMP
# share the same microseconds, so casting between them is exact.
UTC_SESSION_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Etc/Universal", "Universal", "Zulu"}


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in UTC_SESSION_ZONES


def local_time(ts: Column | str, tz: str) -> Column:
    """UTC wall time converted to wall time in `tz`, following daylight saving.

    Under a UTC session zone the value is cast to an instant, shifted with
    from_utc_timestamp and cast back; all three steps are exact there and
    several times cheaper per row than convert_timezone, the general form used
    under any other session zone. The choice is made when the expression is
    built, so the session zone should not change between building a report and
    running it.
    """
    if _session_is_utc():
        return F.from_utc_timestamp(_col(ts).cast("timestamp"), tz).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def utc_of_local(value: dt.date | dt.datetime, tz: str) -> Column:
    """The UTC instant of a local wall time, as a constant the optimizer folds."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz_literal(value))


def utc_of_local_date(date: Column | str, tz: str) -> Column:
    """The UTC instant at which a local date begins."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(date).cast("timestamp_ntz"))


def day_string(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def local_day(ts: Column | str, tz: str) -> Column:
    """The local calendar day of a UTC timestamp, as yyyy-MM-dd."""
    return day_string(local_time(ts, tz))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a UTC timestamp."""
    return F.to_date(_col(ts))


def local_month(ts: Column | str, tz: str) -> Column:
    return F.date_format(local_time(ts, tz), "yyyy-MM")


def in_window(ts: Column | str, window: ReportWindow) -> Column:
    """True when the local time of `ts` lies in [start, as_of).

    The exact test is on local time. It is paired with the same bounds converted to
    UTC and widened by a day, which are constants on the stored column, so the
    Parquet reader skips row groups outside the window for any zone. A row more
    than a day inside a bound passes that bound on the UTC constant alone (no
    zone shifts local time by a day), and the OR stops before converting it, so
    only rows near a bound pay for the time-zone conversion.
    """
    ts = _col(ts)
    local = local_time(ts, window.tz)
    conds = []
    slack = dt.timedelta(days=1)
    if window.start is not None:
        conds.append(ts >= utc_of_local(window.start - slack, window.tz))
        conds.append((ts >= utc_of_local(window.start + slack, window.tz)) | (local >= ntz_literal(window.start)))
    if window.as_of is not None:
        conds.append(ts < utc_of_local(window.as_of + slack, window.tz))
        conds.append((ts < utc_of_local(window.as_of - slack, window.tz)) | (local < ntz_literal(window.as_of)))
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def lower_email(email: Column | str = "email") -> Column:
    return F.lower(_col(email))


def usable_email(email: Column | str = "email") -> Column:
    """Not null and not made only of spaces; tabs and other characters are content."""
    e = _col(email)
    return e.isNotNull() & (F.trim(e) != F.lit(""))


def status_is(status: Column | str, value: str) -> Column:
    """Case-insensitive status test; a null status fails."""
    return F.lower(_col(status)) == F.lit(value)


def is_one_time(description: Column | str = "description") -> Column:
    """Description equal to the one-time label, ignoring case only. Null fails."""
    return F.lower(_col(description)) == F.lit(ONE_TIME_DESCRIPTION)


def is_recurring(description: Column | str = "description") -> Column:
    """Description present and not the one-time label, ignoring case only."""
    return F.lower(_col(description)) != F.lit(ONE_TIME_DESCRIPTION)


def mentions_unique(description: Column | str = "description") -> Column:
    """Description containing 'unique' in any case. Null gives null."""
    return _col(description).ilike(UNIQUE_MARKER)


def subscription_type(subscription_id: Column | str = "id_subscription_detail") -> Column:
    """'recurrent' when the subscription id does not mention 'unique' (any case), else '0'; null gives '0'."""
    return F.when(~_col(subscription_id).ilike(UNIQUE_MARKER), F.lit("recurrent")).otherwise(F.lit("0")).alias(
        "subscription_type"
    )


def gift_kind(description: Column | str = "description") -> Column:
    d = _col(description)
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(is_one_time(d), F.lit("one_time"))
        .otherwise(F.lit("recurring"))
    )


def money(c: Column) -> Column:
    return c.cast(MONEY)


def money_mean(total: Column, count: Column) -> Column:
    """Exact mean of amounts, rounded half up (away from zero) to cents.

    `total` is the decimal sum of the non-null amounts and `count` their number.
    The division runs on whole cents, so no intermediate rounding can move the
    result across a half-cent boundary. Null when there is no amount.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(cents) * F.lit(2) + n
    denominator = n * F.lit(2)
    # Whole-number division of non-negative exact decimals.
    magnitude = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed / F.lit(100)).cast(MONEY))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
