"""Run parameters: validated date ranges, run instants and category lists."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from zoneinfo import ZoneInfo


def parse_day(value: str | dt.date) -> dt.date:
    """An ISO day such as ``2024-03-31``; impossible days like ``2024-04-31`` raise."""
    if isinstance(value, dt.datetime):
        raise TypeError(f"expected a day, got a date-time: {value!r}")
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"invalid day {value!r}: {exc}") from None


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of report days.

    Day columns are compared with ``start <= d <= end``; time-stamp columns with
    ``start 00:00 <= t < end + 1 day 00:00``, so the whole last day counts.
    """

    start: dt.date
    end: dt.date

    def __init__(self, start: str | dt.date, end: str | dt.date):
        s, e = parse_day(start), parse_day(end)
        if e < s:
            raise ValueError(f"reversed date range: {s} > {e}")
        object.__setattr__(self, "start", s)
        object.__setattr__(self, "end", e)

    @property
    def days(self) -> int:
        """Inclusive number of calendar days."""
        return (self.end - self.start).days + 1

    @property
    def end_exclusive(self) -> dt.date:
        return self.end + dt.timedelta(days=1)

    def months(self) -> list[DateRange]:
        """The range cut at month boundaries, in date order."""
        out = []
        cur = self.start
        while cur <= self.end:
            nxt = (cur.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
            out.append(DateRange(cur, min(self.end, nxt - dt.timedelta(days=1))))
            cur = nxt
        return out

    def __str__(self) -> str:
        return f"{self.start.isoformat()}..{self.end.isoformat()}"


def month_range(year: int, month: int) -> DateRange:
    first = dt.date(year, month, 1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return DateRange(first, nxt - dt.timedelta(days=1))


# The fiscal year the sample data covers: April 2023 to March 2024.
FISCAL_YEAR_2023 = DateRange("2023-04-01", "2024-03-31")

# Reporting zone of the sites: India Standard Time.
SITE_ZONE = "+05:30"


def _zone(tz: str) -> dt.tzinfo:
    """A fixed offset such as ``+05:30`` / ``UTC+05:30``, or an IANA zone name."""
    t = tz.strip()
    if t.upper().startswith("UTC") and len(t) > 3:
        t = t[3:]
    if t and t[0] in "+-":
        sign = 1 if t[0] == "+" else -1
        hh, _, mm = t[1:].partition(":")
        return dt.timezone(sign * dt.timedelta(hours=int(hh), minutes=int(mm or 0)))
    if t.upper() in ("UTC", "Z"):
        return dt.timezone.utc
    return ZoneInfo(t)


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A run instant; ISO text with ``Z`` or an offset, or an aware date-time."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError(f"run instant needs a zone: {value!r}")
    return value


def local_day(instant: str | dt.datetime, tz: str = SITE_ZONE) -> dt.date:
    """The calendar day at ``instant`` in the sites' zone."""
    return parse_instant(instant).astimezone(_zone(tz)).date()


def today_range(instant: str | dt.datetime, tz: str = SITE_ZONE) -> DateRange:
    """Only the local day of the run."""
    d = local_day(instant, tz)
    return DateRange(d, d)


def yesterday_range(instant: str | dt.datetime, tz: str = SITE_ZONE) -> DateRange:
    """Only the local day before the run."""
    d = local_day(instant, tz) - dt.timedelta(days=1)
    return DateRange(d, d)


def month_to_date_range(instant: str | dt.datetime | dt.date, tz: str = SITE_ZONE) -> DateRange:
    """From the first of the local month through the local day of the run."""
    d = instant if isinstance(instant, dt.date) and not isinstance(instant, dt.datetime) else local_day(instant, tz)
    return DateRange(d.replace(day=1), d)


@dataclass(frozen=True)
class Categories:
    """Category lists the reports filter on.  Matching is exact: case and spaces count.

    ``non_guard_daily`` and ``non_guard_monthly`` are contracted-staff categories
    that are not guard agencies; the monthly reports exclude a longer list.
    ``excluded_roles`` are own-staff roles left out of staffing figures.
    """

    non_guard_daily: tuple[str, ...] = (
        "FACILITY SUPPORT POOL",
        "HOUSEKEEPING CONTRACT STAFF",
    )
    non_guard_monthly: tuple[str, ...] = (
        "FACILITY SUPPORT POOL",
        "HOUSEKEEPING CONTRACT STAFF",
        "CANTEEN SERVICES PERSONNEL",
    )
    excluded_roles: tuple[str, ...] = ("TRAINEE",)
    # Device types counted as cameras and as access control in the scorecards.
    camera_types: tuple[str, ...] = ("CAMERA",)
    access_types: tuple[str, ...] = (
        "ACCESS CONTROL DEVICE",
        "BOOM BARRIER",
        "DOOR FRAME METAL DETECTOR",
        "FLAP BARRIER",
        "FRS",
        "GATES",
        "TRIPOD",
        "TURN STILES",
    )
    # Workflow states counted by the report-status table.
    status_completed: str = "COMPLETED"
    status_in_progress: str = "IN-PROGRESS"
    status_pending: str = "PENDING"
    # Site status that makes a site reportable.
    active_status: str = "ACTIVE"


@dataclass(frozen=True)
class ReportConfig:
    categories: Categories = field(default_factory=Categories)
    # Largest active-site id set (rows, 8 bytes each) that is broadcast to the
    # fact scans for the semi-join; above it the joins shuffle instead.
    broadcast_max_sites: int = 2_000_000
    # Largest labelled organisation frame, by the measured size of its ids,
    # names and codes, that is broadcast to label aggregated rows.
    broadcast_max_label_bytes: int = 64 * 1024 * 1024

DEFAULT_CONFIG = ReportConfig()
