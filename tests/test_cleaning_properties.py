"""Cleaning rules checked against plain-Python statements of the same rules on random inputs."""

from __future__ import annotations

import datetime as dt
import random
import re

from vitrine.functions import cleaning as C

RNG = random.Random(7)


def expected_date(y, m, d):
    """The sale-date rule: join the non-NULL parts with '-', read year-month-day, year-month or year."""
    if y is None:
        return None
    parts = [p for p in (y, m, d) if p is not None]
    while len(parts) < 3:
        parts.append(1)
    try:
        return dt.date(*parts) if parts[0] >= 1 else None
    except ValueError:
        return None


def expected_time(text, day):
    """The time-of-day rule: a bare H:mm[:ss] on the date, or a full date-time as it is."""
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2}))?", text)
    if m:
        h, mi, s = int(m[1]), int(m[2]), int(m[3] or 0)
        if day is None or h > 23 or mi > 59 or s > 59:
            return None
        return dt.datetime(day.year, day.month, day.day, h, mi, s)
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2})(?::(\d{2}))?", text)
    if m:
        try:
            return dt.datetime(*(int(x or 0) for x in m.groups()))
        except ValueError:
            return None
    return None


def expected_strict_date(text):
    if text is None or not re.fullmatch(r"\d{4}/\d{2}/\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y/%m/%d").date()
    except ValueError:
        return None


def maybe(value, p=0.15):
    return None if RNG.random() < p else value


def test_date_from_parts_matches_the_rule(spark):
    rows = [(maybe(RNG.choice([2022, 2023, 2024, 1999])), maybe(RNG.randint(0, 13)), maybe(RNG.randint(0, 32)))
            for _ in range(400)]
    got = spark.createDataFrame(rows, "y long, m long, d long").select(
        "y", "m", "d", C.date_from_parts("y", "m", "d").alias("x")).collect()
    for r in got:
        assert r.x == expected_date(r.y, r.m, r.d), (r.y, r.m, r.d, r.x)


def test_time_of_day_matches_the_rule(spark):
    def text():
        kind = RNG.randint(0, 5)
        h, mi, s = RNG.randint(0, 26), RNG.randint(0, 61), RNG.randint(0, 61)
        if kind == 0:
            return f"{h:02d}:{mi:02d}:{s:02d}"
        if kind == 1:
            return f"{h}:{mi:02d}"
        if kind == 2:
            return f"2023-{RNG.randint(1, 13):02d}-{RNG.randint(1, 31):02d} {h:02d}:{mi:02d}:{s:02d}"
        if kind == 3:
            return RNG.choice(["", "meio-dia", "24:00:00", "7h30", " 10:00:00"])
        return None if kind == 4 else f"{h:02d}:{mi:02d}"
    rows = [(text(), maybe(dt.date(2023, RNG.randint(1, 12), RNG.randint(1, 28)))) for _ in range(400)]
    got = spark.createDataFrame(rows, "h string, d date").select(
        "h", "d", C.timestamp_on_date("h", "d").alias("x")).collect()
    for r in got:
        assert r.x == expected_time(r.h, r.d), (r.h, r.d, r.x)


def test_strict_date_matches_the_rule(spark):
    def text():
        y, m, d = RNG.randint(1990, 2030), RNG.randint(0, 13), RNG.randint(0, 32)
        return RNG.choice([f"{y}/{m:02d}/{d:02d}", f"{y}/{m}/{d}", f"{y}-{m:02d}-{d:02d}", f"{d:02d}/{m:02d}/{y}",
                           "sem data", None])
    rows = [(text(),) for _ in range(400)]
    got = spark.createDataFrame(rows, "t string").select("t", C.parse_date_pattern("t").alias("x")).collect()
    for r in got:
        assert r.x == expected_strict_date(r.t), (r.t, r.x)
