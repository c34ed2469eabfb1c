"""Listing versions and vacancies against day-by-day versions in plain Python."""

import calendar
import datetime as dt
import random

from starmart.plans.listings import TERMS, ListingHistory, vacancies
from starmart.sources.schemas import TABLES

DAY = dt.timedelta(days=1)


def us(day):
    return f"{day.month}/{day.day}/{day.year}"


def records(rng, n):
    """Made-up listing records with few different values, so that many repeat."""
    for _ in range(n):
        day = dt.date(2025, 1, 1) + DAY * rng.randrange(40)
        yield (
            rng.randrange(12), rng.choice([1, None]), 2, rng.choice([3, 4]), 5, rng.choice([us(day), us(day), us(day), "TBD", None]),
            rng.choice(["Sale", "Rent", "Rental"]), rng.choice([100.0, 310.0, None]),
        )


def test_history_is_the_same_in_any_order(spark, tmp_path):
    columns, rows = TABLES["property"].columns, list(records(random.Random(1), 400))
    history = ListingHistory(spark, str(tmp_path / "history"), part_rows=50)
    for part in (rows[250:], rows[:300]):
        history.add(spark.createDataFrame(part, TABLES["property"].schema))
    days = {}
    order = lambda terms: [(v is not None, v if v is not None else 0) for v in terms]
    for r in (dict(zip(columns, row)) for row in rows):
        if r["listing_date"] not in (None, "TBD"):
            key = r["property_id"], dt.datetime.strptime(r["listing_date"], "%m/%d/%Y").date()
            days[key] = max(days.get(key, [None] * 6), [r[t] for t in TERMS], key=order)
    want, last = [], None
    for (prop, day), terms in sorted(days.items(), key=lambda x: x[0]):
        if last and last[0] == prop and last[3] == terms:
            continue
        new = [prop, last[1] + 1 if last and last[0] == prop else 1, day, terms, None, None]
        if new[1] > 1:
            last[4] = day - DAY
            new[5] = terms[0] - last[3][0] if None not in (terms[0], last[3][0]) else None
        want.append(new)
        last = new
    got = [[r.property_id, r.Version, r.ValidFrom, [r[t] for t in TERMS], r.ValidTo, r.PriceChange] for r in history.versions().orderBy("property_id", "Version").collect()]
    assert got == want


def test_vacancies_match_a_count_of_days(spark):
    rng, end = random.Random(2), dt.date(2025, 6, 30)
    listings = list(records(rng, 30)) + [(99, 1, 2, 3, 5, "3/1/2025", "Rent", 930.0), (98, 1, 2, 3, 5, "8/1/2025", "Rent", 1.0)]
    leases = []
    for i in range(60):  # made-up leases: some overlap, some are reversed or lack a date
        start = dt.date(2024, 12, 1) + DAY * rng.randrange(230)
        leases.append((i, rng.randrange(12), None, us(start), rng.choice([us(start + DAY * rng.randrange(-5, 50)), None, "N/A"]), 1.0, 1, 1, 1))
    leases += [(90, 99, None, "4/1/2025", "6/30/2025", 1.0, 1, 1, 1)] * 2
    parse = lambda text: dt.datetime.strptime(text, "%m/%d/%Y").date() if text and text[0].isdigit() else None
    want = []
    for prop in sorted({r[0] for r in listings}):
        offers = [(parse(r[5]) or dt.date.min, -1.0 if r[7] is None else r[7]) for r in listings if r[0] == prop and r[6] != "Sale"]
        first = min((d for d, _ in offers if d > dt.date.min), default=None)
        amount = max(offers)[1] if offers else None
        let = [(parse(r[3]), parse(r[4])) for r in leases if r[1] == prop]
        free, day = [], first
        while day and day <= end:
            if not any(a and b and a <= day <= b for a, b in let):
                free.append(day)
            day += DAY
        for day in free:
            cost = None if amount == -1.0 else amount / calendar.monthrange(day.year, day.month)[1]
            if want and want[-1][0] == prop and want[-1][2] == day - DAY:
                want[-1][2:] = day, want[-1][3] + 1, cost and want[-1][4] + cost
            else:
                want.append([prop, day, day, 1, cost])
    rows = vacancies(spark.createDataFrame(listings, TABLES["property"].schema), spark.createDataFrame(leases, TABLES["rent"].schema), end)
    got = [list(r) for r in rows.orderBy("property_id", "VacantFrom").collect()]
    close = lambda a, b: a == b or None not in (a, b) and abs(a - b) < 1e-6
    assert [g[:4] for g in got] == [w[:4] for w in want] and all(close(g[4], w[4]) for g, w in zip(got, want))
    assert [99, dt.date(2025, 3, 1), dt.date(2025, 3, 31), 31] in [g[:4] for g in got]
