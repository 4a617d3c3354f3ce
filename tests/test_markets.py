"""Local markets, answers to price cuts and forecasts against plain versions, on made-up stations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

from fuelwatch import jobs
from fuelwatch.operators import markets as MK

STATIONS = "ideess string, brand string, lat double, lon double"
PRICES = "external_id string, ideess string, category string, drop_date date, price_eur decimal(10,3)"


def distance(a, b):
    (lat, lon), (other_lat, other_lon) = [map(math.radians, s[2:]) for s in (a, b)]
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def near(a, b):
    valid = all(s[2] is not None and s[3] is not None and abs(s[2]) <= 90 for s in (a, b))
    return valid and distance(a, b) <= 5


def invented_stations(draw, count):
    found = [(str(n), draw.choice("ABC"), 40 + draw.random() / 2, -3 + draw.random() / 2) for n in range(count)]
    return found + [("x1", "A", None, 1.0), ("x2", "A", None, 1.0), ("x3", "B", 95.0, 1.0), ("y", "B", *found[0][2:]), ("z", None, *found[0][2:])]


def test_markets_chain_neighbours(spark):
    stations = invented_stations(random.Random(2), 60)
    market = {s[0]: s[0] for s in stations}
    for _ in stations:
        for a in stations:
            for b in stations:
                if near(a, b):
                    market[a[0]] = market[b[0]] = min(market[a[0]], market[b[0]])
    members = defaultdict(list)
    for station in stations:
        members[market[station[0]]].append(station[1])
    found = MK.local_markets(spark.createDataFrame(stations, STATIONS)).collect()
    assert {r.ideess: r.market_id for r in found} == market and len(found) == len(stations)
    assert 3 < len(members) < len(stations) - 10
    for row in found:
        brands = Counter(members[row.market_id])
        assert (row.n_stations, row.n_brands) == (brands.total(), len(brands))
        assert math.isclose(row.concentration, sum((n / brands.total()) ** 2 for n in brands.values()))


def invented_prices(draw, stations, days):
    rows = []
    for station in stations:
        cost = 1500
        for day in range(days):
            cost += draw.choice([0, 0, 0, 10, -10])
            if draw.random() < 0.8:
                rows.append((f"{station[0]}:g95", station[0], "g95", dt.date(2025, 6, 1) + dt.timedelta(day), Decimal(cost) / 1000))
    return rows


def test_rivals_that_follow_a_cut(spark):
    draw = random.Random(3)
    stations = invented_stations(draw, 40)
    prices = invented_prices(draw, stations, 12)
    by_station = defaultdict(dict)
    for _, station, _, day, cost in prices:
        by_station[station][day] = cost
    cuts = {station: [day for before, day in zip(sorted(costs), sorted(costs)[1:]) if costs[day] < costs[before]]
            for station, costs in by_station.items()}
    pairs, followed = Counter(), Counter()
    for a in stations:
        for b in stations:
            if a[1] != b[1] and near(a, b):
                for day in cuts.get(a[0], []):
                    if day in by_station[b[0]]:
                        pairs[a[1], b[1]] += 1
                        followed[a[1], b[1]] += any(1 <= (later - day).days <= 3 for later in cuts[b[0]])
    found = MK.rival_price_response(spark.createDataFrame(prices, PRICES), spark.createDataFrame(stations, STATIONS)).collect()
    assert {(r.brand, r.rival_brand): (r.n_pairs, r.n_followed) for r in found} == {key: (n, followed[key]) for key, n in pairs.items()}
    assert 0 < sum(followed.values()) < sum(pairs.values())


def test_forecasts_use_earlier_days_only(spark):
    draw = random.Random(4)
    prices = invented_prices(draw, invented_stations(draw, 5), 20)
    change = dt.date(2025, 6, 15)
    changed = [(*row[:4], row[4] * 2) if row[3] >= change else row for row in prices]
    before, after = ({(r.external_id, r.price_date): r.forecast for r in MK.station_price_forecast(spark.createDataFrame(rows, PRICES), 10).collect()}
                     for rows in (prices, changed))
    assert before.keys() == after.keys() and None not in before.values()
    assert min(day for _, day in before) == dt.date(2025, 6, 11)
    same = {key for key in before if math.isclose(before[key], after[key])}
    assert {key for key in before if key[1] <= change} <= same != before.keys()


def test_forecasts_beat_the_last_price(spark, data_dir):
    rows = jobs.station_price_forecast(spark, f"{data_dir}/sf0.001").collect()
    error = sum(abs(r.forecast - float(r.price_eur)) for r in rows)
    assert len(rows) > 500 and error <= 0.9 * sum(abs(float(r.last_price - r.price_eur)) for r in rows)
