import datetime as dt
import math
import random

import pytest

from fixtures import entry, feed_frame
from fuelwatch import jobs


def _feed(spark, *rows):
    # Made-up stations: (day, position, id, brand, price of g95).
    return feed_frame(spark, [entry(day, pos, ideess, brand, "P", "T", g95, "", "")
                              for day, pos, ideess, brand, g95 in rows])


def _distance(a, b):
    """Great-circle distance in km by the spherical law of cosines in vector form."""
    def vector(p):
        lat, lon = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    chord = math.dist(vector(a), vector(b))
    return 6371 * 2 * math.asin(chord / 2)


def test_province_counts_add_up_to_the_national_ones(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    provinces = jobs.weekly_station_vs_bulletin_by_province(spark, tables)
    summed = {(r.category, r.price_date): r.n for r in
              provinces.groupBy("category", "price_date").agg({"n_stations": "sum"}).toDF(
                  "category", "price_date", "n").collect()}
    national = {(r.category, r.price_date): r.n_products
                for r in jobs.station_vs_bulletin_weekly(spark, tables).collect()}
    assert summed == national and summed
