"""Small inputs the tests build themselves: feed entries, workbook cells, stored tables.

The six stations and their prices are those of a public sample of the feed; the
workbook values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fuelwatch.schemas import (BULLETIN_CELLS, PRODUCTS, RAW_FILES, RUNS, SNAPSHOTS, SOURCES,
                               STATION_FEED, STATION_TEXT_FIELDS)

# IDEESS, brand, province, municipality, g95, g98, diesel (blank = no price).
SIX_STATIONS = [
    ("10765", "CARREFOUR", "ALBACETE", "Albacete", "1,599", "1,779", "1,669"),
    ("4375", "Nº 10.935", "ALBACETE", "Abengibre", "1,489", "", "1,549"),
    ("14377", "P347", "ALBACETE", "Albacete", "", "", "1,539"),
    ("13064", "ARMENTIA", "ARABA/ÁLAVA", "Vitoria-Gasteiz", "1,559", "", ""),
    ("3118", "REPSOL", "MADRID", "Ajalvir", "1,709", "1,829", "1,775"),
    ("5313", "CEPSA", "ALBACETE", "Albacete", "1,669", "1,809", "1,779"),
]


def feed_path(day: str) -> str:
    return f"raw/{day}/fuel_es.json.gz"


def book_path(day: str) -> str:
    return f"raw/{day}/eu_bulletin_history.xlsx"


def entry(day: str, pos: int, ideess, brand, province, town, g95, g98, diesel,
          lat="39,211417", lon="-1,539167", address="CALLE MAYOR, 1") -> dict:
    row = {name: None for name in STATION_TEXT_FIELDS}
    row.update(source_path=feed_path(day), list_pos=pos, ideess=ideess, rotulo=brand,
               provincia=province, municipio=town, direccion=address, latitud=lat,
               longitud_wgs84=lon, precio_gasolina_95_e5=g95, precio_gasolina_98_e5=g98,
               precio_gasoleo_a=diesel, feed_fecha=f"{day[8:10]}/{day[5:7]}/{day[:4]} 05:30:00")
    return row


def six_station_entries(day: str) -> list[dict]:
    return [entry(day, pos, *station) for pos, station in enumerate(SIX_STATIONS)]


def feed_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in STATION_FEED.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], STATION_FEED)


def listing_frame(spark: SparkSession, paths: list[str], modified=None) -> DataFrame:
    rows = []
    for i, path in enumerate(paths):
        day = path.split("/")[1]
        when = modified[i] if modified else dt.datetime.fromisoformat(day + "T05:30:00")
        if path.endswith(".json.gz"):
            keys = ["Fecha", "ListaEESSPrecio", "Nota", "ResultadoConsulta"]
        elif path.endswith(".xlsx"):
            keys = ["Prices with taxes", "Prices wo taxes", "Notes"]
        else:
            keys = None
        rows.append((path, 1000 + i, when, keys))
    return spark.createDataFrame(rows, RAW_FILES)


def workbook_cells(day: str, weeks: list[dt.date], columns: dict[str, list],
                   sheet_values: dict[str, dict[str, list]] | None = None) -> list[tuple]:
    """Cells of one workbook: headers in row 0, units in row 1, a stray date in row 2,
    then one row per week. ``sheet_values[sheet][header]`` lists per-week values
    (float for a number, str for a text cell, None for no cell)."""
    cells = []
    path = book_path(day)
    for sheet, values in (sheet_values or {}).items():
        cells.append((path, sheet, 0, 0, "s", "Prices in force on", None, None))
        cells.append((path, sheet, 1, 0, "s", "EUR per 1000 litres", None, None))
        cells.append((path, sheet, 2, 0, "d", None, None, dt.datetime(2005, 1, 3)))
        for col, header in enumerate(values, start=1):
            cells.append((path, sheet, 0, col, "s", header, None, None))
            for r, value in enumerate(values[header]):
                if value is None:
                    continue
                if isinstance(value, str):
                    cells.append((path, sheet, 3 + r, col, "s", value, None, None))
                else:
                    cells.append((path, sheet, 3 + r, col, "n", None, float(value), None))
        for r, week in enumerate(weeks):
            cells.append((path, sheet, 3 + r, 0, "d", None, None,
                          dt.datetime.combine(week, dt.time())))
    return cells


def cells_frame(spark: SparkSession, cells: list[tuple]) -> DataFrame:
    return spark.createDataFrame(cells, BULLETIN_CELLS)


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def empty_stored(spark: SparkSession):
    return (empty(spark, SOURCES), empty(spark, PRODUCTS), empty(spark, SNAPSHOTS),
            empty(spark, RUNS))
