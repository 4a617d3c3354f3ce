"""Declared schemas. Nothing in the package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 3)
SHARE = T.DecimalType(15, 3)

# Attribute struct of a product: station fields, or the country of a bulletin product.
ATTRS = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

# Raw station-entry fields as the flattened feed stores them (all strings).
STATION_TEXT_FIELDS = [
    "feed_fecha", "ideess", "rotulo", "provincia", "municipio", "direccion", "localidad",
    "c_p", "latitud", "longitud_wgs84", "horario", "margen", "tipo_venta",
    "precio_gasolina_95_e5", "precio_gasolina_98_e5", "precio_gasoleo_a",
    "precio_gasoleo_premium", "precio_glp",
]

STATION_FEED = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("list_pos", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in STATION_TEXT_FIELDS]
)

RAW_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content_keys", T.ArrayType(T.StringType())),
])

BULLETIN_CELLS = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("text_value", T.StringType()),
    T.StructField("num_value", T.DoubleType()),
    T.StructField("date_value", T.TimestampNTZType()),
])

BULLETIN_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("html", T.StringType()),
])

SOURCES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("base_url", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attrs", ATTRS),
    T.StructField("first_seen_at", T.TimestampType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("collected_at", T.DateType()),
    T.StructField("price_eur", PRICE),
    T.StructField("price_pre_tax_eur", PRICE),
    T.StructField("is_available", T.BooleanType()),
])

RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("items_ok", T.LongType()),
    T.StructField("items_failed", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("drop_date", T.DateType()),
])

# Raw files held whole.
ARCHIVE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

# Input tables by file name.
INPUT_TABLES = {
    "station_feed": STATION_FEED,
    "raw_files": RAW_FILES,
    "bulletin_cells": BULLETIN_CELLS,
    "bulletin_pages": BULLETIN_PAGES,
    "feed_sources": SOURCES,
    "product_catalog": PRODUCTS,
    "price_history": SNAPSHOTS,
    "load_runs": RUNS,
    "archive_files": ARCHIVE_FILES,
}
