import datetime as dt
import gzip
import json
import os

from fixtures import (book_path, cells_frame, feed_frame, listing_frame,
                      workbook_cells)
from fuelwatch.plans.loads import ArchiveInputs, drop_plan
from fuelwatch.schemas import ARCHIVE_FILES
from fuelwatch.session import new_job_dir
from fuelwatch.sources.warehouse import Warehouse


def _document(brand="REPSOL", price="1,599"):
    # A made-up station document.
    return gzip.compress(json.dumps({"Fecha": "x", "ListaEESSPrecio": [
        {"IDEESS": "1", "Rótulo": brand, "Provincia": "P", "Municipio": "T", "Dirección": "D", "Latitud": "",
         "Precio Gasolina 95 E5": price}]}, ensure_ascii=False).encode())


def _files(spark, *files):
    return spark.createDataFrame([(path, dt.datetime(2025, 7, 1, hour), content)
                                  for hour, (path, content) in enumerate(files)], ARCHIVE_FILES)


def _warehouse(spark):
    return Warehouse(spark, new_job_dir(spark, "file-warehouse"))


def _state(wh):
    prices = {(r.external_id, str(r.collected_at)): str(r.price_eur) for r in wh.snapshot_keys().collect()}
    return prices, {r.external_id: r.brand for r in wh.product_keys().collect()}


def test_a_workbook_price_beyond_the_stored_type_fails_its_drop(spark):
    header = "ES_price_with_tax_euro95"
    cells = []
    for day, price in (("2025-06-02", 1500.0), ("2025-06-09", 9_999_999_999.5)):
        cells += workbook_cells(day, [dt.date(2025, 5, 26)], {}, {"Prices with taxes": {header: [price]}})
    plan = drop_plan(ArchiveInputs(listing_frame(spark, [book_path("2025-06-02"), book_path("2025-06-09")]),
                                   feed_frame(spark, []), cells_frame(spark, cells)))
    assert [(r.status, r.reason) for r in plan.orderBy("drop_date").collect()] == [
        ("ok", None), ("failed", "price too large")]
