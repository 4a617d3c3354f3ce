"""Product keys, titles, drop dates and the fixed vocabularies of the two feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station feed price fields and the fuel category each one prices.
STATION_FUELS = [
    ("g95", "precio_gasolina_95_e5"),
    ("g98", "precio_gasolina_98_e5"),
    ("diesel", "precio_gasoleo_a"),
]

# Station fields a loadable entry must carry.
REQUIRED_STATION_FIELDS = ["ideess", "rotulo", "provincia", "municipio", "direccion"]
COORD_FIELDS = ["latitud", "longitud_wgs84"]

# Bulletin fuel names as they appear in column headers, and the category they become.
BULLETIN_FUELS = {"euro95": "g95", "diesel": "diesel"}
# Product-title wording of each bulletin fuel.
BULLETIN_FUEL_TITLES = {"g95": "Euro-super 95", "diesel": "Automotive diesel"}
# Workbook sheets and the price kind each one holds.
BULLETIN_SHEETS = {"Prices with taxes": "with_tax", "Prices wo taxes": "wo_tax"}

# Source names and kinds.
STATION_SOURCE = "fuel_es"
BULLETIN_SOURCE = "eu_bulletin"
SOURCE_KINDS = {STATION_SOURCE: "api", BULLETIN_SOURCE: "html"}

# Known raw file names and the source they feed.
RAW_FILE_SOURCES = {"fuel_es.json.gz": STATION_SOURCE, "eu_bulletin_history.xlsx": BULLETIN_SOURCE}

# Sheet a station document must contain, and sheets a workbook must contain.
STATION_LIST_KEY = "ListaEESSPrecio"

EM_DASH = " — "

_DROP_PATH = r"^raw/([^/]+)/([^/]+)$"


def drop_dir(path: Column) -> Column:
    """Directory name of a ``raw/<dir>/<file>`` path."""
    return F.regexp_extract(path, _DROP_PATH, 1)


def drop_date(path: Column) -> Column:
    """Calendar date named by the drop directory; null when it is not ``YYYY-MM-DD``."""
    name = drop_dir(path)
    return F.when(name.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(name, "yyyy-MM-dd"))


def station_key(ideess: Column, fuel: Column) -> Column:
    return F.concat(ideess, F.lit(":"), fuel)


def station_title(brand: Column, municipality: Column, fuel: Column) -> Column:
    """``<brand> — <municipality> (<fuel>)``, fields verbatim; null when a part is null."""
    return F.concat(brand, F.lit(EM_DASH), municipality, F.lit(" ("), fuel, F.lit(")"))


def bulletin_fuel_title(fuel: Column) -> Column:
    expr = None
    for category, words in BULLETIN_FUEL_TITLES.items():
        expr = (F.when(fuel == category, F.lit(words)) if expr is None
                else expr.when(fuel == category, F.lit(words)))
    return expr


def bulletin_title(country: Column, fuel: Column) -> Column:
    """``<country> — Euro-super 95`` or ``<country> — Automotive diesel``."""
    return F.concat(country, F.lit(EM_DASH), bulletin_fuel_title(fuel))


def key_owner(external_id: Column) -> Column:
    """Text before the first ':' of a product key (station id or country)."""
    return F.substring_index(external_id, ":", 1)


def key_fuel(external_id: Column) -> Column:
    """Text after the first ':' of a product key; null without a colon."""
    return F.when(F.instr(external_id, ":") > 0,
                  F.regexp_extract(external_id, r"(?s)^[^:]*:(.*)$", 1))
