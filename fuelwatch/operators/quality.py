"""Data-quality jobs over the stored tables: key rules and product-key checks."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelwatch.functions import keys as K
from fuelwatch.schemas import PRODUCTS, RUNS, SNAPSHOTS, SOURCES

# Columns that may be null; every other stored column is required.
NULLABLE = {"products": {"url"}, "runs": {"finished_at"},
            "price_snapshots": {"price_pre_tax_eur"}}
# Maximum text lengths per table and column.
MAX_LENGTHS = {
    "sources": {"name": 100, "kind": 10, "base_url": 500},
    "products": {"external_id": 100, "category": 50, "url": 500},
    "runs": {"status": 20},
}
_COLUMNS = {"sources": SOURCES, "products": PRODUCTS, "price_snapshots": SNAPSHOTS,
            "runs": RUNS}


class ConstraintViolation(ValueError):
    """A stored table breaks one of the warehouse rules."""


def _rule(table: str, rule: str, count: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    count.cast("bigint").alias("violations"))


def _duplicate_rows(df: DataFrame, keys: list[str]) -> Column:
    """Rows whose key is null or shared with another row, as a scalar subquery."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    null_key = F.lit(False)
    for key in keys:
        null_key = null_key | F.col(key).isNull()
    return grouped.select(F.coalesce(F.sum(F.when((F.col("n") > 1) | null_key, F.col("n"))),
                                     F.lit(0))).scalar()


def _shared_rows(df: DataFrame, keys: list[str]) -> Column:
    """Rows whose (non-null) key occurs more than once."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).scalar()


def _missing_refs(child: DataFrame, fk: str, parent: DataFrame) -> Column:
    """Non-null references without a matching parent id. Equal ones are counted before they are looked up."""
    orphans = (child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
               .join(parent.select(F.col("id").alias(fk)), fk, "left_anti"))
    return orphans.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()


def numbers_are_unique(df: DataFrame, number: str, *within: str) -> bool:
    """Whether no whole number is null or repeats among rows that are equal in the other columns.

    64 numbers in succession are the bits of one word. Where they lie together, a task sends
    one row for all of them.
    """
    bit = F.expr(f"shiftleft(1L, cast(`{number}` & 63 as int))")
    words = df.groupBy(*within, F.shiftright(number, 6).alias("_word")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_bits"))
    return words.where(F.col("_rows") > F.coalesce(F.bit_count("_bits"), F.lit(0))).isEmpty()


def table_rules(name: str, df: DataFrame, parents: dict[str, DataFrame], kept: Collection[str] = ()) -> list[Column]:
    """Rule counts of one table as (table_name, rule, violations) struct columns.

    ``parents`` holds the tables its foreign keys point to (``sources`` for
    products and runs, ``products`` for snapshots). Rules in ``kept`` are known to
    hold and aren't counted again.
    """
    required = [f.name for f in _COLUMNS[name].fields if f.name not in NULLABLE.get(name, ())]
    any_null = F.lit(False)
    for col in required:
        any_null = any_null | F.col(col).isNull()
    # Row-level rules (nulls, lengths) are counted together in one pass.
    row_counts = {"not_null": F.count_if(any_null)}
    for col, limit in MAX_LENGTHS.get(name, {}).items():
        row_counts[f"len_{col}"] = F.count_if(F.char_length(col) > limit)
    per_row = df.agg(F.struct(*[c.alias(k) for k, c in row_counts.items()])).scalar()
    rules = [_rule(name, "pk_id", F.lit(0) if "pk_id" in kept else _duplicate_rows(df, ["id"])),
             _rule(name, "not_null", per_row.getField("not_null"))]
    if name == "sources":
        rules.append(_rule(name, "unique_name", _shared_rows(df, ["name"])))
    if name == "products":
        rules.append(_rule(name, "unique_source_external_id",
                           _shared_rows(df, ["source_id", "external_id"])))
        rules.append(_rule(name, "fk_source", _missing_refs(df, "source_id", parents["sources"])))
    if name == "price_snapshots":
        rules.append(_rule(name, "unique_product_date", F.lit(0) if "unique_product_date" in kept
                           else _shared_rows(df, ["product_id", "collected_at"])))
        rules.append(_rule(name, "fk_product",
                           _missing_refs(df, "product_id", parents["products"])))
    if name == "runs":
        rules.append(_rule(name, "fk_source", _missing_refs(df, "source_id", parents["sources"])))
    for col in MAX_LENGTHS.get(name, {}):
        rules.append(_rule(name, f"len_{col}", per_row.getField(f"len_{col}")))
    return rules


def constraint_checks(spark, sources: DataFrame, products: DataFrame, snapshots: DataFrame,
                      runs: DataFrame) -> DataFrame:
    """Violations per (table, rule); 0 when none. Columns: table_name, rule, violations.

    Each count is one aggregation (key counts are partially aggregated
    before their shuffle); the rules are gathered into one row of scalar
    subqueries and exploded.
    """
    parents = {"sources": sources, "products": products}
    rules = []
    for name, df in [("sources", sources), ("products", products),
                     ("price_snapshots", snapshots), ("runs", runs)]:
        rules += table_rules(name, df, parents)
    return spark.range(1).select(F.inline(F.array(*rules)))


def check_table(spark, name: str, df: DataFrame, parents: dict[str, DataFrame]) -> None:
    """Raise :class:`ConstraintViolation` when rows about to be written break a rule."""
    keys = {"pk_id": ["id"], "unique_product_date": ["product_id", "collected_at"]} if name == "price_snapshots" else {}
    kept = [rule for rule, columns in keys.items() if numbers_are_unique(df, *columns)]
    require_clean(spark.range(1).select(F.inline(F.array(*table_rules(name, df, parents, kept)))))


def require_clean(checks: DataFrame) -> None:
    """Block a write: fail naming every rule with violations."""
    broken = checks.where(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"warehouse rules broken: {detail}")


def product_keys(products: DataFrame, sources: DataFrame) -> DataFrame:
    """Owner and fuel of each product key, and whether its title follows the rule.

    Columns: id, source, external_id, owner, fuel, expected_title, title_ok.
    """
    named = products.join(sources.select(F.col("id").alias("source_id"),
                                         F.col("name").alias("source")), "source_id", "left")
    fuel = K.key_fuel(F.col("external_id"))
    expected = (F.when(F.col("source") == K.STATION_SOURCE,
                       K.station_title(F.col("attrs.brand"), F.col("attrs.municipality"), fuel))
                .when(F.col("source") == K.BULLETIN_SOURCE,
                      K.bulletin_title(F.col("attrs.country"), fuel)))
    return (named
            .select("id", "source", "external_id", "title",
                    K.key_owner(F.col("external_id")).alias("owner"), fuel.alias("fuel"),
                    expected.alias("expected_title"))
            .select("id", "source", "external_id", "owner", "fuel", "expected_title",
                    F.coalesce(F.col("title") == F.col("expected_title"), F.lit(False))
                    .alias("title_ok")))


def warehouse_drift(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Stored prices against those that the raw archive gives, by source and day.

    Both have source, external_id, collected_at, price_eur and price_pre_tax_eur;
    the archive has each key once, and a key that is stored twice counts twice.
    Only archived prices of days that are also stored are compared one by one.
    Columns: source, collected_at, n_equal, n_different, n_only_stored, n_only_archive.
    """
    prices = F.struct("price_eur", "price_pre_tax_eur")
    day, key = ["source", "collected_at"], ["source", "external_id", "collected_at"]
    days = F.broadcast(stored.select(*day).distinct())  # at most one row for each source and calendar day
    sides = stored.select(*key, prices.alias("stored")).join(
        archive.join(days, day, "left_semi").select(*key, prices.alias("archived")), key, "full_outer")
    here, there = F.col("stored").isNotNull(), F.col("archived").isNotNull()
    equal = F.col("stored").eqNullSafe(F.col("archived"))
    compared = sides.groupBy(*day).agg(
        F.count_if(here & there & equal).alias("n_equal"), F.count_if(here & there & ~equal).alias("n_different"),
        F.count_if(here & ~there).alias("n_only_stored"), F.count_if(~here & there).alias("n_only_archive"))
    none = F.lit(0).cast("bigint")
    return compared.unionByName(archive.join(days, day, "left_anti").groupBy(*day).agg(
        none.alias("n_equal"), none.alias("n_different"), none.alias("n_only_stored"), F.count(F.lit(1)).alias("n_only_archive")))
