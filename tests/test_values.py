from decimal import Decimal

from pyspark.sql import functions as F

from fuelwatch.functions import values as V


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


def test_price_text_rules(spark):
    cases = {
        "1,479": ("ok", Decimal("1.479")),
        " 1,479\t": ("ok", Decimal("1.479")),
        " 1,479 ": ("ok", Decimal("1.479")),
        "1,4785": ("ok", Decimal("1.479")),
        "1,4775": ("ok", Decimal("1.478")),
        "1.5": ("ok", Decimal("1.500")),
        "": ("blank", None),
        "\t": ("blank", None),
        "   ": ("blank", None),
        "n/a": ("garbage", None),
        "1.234,5": ("garbage", None),
        "-1,5": ("garbage", None),
        "1e3": ("garbage", None),
        "1,": ("garbage", None),
    }
    for raw, (status, price) in cases.items():
        assert _one(spark, V.price_status, raw, "string") == status, raw
        assert _one(spark, V.parse_price, raw, "string") == price, raw
    assert _one(spark, V.price_status, None, "string") is None


def test_coordinates(spark):
    assert _one(spark, V.parse_coord, "39,211417", "string") == 39.211417
    assert _one(spark, V.parse_coord, " -1,5 ", "string") == -1.5
    assert _one(spark, V.parse_coord, "+2.25", "string") == 2.25
    assert _one(spark, V.parse_coord, "", "string") is None
    assert _one(spark, V.parse_coord, "abc", "string") is None
    assert _one(spark, V.coord_is_bad, "abc", "string") is True
    assert _one(spark, V.coord_is_bad, " ", "string") is False
    assert _one(spark, V.coord_is_bad, None, "string") is False


def test_per_litre_rounds_half_to_even(spark):
    cases = {1542.5: "1.542", 1543.5: "1.544", 1542.51: "1.543", 0.0: "0.000",
             1542.4999: "1.542", 951.0: "0.951", -3.5: "-0.004"}
    for value, expected in cases.items():
        assert _one(spark, V.per_litre, value, "double") == Decimal(expected), value


def test_exact_mean_avoids_double_rounding(spark):
    rows = [(Decimal("1.501"),)] * 5750 + [(Decimal("1.500"),)] * 5751
    df = spark.createDataFrame(rows, "p decimal(10,3)")
    assert df.agg(V.exact_mean(F.col("p")).alias("m")).first().m == Decimal("1.500")


def test_tax_share(spark):
    df = spark.createDataFrame(
        [(Decimal("1.542"), Decimal("0.951")), (Decimal("0"), Decimal("0.5")),
         (Decimal("1.0"), None), (Decimal("1.0"), Decimal("1.2"))],
        "a decimal(10,3), b decimal(10,3)")
    got = [r.s for r in df.select(V.tax_share(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [Decimal("0.383"), None, None, Decimal("-0.200")]
