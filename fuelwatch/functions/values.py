"""Column expressions that turn raw feed and workbook text into typed values.

All of them are native Spark expressions, so they run inside whole-stage
code generation rather than in Python workers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): ASCII controls and space, NEL,
# no-break space, ogham space, the en/em-width spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces.
_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_BLANK = f"^{_SPACE}*$"
# A feed price: ASCII digits with an optional decimal comma or point part,
# possibly surrounded by white space.
_PRICE_PADDED = f"^{_SPACE}*([0-9]+(?:[,.][0-9]+)?){_SPACE}*$"
# A feed coordinate: optional sign, digits, optional decimal comma or point part.
_COORD_PADDED = f"^{_SPACE}*([+-]?[0-9]+(?:[,.][0-9]+)?){_SPACE}*$"
# Blank or well formed, in one match: what a loadable field may hold. The
# stored type has seven integer digits, so a price that rounds up to 10,000,000 doesn't fit.
_TOO_LARGE = "0*9{7}[,.]999[5-9]"
_PRICE_OR_BLANK = f"^{_SPACE}*((?!{_TOO_LARGE})0*[0-9]{{1,7}}([,.][0-9]+)?)?{_SPACE}*$"
_COORD_OR_BLANK = f"^{_SPACE}*([+-]?[0-9]+([,.][0-9]+)?)?{_SPACE}*$"

_MILLI = Decimal("0.001")


def price_status(raw: Column) -> Column:
    """'blank', 'ok' or 'garbage' for a raw price string; null for a null field."""
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(raw.rlike(_BLANK), F.lit("blank"))
            .when(raw.rlike(_PRICE_PADDED), F.lit("ok"))
            .otherwise(F.lit("garbage")))


def price_is_garbage(raw: Column) -> Column:
    """True for a price that is neither blank nor well formed and storable (one regex match)."""
    return raw.isNotNull() & ~raw.rlike(_PRICE_OR_BLANK)


def _number_text(raw: Column, padded: str) -> Column:
    """The number inside surrounding white space, decimal comma read as a point; '' if none."""
    return F.translate(F.regexp_extract(raw, padded, 1), ",", ".")


def parse_price(raw: Column) -> Column:
    """Price in EUR rounded to 3 decimals half away from zero; null unless well formed."""
    text = _number_text(raw, _PRICE_PADDED)
    return F.when(text != "", text.try_cast("decimal(10,3)"))


def coord_is_bad(raw: Column) -> Column:
    """True for a coordinate that is neither blank nor a number."""
    return raw.isNotNull() & ~raw.rlike(_COORD_OR_BLANK)


def parse_coord(raw: Column) -> Column:
    """Coordinate as the nearest double; null when blank, absent or malformed."""
    text = _number_text(raw, _COORD_PADDED)
    return F.when(text != "", text.cast("double"))


def per_litre(per_thousand: Column) -> Column:
    """EUR per 1000 l to EUR per litre, 3 decimals, half to even.

    The double is first widened to an exact decimal. A tie (a value ending in
    exactly .5 per 1000 l) is representable in binary, and a double just below
    or above a tie stays on its side, so the result equals the one computed on
    the shortest decimal text of the value. A price too large for the stored
    type becomes null.
    """
    exact = per_thousand.try_cast("decimal(28,15)") * F.lit(_MILLI)
    return F.bround(exact, 3).try_cast("decimal(10,3)")


def exact_mean(price: Column) -> Column:
    """Mean of a decimal(10,3) column, exact, rounded half away from zero to 3 places.

    ``avg`` on decimals rounds its intermediate result, which can move a
    mean across a rounding boundary in large groups; sum / count keeps 21
    fractional digits, far more than any tie needs.
    """
    return F.round(F.sum(price) / F.count(price), 3).cast("decimal(10,3)")


def tax_share(price: Column, pre_tax: Column) -> Column:
    """(price - pre_tax) / price to 3 places; null for a zero price or no pre-tax price."""
    share = (price - pre_tax) / F.nullif(price, F.lit(0))
    return F.round(share, 3).cast("decimal(15,3)")
