"""Feature encoders as native Spark column expressions.

Each function maps one raw impression field to its model code. A value the
encoding rules reject yields NULL, so that callers decide whether to keep,
drop or fail such rows (see ``operators.validation``). Everything stays inside
whole-stage code generation: there is no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adresponse.constants import (
    EXCHANGE_OTHER, EXCHANGE_RULES, FULL_SIZES, HEX_DIGITS, NETWORK_ZONES, PRIMARY_MEDIA,
)


def _null_int() -> Column:
    return F.lit(None).cast("int")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def app_or_site_code(c: Column | str) -> Column:
    """'app' -> 1, 'site' -> 2; anything else (case, padding, NULL) -> NULL."""
    c = _col(c)
    return F.when(c == "app", 1).when(c == "site", 2).otherwise(_null_int())


def network_zone_code(c: Column | str, zones: str = NETWORK_ZONES) -> Column:
    """World region of a mobile network from the first digit of its country
    code: '2'..'7' -> 1..6, any other first character -> 0; NULL or '' -> NULL."""
    c = _col(c)
    first = F.substring(c, 1, 1)
    return F.when(c.isNull() | (F.length(c) == 0), _null_int()).otherwise(
        F.position(first, F.lit(zones)).cast("int"))


def network_location_code(c: Column | str) -> Column:
    """NULL network (home connection) -> 2; any network, '' included -> 1."""
    return F.when(_col(c).isNull(), 2).otherwise(1)


def os_code(c: Column | str) -> Column:
    """Case-sensitive: NULL/'Unknown' -> 0, Android -> 1, iOS -> 2, other -> 3."""
    c = _col(c)
    return (F.when(c.isNull() | (c == "Unknown"), 0)
            .when(c.isin("Android", "android"), 1)
            .when(c.isin("iOS", "ios"), 2)
            .otherwise(3))


def exchange_code(c: Column | str, rules=EXCHANGE_RULES, other: int = EXCHANGE_OTHER) -> Column:
    """First fragment contained in the exchange id gives its code; any other
    non-NULL id gives ``other``; NULL -> NULL."""
    c = _col(c)
    expr = F.when(c.isNull(), _null_int())
    for fragment, code in rules:
        expr = expr.when(c.contains(fragment), code)
    return expr.otherwise(other)


def media_code(c: Column | str, primary: str = PRIMARY_MEDIA) -> Column:
    """The primary media id -> 1; everything else, NULL included -> 2."""
    return F.when(_col(c) == primary, 1).otherwise(2)


def bid_floor_value(c: Column | str) -> Column:
    """Missing bid floor -> 0.0; other values unchanged."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def publisher_code(c: Column | str, digits: str = HEX_DIGITS) -> Column:
    """Lower-case hex value of the first character plus one ('0' -> 1 ..
    'f' -> 16); upper case, other characters, '' and NULL -> NULL."""
    c = _col(c)
    pos = F.position(F.substring(c, 1, 1), F.lit(digits)).cast("int")
    return F.when(c.isNull() | (F.length(c) == 0) | (pos == 0), _null_int()).otherwise(pos)


def size_code(c: Column | str, full_sizes=FULL_SIZES) -> Column:
    """Slot shape: NULL or not two elements -> 0; a listed full size -> 1;
    wider than high -> 2; else 3. Two elements with a NULL -> NULL."""
    c = _col(c)
    w, h = F.get(c, 0), F.get(c, 1)
    is_full = F.lit(False)
    for fw, fh in full_sizes:
        is_full = is_full | ((w == fw) & (h == fh))
    return (F.when(c.isNull() | (F.size(c) != 2), 0)
            .when(w.isNull() | h.isNull(), _null_int())
            .when(is_full, 1)
            .when(w > h, 2)
            .otherwise(3))


def city_code(c: Column | str) -> Column:
    """Not geolocated (NULL) -> 1; any city, '' included -> 2."""
    return F.when(_col(c).isNull(), 1).otherwise(2)


def type_code(c: Column | str, corrected: bool = False) -> Column:
    """Placement type as exact text: NULL/'null' -> 0, '0'..'3' -> 1..4,
    anything else -> 5. ``corrected`` puts 'CLICK' with '0' in class 1, as the
    encoding is documented; by default it falls into class 5."""
    c = _col(c)
    expr = F.when(c.isNull() | (c == "null"), 0)
    if corrected:
        expr = expr.when(c.isin("0", "CLICK"), 1)
    else:
        expr = expr.when(c == "0", 1)
    return expr.when(c == "1", 2).when(c == "2", 3).when(c == "3", 4).otherwise(5)


def label_value(c: Column | str) -> Column:
    """Boolean click label -> 1.0 / 0.0; NULL stays NULL."""
    return _col(c).cast("double")


def decode_flag(c: Column | str) -> Column:
    """0.0 -> false, 1.0 -> true, any other value -> NULL."""
    c = _col(c)
    return F.when(c == 0.0, F.lit(False)).when(c == 1.0, F.lit(True)).otherwise(
        F.lit(None).cast("boolean"))
