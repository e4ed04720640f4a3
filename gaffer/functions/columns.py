"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of a season in gameweeks.
SEASON_GAMEWEEKS = 38

# A whole number as typed into the form: optional sign, ASCII digits only.
_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"

# RFC 3339 date-time text: date, 'T', time, optional fraction, then 'Z' or an offset.
_RFC3339 = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"
_RFC3339_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def team_label(name: Column | str) -> Column:
    """Team name as shown in the standings: upper-cased with full Unicode case mapping."""
    return F.upper(_col(name))


def manager_label(first: Column | str, last: Column | str) -> Column:
    """First name, one space and the first character of the last name, upper-cased.

    ``concat`` (not ``concat_ws``) keeps the trailing space of an empty last
    name and lets a null propagate.
    """
    return F.upper(F.concat(_col(first), F.lit(" "), F.substring(_col(last), 1, 1)))


def rounded_mean(total: Column | str, n: Column | str) -> Column:
    """Exact decimal mean rounded half away from zero to 3 places, as decimal(20,3).

    The division happens on decimals, so 1/22 gives 0.045 and -1/16 gives -0.063.
    """
    q = _col(total).cast("decimal(20,0)") / _col(n).cast("decimal(20,0)")
    return F.round(q, 3).cast("decimal(20,3)")


def parse_manager_id(text: Column | str) -> Column:
    """Strict text-to-bigint: a sign and ASCII digits only, within 64 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def parse_instant(text: Column | str) -> Column:
    """RFC 3339 text to a timestamp; anything else, or null, gives null."""
    t = _col(text)
    return F.when(t.rlike(_RFC3339), F.try_to_timestamp(F.upper(t), F.lit(_RFC3339_PATTERN)))


def gameweek_spine(horizon: Column | str) -> Column:
    """Array of gameweeks 1..horizon; empty when the horizon is below 1 or null.

    ``sequence(1, 0)`` would count down to ``[1, 0]``, hence the guard.
    """
    h = _col(horizon)
    return F.when(h >= 1, F.sequence(F.lit(1), h.cast("int"))).otherwise(F.array().cast("array<int>"))


def request_path(kind: str, **keys: Column | str) -> Column:
    """Request path of one API document, numbers in plain decimal."""
    m = keys.get("manager_id")
    g = keys.get("gameweek")
    lg = keys.get("league_id")
    if kind == "entry":
        return F.concat(F.lit("/api/entry/"), _col(m).cast("string"), F.lit("/history"))
    if kind == "picks":
        return F.concat(F.lit("/api/entry/"), _col(m).cast("string"), F.lit("/event/"), _col(g).cast("string"))
    if kind == "live":
        return F.concat(F.lit("/api/event/"), _col(g).cast("string"), F.lit("/live"))
    if kind == "fixtures":
        return F.concat(F.lit("/api/fixtures?event="), _col(g).cast("string"))
    if kind == "league":
        return F.concat(F.lit("/api/league/"), _col(lg).cast("string"), F.lit("/details"))
    raise ValueError(f"unknown document kind {kind!r}")


def num(v: Column, path: str) -> Column:
    """A whole number from a JSON variant; missing, null or not a number gives 0."""
    return F.coalesce(F.try_variant_get(v, path, "bigint"), F.lit(0).cast("bigint"))


def text(v: Column, path: str) -> Column:
    """Text from a JSON variant, exactly as sent; missing or null gives ''."""
    return F.coalesce(F.try_variant_get(v, path, "string"), F.lit(""))


def flag(v: Column, path: str) -> Column:
    """A boolean from a JSON variant; missing or null gives false."""
    return F.coalesce(F.try_variant_get(v, path, "boolean"), F.lit(False))


def opt_num(v: Column, path: str, type_: str = "bigint") -> Column:
    """A number from a JSON variant, null when missing."""
    return F.try_variant_get(v, path, type_)
