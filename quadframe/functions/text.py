"""Column expressions on text: captures, placeholders and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadframe.functions.terms import interleave

PLACEHOLDER_RE = r"%\{([^}]+)\}"


def capture(text: Column, pattern: str, groups=(0,), template: str = "%s") -> Column:
    """Regex capture of ``text``: one group as is, several put through ``template``.

    A miss or a blank result is null, so callers drop the row.
    """
    found = text.rlike(pattern)
    values = [F.regexp_extract(text, pattern, g) for g in groups]
    value = values[0] if len(values) == 1 else F.format_string(template, *values)
    return F.when(found & (F.trim(value) != ""), value)


def interpolate(template: Column, params: Column) -> Column:
    """Fill ``%{name}`` from an ``array<struct<name, value>>``; the first entry of a name wins.

    Placeholders without a parameter stay as written; a null template stays null.
    """
    pieces = F.split(template, PLACEHOLDER_RE, -1)
    names = F.regexp_extract_all(template, F.lit(PLACEHOLDER_RE), 1)

    def fill(name):
        hits = F.filter(F.coalesce(params, F.array().cast("array<struct<name:string,value:string>>")),
                        lambda p: p["name"] == name)
        return F.when(F.size(hits) > 0, F.coalesce(hits[0]["value"], F.lit(""))).otherwise(
            F.concat(F.lit("%{"), name, F.lit("}"))
        )

    return F.when(template.isNotNull(), interleave(pieces, F.transform(names, fill)))


def readable_duration(seconds: Column) -> Column:
    """'2.5s' up to 60 seconds (three decimals at most), else '[Nd ]HHh MMm SSs'."""
    rounded = F.round(seconds, 3).cast("decimal(38,3)").cast("string")
    short = F.regexp_replace(F.regexp_replace(rounded, "0+$", ""), r"\.$", ".0")
    t = F.floor(seconds).cast("bigint")
    days = F.floor(t / 86400).cast("bigint")
    clock = F.format_string("%02dh %02dm %02ds", F.pmod(F.floor(t / 3600), F.lit(24)).cast("int"),
                            F.pmod(F.floor(t / 60), F.lit(60)).cast("int"), F.pmod(t, F.lit(60)).cast("int"))
    long = F.concat(F.when(t >= 86400, F.concat(days.cast("string"), F.lit("d "))).otherwise(F.lit("")), clock)
    return F.when(seconds <= 60, F.concat(short, F.lit("s"))).otherwise(long)


def readable_duration_micros(micros: Column) -> Column:
    """:func:`readable_duration` of a whole number of microseconds, rounded exactly.

    Up to 60 seconds: seconds rounded to three decimals, halves away from
    zero, with at least one decimal ('2.5s', '3.0s'). Longer: whole seconds
    as '[Nd ]HHh MMm SSs'.
    """
    sign = F.when(micros < 0, F.lit(-1)).otherwise(F.lit(1))
    millis = sign * F.floor((F.abs(micros) + 500) / 1000).cast("bigint")
    text = (millis.cast("decimal(38,0)") / F.lit(1000).cast("decimal(38,0)")).cast("decimal(38,3)").cast("string")
    short = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ".0")
    t = F.floor(micros / 1_000_000).cast("bigint")
    clock = F.format_string(
        "%02dh %02dm %02ds",
        F.pmod(F.floor(t / 3600), F.lit(24)).cast("int"),
        F.pmod(F.floor(t / 60), F.lit(60)).cast("int"),
        F.pmod(t, F.lit(60)).cast("int"),
    )
    days = F.when(t >= 86400, F.concat(F.floor(t / 86400).cast("bigint").cast("string"), F.lit("d "))).otherwise("")
    return F.when(micros <= 60_000_000, F.concat(short, F.lit("s"))).otherwise(F.concat(days, clock))


def utc_format(ts: Column, pattern: str) -> Column:
    """Render a timestamp with ``pattern`` as UTC wall-clock time, whatever the session time zone.

    ``date_format`` renders in the session time zone; shifting the instant by
    that zone's offset first makes the rendered fields those of UTC.
    """
    session_tz = F.current_timezone()
    return F.date_format(F.to_utc_timestamp(ts, session_tz), pattern)
