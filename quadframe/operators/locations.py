"""Fetch locations filled with the versions that index pages offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.functions.text import PLACEHOLDER_RE, interpolate
from quadframe.session import checked_broadcast, materialize
from quadframe.sources.listings import all_entries

PARAMS = "array<struct<name:string,value:string>>"


def number_key(digits: Column) -> Column:
    """Orders runs of digits of any length as integers: by length without leading zeros, then as text."""
    plain = F.regexp_replace(digits, "^0+", "")
    return F.struct(F.length(plain).alias("n"), plain.alias("text"))


def order_key(value: Column, sort: Column) -> Column:
    """What orders a value by ``sort``; null where that order does not take the value.

    ``numerical`` takes whole numbers, ``version`` anything with digits (as
    the list of its numbers without trailing zeros), any other order all.
    """
    numbers = F.transform(F.regexp_extract_all(value, F.lit("([0-9]+)"), 1), number_key)
    length = F.array_max(F.transform(numbers, lambda x, at: F.when(x["n"] > 0, at + 1).otherwise(0)))
    return (
        F.when(sort == "numerical", F.when(value.rlike(r"\A[0-9]+\z"), F.array(number_key(value))))
        .when(sort == "version", F.when(F.size(numbers) > 0, F.slice(numbers, 1, length)))
        .otherwise(F.array(F.struct(F.lit(0).alias("n"), value.alias("text"))))
    )


def parameter_values(fetch_parameters: DataFrame, remote_listings: DataFrame) -> DataFrame:
    """``(dataset, name, value)`` of every parameter, from the page fetched last; null where nothing matches."""
    wanted = checked_broadcast(fetch_parameters.dropDuplicates(["dataset", "name"]))
    pages = remote_listings.join(wanted.select("url"), "url", "left_semi")
    newest = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    entries = all_entries(pages.join(newest, ["url", "fetched_at"], "left_semi")).withColumnRenamed("type", "entry_type")

    found = entries.join(wanted, "url").where("type is null or type = entry_type").where("basename rlike match")
    valued = found.withColumn("value", F.expr("regexp_extract(basename, match, cast(coalesce(capture, 0) as int))")).where("value != ''")
    keyed = valued.withColumn("key", order_key(F.col("value"), F.coalesce("sort", F.lit("")))).where("key is not null")
    chosen = keyed.groupBy("dataset", "name").agg(
        F.max_by("value", F.struct("key", -F.col("pos"))).alias("greatest"), F.min_by("value", F.struct("key", "pos")).alias("smallest")
    )
    value = F.when(F.col("order") == "desc", F.col("greatest")).otherwise(F.col("smallest"))
    return wanted.join(chosen, ["dataset", "name"], "left").select("dataset", "name", value.alias("value"))


def resolve_locations(fetch_locations: DataFrame, fetch_parameters: DataFrame, remote_listings: DataFrame) -> DataFrame:
    """Every location with its placeholders filled, from values looked up on index pages or its own parameters.

    A value found on a page goes before a location's own parameter of that
    name. Where a parameter of the dataset has no value, or a placeholder has
    none, ``status`` is 'error', the group stays as written and the other
    columns are null; else it is 'resolved'. Repeated rows stay.
    """
    values = materialize(parameter_values(fetch_parameters, remote_listings).groupBy("dataset").agg(
        F.collect_list(F.struct("name", "value")).alias("looked_up"), F.bool_and(F.col("value").isNotNull()).alias("complete")
    ))
    rows = fetch_locations.join(checked_broadcast(values), "dataset", "left").withColumn(
        "known", F.concat(F.coalesce("looked_up", F.array().cast(PARAMS)), F.coalesce("params", F.array().cast(PARAMS)))
    )
    known = F.col("known")
    single, several = ("group", "output"), ("url", "include", "exclude")
    texts = F.concat(F.array(*single), *[F.coalesce(name, F.array().cast("array<string>")) for name in several])
    names = F.flatten(F.transform(texts, lambda x: F.regexp_extract_all(F.coalesce(x, F.lit("")), F.lit(PLACEHOLDER_RE), 1)))
    value_of = lambda name: F.try_element_at(F.filter(known, lambda x: x["name"] == name), F.lit(1))["value"]
    good = F.coalesce("complete", F.lit(True)) & F.forall(names, lambda name: value_of(name).isNotNull())

    filled = {"output": interpolate(F.col("output"), known)}
    filled |= {name: F.transform(name, lambda x: interpolate(x, known)) for name in several}
    return rows.withColumn("good", good).select(
        "dataset", F.when(F.col("good"), interpolate(F.col("group"), known)).otherwise(F.col("group")).alias("group"),
        *[F.when(F.col("good"), filled[name]).alias(name) for name in ("url", "output", "include", "exclude")],
        F.when(F.col("good"), "resolved").otherwise("error").alias("status"),
    )
