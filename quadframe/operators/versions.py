"""Version directories: listing, choosing the newest, promoting and retaining.

Version names come from two places: the directories mirrored for each
dataset group (``dataset_versions``) and the entries of remote index pages
(see ``quadframe.sources.listings``). Choosing a version is a top-1 per page
or per group, done with ``max_by`` over a sort key so that no group's
entries are ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.functions.text import capture
from quadframe.sources.listings import all_entries, listing_pages

DATED_VERSION = r"^\d{8}$"
GROUP = ("dataset", "group")

# Sort orders of version names.
ALPHABETICAL = "alphabetical"
NUMERICAL = "numerical"
DATETIME = "datetime"
DOTTED = "version"

# Date forms a dated version name may take.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd")


def list_versions(dataset_versions: DataFrame) -> DataFrame:
    """``YYYYMMDD`` versions of each group with their 1-based rank in text order."""
    rows = dataset_versions.filter(F.col("version").rlike(DATED_VERSION)).select(*GROUP, "version").distinct()
    seq = F.row_number().over(Window.partitionBy(*GROUP).orderBy("version"))
    return rows.select(*GROUP, "version", seq.cast("int").alias("seq"))


def newest_pending_version(dataset_versions: DataFrame) -> DataFrame:
    """Per group: the newest dated version if it is strictly after the one marked latest."""
    rows = dataset_versions.filter(F.col("version").rlike(DATED_VERSION))
    per_group = rows.groupBy(*GROUP).agg(
        F.max("version").alias("version"),
        F.max(F.when(F.col("is_latest"), F.col("version"))).alias("latest"),
    )
    return per_group.filter(
        F.col("latest").isNull() | (F.col("version") > F.col("latest"))
    ).select(*GROUP, "version")


def retention_plan(dataset_versions: DataFrame, preserve: int = 5) -> DataFrame:
    """Keep the newest ``preserve`` dated versions of each group (all when ``preserve`` <= 0)."""
    rows = dataset_versions.filter(F.col("version").rlike(DATED_VERSION)).select(*GROUP, "version")
    newer = F.dense_rank().over(Window.partitionBy(*GROUP).orderBy(F.desc("version"))) - 1
    keep = F.lit(True) if preserve <= 0 else (newer < preserve)
    return rows.select(*GROUP, "version", keep.alias("keep"))


def capture_versions(dataset_versions: DataFrame, pattern: str = r"^(\d{4})-(\d{2})-(\d{2})$",
                     groups: Sequence[int] = (1, 2, 3), template: str = "%s%s%s") -> DataFrame:
    """Rewrite version names through a regex capture and a template; misses give no row."""
    value = capture(F.col("version"), pattern, groups, template)
    return dataset_versions.select(*GROUP, "version", value.alias("value")).filter(F.col("value").isNotNull())


def dotted_key(text: Column) -> Column:
    """Digit runs of ``text`` as integers, trailing zeros removed (so 1.2.0 equals 1.2)."""
    numbers = F.transform(F.regexp_extract_all(text, F.lit(r"(\d+)"), 1), lambda x: x.try_cast("decimal(38,0)"))
    reversed_trimmed = F.aggregate(
        F.reverse(numbers),
        F.array().cast("array<decimal(38,0)>"),
        lambda acc, x: F.when((F.size(acc) == 0) & (x == 0), acc).otherwise(F.array_append(acc, x)),
    )
    return F.reverse(reversed_trimmed)


def sort_key(value: Column, sort: str) -> Column:
    """The comparable key of a captured version; null drops the entry."""
    if sort == ALPHABETICAL:
        return value
    if sort == NUMERICAL:
        return value.try_cast("decimal(38,0)")
    if sort == DATETIME:
        return F.coalesce(*[
            F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}$" if "-" in f else r"^\d{8}$"), F.try_to_timestamp(value, F.lit(f)))
            for f in DATE_FORMATS
        ]).cast("date")
    if sort == DOTTED:
        return dotted_key(value)
    raise ValueError(f"unknown sort order {sort!r}")


def resolve_version(entries: DataFrame, pages: DataFrame, pattern: str, sort: str = ALPHABETICAL,
                    order: str = "desc", entry_type: str | None = "directory", groups: Sequence[int] = (1,),
                    template: str = "%s") -> DataFrame:
    """One version per fetched page: the best candidate entry by ``sort`` and ``order``.

    Candidates are entries of ``entry_type`` (any type when ``None``) whose
    base name matches ``pattern``; the capture of ``groups`` through
    ``template`` is the version. ``desc`` picks the greatest key, ``asc`` the
    smallest; ties go to the entry listed first. Pages without a candidate
    get nulls.
    """
    cands = entries if entry_type is None else entries.filter(F.col("type") == entry_type)
    value = capture(F.col("basename"), pattern, groups, template)
    cands = cands.select("url", "fetched_at", "pos", "basename", value.alias("version"))
    cands = cands.withColumn("key", sort_key(F.col("version"), sort)).filter(
        F.col("version").isNotNull() & F.col("key").isNotNull()
    )
    if order == "desc":
        best = F.max_by(F.struct("version", "basename"), F.struct(F.col("key"), -F.col("pos")))
    else:
        best = F.min_by(F.struct("version", "basename"), F.struct(F.col("key"), F.col("pos")))
    chosen = cands.groupBy("url", "fetched_at").agg(best.alias("best"))
    return pages.join(chosen, ["url", "fetched_at"], "left").select(
        "url", "fetched_at", F.col("best.version").alias("version"), F.col("best.basename").alias("basename")
    )


def resolve_listing_versions(remote_listings: DataFrame, pattern: str, sort: str,
                             entry_type: str | None = "directory", order: str = "desc") -> DataFrame:
    """:func:`resolve_version` over the entries of every fetched index page."""
    return resolve_version(all_entries(remote_listings), listing_pages(remote_listings), pattern, sort, order,
                           entry_type)
