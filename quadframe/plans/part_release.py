"""Releases of a large table that write only the parts that changed since the release before.

A part is every row with one value of a column, such as the quads of a
dataset. Its fingerprint does not depend on the order of rows, so a part that
was loaded again with the same content counts as unchanged. Parts are written
below ``<root>/_parts/<table>``, outside any release; a release holds a list
that names the folder of each of its parts, and the same folder can be on the
lists of many releases. No folder is changed or removed once it is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.plans.release import ReleaseStep, current_manifest, publish_release
from quadframe.session import checked_broadcast, materialize

LIST_SCHEMA = "part_id string, part string, rows bigint, fingerprint string, written string"


def part_id(part: str) -> Column:
    """A folder name for the value of the column ``part``; null and the empty string get different ones."""
    return F.md5(F.to_json(F.struct(F.col(part).alias("part"))))


def fingerprints(rows: DataFrame, part: str) -> DataFrame:
    """``(part_id, part, rows, fingerprint)`` of every part, whatever the order of its rows.

    A fingerprint is made of two sums of row hashes that start from
    different seeds, so repeated rows count and different contents agree
    with a probability of about 2 to the power of -128. Names and types of
    the columns are part of it. Sums are built before the shuffle, so a part
    with most of the rows costs no task more than others.
    """
    # Hashes pass over nulls, so whether a value is null is hashed as well.
    cells = [F.col(f"`{name}`") for name in sorted(rows.columns)]
    layout = ", ".join(sorted(f"{name} {kind}" for name, kind in rows.dtypes))
    total = lambda seed: F.sum(F.xxhash64(F.lit(f"{seed} {layout}"), *cells, *map(F.isnull, cells)).cast("decimal(28,0)")).cast("string")
    return rows.groupBy(part_id(part).alias("part_id"), F.col(part).cast("string").alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.concat_ws(" ", total(0), total(1)).alias("fingerprint")
    )


def released_parts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parts of table ``name`` in the current release; none if it has no such table."""
    manifest = current_manifest(spark, root)
    listed = manifest.where(F.col("name") == f"{name}_parts").first() if manifest is not None else None
    return spark.read.parquet(listed.path) if listed else spark.createDataFrame([], LIST_SCHEMA)


def read_released(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of table ``name`` in the current release; only folders on its list are opened."""
    base = f"{root.rstrip('/')}/_parts/{name}"
    listed = released_parts(spark, root, name).select("written", "part_id").collect()
    if not listed:
        return spark.createDataFrame([], schema)
    folders = [f"{base}/written={row.written}/part_id={row.part_id}" for row in listed]
    columns = spark.createDataFrame([], schema).columns
    return spark.read.schema(f"{schema}, written string, part_id string").option("basePath", base).parquet(*folders).select(columns)


def publish_parts(
    rows: DataFrame, root: str, release: str, name: str, part: str, tables: Mapping[str, DataFrame] | None = None,
    steps: Sequence[tuple[str, ReleaseStep]] = (), now: dt.datetime | None = None,
) -> DataFrame:
    """Publish ``rows`` as table ``name`` of a release, writing only parts that the current release lacks.

    ``rows`` is read once for the fingerprints and once more for the parts
    that changed, so it should be a stored table. Parts are few, as datasets
    are, and hold no column of type map. ``tables``, ``steps`` and ``now``
    are those of ``publish_release``; if a step fails, the release before
    stays current.

    Returns ``(part, rows, status)`` with one row per part: 'kept' where the
    earlier files are used again, 'written', or 'removed' with 0 rows where
    the new release has no such part.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    before = released_parts(spark, root, name)
    earlier = before.select("part_id", "rows", "fingerprint", F.col("written").alias("held"))
    found = materialize(fingerprints(rows, part).join(earlier, ["part_id", "rows", "fingerprint"], "left"))
    changed = found.where("held is null").select("part_id")
    written = uuid.uuid4().hex[:16]
    if not changed.isEmpty():
        new = rows.withColumn("part_id", part_id(part)).join(checked_broadcast(changed), "part_id", "left_semi")
        # Rebalancing splits a large part over several files and tasks.
        new.hint("rebalance", "part_id").write.mode("errorifexists").partitionBy("part_id").parquet(f"{root}/_parts/{name}/written={written}")
    listed = found.select("part_id", "part", "rows", "fingerprint", F.coalesce("held", F.lit(written)).alias("written"))
    publish_release(spark, {f"{name}_parts": listed.coalesce(1), **(tables or {})}, root, release, steps, now)

    removed = before.join(found, "part_id", "left_anti").select("part", F.lit(0).cast("bigint").alias("rows"), F.lit("removed").alias("status"))
    return found.select("part", "rows", F.when(F.col("held").isNull(), "written").otherwise("kept").alias("status")).unionByName(removed)
