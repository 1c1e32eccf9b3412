"""Publishing dated releases and running user-supplied steps.

A release is a folder ``<root>/<release>/`` holding one Parquet table per
published name and a ``_manifest`` table listing them with their row
counts and locations. Parquet has no multi-table commit, so the order is
what makes a release safe to read: every table is written first, then the
manifest, then the release steps run, and only when all of them succeed is
the release appended to the ``<root>/_current`` log, whose latest row names
the current release and its manifest. A failed write or step leaves the
previous release current. Publishing a release name again writes new table
folders beside the earlier ones (nothing is deleted) and a new manifest
that points at them.

Steps are ordinary Python callables. A DataFrame step takes
``(df, context)`` and returns a DataFrame (post-fetch steps that reshape a
table); a release step takes ``(spark, context)`` and returns nothing. The
context holds the release name, its folder and the published tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.session import fresh_path, path_exists

DataFrameStep = Callable[[DataFrame, Mapping[str, str]], DataFrame]
ReleaseStep = Callable[[SparkSession, Mapping[str, str]], None]
STEP_SCHEMA = "position int, step string, status string, message string"


def apply_steps(df: DataFrame, steps: Sequence[tuple[str, DataFrameStep]],
                context: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Apply named steps in order; stop at the first that fails.

    Returns the frame after the last successful step, and one outcome row
    per step: 'success', 'failure' (with the error) or 'skipped' (after a
    failure). All columns of a step's result are computed, so that a failing
    step fails here and not later.
    """
    spark = df.sparkSession
    rows, current, failed = [], df, False
    for pos, (name, step) in enumerate(steps, start=1):
        if failed:
            rows.append((pos, name, "skipped", None))
            continue
        try:
            out = step(current, context)
            out.write.format("noop").mode("overwrite").save()
            current = out
            rows.append((pos, name, "success", None))
        except Exception as exc:  # a user step may raise anything; its outcome is reported
            failed = True
            rows.append((pos, name, "failure", str(exc) or type(exc).__name__))
    return current, spark.createDataFrame(rows, STEP_SCHEMA)


def current_release(spark: SparkSession, root: str) -> str | None:
    """The current release of ``root``: the latest entry of its release log."""
    log = f"{root.rstrip('/')}/_current"
    if not path_exists(spark, log):
        return None
    row = spark.read.parquet(log).orderBy(F.desc("published_at"), F.desc("release")).select("release").first()
    return row.release if row else None


def current_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest ``(release, name, rows, path)`` of the current release."""
    log = f"{root.rstrip('/')}/_current"
    if not path_exists(spark, log):
        return None
    row = spark.read.parquet(log).orderBy(F.desc("published_at"), F.desc("release")).first()
    return spark.read.parquet(row.manifest) if row else None


def publish_release(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, release: str,
                    steps: Sequence[tuple[str, ReleaseStep]] = (), now: dt.datetime | None = None,
                    partition_by: Mapping[str, Sequence[str]] | None = None,
                    present: Mapping[str, tuple[str, int]] | None = None) -> DataFrame:
    """Write ``tables`` as release ``release`` under ``root``, run ``steps``, then make it current.

    ``present`` names tables that were written before, with their path and
    number of rows; they become part of the release where they are.

    Returns one row per table and per step: ``(kind, name, rows, status,
    message, current)`` where ``current`` is the release current afterwards.
    """
    root = root.rstrip("/")
    folder = f"{root}/{release}"
    partition_by = partition_by or {}
    written = {}
    for name, df in tables.items():
        target = fresh_path(spark, f"{folder}/{name}")
        writer = df.write.mode("errorifexists")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(target)
        written[name] = target
    counts = [(name, spark.read.parquet(path).count()) for name, path in written.items()]
    for name, (path, n) in (present or {}).items():
        written[name] = path
        counts.append((name, n))
    manifest = spark.createDataFrame(
        [(release, name, n, written[name]) for name, n in counts],
        "release string, name string, rows bigint, path string",
    )
    manifest_path = fresh_path(spark, f"{folder}/_manifest")
    manifest.coalesce(1).write.mode("errorifexists").parquet(manifest_path)

    context = {"release": release, "folder": folder, "root": root, "tables": ",".join(tables),
               "manifest": manifest_path}
    outcomes, failed = [], False
    for name, step in steps:
        if failed:
            outcomes.append((name, "skipped", None))
            continue
        try:
            step(spark, context)
            outcomes.append((name, "success", None))
        except Exception as exc:  # a user step may raise anything; the release then stays unpublished
            failed = True
            outcomes.append((name, "failure", str(exc) or type(exc).__name__))
    if not failed:
        when = now or dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(release, when, manifest_path)],
                              "release string, published_at timestamp, manifest string").write.mode(
            "append").parquet(f"{root}/_current")
    current = current_release(spark, root)
    rows = [("table", name, n, "written", None, current) for name, n in counts]
    rows += [("step", name, None, status, message, current) for name, status, message in outcomes]
    return spark.createDataFrame(
        rows, "kind string, name string, rows bigint, status string, message string, current string")


def publish_statistics(spark: SparkSession, statistics: DataFrame, root: str, release: str,
                       now: dt.datetime | None = None) -> str:
    """Add a statistics table to an existing release and make that release current again.

    Statistics alone never create a release: if ``release`` has no manifest
    under ``root`` this raises. Returns the path the statistics were written to.
    """
    root = root.rstrip("/")
    log = f"{root}/_current"
    entries = spark.read.parquet(log).filter(F.col("release") == release) if path_exists(spark, log) else None
    latest = entries.orderBy(F.desc("published_at")).first() if entries is not None else None
    if latest is None:
        raise ValueError(f"release {release!r} has not been published under {root}")
    target = fresh_path(spark, f"{root}/{release}/statistics")
    statistics.write.mode("errorifexists").parquet(target)
    rows = spark.read.parquet(target).count()
    old = spark.read.parquet(latest.manifest).filter(F.col("name") != "statistics")
    added = spark.createDataFrame([(release, "statistics", rows, target)], "release string, name string, rows bigint, path string")
    manifest_path = fresh_path(spark, f"{root}/{release}/_manifest")
    old.unionByName(added).coalesce(1).write.mode("errorifexists").parquet(manifest_path)
    when = now or dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(release, when, manifest_path)],
                          "release string, published_at timestamp, manifest string").write.mode(
        "append").parquet(log)
    return target
