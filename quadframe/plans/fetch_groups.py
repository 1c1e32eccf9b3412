"""Fetching dataset groups: from the versions on index pages to files, manifests and decisions.

A run fills each group's locations with the versions found on index pages,
and mirrors the newest version of every group that is due: only files that
the locations' patterns select, and only those that changed since the version
before; a first version is fetched whole. It then reads the mirrored folders
back, compares their manifests, expands the archives of versions that changed
and decides which versions may become the latest. Versions beyond the number to
preserve are named, not deleted.

Each step is a committed table below the run's folder (``files``,
``manifest``, ``extracted``, ``groups``), so a run that was stopped goes on where it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.operators.inventory import (
    FILE_KEY, GROUP, VERSION_KEY, _two_newest, compare_manifests, dated_versions, filter_paths, refresh_due, unique_files,
)
from quadframe.operators.locations import resolve_locations
from quadframe.operators.versions import retention_plan
from quadframe.plans.fetch import mirror_files, version_dir
from quadframe.session import materialize, staged_table
from quadframe.sources.files import extract_archives, file_manifest


def folder_manifest(versions: DataFrame, root: str) -> DataFrame:
    """Path, size, time and checksum of every file that is below ``root`` for ``versions (dataset, group, version)``."""
    folders = versions.withColumn("root", version_dir(root, F.col("dataset"), F.col("group"), F.col("version")))
    found = file_manifest(versions.sparkSession, folders.select("root"))
    return found.join(folders, "root").select(*FILE_KEY, "size", "mtime", "md5", "error")


def fetch_groups(fetch_locations: DataFrame, fetch_parameters: DataFrame, remote_listings: DataFrame, dataset_versions: DataFrame,
                 dataset_files: DataFrame, remote_root: str, local_root: str, run: str, as_of: dt.datetime, preserve: int = 5) -> DataFrame:
    """Fetch every group that is due and return one row per group.

    ``status`` is 'unresolved' (a location has a placeholder without value),
    'skipped' (not due), 'current' (no dated version to fetch) or
    'fetched'. Fetched groups have the counts of ``downloaded``, ``reused``,
    ``deleted`` and ``failed`` files, and a ``decision``: 'failure' (a file or
    an archive failed), 'empty',
    'identical' (to the version before) or 'promote'. ``pruned`` lists the
    versions beyond the newest ``preserve``.
    """
    spark, run = dataset_files.sparkSession, run.rstrip("/")
    resolved = resolve_locations(fetch_locations, fetch_parameters, remote_listings)
    located = materialize(resolved.withColumn("group", F.coalesce("group", F.lit(""))))
    groups = located.groupBy(*GROUP).agg(F.bool_and(F.col("status") == "resolved").alias("resolved"))
    groups = materialize(groups.join(refresh_due(dataset_versions, as_of), list(GROUP), "left").withColumn("due", F.coalesce("due", F.lit(True))))

    wanted = located.join(groups.filter("resolved and due"), list(GROUP), "left_semi")
    files = materialize(unique_files(dataset_files).join(filter_paths(wanted, dataset_files), list(FILE_KEY), "left_semi"))
    placed = staged_table(spark, f"{run}/files", lambda: mirror_files(files, remote_root, local_root, first=True))

    pairs = _two_newest(dated_versions(files), first=True).withColumnRenamed("newest", "version")
    versions = pairs.select(*VERSION_KEY).unionByName(pairs.select(*GROUP, F.col("previous").alias("version")).where("version is not null"))
    manifest = staged_table(spark, f"{run}/manifest", lambda: folder_manifest(versions, local_root))
    same = compare_manifests(manifest.join(files, list(FILE_KEY), "left_semi"), pairs).select(*GROUP, "identical")

    count = lambda status: F.count_if(F.col("status") == status).alias(status)
    counts = placed.groupBy(*VERSION_KEY).agg(*map(count, ("downloaded", "reused", "deleted", "failed")))
    decision = (
        F.when(F.col("failed") > 0, "failure").when(F.col("downloaded") + F.col("reused") == 0, "empty")
        .when(F.col("identical"), "identical").when(F.col("version").isNotNull(), "promote")
    )
    decided = materialize(counts.join(same, list(GROUP), "left").withColumn("decision", decision))

    changed = placed.filter("status in ('downloaded', 'reused')").join(decided.filter("decision = 'promote'"), list(VERSION_KEY), "left_semi")
    archive = F.concat_ws("/", "dataset", F.nullif("group", F.lit("")), "version", "path")
    listing = changed.select(*GROUP, F.lit(local_root).alias("root"), archive.alias("path"), F.lit("file").alias("type"))
    extracted = staged_table(spark, f"{run}/extracted", lambda: extract_archives(spark, local_root, local_root, listing))
    broken = extracted.filter("status in ('failure', 'rejected')").withColumnRenamed("archive", "path")
    broken = listing.join(broken, "path", "left_semi").select(*GROUP, F.lit("failure").alias("broken")).distinct()

    status = F.when(~F.col("resolved"), "unresolved").when(~F.col("due"), "skipped").when(F.col("version").isNull(), "current").otherwise("fetched")
    old = retention_plan(dataset_versions, preserve).filter("not keep").groupBy(*GROUP).agg(F.sort_array(F.collect_set("version")).alias("pruned"))
    report = groups.join(decided, list(GROUP), "left").join(broken, list(GROUP), "left").join(old, list(GROUP), "left").select(
        *GROUP, status.alias("status"), "version", "downloaded", "reused", "deleted", "failed", F.coalesce("broken", "decision").alias("decision"),
        F.coalesce("pruned", F.array().cast("array<string>")).alias("pruned"),
    )
    return staged_table(spark, f"{run}/groups", lambda: report)
