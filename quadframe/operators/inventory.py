"""Dataset inventory: file manifests, change detection, fetch status and storage.

``dataset_files(dataset, group, version, path, size, mtime, md5)`` is the
manifest of every mirrored version; rows equal in (dataset, group, version,
path) are copies. Version directories of interest are named ``YYYYMMDD``.
Every operator is a grouped aggregation or an equi-join keyed by
(dataset, group), so work spreads over groups and files; configuration tables
(fetch locations) are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.functions.globs import is_slashed_regex, pattern_regex, pattern_to_regex
from quadframe.functions.paths import path_parts, strip_compression
from quadframe.functions.text import interpolate, utc_format
from quadframe.session import checked_broadcast

DATED_VERSION = r"^\d{8}$"
GROUP = ("dataset", "group")
VERSION_KEY = ("dataset", "group", "version")
FILE_KEY = ("dataset", "group", "version", "path")

# Extensions of RDF documents that are converted to N-Triples.
CONVERTIBLE_EXTENSIONS = (".ttl", ".rdf", ".owl", ".xml", ".trig", ".n3")
# URL schemes a fetch location may use.
FETCH_SCHEMES = ("http://", "https://", "ftp://", "rsync://", "file://")


def unique_files(dataset_files: DataFrame) -> DataFrame:
    """One manifest row per (dataset, group, version, path)."""
    return dataset_files.dropDuplicates(list(FILE_KEY))


def path_parts_table(dataset_files: DataFrame) -> DataFrame:
    """Directory, base name, stem and extension of every distinct path."""
    paths = dataset_files.select("path").distinct()
    parts = path_parts(F.col("path"))
    return paths.select("path", *[parts[k].alias(k) for k in ("dir", "basename", "stem", "ext")])


def pending_conversions(dataset_files: DataFrame) -> DataFrame:
    """RDF documents of each version that have no N-Triples output yet.

    A source ``dir/stem.ext`` is converted when the same version holds
    ``dir/stem.nt.gz`` or ``dir/stem.0.nt.gz``.
    """
    files = unique_files(dataset_files).select(*FILE_KEY)
    parts = path_parts(F.col("path"))
    inner_ext = F.lower(strip_compression(parts["ext"]))
    sources = files.filter(inner_ext.isin(*CONVERTIBLE_EXTENSIONS))
    prefix = F.when(parts["dir"] == "", F.lit("")).otherwise(F.concat(parts["dir"], F.lit("/")))
    outputs = F.array(
        F.concat(prefix, parts["stem"], F.lit(".nt.gz")), F.concat(prefix, parts["stem"], F.lit(".0.nt.gz"))
    )
    candidates = sources.select(*FILE_KEY, F.explode(outputs).alias("output"))
    converted = candidates.join(
        files.select(*VERSION_KEY, F.col("path").alias("output")), [*VERSION_KEY, "output"], "left_semi"
    ).select(*FILE_KEY)
    return sources.join(converted, list(FILE_KEY), "left_anti")


def match_entries(dataset_files: DataFrame, pattern: str = "*.nt.gz") -> DataFrame:
    """Manifest entries whose path matches a glob or ``/regex/[i]`` pattern."""
    return (
        dataset_files.select(*FILE_KEY).distinct()
        .filter(F.col("path").rlike(pattern_to_regex(pattern)))
    )


def _pattern_hits(patterns: Column, path: Column, base: Column, dirs: Column) -> Column:
    """True if any pattern selects the path.

    A pattern ending in '/' names a directory segment; any other glob or
    regex must match the whole path or the base name.
    """
    def hit(p):
        is_dir = p.endswith("/") & ~is_slashed_regex(p)
        regex = pattern_regex(p)
        return F.when(is_dir, F.array_contains(dirs, F.regexp_replace(p, "/$", ""))).otherwise(
            F.regexp_like(path, regex) | F.regexp_like(base, regex)
        )

    return F.coalesce(F.exists(F.coalesce(patterns, F.array().cast("array<string>")), hit), F.lit(False))


def filter_paths(fetch_locations: DataFrame, dataset_files: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Files kept by at least one location of their group; exclude patterns win over include.

    ``max_depth`` (optional) keeps only paths with at most that many folders
    above the file, as a recursive download limited in depth would.
    """
    locations = checked_broadcast(
        fetch_locations.select("dataset", "group", "include", "exclude")
    )
    files = dataset_files.select(*FILE_KEY).distinct()
    if max_depth is not None:
        files = files.filter(F.size(F.split(F.col("path"), "/")) - 1 <= max_depth)
    segs = F.split(F.col("path"), "/")
    dirs = F.slice(segs, 1, F.size(segs) - 1)
    base = F.element_at(segs, -1)
    included = (F.col("include").isNull() | (F.size("include") == 0)) | _pattern_hits(
        F.col("include"), F.col("path"), base, dirs
    )
    excluded = _pattern_hits(F.col("exclude"), F.col("path"), base, dirs)
    return (
        files.join(locations, list(GROUP), "inner")
        .filter(included & ~excluded)
        .select(*FILE_KEY)
        .distinct()
    )


def refresh_due(dataset_versions: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per group: due unless today's version exists or the latest was updated under ``days`` ago."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    today = utc_format(as_of_ts, "yyyyMMdd")
    per_group = dataset_versions.groupBy(*GROUP).agg(
        F.bool_or(F.col("version") == today).alias("has_today"),
        F.max(F.when(F.col("is_latest"), F.col("updated_at"))).alias("updated"),
    )
    recent = F.col("updated").isNotNull() & (
        (F.unix_micros(as_of_ts) - F.unix_micros(F.col("updated"))) < F.lit(days * 86_400_000_000)
    )
    due = ~(F.col("has_today") | F.coalesce(recent, F.lit(False)))
    return per_group.select(*GROUP, due.alias("due"))


def validate_locations(fetch_locations: DataFrame) -> DataFrame:
    """Configuration errors of fetch locations, one row per (dataset, group, rule, url)."""
    loc = fetch_locations
    n_urls = F.coalesce(F.size("url"), F.lit(0))
    recursive = F.coalesce(F.col("recursive"), F.lit(False))
    no_url = F.lit(None).cast("string")

    scheme_ok = F.lit(False)
    for scheme in FETCH_SCHEMES:
        scheme_ok = scheme_ok | F.col("u").startswith(scheme)
    bad_scheme = (
        loc.select(*GROUP, F.explode("url").alias("u"))
        .filter(~F.coalesce(scheme_ok, F.lit(False)))
        .select(*GROUP, F.lit("bad_scheme").alias("rule"), F.col("u").alias("url"))
    )
    multi_output = loc.filter((n_urls > 1) & F.col("output").isNotNull()).select(
        *GROUP, F.lit("multi_url_output").alias("rule"), no_url.alias("url"))
    multi_recursive = loc.filter((n_urls > 1) & recursive).select(
        *GROUP, F.lit("multi_url_recursive").alias("rule"), no_url.alias("url"))
    per_group = Window.partitionBy(*GROUP)
    without_output = (
        loc.withColumn("n_recursive", F.count_if(recursive).over(per_group))
        .filter((F.col("n_recursive") > 1) & recursive & (F.coalesce(F.col("output"), F.lit("")) == ""))
        .select(*GROUP, F.lit("recursive_without_output").alias("rule"), no_url.alias("url"))
    )
    mixed = (
        loc.groupBy("dataset")
        .agg(F.bool_or(F.col("group") == "").alias("ungrouped"), F.bool_or(F.col("group") != "").alias("grouped"))
        .filter(F.col("ungrouped") & F.col("grouped"))
        .select("dataset", F.lit(None).cast("string").alias("group"), F.lit("mixed_groups").alias("rule"),
                no_url.alias("url"))
    )
    return bad_scheme.unionByName(multi_output).unionByName(multi_recursive).unionByName(
        without_output).unionByName(mixed).distinct()


def interpolate_locations(fetch_locations: DataFrame) -> DataFrame:
    """Fill ``%{name}`` placeholders of urls, output and group from each row's parameters."""
    params = F.col("params")
    return fetch_locations.select(
        "dataset",
        interpolate(F.col("group"), params).alias("group"),
        F.transform("url", lambda u: interpolate(u, params)).alias("url"),
        interpolate(F.col("output"), params).alias("output"),
    )


def dated_versions(dataset_versions: DataFrame) -> DataFrame:
    """Distinct ``YYYYMMDD`` versions of each group."""
    return dataset_versions.filter(F.col("version").rlike(DATED_VERSION)).select(*VERSION_KEY).distinct()


def _two_newest(versions: DataFrame, first: bool = False) -> DataFrame:
    """Per group with two or more versions: ``(dataset, group, newest, previous)``.

    With ``first``, groups with one version come too; their ``previous`` is null.
    """
    ranked = versions.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("version")))
    ).filter(F.col("rank") <= 2)
    return ranked.groupBy(*GROUP).agg(
        F.max(F.when(F.col("rank") == 1, F.col("version"))).alias("newest"),
        F.max(F.when(F.col("rank") == 2, F.col("version"))).alias("previous"),
    ).filter(F.col("previous").isNotNull() | F.lit(first))


def sync_plan(dataset_files: DataFrame, dataset_versions: DataFrame, first: bool = False) -> DataFrame:
    """Each file of a group's newest version against the previous one: new, newer, unchanged or deleted.

    With ``first``, all files of a group's only version are new.
    """
    pairs = _two_newest(dated_versions(dataset_versions), first)
    files = unique_files(dataset_files).select(*VERSION_KEY, "path", "mtime")
    remote = files.join(pairs.select(*GROUP, F.col("newest").alias("version")), list(VERSION_KEY)).select(
        *GROUP, "path", F.col("mtime").alias("remote_mtime"))
    local = files.join(pairs.select(*GROUP, F.col("previous").alias("version")), list(VERSION_KEY)).select(
        *GROUP, "path", F.col("mtime").alias("local_mtime"), F.lit(True).alias("in_local"))
    remote = remote.withColumn("in_remote", F.lit(True))
    joined = remote.join(local, [*GROUP, "path"], "full_outer")
    action = (
        F.when(F.col("in_local").isNull(), F.lit("new"))
        .when(F.col("in_remote").isNull(), F.lit("deleted"))
        .when(F.coalesce(F.col("remote_mtime") > F.col("local_mtime"), F.lit(False)), F.lit("newer"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*GROUP, "path", action.alias("action"))


def _manifest_rows(dataset_files: DataFrame) -> DataFrame:
    """Distinct (path, mtime, md5) of each dated version."""
    return (
        dataset_files.filter(F.col("version").rlike(DATED_VERSION))
        .select(*VERSION_KEY, "path", "mtime", "md5").distinct()
    )


def compare_manifests(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Whether each ``(dataset, group, version, previous)`` pair has equal sets of (path, mtime, md5).

    Sets are equal when both have the same number of rows and every row of
    one has a null-safe equal row in the other; the join is keyed by group
    and path, so no version's manifest is gathered in one place.
    """
    counts = rows.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("n"))
    cur = rows.join(pairs, list(VERSION_KEY))
    prev = rows.select(
        *GROUP, F.col("version").alias("previous"), "path",
        F.col("mtime").alias("p_mtime"), F.col("md5").alias("p_md5"),
    )
    matches = (
        cur.join(prev, [*GROUP, "previous", "path"])
        .filter(F.col("mtime").eqNullSafe(F.col("p_mtime")) & F.col("md5").eqNullSafe(F.col("p_md5")))
        .groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("matched"))
    )
    prev_counts = counts.select(*GROUP, F.col("version").alias("previous"), F.col("n").alias("n_prev"))
    return (
        pairs.join(counts, list(VERSION_KEY), "left")
        .join(prev_counts, [*GROUP, "previous"], "left")
        .join(matches, list(VERSION_KEY), "left")
        .select(
            *VERSION_KEY, "previous",
            (
                (F.coalesce("n", F.lit(0)) == F.coalesce("n_prev", F.lit(0)))
                & (F.coalesce("matched", F.lit(0)) == F.coalesce("n", F.lit(0)))
            ).alias("identical"),
        )
    )


def identical_versions(dataset_files: DataFrame) -> DataFrame:
    """For each dated version with a predecessor in the manifest: is its manifest unchanged?"""
    rows = _manifest_rows(dataset_files)
    versions = rows.select(*VERSION_KEY).distinct()
    pairs = versions.withColumn(
        "previous", F.lag("version").over(Window.partitionBy(*GROUP).orderBy("version"))
    ).filter(F.col("previous").isNotNull())
    return compare_manifests(rows, pairs)


def status_rollup(step_results: DataFrame) -> DataFrame:
    """Status per group and per dataset from the step results."""
    s = F.col("status")
    groups = step_results.groupBy(*GROUP).agg(
        F.bool_or(s == "skipped").alias("any_skipped"),
        F.bool_and(s == "success").alias("all_success"),
        F.bool_and(s.isin("failure", "error")).alias("all_failed"),
    )
    datasets = step_results.groupBy("dataset").agg(dataset_status(s).alias("dataset_status"))
    group_status = (
        F.when(F.col("any_skipped"), F.lit("skipped"))
        .when(F.col("all_success"), F.lit("success"))
        .when(F.col("all_failed"), F.lit("failure"))
        .otherwise(F.lit("warning"))
    )
    return groups.join(datasets, "dataset").select(*GROUP, group_status.alias("group_status"), "dataset_status")


def dataset_status(status: Column) -> Column:
    """Aggregate: 'Success', 'Failure' or 'Check required' over a dataset's step statuses."""
    return (
        F.when(F.bool_and(status.isin("success", "skipped")), F.lit("Success"))
        .when(F.bool_and(status.isin("failure", "error")), F.lit("Failure"))
        .otherwise(F.lit("Check required"))
    )


def storage_usage(dataset_files: DataFrame) -> DataFrame:
    """Logical bytes and file count stored per dataset, over every version."""
    return unique_files(dataset_files).groupBy("dataset").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("files"),
    )


def promotion_decision(dataset_versions: DataFrame, dataset_files: DataFrame, step_results: DataFrame) -> DataFrame:
    """Whether each group's newest version may become latest: failure, empty, identical or promote."""
    versions = dataset_versions.filter(F.col("version").rlike(DATED_VERSION))
    groups = versions.groupBy(*GROUP).agg(
        F.max("version").alias("version"),
        F.max(F.when(F.col("is_latest"), F.col("version"))).alias("old"),
    ).filter(F.col("old").isNull() | (F.col("old") != F.col("version")))

    failed = (
        step_results.withColumn("version", utc_format(F.col("finished_at"), "yyyyMMdd"))
        .groupBy(*VERSION_KEY).agg(F.bool_or(F.col("status").isin("failure", "error")).alias("failed"))
    )
    present = dataset_files.select(*VERSION_KEY).distinct().withColumn("has_files", F.lit(True))
    rows = _manifest_rows(dataset_files)
    pairs = groups.filter(F.col("old").isNotNull()).select(*VERSION_KEY, F.col("old").alias("previous"))
    same = compare_manifests(rows, pairs).select(*VERSION_KEY, "identical")
    decision = (
        F.when(F.coalesce("failed", F.lit(False)), F.lit("failure"))
        .when(F.col("has_files").isNull(), F.lit("empty"))
        .when(F.col("old").isNotNull() & F.coalesce("identical", F.lit(False)), F.lit("identical"))
        .otherwise(F.lit("promote"))
    )
    return (
        groups.join(failed, list(VERSION_KEY), "left")
        .join(present, list(VERSION_KEY), "left")
        .join(same, list(VERSION_KEY), "left")
        .select(*GROUP, "version", decision.alias("decision"))
    )


def fetch_report(step_results: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """Per dataset: overall fetch status, number of groups and stored bytes."""
    status = step_results.groupBy("dataset").agg(dataset_status(F.col("status")).alias("status"))
    groups = (
        step_results.select("dataset", "group").unionByName(dataset_files.select("dataset", "group"))
        .groupBy("dataset").agg(F.count_distinct("group").alias("groups"))
    )
    sizes = unique_files(dataset_files).groupBy("dataset").agg(F.sum("size").alias("bytes"))
    return (
        groups.join(status, "dataset", "left").join(sizes, "dataset", "left")
        .select("dataset", "status", F.col("groups").cast("bigint"),
                F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))
    )
