"""Ready-to-run queries over a folder of the standard Parquet tables.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and
returns the query's DataFrame with default parameters. They are the
entry points for scheduled runs and the command line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.operators import dumps, inventory, joins, links, loads, locations, profile, quads as q, releases, scope, versions, void
from quadframe.operators.loads import newest_snapshot
from quadframe.plans import convert, export, fetch, load_run, loading, promotion, relation_counts, release, reload, statistics_run
from quadframe.session import materialize, run_dir, staged_table, work_dir
from quadframe.sources import listings, ntriples
from quadframe.streaming import incremental, ingest
from quadframe.tables import read_table, stream_table, table_version

# Reference time of scheduled runs: statistics dates, freshness checks.
AS_OF = dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)
# When a fetch run's promotions take effect.
PROMOTED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_ENDPOINT = "primary"
VOID_NS = void.DEFAULT_NS
# Dated versions kept per dataset group.
RETAIN_VERSIONS = 5
# Directory under which each dataset has its own folder.
DATASETS_ROOT = "/data/datasets"
# Dataset from which an endpoint-wide fetch resumes in scheduled runs.
RESUME_FROM = "muke2"
DEFAULT_PREDICATES = ("http://www.w3.org/1999/02/22-rdf-syntax-ns#type", "http://vocab.example.org/core#inScheme")


def _quads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quads")


# Quad selection and merging

def distinct_quads(spark, root):
    return q.distinct_quads(_quads(spark, root))


def select_quads(spark, root):
    return q.select_quads(_quads(spark, root), None, DEFAULT_PREDICATES)


def type_statements(spark, root):
    return q.type_statements(_quads(spark, root))


def literal_statements(spark, root):
    return q.literal_statements(_quads(spark, root))


def subject_class_statements(spark, root):
    return joins.subject_class_statements(_quads(spark, root))


def typed_edges(spark, root):
    return joins.typed_edges(_quads(spark, root))


# Profiling

def graph_list(spark, root):
    return profile.graph_list(_quads(spark, root))


def graph_classes(spark, root):
    return profile.graph_classes(_quads(spark, root))


def class_links(spark, root):
    return profile.class_links(_quads(spark, root))


def datatype_links(spark, root):
    return profile.datatype_links(_quads(spark, root))


def triple_count(spark, root):
    return profile.triple_count(_quads(spark, root))


def distinct_subjects(spark, root):
    return profile.distinct_subjects(_quads(spark, root))


def distinct_objects(spark, root):
    return profile.distinct_objects(_quads(spark, root))


def class_counts(spark, root):
    return profile.class_counts(_quads(spark, root))


def predicate_counts(spark, root):
    return profile.predicate_counts(_quads(spark, root))


def class_relation_counts(spark, root):
    return profile.class_relation_counts(_quads(spark, root))


def datatype_relation_counts(spark, root):
    return profile.datatype_relation_counts(_quads(spark, root))


def untyped_literal_counts(spark, root):
    return profile.untyped_literal_counts(_quads(spark, root))


def graph_profile(spark, root):
    return profile.graph_profile(_quads(spark, root))


def approx_graph_totals(spark, root):
    return profile.approx_graph_totals(_quads(spark, root))


def union_graph_totals(spark, root):
    return profile.union_graph_totals(_quads(spark, root))


def union_class_relation_counts(spark, root):
    return profile.union_class_relation_counts(_quads(spark, root))


# Ownership, scope and statistics

def graph_owner(spark, root):
    return scope.graph_owner(_quads(spark, root), read_table(spark, root, "graph_map"))


def shared_graphs(spark, root):
    return scope.shared_graphs(read_table(spark, root, "graph_map"))


def profile_scope(spark, root):
    return scope.profile_scope(read_table(spark, root, "endpoint_datasets"), read_table(spark, root, "graph_map"),
                               DEFAULT_ENDPOINT)


def dataset_statistics(spark, root):
    return scope.dataset_statistics(_quads(spark, root), read_table(spark, root, "graph_map"), AS_OF.date())


def union_dataset_statistics(spark, root):
    return scope.union_dataset_statistics(_quads(spark, root), AS_OF.date(), DEFAULT_ENDPOINT)


def dataset_vocabulary(spark, root):
    return scope.dataset_vocabulary(_quads(spark, root), read_table(spark, root, "graph_map"))


def dataset_links(spark, root):
    return links.dataset_links(_quads(spark, root), read_table(spark, root, "graph_map"))


def dataset_overlap(spark, root):
    summaries = links.dataset_summaries(_quads(spark, root), read_table(spark, root, "graph_map"))
    return links.dataset_overlap(staged_table(spark, work_dir(spark, "dataset_summaries"), lambda: summaries))


def merge_resources(spark, root):
    quads = _quads(spark, root)
    same = materialize(links.same_resources(quads))
    links.merged_quads(quads, same).write.parquet(work_dir(spark, "merged_quads"))
    return same


def void_node_ids(spark, root):
    return void.void_node_ids(_quads(spark, root), VOID_NS)


def void_description(spark, root):
    return void.void_description(profile.graph_profile(_quads(spark, root)), AS_OF, VOID_NS)


def union_void_description(spark, root):
    return void.void_description(profile.union_graph_profile(_quads(spark, root)), AS_OF, VOID_NS,
                                 union_name=DEFAULT_ENDPOINT)


# Parsing N-Triples lines

def parse_ntriples(spark, root):
    return ntriples.parse_ntriples(read_table(spark, root, "nt_lines"))


def ntriples_errors(spark, root):
    return ntriples.ntriples_errors(read_table(spark, root, "nt_lines"))


# Load planning

def assign_graphs(spark, root):
    return loads.assign_file_graphs(read_table(spark, root, "nt_lines"), read_table(spark, root, "graph_map"))


def unmatched_patterns(spark, root):
    return loads.unmatched_patterns(read_table(spark, root, "nt_lines"), read_table(spark, root, "graph_map"))


def load_manifest(spark, root):
    return loads.load_manifest(read_table(spark, root, "nt_lines"), read_table(spark, root, "graph_map"))


def load_dry_run(spark, root):
    return loads.load_dry_run(read_table(spark, root, "nt_lines"), read_table(spark, root, "graph_map"))


def load_summary(spark, root):
    return loads.load_dry_run_totals(load_dry_run(spark, root))


def pending_datasets(spark, root):
    return loads.pending_datasets(read_table(spark, root, "endpoint_datasets"),
                                  read_table(spark, root, "load_manifests"), DEFAULT_ENDPOINT)


def load_errors(spark, root):
    return loads.load_errors(read_table(spark, root, "load_log"))


def retry_failed_loads(spark, root):
    cleared = loads.retry_failed_loads(read_table(spark, root, "load_log"))
    return loads.write_load_log(cleared, work_dir(spark, "load_log"))


def load_durations(spark, root):
    return loads.load_durations(read_table(spark, root, "load_log"))


def graph_map_resolve(spark, root):
    return loads.graph_map_resolve(read_table(spark, root, "graph_map"), DATASETS_ROOT)


def setup_reuse_plan(spark, root):
    return loads.setup_reuse_plan(read_table(spark, root, "load_manifests"))


def resume_fetch(spark, root):
    return loads.resume_fetch(read_table(spark, root, "endpoint_datasets"), DEFAULT_ENDPOINT, RESUME_FROM)


# Inventory of mirrored versions

def path_parts(spark, root):
    return inventory.path_parts_table(read_table(spark, root, "dataset_files"))


def pending_conversions(spark, root):
    return inventory.pending_conversions(read_table(spark, root, "dataset_files"))


def match_entries(spark, root):
    return inventory.match_entries(read_table(spark, root, "dataset_files"), "*.nt.gz")


def filter_paths(spark, root):
    return inventory.filter_paths(read_table(spark, root, "fetch_locations"), read_table(spark, root, "dataset_files"))


def refresh_due(spark, root):
    return inventory.refresh_due(read_table(spark, root, "dataset_versions"), AS_OF)


def validate_locations(spark, root):
    return inventory.validate_locations(read_table(spark, root, "fetch_locations"))


def interpolate_locations(spark, root):
    return inventory.interpolate_locations(read_table(spark, root, "fetch_locations"))


def resolve_locations(spark, root):
    return locations.resolve_locations(read_table(spark, root, "fetch_locations"), read_table(spark, root, "fetch_parameters"),
                                       read_table(spark, root, "remote_listings"))


def sync_plan(spark, root):
    return inventory.sync_plan(read_table(spark, root, "dataset_files"), read_table(spark, root, "dataset_versions"))


def identical_versions(spark, root):
    return inventory.identical_versions(read_table(spark, root, "dataset_files"))


def status_rollup(spark, root):
    return inventory.status_rollup(read_table(spark, root, "step_results"))


def storage_usage(spark, root):
    return inventory.storage_usage(read_table(spark, root, "dataset_files"))


def promotion_decision(spark, root):
    return inventory.promotion_decision(read_table(spark, root, "dataset_versions"),
                                        read_table(spark, root, "dataset_files"), read_table(spark, root, "step_results"))


def record_promotions(spark, root):
    tables = [read_table(spark, root, name) for name in ("dataset_versions", "dataset_files", "step_results")]
    return promotion.record_promotions(*tables, work_dir(spark, "record_promotions"), PROMOTED_AT, RETAIN_VERSIONS)


def fetch_report(spark, root):
    return inventory.fetch_report(read_table(spark, root, "step_results"), read_table(spark, root, "dataset_files"))


# Versions and remote listings

def index_entries(spark, root):
    return listings.index_entries(read_table(spark, root, "remote_listings"))


def listing_entries(spark, root):
    return listings.listing_entries(read_table(spark, root, "remote_listings"))


def resolve_version_alphabetical(spark, root):
    return versions.resolve_listing_versions(read_table(spark, root, "remote_listings"), r"^(\d{8})$",
                                             versions.ALPHABETICAL)


def resolve_version_numerical(spark, root):
    return versions.resolve_listing_versions(read_table(spark, root, "remote_listings"), r"^(\d{1,4})$",
                                             versions.NUMERICAL)


def resolve_version_datetime(spark, root):
    return versions.resolve_listing_versions(read_table(spark, root, "remote_listings"), r"^(\d{4}-?\d{2}-?\d{2})",
                                             versions.DATETIME, entry_type=None)


def resolve_version_dotted(spark, root):
    return versions.resolve_listing_versions(read_table(spark, root, "remote_listings"),
                                             r"^v?(\d+(?:\.\d+)+(?:-[0-9A-Za-z]+)?)$", versions.DOTTED)


def capture_versions(spark, root):
    return versions.capture_versions(read_table(spark, root, "dataset_versions"))


def list_versions(spark, root):
    return versions.list_versions(read_table(spark, root, "dataset_versions"))


def newest_pending_version(spark, root):
    return versions.newest_pending_version(read_table(spark, root, "dataset_versions"))


def retention_plan(spark, root):
    return versions.retention_plan(read_table(spark, root, "dataset_versions"), RETAIN_VERSIONS)


# Releases, serialisation and files straight to profiles

def statistics_diff(spark, root):
    return releases.statistics_diff(read_table(spark, root, "release_stats"))


def ntriples_serialize(spark, root):
    return export.ntriples_serialize(_quads(spark, root))


def export_ntriples(spark, root):
    return export.export_ntriples(_quads(spark, root), work_dir(spark, "export_ntriples"))


def profile_ntriples_files(spark, root):
    # The relation counts deduplicate on the quad key themselves; no earlier dedup is needed.
    quads = loading.quads_from_lines(read_table(spark, root, "nt_lines"), read_table(spark, root, "graph_map"))
    return profile.class_relation_counts(quads)


# Endpoint runs that write their results

def profile_endpoint(spark, root):
    dest = run_dir(spark, "profile_endpoint", *(table_version(spark, root, x) for x in ("quads", "graph_map", "endpoint_datasets")), DEFAULT_ENDPOINT, AS_OF.isoformat())
    return statistics_run.profile_endpoint(
        _quads(spark, root), read_table(spark, root, "graph_map"), read_table(spark, root, "endpoint_datasets"),
        dest, AS_OF, DEFAULT_ENDPOINT, VOID_NS,
    )


def load_endpoint(spark, root):
    run = run_dir(spark, "load_endpoint", *(table_version(spark, root, x) for x in ("nt_lines", "graph_map", "endpoint_datasets", "load_manifests")), DEFAULT_ENDPOINT, AS_OF.isoformat())
    return load_run.load_endpoint(
        read_table(spark, root, "nt_lines"), read_table(spark, root, "graph_map"),
        read_table(spark, root, "endpoint_datasets"), read_table(spark, root, "load_manifests"),
        run, f"{run}/quads", AS_OF, DEFAULT_ENDPOINT,
    )


def _dump_tables(spark, root):
    return [read_table(spark, root, name) for name in ("dump_lines", "graph_map", "endpoint_datasets")]


def load_endpoint_rerun(spark, root):
    run = work_dir(spark, "load_endpoint_rerun")
    return reload.load_twice(*_dump_tables(spark, root), read_table(spark, root, "dump_manifests"), run, f"{run}/quads", AS_OF, DEFAULT_ENDPOINT)


def reload_endpoint(spark, root):
    run = work_dir(spark, "reload_endpoint")
    return reload.reload_endpoint(*_dump_tables(spark, root), read_table(spark, root, "dump_manifests"), run, f"{run}/quads", AS_OF, DEFAULT_ENDPOINT)


def build_release(spark, root):
    return reload.build_release(*_dump_tables(spark, root), read_table(spark, root, "release_stats"), work_dir(spark, "build_release"), AS_OF, DEFAULT_ENDPOINT)


def republish_endpoint(spark, root):
    return reload.republish_endpoint(
        _quads(spark, root), *_dump_tables(spark, root), read_table(spark, root, "dump_manifests"), work_dir(spark, "republish_endpoint"), AS_OF, DEFAULT_ENDPOINT)


def dump_delta(spark, root):
    return dumps.dump_delta(read_table(spark, root, "dump_lines"))


def compare_dumps(spark, root):
    return dumps.compare_dumps(read_table(spark, root, "dump_lines"))


def update_relation_counts(spark, root):
    lines, graph_map = read_table(spark, root, "dump_lines"), read_table(spark, root, "graph_map").where("pattern is not null and graph is not null")
    before, after = (loading.quads_from_lines(dumps.version_lines(lines, current), graph_map) for current in (False, True))
    table = work_dir(spark, "relation_counts")
    before = relation_counts.store_counts(before, table)
    return relation_counts.update_counts(before, after, table)


def convert_dataset(spark, root):
    return convert.convert_dataset(read_table(spark, root, "nt_lines"), read_table(spark, root, "graph_map"),
                                   work_dir(spark, "convert_dataset"))


# Streaming

def ingest_stream(spark, root):
    run = work_dir(spark, "ingest_stream")
    lines = stream_table(spark, root, "nt_lines", ingest.LINE_SCHEMA)
    return ingest.ingest_stream(lines, read_table(spark, root, "graph_map"), f"{run}/quads", f"{run}/errors",
                                f"{run}/checkpoint")


def incremental_profile(spark, root):
    quads = stream_table(spark, root, "quads", incremental.QUAD_SCHEMA)
    return incremental.incremental_profile(quads, work_dir(spark, "incremental_profile"))


def fetch_plan(spark, root):
    return fetch.fetch_run(read_table(spark, root, "fetch_locations"), read_table(spark, root, "dataset_versions"),
                           read_table(spark, root, "dataset_files"), read_table(spark, root, "step_results"),
                           AS_OF, RETAIN_VERSIONS)


# Releases and user steps

def _drop_hidden(df, context):
    """Post-fetch step: leave out files whose name starts with a dot or an underscore."""
    return df.filter(~F.regexp_extract("path", r"([^/]*)$", 1).rlike(r"^[._]"))


def _stamp_release(df, context):
    """Post-fetch step: label every row with the release it belongs to."""
    return df.withColumn("release", F.lit(context["release"]))


def _require_checksums(df, context):
    """Post-fetch step: refuse a manifest in which a file has no checksum."""
    missing = df.filter(F.col("md5").isNull()).limit(1).count()
    if missing:
        raise ValueError("a file has no checksum")
    return df


POST_FETCH_STEPS = (("drop_hidden", _drop_hidden), ("stamp_release", _stamp_release),
                    ("require_checksums", _require_checksums))


def apply_steps(spark, root):
    context = {"release": AS_OF.strftime("%Y%m%d")}
    _, outcomes = release.apply_steps(read_table(spark, root, "dataset_files"), POST_FETCH_STEPS, context)
    return outcomes


def _check_manifest(spark, context):
    """Release step: every table listed in the manifest must be readable with its row count."""
    manifest = spark.read.parquet(context["manifest"]).collect()
    for row in manifest:
        if spark.read.parquet(row.path).count() != row.rows:
            raise ValueError(f"table {row.name} does not match its manifest")


def publish_release(spark, root):
    name = AS_OF.strftime("%Y%m%d")
    stats = read_table(spark, root, "release_stats")
    newest = stats.agg(F.max("release").alias("release"))
    tables = {
        "quads": _quads(spark, root).dropDuplicates(),
        "statistics": stats.join(newest, "release", "left_semi").dropDuplicates(["dataset", "release"]),
        "load_manifest": newest_snapshot(read_table(spark, root, "load_manifests"), DEFAULT_ENDPOINT),
    }
    return release.publish_release(spark, tables, work_dir(spark, "publish_release"), name,
                                   (("check_manifest", _check_manifest),), now=AS_OF,
                                   partition_by={"quads": ["dataset"]})
