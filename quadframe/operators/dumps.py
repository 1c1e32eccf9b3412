"""What changed between two dumps of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.operators.blank_nodes import blank_groups
from quadframe.session import checked_broadcast, materialize
from quadframe.sources.ntriples import parse_ntriples, scope_blank_nodes
from quadframe.vocab import OBJECT_TERM

CURRENT = "latest"
# The first folder below the dataset's own that names a version.
VERSION_RE = r"^[^/]*/(?:[^/]*/)*?(latest|[0-9]{8})/"


def dump_versions(dump_lines: DataFrame) -> DataFrame:
    """``(file, dataset, current)`` of every file of a dataset's current dump or of its newest dated one.

    Paths start with the dataset and hold a version folder: ``latest`` or
    ``YYYYMMDD``. Files of other versions, or of none, are left out.
    """
    files = dump_lines.select("file").distinct().select(
        "file", F.substring_index("file", "/", 1).alias("dataset"), F.regexp_extract("file", VERSION_RE, 1).alias("version")
    ).where("version != ''")
    previous = files.where(F.col("version") != CURRENT).groupBy("dataset").agg(F.max("version").alias("previous"))
    compared = files.join(previous, "dataset", "left").where((F.col("version") == CURRENT) | (F.col("version") == F.col("previous")))
    return compared.select("file", "dataset", (F.col("version") == CURRENT).alias("current"))


def version_lines(dump_lines: DataFrame, current: bool) -> DataFrame:
    """Lines of all current dumps, or of all newest dated ones, with the version folder of every path read as ``latest``."""
    files = dump_versions(dump_lines).where(F.col("current") == current).select("file")
    renamed = F.regexp_replace("file", r"^([^/]*/(?:[^/]*/)*?)(?:latest|[0-9]{8})/", f"$1{CURRENT}/")
    return dump_lines.join(checked_broadcast(files), "file", "left_semi").withColumn("file", renamed)


def dump_delta(dump_lines: DataFrame) -> DataFrame:
    """Triples that each dataset gained or lost between its newest dated dump and its current one.

    ``dump_lines`` is any ``(file, line_no, line)`` frame with paths as in
    ``dump_versions``. A dump is the set of triples of all its files; graph terms and invalid
    lines are ignored. Triples with a blank node are left out, as labels mean
    nothing outside their file. A dataset with one dump only has gained or
    lost all of it. One grouped aggregation compares all datasets at once.
    """
    sides = checked_broadcast(dump_versions(dump_lines))
    triples = parse_ntriples(dump_lines.join(sides.select("file"), "file", "left_semi"))
    named = triples.where((F.col("o_kind") != "bnode") & ~F.col("s").startswith("_:")).join(sides, "file")
    found = named.groupBy("dataset", "s", "p", *OBJECT_TERM).agg(
        F.bool_or("current").alias("in_new"), F.bool_or(~F.col("current")).alias("in_old")
    )
    return found.where("in_new != in_old").select(
        "dataset", F.when(F.col("in_new"), "added").otherwise("removed").alias("change"),
        "s", "p", "o", "o_kind", "o_datatype", "o_lang",
    )


def compare_dumps(dump_lines: DataFrame) -> DataFrame:
    """Whether each dataset's current dump says the same as its newest dated one, whatever its blank nodes are called.

    ``triples_added`` and ``triples_removed`` count triples without blank
    nodes. Triples that share blank nodes are compared as groups: equal
    groups of both dumps are paired, and ``groups_added`` and
    ``groups_removed`` count those left over. ``identical`` says that all
    four are 0. One row per dataset with a file of either dump.
    """
    sides = materialize(dump_versions(dump_lines))
    placed = checked_broadcast(sides)
    triples = parse_ntriples(dump_lines.join(placed.select("file"), "file", "left_semi"))
    triples = materialize(scope_blank_nodes(triples, "file").join(placed, "file").select("file", "dataset", "current", "s", "p", *OBJECT_TERM).distinct())
    blank = (F.col("o_kind") == "bnode") | F.col("s").startswith("_:")
    named = triples.where(~blank).groupBy("dataset", "s", "p", *OBJECT_TERM).agg(F.bool_or("current").alias("new"), F.bool_or(~F.col("current")).alias("old"))
    changed = named.groupBy("dataset").agg(F.count_if(F.expr("new and not old")).alias("triples_added"), F.count_if(F.expr("old and not new")).alias("triples_removed"))

    tied = triples.where(blank)
    ends = F.explode(F.array(F.when(F.col("s").startswith("_:"), F.col("s")), F.when(F.col("o_kind") == "bnode", F.col("o"))))
    owners = tied.select("dataset", "current", ends.alias("node")).distinct()
    forms = blank_groups(tied.select("s", "p", *OBJECT_TERM)).join(owners, "node")
    surplus = forms.groupBy("dataset", "form").agg(F.sum(F.when(F.col("current"), 1).otherwise(-1)).alias("n"))
    groups = surplus.groupBy("dataset").agg(F.sum(F.greatest("n", F.lit(0))).alias("groups_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("groups_removed"))

    counts = ["triples_added", "triples_removed", "groups_added", "groups_removed"]
    rows = sides.select("dataset").distinct().join(changed, "dataset", "left").join(groups, "dataset", "left").fillna(0, counts)
    return rows.select("dataset", *[F.col(name).cast("bigint").alias(name) for name in counts], (F.greatest(*counts) == 0).alias("identical"))
