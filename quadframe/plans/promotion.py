"""The end of a fetch run: which new versions become the latest, and what the table of versions is then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.operators.inventory import GROUP, VERSION_KEY, promotion_decision, unique_files
from quadframe.operators.versions import retention_plan
from quadframe.session import materialize, staged_table

# A step takes the files of all versions about to be promoted and returns the versions that failed it.
PromotionStep = Callable[[DataFrame], DataFrame]


def failed_steps(files: DataFrame, steps: Sequence[tuple[str, PromotionStep]]) -> DataFrame:
    """``(dataset, group, version, step)`` of every step that a version failed; one that raises fails them all."""
    outcomes = files.select(*VERSION_KEY, F.lit("").alias("step")).limit(0)
    for name, step in steps:
        try:
            failed = materialize(step(files).select(*VERSION_KEY).distinct())
        except Exception:  # a user step may raise anything; no version has passed it then
            failed = files.select(*VERSION_KEY).distinct()
        outcomes = outcomes.unionByName(failed.withColumn("step", F.lit(name)))
    return outcomes


def record_promotions(dataset_versions: DataFrame, dataset_files: DataFrame, step_results: DataFrame, run: str, as_of: dt.datetime,
                      preserve: int = 5, steps: Sequence[tuple[str, PromotionStep]] = ()) -> DataFrame:
    """Promote each group's newest version if it may become the latest, and return the versions that remain.

    A promoted version is the latest from ``as_of`` on, and its group keeps
    the newest ``preserve`` dated versions. A version without files, or equal
    to the latest, is removed. A group whose run or step failed stays as it
    is. Only rows are removed: files of versions no longer named can be
    deleted once nothing reads them.

    Written below ``run``: ``failed_steps``, ``manifest`` (the files of every
    promoted version with its update time) and ``versions`` (the result).
    """
    run, spark = run.rstrip("/"), dataset_versions.sparkSession
    decided = materialize(promotion_decision(dataset_versions, dataset_files, step_results))
    files = unique_files(dataset_files).join(decided.where("decision = 'promote'"), list(VERSION_KEY), "left_semi")
    failed = staged_table(spark, f"{run}/failed_steps", lambda: failed_steps(files, steps))
    decided = decided.join(failed, list(VERSION_KEY), "left_anti").where("decision in ('promote', 'identical', 'empty')")
    staged_table(spark, f"{run}/manifest", lambda: files.join(decided, list(VERSION_KEY), "left_semi").withColumn("updated_at", F.lit(as_of).cast("timestamp")))

    groups = decided.select(*GROUP, F.col("version").alias("decided"), (F.col("decision") == "promote").alias("promoted"))
    beyond = retention_plan(dataset_versions, preserve).where("not keep").select(*VERSION_KEY, F.lit(True).alias("old")).distinct()
    rows = dataset_versions.dropDuplicates(list(VERSION_KEY)).join(groups, list(GROUP), "left").join(beyond, list(VERSION_KEY), "left")
    promoted, itself = F.coalesce("promoted", F.lit(False)), F.coalesce(F.col("version") == F.col("decided"), F.lit(False))
    removed = F.when(promoted, F.coalesce("old", F.lit(False))).otherwise(itself)
    state = rows.where(~removed).select(
        *VERSION_KEY, F.when(promoted, itself).otherwise(F.col("is_latest")).alias("is_latest"),
        F.when(promoted & itself, F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return staged_table(spark, f"{run}/versions", lambda: state)
