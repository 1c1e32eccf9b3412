"""Published releases: comparing the statistics of the two newest releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Per-dataset counts published with every release.
METRICS = ("total_count", "uniq_subject_count", "uniq_object_count", "class_count", "property_count")


def statistics_diff(release_stats: DataFrame) -> DataFrame:
    """Each metric that changed, appeared or disappeared between the two newest releases.

    A dataset present in both releases gives one row per metric whose values
    differ (null-safe); a dataset in only one of them gives one row per
    metric, marked added or removed.
    """
    rows = release_stats.dropDuplicates(["release", "dataset"])
    # The two newest release names: a top-2 taken per partition and merged, so
    # the ranking window and the broadcast below both hold at most two rows.
    newest_two = rows.select("release").distinct().orderBy(F.desc("release")).limit(2)
    ranked = newest_two.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("release"))))
    tagged = rows.join(F.broadcast(ranked), "release")
    new = tagged.filter(F.col("rank") == 1).select(
        "dataset", F.lit(True).alias("in_new"), *[F.col(m).alias(f"new_{m}") for m in METRICS])
    old = tagged.filter(F.col("rank") == 2).select(
        "dataset", F.lit(True).alias("in_old"), *[F.col(m).alias(f"old_{m}") for m in METRICS])
    both = new.join(old, "dataset", "full_outer")
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"old_{m}").cast("bigint").alias("old"),
                 F.col(f"new_{m}").cast("bigint").alias("new"))
        for m in METRICS
    ])
    long = both.select("dataset", "in_new", "in_old", F.inline(pairs))
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return long.filter(
        F.col("in_old").isNull() | F.col("in_new").isNull() | ~F.col("old").eqNullSafe(F.col("new"))
    ).select(
        "dataset", "metric", "old", "new",
        F.when(change == "changed", F.col("new") - F.col("old")).alias("delta"),
        change.alias("change"),
    )
