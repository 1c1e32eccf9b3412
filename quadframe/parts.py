"""Tables whose parts are replaced as a whole, so that readers see all of a replacement or none of it.

A part is every row with one value of a column: the quads of a dataset, the
counts of a graph. A replacement is written to a folder of its own. A new
list then names, for every part of the table, the folder that holds it, and
the newest complete list is what the table holds. A write that stops before
its list is complete therefore changes nothing, a part replaced by no rows is
empty, and no file is ever deleted or written twice. Folders that no recent
list names (``folders_in_use``) can be removed when no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.session import checked_broadcast, committed

FOLDER = "load"
LISTS = "_lists"


def _lists(spark: SparkSession, table: str) -> list[str]:
    """The numbers of all lists begun at ``table``, ascending."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{LISTS}/*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(x.getPath().getName()) for x in found or [])


def current_parts(spark: SparkSession, table: str) -> DataFrame:
    """``(part, load)`` of the newest complete list; empty before the first."""
    for number in reversed(_lists(spark, table)):
        if committed(spark, f"{table}/{LISTS}/{number}"):
            return spark.read.parquet(f"{table}/{LISTS}/{number}")
    return spark.createDataFrame([], f"part string, {FOLDER} string")


def folders_in_use(spark: SparkSession, table: str) -> list[str]:
    """Folders that the newest complete list names."""
    return sorted(f"{table}/{FOLDER}={row[0]}" for row in current_parts(spark, table).select(FOLDER).distinct().collect())


def read_parts(spark: SparkSession, table: str, schema: str, part: str, own_folders: bool = False) -> DataFrame:
    """What the table holds now.

    With ``own_folders`` (as in ``replace_parts``) replaced parts are pruned
    before any file is read; the parts then have to be few, as datasets are.
    """
    table = table.rstrip("/")
    parts = current_parts(spark, table)
    folders = folders_in_use(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {FOLDER} string").option("basePath", table).parquet(*folders)
    if own_folders:
        held = [f"{row[FOLDER]}/{row.part}" for row in parts.collect()]
        kept = rows.where(F.concat(FOLDER, F.lit("/"), part).isin(held))
    else:
        kept = rows.join(checked_broadcast(parts.withColumnRenamed("part", part)), [part, FOLDER], "left_semi")
    return kept.select(*spark.createDataFrame([], schema).columns)


def replace_parts(rows: DataFrame, parts: DataFrame, table: str, part: str, own_folders: bool = False) -> None:
    """Make ``rows`` all that the table holds of the parts named by the column ``part`` of ``parts``.

    Parts without rows become empty; all others stay as they are. With
    ``own_folders`` every part gets a folder, for parts that are few and
    large. Of two writers at the same time, one fails and changes nothing.
    """
    spark, table = rows.sparkSession, table.rstrip("/")
    load = f"r{uuid.uuid4().hex[:16]}"
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(part) if own_folders else writer).parquet(f"{table}/{FOLDER}={load}")
    replaced = parts.select(F.col(part).alias("part")).distinct()
    begun = _lists(spark, table)
    others = current_parts(spark, table).join(replaced, "part", "left_anti")
    listed = others.unionByName(replaced.withColumn(FOLDER, F.lit(load)))
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{table}/{LISTS}/{int(begun[-1]) + 1 if begun else 0:010}")
