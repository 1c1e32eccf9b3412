"""Graph-map files: one headed, tab-separated ``graph.tsv`` per dataset folder.

``<config>/datasets/<dataset>/graph.tsv`` holds a header line naming its
columns (``pattern`` and ``graph``, in any order) and then one row per file
pattern; nothing is quoted. The dataset is the name of the file's folder and
rows keep their order in ``row_pos``. Files are read whole by Spark's text
reader (they are small), so row order survives, and split into rows with
column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def read_graph_map(spark: SparkSession, paths: Sequence[str] | str, datasets: Sequence[str] | None = None) -> DataFrame:
    """Rows ``(dataset, dataset_pos, row_pos, pattern, graph, source)`` of graph-map TSV files.

    ``dataset_pos`` is the dataset's place in ``datasets``, the order in which
    an endpoint loads them; without a list, and behind it, datasets follow
    their names. The result is a graph map as the load jobs take it.
    ``row_pos`` counts data rows from 0 in file order; blank lines are
    skipped; a missing cell is null. ``source`` is the file the row came from.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("value"), F.col("_metadata.file_path").alias("source"))
    lines = raw.select(
        "source",
        F.regexp_extract("source", r"([^/]+)/[^/]+$", 1).alias("dataset"),
        F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1).alias("lines"),
    ).select(
        "source", "dataset",
        F.split(F.element_at("lines", 1), "\t", -1).alias("header"),
        F.filter(F.slice("lines", 2, 1 << 30), lambda x: F.trim(x) != "").alias("rows"),
    )
    rows = lines.select("source", "dataset", "header", F.posexplode("rows").alias("row_pos", "row"))
    cells = F.split(F.col("row"), "\t", -1)

    def cell(name: str):
        pos = F.array_position(F.col("header"), name).cast("int")
        return F.when(pos > 0, F.nullif(F.try_element_at(cells, pos), F.lit("")))

    listed = F.array_position(F.array(*map(F.lit, datasets or [""])), F.col("dataset"))
    place = F.dense_rank().over(Window.orderBy(F.when(listed > 0, listed).otherwise(1 << 30), "dataset")) - 1
    return rows.select(
        "dataset", place.cast("int").alias("dataset_pos"), F.col("row_pos").cast("int"), cell("pattern").alias("pattern"), cell("graph").alias("graph"),
        "source",
    )
