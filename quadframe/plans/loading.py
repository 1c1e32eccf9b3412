"""From raw N-Triples lines to quads in their graphs.

Each source file goes to the graph of its dataset's lowest-``row_pos``
matching graph-map pattern; a statement's own fourth term (N-Quads) names
its graph instead. Files that no pattern selects are not loaded. Blank-node
labels are made unique per source file. The file-to-graph table has one row
per file, so it is joined to the (much larger) parsed lines as a broadcast
when small and by a shuffle otherwise, as adaptive execution decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.operators.loads import assign_graphs, first_graph, source_files
from quadframe.sources.ntriples import STATEMENT, parse_lines, scope_blank_nodes, unique_lines
from quadframe.vocab import QUAD_COLUMNS


def file_targets(nt_lines: DataFrame, graph_map: DataFrame) -> DataFrame:
    """``(file, dataset, graph)`` for every file some pattern selects."""
    return first_graph(assign_graphs(source_files(nt_lines), graph_map)).select("file", "dataset", "graph")


def parsed_lines(nt_lines: DataFrame) -> DataFrame:
    """Distinct lines with their parse status and quad terms."""
    return parse_lines(unique_lines(nt_lines).select("file", "line_no", "line"))


def quads_from_lines(nt_lines: DataFrame, graph_map: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Quad rows ``(file, dataset, g, s, p, o, o_kind, o_datatype, o_lang)`` of all valid lines of mapped files."""
    targets = file_targets(nt_lines, graph_map) if targets is None else targets
    statements = parsed_lines(nt_lines).filter(F.col("status") == STATEMENT).drop("status", "line", "line_no")
    placed = statements.join(targets, "file", "inner").withColumn("g", F.coalesce(F.col("g"), F.col("graph")))
    return scope_blank_nodes(placed, "file").select("file", *QUAD_COLUMNS)


def loaded_quads(nt_lines: DataFrame, graph_map: DataFrame) -> DataFrame:
    """Distinct quads with the dataset that supplied them."""
    return quads_from_lines(nt_lines, graph_map).select(*QUAD_COLUMNS).distinct()
