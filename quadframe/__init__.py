"""quadframe: RDF ingestion, profiling and dataset-inventory jobs on Apache Spark.

Quads live in a DataFrame with the columns of ``quadframe.vocab.QUAD_COLUMNS``.
Operators are functions from DataFrames to DataFrames; only the jobs in
``quadframe.plans`` and ``quadframe.streaming`` write anything.
"""

__version__ = "0.1.0"
