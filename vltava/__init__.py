"""vltava: Spark jobs for a news-corpus, ratings, flight, co-appearance, property-graph and event-stream workload.

The package is organised by layer:

* ``functions`` - column expressions shared by every job (tokenizers, date parsing, JSON decoding) and the
  small per-row HTML helper used by the extraction jobs.
* ``sources`` - readers and writers for line, delimited, CSV and JSON files, and streaming sources and sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks (text statistics, corpus statistics, keyed tables,
  sequence-aware windows, property-graph patterns and updates, machine-learning pipelines, HTML extraction).
* ``streaming`` - Structured Streaming jobs built from the operators.
* ``plans`` - the named jobs: each takes ``(spark, data_dir)``, loads its tables from ``data_dir`` and returns a
  lazy DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
