"""vitalmerge: auditable merging of outside hospital-quality feeds into a master dataset, on Spark.

Layers:

* ``sources``   – declared raw schemas, readers, stream readers and table sinks.
* ``functions`` – column expressions: row keys, lenient casts, calendar buckets, name similarity.
* ``operators`` – generic DataFrame operators: latest-per-key, type-2 history, reshaping,
  data checks, graph components and metric aggregation.
* ``plans``     – the hospital-quality jobs built from them: staging, entity resolution,
  histories, marts, reports, checks, incremental loads.
* ``streaming`` – Structured Streaming versions of the recurring loads.
"""

__version__ = "0.1.0"
