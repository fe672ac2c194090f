"""Event-history cohorts and association-rule mining on Spark.

The package turns fixed-width registry records into per-entity event
histories, selects cohorts by history length, sequence order and spacing in
time, profiles them per position, and mines frequent itemsets, association
rules and ordered patterns from them.  Every operator is a plain function from
DataFrame to DataFrame built on the DataFrame API and Spark SQL, so it composes
with ``DataFrame.transform`` and leaves physical planning to Catalyst.

Sub-packages:

* ``sources``   -- readers and writers: registry lines, lookup, wide export.
* ``functions`` -- Column expressions (number parsing, tags, baskets).
* ``operators`` -- table operators: records, histories, statistics, mining,
  rules and ordered patterns.
* ``plans``     -- end-to-end jobs that chain the operators over a folder of
  tables.
* ``streaming`` -- Structured Streaming versions of ingest and cohort upkeep.
"""

__version__ = "0.1.0"
