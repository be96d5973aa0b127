"""flowscope: Spark-native analytics over labelled network-flow tables.

The package is organised by role:

* ``flowscope.functions`` - Column expressions (label canonicalisation, finite
  checks, CSV field splitting, UTC time buckets).
* ``flowscope.sources`` - readers and writers for Parquet tables and
  delimited text.
* ``flowscope.operators`` - DataFrame-in, DataFrame-out building blocks that
  compose with ``DataFrame.transform``.
* ``flowscope.plans`` - ready-made jobs that read the flow tables from a
  folder and return a result DataFrame (and write their side outputs).
* ``flowscope.streaming`` - Structured Streaming jobs over arriving flows.
"""

__version__ = "0.1.0"
