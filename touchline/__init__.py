"""touchline: an audited football-league warehouse and its analytics, as Spark DataFrame jobs.

Subpackages:

* ``sources``   - reading the raw tables and the warehouse layout (staging, core, audit).
* ``functions`` - small Column-expression helpers shared by every job.
* ``operators`` - domain-neutral DataFrame -> DataFrame operators: latest versions,
  top-k per group, schema contracts, change counts, quality gates, lineage, file tools.
* ``plans``     - the league queries and load jobs, each a function of
  ``(spark, tables_dir, **params)`` that returns a lazy DataFrame.
* ``streaming`` - Structured Streaming jobs over the play feed.
"""

__version__ = "0.1.0"
