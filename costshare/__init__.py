"""Cloud cost allocation on Apache Spark.

Billing reports and allocation rules arrive as files, in batch or as streams.
Later reports restate earlier days, so each (service day, resource group) keeps
only its newest version; the newest rule per (resource group, project) says
what share of the group's cost the project owes. The jobs keep these as
tables and split each group's total across its projects.

Subpackages:

* ``functions`` -- column expressions: file versions, shares, sheet titles, tags.
* ``sources``   -- CSV, Parquet, partitioned and workbook readers and writers.
* ``operators`` -- DataFrame -> DataFrame building blocks (latest-wins, upserts,
  rule resolution, allocation, histories, checks and reports).
* ``plans``     -- whole jobs over a folder of tables, one function per report.
* ``streaming`` -- Structured Streaming jobs that keep the state tables current.
"""

__version__ = "0.1.0"
