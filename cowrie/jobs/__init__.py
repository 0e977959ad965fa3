"""Ready-to-run jobs.

Each job takes a ``SparkSession`` and the location of the raw landing tables
(a folder holding ``raw_users.parquet`` and the four transaction tables) and
returns a DataFrame.  Jobs that write tables put them in a fresh run folder
under the session's shared work directory (``spark.checkpoint.dir``).
"""

AS_OF = "2025-01-01"
"""Default reference day for ages and idleness."""

LANDING_CUT = "2024-07-01 00:00:00"
"""Default landing time that splits a first build from a later incremental run."""
