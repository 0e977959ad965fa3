"""cowrie: a PySpark star-schema builder for messy crypto-payments exports.

The package turns five text-typed landing tables (user accounts, Lightning
payments, on-chain transfers, peer-to-peer transfers and airtime/data/bill
purchases) into typed staging views, a user dimension and four fact tables,
loads the facts incrementally by key, and checks data quality.  Everything is
expressed as DataFrame plans so that Catalyst and the adaptive executor choose
the physical strategy.

Layout:

* ``functions``  - column builders: trimming, synonym vocabularies, amount,
  integer and timestamp rules.
* ``sources``    - raw schemas, scans, and the versioned Parquet table store.
* ``plans``      - staging models, the dimension, the facts and reports.
* ``operators``  - reusable relational building blocks: skew-aware enrichment
  join, incremental upsert, row digests, data-quality checks, graph
  iterations.
* ``streaming``  - Structured Streaming loads of the facts.
* ``jobs``       - ready-to-run jobs, each taking ``(spark, location)``.
"""

__version__ = "0.1.0"
