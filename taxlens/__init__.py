"""Sector-level tax-compliance analytics on Spark.

The package turns raw registry, declaration and payment tables into monthly
benchmarks of the effective tax rate (tax due / revenue) per sector and size
class, compares every company with its peers, follows rates over time,
reconciles tax payable with tax paid, ranks anomalies and audit targets, and
trains risk classifiers.  Every step is a DataFrame or Spark ML job.

Layout:

* ``sources``   declared schemas, validated ingest, quarantine, sinks
* ``functions`` column expressions shared by the jobs (ids, periods, bands,
  text formats) and distributed statistics
* ``plans``     builders of the derived tables and the monthly refresh
* ``operators`` analyses over the derived tables
* ``streaming`` incremental maintenance of the monthly tables
* ``jobs``      one function per query, ``(spark, source_dir, ...)``
"""

__all__ = ["config", "jobs"]
