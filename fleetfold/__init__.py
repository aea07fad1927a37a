"""Fleet configuration analytics on Spark.

Settings workbooks, host backups, templates, probe session records and
infrastructure stack logs are read as DataFrames; every operator is a
DataFrame-to-DataFrame function, and the jobs in :mod:`fleetfold.plans`
compose them over whole tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
