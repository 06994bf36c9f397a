"""talentlake: workforce and sales-channel analytics on Spark.

Lands raw HR and sales feeds, cleans and historises them into type-2
dimensions, builds a star schema of facts, and computes the reports,
metrics and dashboards a people-analytics team runs on top of it.

Every builder is DataFrame-in, DataFrame-out; I/O happens only in
``talentlake.sources`` and in the explicit ``write_*`` helpers.
"""

__version__ = "0.1.0"
