"""End-to-end jobs of the study, each a function of ``(spark, folder)``.

``folder`` holds the raw tables as ``<name>.parquet``.  Each job returns a
lazy DataFrame; jobs that must leave a file behind publish it under the
session's shared folder (see ``vitalstats.sources.sinks``) and return the
published table.
"""
