"""Jobs: each takes a session and the folder of raw tables and returns a DataFrame.

``ranking``, ``ingest``, ``catalog``, ``search`` and ``service`` group the jobs
by area; jobs that write take an optional output path and otherwise write
under the folder named by ``spark.checkpoint.dir``.
"""
