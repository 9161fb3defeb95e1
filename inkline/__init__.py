"""inkline: Spark jobs for content ranking, catalog upkeep, search and service analytics.

Jobs live in ``inkline.plans``; each takes a session and the folder of raw
tables and returns a DataFrame. Operators in ``inkline.operators`` are the
DataFrame building blocks they share with the streaming jobs in
``inkline.streaming``.
"""

__version__ = "0.1.0"
