"""cardledger: card-transaction reporting on Spark.

Typed ingest of a raw card feed, rule-driven description cleaning, working-day
posting delays on a holiday calendar, key-based sync of the gold transaction
table, and multi-horizon customer panels, all as DataFrame jobs.
"""

__version__ = "0.1.0"
