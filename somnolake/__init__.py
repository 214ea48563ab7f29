"""somnolake: nightly CPAP therapy telemetry on Apache Spark.

Raw device exports (JSON lines) are ingested into bronze, checked against
declarative quality rules with a quarantine and a reject-rate gate, cleaned of
replays, pseudonymized, flattened and rolled up into therapy, fleet and
compliance tables.  Every stage is a plain ``DataFrame -> DataFrame`` function
so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
