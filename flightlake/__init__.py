"""A flight-performance warehouse on Spark.

Daily flight files are validated and staged exactly once against a load
ledger, enriched with airport and time zone dimensions into facts of
performed and cancelled flights, and aggregated into hourly delay and
cancellation marts, with quality gates between the layers.
"""
