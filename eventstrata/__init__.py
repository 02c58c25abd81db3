"""Event lake analytics on Spark.

JSON event envelopes are validated, landed as JSON Lines partitioned by event name, version and
written day, and refined through bronze (nested, as received), silver (flat, typed, de-duplicated)
and gold (daily page-load counts) tables. Every step is a DataFrame transformation, shared by batch
and Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
