"""retailpulse: real-time e-commerce analytics as Spark DataFrame jobs.

The library turns raw shop inputs -- app log posts received by log collectors and the
order database's change log -- into daily and hourly activity figures, order totals,
coupon-abuse alerts, joined and masked sale rows, and keyword search over those sales.

Layout:

* ``functions``  column expressions (JSON stamping, UTC day/hour, masks, tokens, decimals)
* ``sources``    table and stream readers, topic and keyed-table sinks
* ``operators``  DataFrame -> DataFrame transformations, shared by batch and streaming
* ``plans``      named batch jobs that read a data folder and compose the operators
* ``streaming``  continuous jobs (Structured Streaming) with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
