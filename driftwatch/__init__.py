"""driftwatch: device telemetry jobs on Spark.

Decode message-log records and edge packets into typed readings, filter and
route them by device, count them in event-time windows, and raise alerts for
"N qualifying readings within a duration, without overlap" -- as batch
DataFrame transforms and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
