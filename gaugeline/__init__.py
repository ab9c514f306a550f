"""gaugeline: device-telemetry ingestion and windowed aggregation on Apache Spark.

Devices publish JSON arrays of readings ``(deviceId, metric, timestamp, value)``
to a broker. A bridge copies each message into a partitioned raw log, and an
aggregator averages every series (device and metric) over tumbling windows,
then rolls those means up into longer windows. Every stage here is a
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code serves batch jobs and Structured Streaming.

Layout:

* ``functions``  column expressions (window bounds, text repair, validity)
* ``sources``    declared-schema readers and idempotent sinks
* ``operators``  unpack/pack, windows, lateness, running means, rollups, profiles
* ``plans``      runnable batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
