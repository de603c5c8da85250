"""kwhflow: energy-meter reading intake on Apache Spark.

Readings of electricity ("power") and steam arrive as JSON requests, web form
posts and workbook uploads.  kwhflow validates them, sums power readings per
account and time, maps accounts to stations, publishes normalised readings to
a topic, and upserts them into day, month and sharded 15-minute tables,
keeping rejected rows with a reason.  The same DataFrame transforms serve
batch jobs and restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
