"""Lead-event analytics on Spark.

Raw lead ("ping"), bid-response and postback records go in; normalised rows,
follow-up decisions, idempotent table updates and nightly rollups come out.
Every operator is a DataFrame-to-DataFrame function, so the same code runs in
batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
