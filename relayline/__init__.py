"""relayline: a PySpark engine for relaying message streams.

It lands deliveries pulled from a subscription as Parquet, repairs each payload
as UTF-8 the way the JVM's lenient decoder does, publishes it to a topic or a
table, and keeps receipts, acknowledgements and relay logs as queryable tables.
Everything is expressed with DataFrames and Structured Streaming so the same
transforms serve live streams, backfills and audits.
"""

__version__ = "0.1.0"
