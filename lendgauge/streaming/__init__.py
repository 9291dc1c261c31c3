"""Structured Streaming jobs over Parquet file sources.

None of them sets a watermark on booking dates, because a bank must never drop late data. State is kept in Spark's
state store or in partitioned tables. Each micro-batch looks up only its own keys in the state store and reads only the
table partitions containing those keys. A batch with keys in every partition causes a full table scan.
"""
