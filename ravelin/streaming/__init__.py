"""Structured Streaming jobs over the message topic.

All jobs read a checkpointed source (Kafka, or a watched folder of table files) and
keep what they know in Spark's own checkpoint: offsets, state store and the log of the
file sink.  Where a job writes files itself, a batch that is run again after a failure
writes the same rows or replaces the same partitions.
"""
