"""Streaming jobs whose results do not depend on micro-batch boundaries or restarts.

Runs can arrive weeks late and must still be processed, so no job drops late data with a watermark.
Small aggregation state is kept in Spark's state store. State that grows with the history is kept
in tables partitioned by time, so each micro-batch reads only the partitions it can affect.
"""
