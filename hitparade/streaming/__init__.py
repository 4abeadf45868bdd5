"""Structured Streaming jobs over chart deliveries.

Each job reads its source as a file stream (a folder where files land, or a
glob naming files), keeps its checkpoint and state below one root folder in
the shared work folder, and is safe to stop and restart at any point: either
the sink is Spark's exactly-once file sink, or each micro-batch writes its
output under a batch-specific folder and commits it with a marker, so a
replayed batch is skipped or rewritten to the same result.
"""
