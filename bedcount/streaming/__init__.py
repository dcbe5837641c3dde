"""Continuously maintained results over a stream of assignment rows.

Each job reads raw assignment files as a Structured Streaming source, stages
them as the batch model does, keeps exact distinct sets in the state store
(no watermark: late rows are never dropped) and, after every micro-batch,
writes what the batch added per key into a change log keyed by batch id.  The
current result is merged from that log.  Progress lives in the
checkpoint folder.  A replayed batch is appended again and its repeats are
dropped on read, so a restart neither loses nor double counts rows.
"""
