"""Structured Streaming jobs with checkpointed state.

The stateless parts (decoding, validation, typing) are the same operators as in batch. State is a
streaming aggregate per (user, UTC day) in the RocksDB state store, which Spark drops once the
watermark passes the end of the day. Sinks are idempotent ``foreachBatch`` writers keyed by batch id.
"""
