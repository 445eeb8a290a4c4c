"""tidemark: change-stream cohort analytics on Spark.

The package turns database change records (one JSON row change per message) into typed user
events, tracks which milestones each newly registered user reaches on the day of registration,
and publishes per-minute cohort counts and daily registration totals per acquisition channel,
in batch and with Structured Streaming. It also offers DataFrame operators for keyed, versioned
tables: upserts, newest-value snapshots, version history, key lookups and binary cell export.

Layout:

* ``sources``   - readers and writers at the edges (message log, channel dimension, JDBC).
* ``functions`` - column expressions (UTC time buckets, byte codecs, hashing).
* ``operators`` - ``DataFrame -> DataFrame`` transforms; stateless, usable on batch or stream.
* ``plans``     - whole jobs over a folder of tables, one function per published query.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
