"""ringtally: keyed stream counting on Spark.

Reads keyed messages as landed from a log broker, routes keys to the hosts of a
consistent-hash token ring, counts messages per key (in batch or in
micro-batches) and merges the counts into a table of running totals that stays
exact across restarts and replays.

Subpackages:

* ``sources``   - table readers with declared schemas, topic and feed streams, sinks
* ``functions`` - column functions: the ring token hash, text decoding, total parsing
* ``operators`` - DataFrame-in, DataFrame-out building blocks (ring, counts, state)
* ``plans``     - whole jobs over a folder of tables, one function per report
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
