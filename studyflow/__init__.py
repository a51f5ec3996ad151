"""studyflow: validate, publish and idempotently consume imaging-study events on Spark.

The library turns an event service into Spark jobs over tables and streams:

* ``sources``   - readers for the landed request, topic, delivery and ledger tables
* ``functions`` - column expressions: strict JSON parsing, coercions, event keys
* ``operators`` - DataFrame -> DataFrame steps (validation, encoding, dedup, ledger)
* ``plans``     - whole jobs and reports built from the operators
* ``streaming`` - the same jobs driven by Structured Streaming with replay-safe sinks
"""

from studyflow.session import build_session, scratch_path, storage_root

__all__ = ["build_session", "scratch_path", "storage_root"]
