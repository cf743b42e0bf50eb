"""shoplens: manufacturing reporting and report loading on Apache Spark.

The library composes shop-floor (MES) and ERP source tables into reports, loads each report into a
target table with an audit trail, and analyses that audit log and any table it loaded. Every report
is a lazy DataFrame plan; planning and execution are left to Spark.

Subpackages:

* ``sources``   -- reading named source tables, the declared source and audit schemas, storage helpers
* ``functions`` -- column expressions: code decoding, dates, NULL policy, number parsing, ratios
* ``operators`` -- DataFrame operators: as-of lookup, size-checked broadcast joins, top-k
* ``plans``     -- the reports, the load pipeline, audit analytics, profiling and diagnostics
* ``streaming`` -- continuously maintained aggregates over appended bookings and audit rows
"""

__version__ = "0.1.0"
