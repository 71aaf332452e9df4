"""Request-log analytics for a small three-route web service, built on Spark.

The service answers ``GET /healthcheck``, ``POST /register`` and
``POST /login``.  It counts requests and failed logins in memory and writes
one audit warning per failed login to stderr.  This package recomputes those
counters and audit lines from the request log and the shipped stderr lines,
in batch and in Structured Streaming, plus the reports a security or
operations team builds on top of them.

Layout:

* ``sources``   – fixed-schema readers for request files, log lines and
  process starts (batch and streaming).
* ``functions`` – column expressions: route matching, audit text rendering,
  log-line parsing, zone-free time arithmetic.
* ``operators`` – ``DataFrame -> DataFrame`` transformations shared by batch
  and streaming jobs.
* ``plans``     – batch jobs that read the tables from a folder, run the
  operators and write the stored outputs.
* ``streaming`` – Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
