"""Loan-collections recovery analytics on Spark.

The package turns raw, all-text collection loads (accounts, borrowers, agents,
sessions, campaigns, work lists, calls, dispositions, WhatsApp events, promises,
payments, complaints) into typed staging tables, deduplicated clean tables in
IST, one trusted account-month table and the marts, quality checks and claim
tests built on top of it.

Layout:

* ``sources``   - fixed raw schemas and readers.
* ``functions`` - column expressions (parsing, time zones, safe ratios).
* ``operators`` - reusable DataFrame -> DataFrame operators, parameterised by
  column names (staging, survivorship, quarantine, dedupe, account linking,
  interval conversion, top-k, connected components, checks).
* ``plans``     - the concrete tables and reports, one function per result.
* ``streaming`` - Structured Streaming jobs that keep clean tables current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
