"""Turn wide CSV feeds of insurance policies into six related tables and keep them current.

Subpackages:

* `functions`  column expressions: cleaning, parsing, name-based ids;
* `operators`  DataFrame operators: validation, quarantine, checks, profiles;
* `plans`      jobs: delivery loads, replay, report, feed and store queries;
* `sources`    Parquet tables, CSV, catalog tables, JDBC, the versioned state store;
* `streaming`  Structured Streaming over delivered feed files.
"""
