"""statwerk: regional economic statistics as Spark DataFrame jobs.

The package turns report-style statistical exports, commuter files, workbook
sheets and saved service replies into one long table of facts keyed by region,
year, indicator and breakdown, keeps that table current, audits its quality and
answers comparative questions (growth, shares, ratios, rankings, shock impact,
commuter balance) as composable DataFrame operations.

Layout:

* ``functions``  column expressions: breakdown decoding, number dialects,
  region codes, delimited-line splitting, text repair
* ``sources``    readers for the raw deliveries (export lines, commuter files,
  workbook sheets, saved replies) and file profiles
* ``operators``  reusable DataFrame operators: dimension joins, reshaping,
  panel analytics, windows, top-k, table maintenance, quality checks
* ``plans``      the named jobs built from those operators, each a function of
  ``(spark, folder)`` returning a DataFrame
* ``streaming``  incremental ingest of newly arriving export files
"""

__version__ = "0.1.0"
