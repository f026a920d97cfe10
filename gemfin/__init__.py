"""Spark jobs for municipal finance ledgers (budget and annual-account extracts).

Packages:

- ``sources``: typed readers for the landed tables and CSV extracts, the current
  ledger, class dimensions and the boundary crosswalk.
- ``functions``: column helpers shared by the operators.
- ``operators``: DataFrame -> DataFrame steps (measures, task groups, restatement,
  enrichment, rollups, labels, checks).
- ``plans``: the grouped and detail comparison datasets, exports and refreshes.
- ``streaming``: continuous maintenance of the current ledger and group totals.
- ``jobs``: one function per published query, taking (spark, tables_folder).
"""

__version__ = "0.1.0"
