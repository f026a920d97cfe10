"""Building blocks for the reference SQL (DuckDB) that checks each job.

Every job's reference statement is assembled from named common table
expressions over the landed tables, registered as views under their names.
"""

from __future__ import annotations


def with_ctes(*ctes: str) -> str:
    """``WITH a AS (...), b AS (...)`` from CTE definitions."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def unpivot_rows(source: str, ids: str) -> str:
    """Baten, Lasten and Saldo of ``source`` as (Categorie, W) rows carrying ``ids``."""
    return f"""
SELECT {ids}, 'Baten' AS Categorie, Baten AS W FROM {source}
UNION ALL SELECT {ids}, 'Lasten', Lasten FROM {source}
UNION ALL SELECT {ids}, 'Saldo', Baten - Lasten FROM {source}"""
