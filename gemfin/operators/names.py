"""Name matching aids: likely class rows for ledger names, and one name for all spellings of a municipality.

Joins always compare names exactly. For reporting only, a *fold key* puts a
name in composed Unicode form, strips accents and lower-cases it, so
``Lutorhovën`` and ``Lutorhoven`` (or a decomposed spelling) meet. The fold is
computed on distinct names only, in Arrow batches.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from gemfin.functions import year_of_snapshot


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", unicodedata.normalize("NFC", name))
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", stripped).lower()


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Composed form, accents stripped, lower case."""
    return names.map(_fold, na_action="ignore")


def candidate_names(names: DataFrame, known: DataFrame, column: str = "Gemeenten") -> DataFrame:
    """For each name, the smallest known name with the same fold key (null if none).

    ``names`` and ``known`` each carry ``column``; the result has ``column`` and ``candidate``.
    """
    distinct_names = names.select(column).distinct().withColumn("_key", fold_name(F.col(column)))
    keyed_known = (
        known.select(F.col(column).alias("candidate"))
        .distinct()
        .withColumn("_key", fold_name(F.col("candidate")))
        .groupBy("_key")
        .agg(F.min("candidate").alias("candidate"))
    )
    return distinct_names.join(keyed_known, "_key", "left").select(column, "candidate")



@pandas_udf(StringType())
def composed_name(names: pd.Series) -> pd.Series:
    """Composed Unicode form."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def municipality_names(lines: DataFrame, snapshots: DataFrame, classes: DataFrame, boundary_changes: DataFrame) -> DataFrame:
    """Every spelling of a municipality with the one name that all its spellings share.

    Spellings with the same fold key belong together, unless one file lists two of them as different
    municipalities; then only equal composed forms do. The latest snapshot that has the municipality gives
    its name. All arguments are landed tables.
    """
    edges = boundary_changes.select(F.explode(F.array("source", "target")).alias("spelling"), F.lit(None).cast("string").alias("file"))
    tables = {
        "ledger": lines.select(F.col("Gemeenten").alias("spelling"), F.col("source_file").alias("file")),
        "snapshots": snapshots.select(F.col("Gemeenten").alias("spelling"), F.col("source_file").alias("file")),
        "classes": classes.select(F.col("Gemeenten").alias("spelling"), F.lit("").alias("file")),
        "crosswalk": edges,
    }
    parts = [rows.where(F.col("spelling").isNotNull()).distinct().withColumn("origin", F.lit(origin)) for origin, rows in tables.items()]
    seen = reduce(DataFrame.unionByName, parts)
    spellings = seen.groupBy("spelling").agg(
        *[F.bool_or(F.col("origin") == origin).alias(f"in_{origin}") for origin in tables],
        F.collect_set(F.when(F.col("file").isNotNull(), F.struct("origin", "file"))).alias("files"),
    )
    forms = spellings.withColumns({"composed": composed_name("spelling"), "folded": fold_name("spelling")})

    listed = forms.select("folded", "composed", F.explode("files").alias("listed"))
    apart = listed.groupBy("folded", "listed").agg((F.min("composed") < F.max("composed")).alias("apart")).where("apart").select("folded", "apart").distinct()
    snapshot = F.when(F.col("listed.origin") == "snapshots", year_of_snapshot("listed.file"))
    dated = listed.groupBy("composed").agg(F.max(snapshot).alias("last_snapshot"))
    known = forms.join(apart, "folded", "left").join(dated, "composed", "left")
    one = Window.partitionBy("folded", F.when(F.col("apart"), F.col("composed")))
    latest = F.max_by("composed", "last_snapshot").over(one)  # null without any snapshot
    return known.select(
        "spelling", F.coalesce(latest, F.min("composed").over(one)).alias("name"), F.count(F.lit(1)).over(one).alias("n_spellings"),
        *[f"in_{origin}" for origin in tables],
    )


# Reference SQL (DuckDB): spellings of each municipality under one name.
MUNICIPALITY_NAMES_SQL = r"""
WITH seen AS (
  SELECT DISTINCT Gemeenten AS spelling, 'ledger' AS origin, source_file AS file FROM iv3_lines
  UNION SELECT Gemeenten, 'snapshots', source_file FROM yearly_classes
  UNION SELECT Gemeenten, 'classes', '' FROM municipality_classes
  UNION SELECT source, 'crosswalk', NULL FROM boundary_changes
  UNION SELECT target, 'crosswalk', NULL FROM boundary_changes),
forms AS (SELECT *, nfc_normalize(spelling) AS composed, lower(strip_accents(nfc_normalize(spelling))) AS folded FROM seen WHERE spelling IS NOT NULL),
apart AS (
  SELECT DISTINCT folded FROM forms WHERE file IS NOT NULL GROUP BY folded, origin, file HAVING COUNT(DISTINCT composed) > 1),
municipal AS (SELECT *, CASE WHEN folded IN (SELECT folded FROM apart) THEN composed ELSE folded END AS municipality FROM forms),
named AS (
  SELECT municipality, COUNT(DISTINCT spelling) AS n_spellings,
         COALESCE(arg_max(composed, file) FILTER (origin = 'snapshots'), MIN(composed)) AS name
  FROM municipal GROUP BY ALL)
SELECT spelling, name, n_spellings, bool_or(origin = 'ledger') AS in_ledger, bool_or(origin = 'snapshots') AS in_snapshots,
       bool_or(origin = 'classes') AS in_classes, bool_or(origin = 'crosswalk') AS in_crosswalk
FROM municipal JOIN named USING (municipality) GROUP BY ALL"""
