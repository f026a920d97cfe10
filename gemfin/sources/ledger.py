"""The current ledger: landed extract lines reduced to each file's current extract.

A *delivery* is one complete submission of one extract file by one
municipality. A later delivery for the same (source_file, Gemeenten) replaces
the earlier one in full, so the current extract of a file keeps, per
municipality, only the rows of its latest delivery (latest ``loaded_at``, ties
to the larger ``delivery_id``), each distinct row once.

Plan shape, chosen for very large ledgers:

1. The latest delivery per (source_file, Gemeenten) is a max over a struct,
   computed from a narrow scan (four columns) with map-side partial
   aggregation, first per delivery, so a municipality with many rows never
   lands in one task.
2. File names are parsed on the distinct files only and mapped to a document
   through ``document_types``; the small table of current deliveries is joined
   back to the lines on the numeric ``delivery_id`` (one delivery is one
   municipality's submission of one file). Spark's adaptive execution
   broadcasts it when its measured size allows, else it sort-merge joins with
   skew splitting.
3. All lines of a delivery then meet in one task, where exact repeat rows collapse
   and a key holding two different rows is found, and fails the job. This is the
   only time that lines travel: they lie together by delivery as they landed, so
   they compress well, and whatever is summed per municipality and file afterwards
   is summed within that task first. A delivery has at most one distinct row per
   task and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.functions import code_of_extract, fail_when, year_of_extract
from gemfin.functions.frames import bounded_broadcast

CURRENT_LEDGER_COLUMNS = [
    "Jaar",
    "Document",
    "Gemeenten",
    "TaakveldBalanspost",
    "Categorie",
    "k_1ePlaatsing_1",
    "k_2ePlaatsing_2",
    "delivery_id",
    "loaded_at",
]
CURRENT_LEDGER_SCHEMA = (
    "Jaar int, Document string, Gemeenten string, TaakveldBalanspost string, Categorie string, "
    "k_1ePlaatsing_1 decimal(18,3), k_2ePlaatsing_2 decimal(18,3), delivery_id bigint, loaded_at timestamp"
)
DELIVERY_KEY = ["source_file", "Gemeenten"]
FILE_COLUMNS = ["Jaar", "Document"]
ROW_KEY = ["TaakveldBalanspost", "Categorie"]
AMOUNT_COLUMNS = ["k_1ePlaatsing_1", "k_2ePlaatsing_2"]
# Lines of a task while repeats collapse. They take some 400 bytes each there, many times their size in a shuffle.
LINES_PER_TASK = 500_000


def parse_extract_files(files: DataFrame, document_types: DataFrame) -> DataFrame:
    """Year and document of distinct extract file names; null for malformed names.

    A name is valid when it is four digits, a code listed in ``document_types`` and ``.csv``.
    """
    parsed = files.select(
        "source_file",
        year_of_extract().alias("Jaar"),
        code_of_extract().alias("code"),
    )
    return parsed.join(document_types.select("code", "Document"), "code", "left").select(
        "source_file",
        F.when(F.col("Document").isNotNull(), F.col("Jaar")).alias("Jaar"),
        "Document",
    )


def extract_files(lines: DataFrame, document_types: DataFrame) -> DataFrame:
    """Distinct extract file names of ``lines`` with their year and document."""
    return parse_extract_files(lines.select("source_file").distinct(), document_types)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The current delivery of every (source_file, Gemeenten): latest loaded_at, ties to larger id.

    Lines are first reduced to one row per delivery on the numeric delivery key (cheap to
    hash, partially aggregated), then to one row per municipality-file.
    """
    deliveries = lines.groupBy("delivery_id").agg(
        F.first("source_file").alias("source_file"),
        F.first("Gemeenten").alias("Gemeenten"),
        F.max("loaded_at").alias("loaded_at"),
    )
    latest = deliveries.groupBy(*DELIVERY_KEY).agg(
        F.max(F.struct("loaded_at", "delivery_id")).alias("latest")
    )
    return latest.select(
        *DELIVERY_KEY,
        F.col("latest.delivery_id").alias("delivery_id"),
        F.col("latest.loaded_at").alias("loaded_at"),
    )


def _current_deliveries(lines: DataFrame, document_types: DataFrame) -> DataFrame:
    latest = latest_deliveries(lines)
    files = parse_extract_files(latest.select("source_file").distinct(), document_types)
    return latest.join(files, "source_file", "left")


def current_deliveries(lines: DataFrame, document_types: DataFrame) -> DataFrame:
    """(delivery_id, Jaar, Document, loaded_at) of every valid file's current deliveries.

    Stored once per job (see ``bounded_broadcast``) so every consumer reads the same rows.
    """
    current = (
        _current_deliveries(lines, document_types)
        .where(F.col("Document").isNotNull())
        .select("delivery_id", "Jaar", "Document", "Gemeenten", "loaded_at")
    )
    return bounded_broadcast(current)


def current_file_labels(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct (Jaar, Document, TaakveldBalanspost) of the current extracts.

    Read from a two-column projection of the lines, reduced per delivery before the join,
    so listing labels never repeats the full current-extract computation.
    """
    labels = lines.select("delivery_id", "TaakveldBalanspost").distinct()
    return labels.join(current, "delivery_id").select("Jaar", "Document", "TaakveldBalanspost").distinct()


def line_partitions(lines: DataFrame) -> list[int]:
    """The number of partitions that keeps ``lines`` in memory, as arguments for ``repartition``; none for few lines.

    Adaptive execution goes by the size of shuffled data. Lines compress so well that it would put too many together.
    """
    needed = -(-lines.count() // LINES_PER_TASK)
    return [max(needed, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))] if needed > 1 else []


def current_extract_rows(
    lines: DataFrame,
    document_types: DataFrame,
    amount_columns: list[str] | None = None,
    validate: bool = True,
    current: DataFrame | None = None,
    by_file: bool = False,
) -> DataFrame:
    """Rows of every valid file's current extract, one per distinct row, typed and labelled.

    ``amount_columns`` limits which amount columns are carried (both by default), so a
    job that needs one amount never reads the other from storage. With ``validate``
    the job fails when a kept delivery holds two different rows for one
    (TaakveldBalanspost, Categorie). ``current`` reuses a ``current_deliveries`` result.
    With ``by_file`` the rows come out in ranges of year and document, ready to be written
    to a table partitioned by these.
    """
    amounts = amount_columns or AMOUNT_COLUMNS
    if current is None:
        current = current_deliveries(lines, document_types)
    arranged = [*FILE_COLUMNS, "delivery_id"] if by_file else ["delivery_id"]
    kept = lines.select("delivery_id", *ROW_KEY, *amounts)
    partitions = line_partitions(lines)
    if by_file:
        kept = kept.join(current.select(*arranged), "delivery_id").repartitionByRange(*partitions, *arranged)
    else:
        kept = kept.join(current.select("delivery_id"), "delivery_id", "left_semi").repartition(*partitions, "delivery_id")
    aggregates = []
    conflicts = []
    for a in amounts:
        aggregates += [
            F.min(a).alias(a),
            F.max(a).alias(f"_max_{a}"),
            F.count(a).alias(f"_n_{a}"),
        ]
        conflicts += [
            F.col(a) != F.col(f"_max_{a}"),
            (F.col(f"_n_{a}") > 0) & (F.col(f"_n_{a}") < F.col("_n")),
        ]
    # One delivery is one municipality's submission of one file, so the delivery key and the
    # row key identify a row; the delivery's file, year, document, municipality and arrival
    # time are attached after the repeats have collapsed.
    grouped = (
        kept.groupBy(*arranged, *ROW_KEY)
        .agg(F.count(F.lit(1)).alias("_n"), *aggregates)
        .join(current, arranged)
    )
    if validate:
        conflict = conflicts[0]
        for c in conflicts[1:]:
            conflict = conflict | c
        grouped = grouped.where(
            fail_when(
                F.coalesce(conflict, F.lit(False)),
                "a current delivery holds two different rows for one task and category",
            )
        )
    cols = [c for c in CURRENT_LEDGER_COLUMNS if c not in AMOUNT_COLUMNS or c in amounts]
    return grouped.select(*cols)


def current_ledger(lines: DataFrame, document_types: DataFrame, validate: bool = True, by_file: bool = False) -> DataFrame:
    """The typed current-ledger table with both amount columns."""
    return current_extract_rows(lines, document_types, AMOUNT_COLUMNS, validate, by_file=by_file)


def quarantined_lines(lines: DataFrame, document_types: DataFrame) -> DataFrame:
    """Raw lines whose source_file is not a valid extract name; they never reach the ledger.

    The check is a per-row filter against the known document codes (a small dimension read
    once), so setting lines aside never shuffles the ledger.
    """
    codes = sorted(r[0] for r in document_types.select("code").distinct().collect())
    valid = year_of_extract().isNotNull() & code_of_extract().isin(codes)
    return lines.where(~F.coalesce(valid, F.lit(False)))


def write_current_ledger(ledger: DataFrame, path: str) -> None:
    """Store the current ledger partitioned by year and document, replacing what was there.

    Rows should come in ranges of these (``by_file``), so that each task writes few files.
    """
    rows = ledger.write.mode("overwrite").option("partitionOverwriteMode", "static")
    rows.partitionBy("Jaar", "Document").parquet(path)


def ingest_ledger(
    lines: DataFrame, document_types: DataFrame, ledger_path: str, quarantine_path: str
) -> DataFrame:
    """Land raw lines as the current-ledger table and set malformed files aside.

    Returns the stored table read back, so callers see exactly what was written.
    """
    write_current_ledger(current_ledger(lines, document_types, by_file=True), ledger_path)
    quarantined_lines(lines, document_types).write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.schema(CURRENT_LEDGER_SCHEMA).parquet(ledger_path).select(*CURRENT_LEDGER_COLUMNS)


# Reference SQL (DuckDB) for the current ledger, as a CTE over the landed tables: the latest
# delivery per (source_file, Gemeenten), its distinct rows, valid file names only.
CURRENT_LEDGER_CTE = r"""
deliveries AS (
  SELECT DISTINCT source_file, Gemeenten, delivery_id, loaded_at FROM iv3_lines
),
current_delivery AS (
  SELECT source_file, Gemeenten, delivery_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, Gemeenten ORDER BY loaded_at DESC, delivery_id DESC) AS rn
    FROM deliveries) WHERE rn = 1
),
current_ledger AS (
  SELECT DISTINCT CAST(substr(l.source_file, 1, 4) AS INTEGER) AS Jaar, d.Document,
         l.Gemeenten, l.TaakveldBalanspost, l.Categorie,
         l.k_1ePlaatsing_1, l.k_2ePlaatsing_2, l.delivery_id, l.loaded_at
  FROM iv3_lines l
  JOIN current_delivery c USING (source_file, Gemeenten, delivery_id)
  JOIN document_types d ON d.code = substr(l.source_file, 5, 3)
  WHERE regexp_full_match(l.source_file, '[0-9]{7}\.csv')
)
"""

CURRENT_LEDGER_SQL = (
    "WITH "
    + CURRENT_LEDGER_CTE
    + """
SELECT Jaar, Document, Gemeenten, TaakveldBalanspost, Categorie, k_1ePlaatsing_1, k_2ePlaatsing_2,
       delivery_id, loaded_at
FROM current_ledger
"""
)
