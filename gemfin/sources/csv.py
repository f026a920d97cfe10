"""Comma-separated sources and sinks.

Writers keep text exactly: leading and trailing spaces are not trimmed (Spark's
CSV writer trims by default), quotes are doubled inside quoted fields, and a
null is written as an empty unquoted field while an empty string is written as
``""``, so both read back as they were.

Readers bind columns by header name (``enforceSchema`` off) so a file with its
columns in another order cannot silently swap values, and read amounts as text
first so a decimal comma is never misread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gemfin.functions import code_of_extract, parse_decimal_comma_integer, year_of_extract
from gemfin.sources.classes import POPULATION_COLUMNS

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    # A field equal to nullValue reads as null. With a character that never occurs in text,
    # only an unquoted empty field (how the writer stores a null) becomes null, while a
    # quoted empty field stays an empty string.
    "nullValue": "\u0000",
}
# Text a spreadsheet export uses for a missing number; read as null.
MISSING_TOKENS = ("", "NA", "NaN", "nan", "N/A", "NULL", "null")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header to ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str | list[str], columns: list[str], sep: str = ",", whole_files: bool = True) -> DataFrame:
    """Read CSV files with a header, every listed column as text, bound by header name.

    Without ``whole_files`` many tasks share a large file; no field may then hold a line end.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(whole_files).lower())
    return reader.option("sep", sep).schema(schema).csv(path)


def files_with_broken_lines(spark: SparkSession, paths: list[str]) -> set[str]:
    """Names of the files in which a quoted field holds a line end: some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = spark.read.text(paths).where(quotes % 2 == 1).select(F.col("_metadata.file_name").alias("name")).distinct()
    return {row.name for row in odd.collect()}


def as_number(c: str, type_: str) -> F.Column:
    """Parse text to a number; missing-value tokens become null, a decimal comma is accepted."""
    text = F.trim(F.col(c))
    cleaned = F.when(~text.isin(*MISSING_TOKENS), F.regexp_replace(text, ",", "."))
    return cleaned.try_cast(type_)


def read_ledger_extracts(
    spark: SparkSession,
    paths: list[str],
    amount_columns: tuple[str, ...] = ("k_1ePlaatsing_1", "k_2ePlaatsing_2"),
) -> DataFrame:
    """Read ``<year><code>.csv`` ledger extracts into landed-line form, with year and code.

    Files with the same header are read in one scan, and the scans are stacked by column name,
    so extracts with differently ordered columns line up. Files are split between tasks unless
    a field in them holds a line end. A missing path raises. Columns
    beyond the key and the amounts are ignored; an absent amount column is null. Every
    file counts as one delivery per municipality, loaded when the file was last written.
    """
    broken = files_with_broken_lines(spark, paths)
    layouts: dict[tuple[bool, tuple[str, ...]], list[str]] = {}
    for path in paths:
        header = tuple(spark.read.option("header", "true").csv(path).columns)
        layouts.setdefault((path.rsplit("/", 1)[-1] in broken, header), []).append(path)
    frames = []
    for (whole_files, header), same in layouts.items():
        raw = read_csv_text(spark, same, list(header), whole_files=whole_files)
        frames.append(
            raw.select(
                F.col("_metadata.file_name").alias("source_file"),
                F.col("_metadata.file_modification_time").alias("loaded_at"),
                "Gemeenten",
                "TaakveldBalanspost",
                "Categorie",
                *[
                    (as_number(a, "decimal(18,3)") if a in header else F.lit(None).cast("decimal(18,3)")).alias(a)
                    for a in amount_columns
                ],
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    # Each extract file is one complete delivery per municipality, received when it was written.
    return out.withColumns(
        {
            "delivery_id": F.xxhash64("source_file", "Gemeenten"),
            "Jaar": year_of_extract(),
            "code": code_of_extract(),
        }
    )


def detect_separator(spark: SparkSession, path: str, candidates: str = ",;\t|") -> str:
    """Choose the delimiter of a small class file from its header line."""
    first = spark.read.text(path).first()
    line = first[0] if first else ""
    counts = {c: line.count(c) for c in candidates}
    return max(counts, key=lambda c: (counts[c], -candidates.index(c)))


def read_static_classes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a static class file of any common delimiter; unnamed trailing columns are dropped.

    Population, when present, is parsed as a whole number.
    """
    sep = detect_separator(spark, path)
    header = spark.read.option("header", "true").option("sep", sep).csv(path).columns
    named = [h for h in header if h and not h.startswith("_c")]
    raw = (
        spark.read.options(**{**READ_OPTIONS, "mode": "PERMISSIVE", "enforceSchema": "true"})
        .option("sep", sep)
        .schema(", ".join(f"`{h}` string" for h in header))
        .csv(path)
        .select(*named)
    )
    return raw.withColumns(
        {c: parse_decimal_comma_integer(F.trim(F.col(c))) for c in named if c in POPULATION_COLUMNS}
    )


def read_yearly_classes_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read ``<year>.csv`` class snapshots (semicolon-separated, decimal comma) as raw snapshot rows."""
    cols = ["Gemeenten", "Provincie", "Gemeentegrootte", "Stedelijkheid", "Inwonertal"]
    raw = read_csv_text(spark, paths, cols, sep=";")
    return raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        "Gemeenten",
        "Provincie",
        "Gemeentegrootte",
        as_number("Stedelijkheid", "int").alias("Stedelijkheid"),
        "Inwonertal",
    )
