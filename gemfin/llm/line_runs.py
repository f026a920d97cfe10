"""Repeated runs of lines, found through suffix names by prefix doubling.

Every line starts a suffix of its document's line sequence. Doubling names the first 1, 2, 4, ...
lines of all suffixes, each name made from two names of half the length, so that equal names mean
equal lines. Two overlapping names then identify a run of any length. Suffixes with the same name
for a run form a longest-common-prefix interval of at least that depth: the run is repeated, its
first copy stays, and the later copies are deleted.

Only DataFrame functions are used. A document's lines are named within its own window, and runs
meet in hash aggregations and joins on their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gemfin.session import ensure_checkpoint_dir

#: A line of five words or more nearly always has as many characters. Smaller minima mostly cut short
#: lines that documents without repeated passages have in common by chance.
MIN_CHARS = 20


def run_names(docs: DataFrame, min_chars: int) -> DataFrame:
    """The shortest runs of at least ``min_chars`` characters from and up to every line: doc_id, name, first and last line.

    A longer repeated run is covered by its shortest ones, from each line on and up to each line.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "content")).select(
        "doc_id", "line", F.xxhash64("content").alias("head0"), (F.char_length("content") + 1).cast("long").alias("length")
    )
    by_line = Window.partitionBy("doc_id").orderBy("line")
    lines = lines.withColumn("stop", F.sum("length").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    by_stop = Window.partitionBy("doc_id").orderBy("stop")
    # Each line has at least one character with its line end, so min_chars lines are the longest run needed.
    levels = range(min_chars.bit_length())
    for k in levels[1:]:
        lines = lines.withColumn(f"head{k}", F.xxhash64(f"head{k - 1}", F.lead(f"head{k - 1}", 2 ** (k - 1)).over(by_stop)))
    lines = lines.withColumns({f"tail{k}": F.lag(f"head{k}", 2**k - 1).over(by_stop) for k in levels})

    def name(n_lines: Column, head: dict[int, Column], tail: dict[int, Column]) -> Column:
        """From the names of its first and last 2**k lines, the largest such number that fits."""
        out = F.lit(None).cast("long")
        for k in levels:
            out = F.when(n_lines >= 2**k, F.xxhash64(n_lines, head[k], tail[k])).otherwise(out)
        return out

    # The start of a line is where the one before it stops.
    start = F.col("stop") - F.col("length")
    by_start = Window.partitionBy("doc_id").orderBy("start").rangeBetween(0, min_chars - 1)
    up_to = by_stop.rangeBetween(1 - min_chars, 0)
    lines = lines.withColumn("start", start).withColumns(
        {"down": F.count("*").over(by_start), "down_chars": F.sum("length").over(by_start)}
        | {f"down_tail{k}": F.last(f"tail{k}").over(by_start) for k in levels}
    )
    lines = lines.withColumns(
        {"up": F.count("*").over(up_to), "up_chars": F.sum("length").over(up_to)} | {f"up_head{k}": F.first(f"head{k}").over(up_to) for k in levels}
    )
    own = {k: F.col(f"head{k}") for k in levels}, {k: F.col(f"tail{k}") for k in levels}
    down = F.struct(
        name(F.col("down"), own[0], {k: F.col(f"down_tail{k}") for k in levels}).alias("name"),
        F.col("line").alias("first"), (F.col("line") + F.col("down") - 1).cast("int").alias("last"), F.col("down_chars").alias("chars"),
    )
    up = F.struct(
        name(F.col("up"), {k: F.col(f"up_head{k}") for k in levels}, own[1]).alias("name"),
        (F.col("line") - F.col("up") + 1).cast("int").alias("first"), F.col("line").alias("last"), F.col("up_chars").alias("chars"),
    )
    # A run of one line is the same from it and up to it.
    both = F.when((F.col("down") == 1) & (F.col("up") == 1), F.array(down)).otherwise(F.array(down, up))
    return lines.select("doc_id", F.explode(both).alias("run")).select("doc_id", "run.*").where(F.col("chars") >= min_chars)


def repeated_line_runs(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per maximal stretch of lines to delete: doc_id, first_line, last_line (from 0) and n_lines.

    A line is deleted when it lies in a run of at least ``min_chars`` characters, line ends counted,
    that also starts earlier: in a document with a smaller id, or further up. The first occurrence
    of every distinct line stays. Null texts have no lines. Ids must be unique.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    runs = run_names(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), min_chars).checkpoint()
    place = F.struct("doc_id", "first")
    intervals = runs.groupBy("name").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest")
    later = runs.join(intervals.select("name", "earliest"), "name").where(place > F.col("earliest"))
    deleted = later.select("doc_id", F.explode(F.sequence("first", "last")).alias("line")).distinct()
    # Consecutive lines differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("line"))
    stretches = deleted.withColumn("gap", F.col("line") - rank).groupBy("doc_id", "gap")
    return stretches.agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"), F.count("*").alias("n_lines")).drop("gap")


def without_repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without the lines of ``repeated_line_runs``, in the same columns.

    A document that loses all its lines is dropped. ``n_chars``, if there is such a column, follows the text.
    """
    runs = repeated_line_runs(docs, min_chars).groupBy(F.col("doc_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("first_line", "last_line"))).alias("runs")
    )
    text, runs_of = F.col("row.text"), F.col("runs")
    lines = F.split(text, "\n", -1)

    def kept(i: Column) -> Column:
        """The lines between run i - 1 and run i."""
        begin = F.coalesce(F.get(runs_of, i - 1)["last_line"] + 1, F.lit(0))
        end = F.coalesce(F.get(runs_of, i)["first_line"], F.size(lines))
        return F.slice(lines, begin + 1, end - begin)

    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs_of)), kept))
    # The document is one value here, so that its columns may have any names.
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row")).join(runs.hint("shuffle_hash"), "id", "left")
    cut = rows.withColumn("left", F.when(runs_of.isNotNull(), left)).where("left is null or size(left) > 0")
    cut = cut.withColumn("text", F.when(F.col("left").isNotNull(), F.array_join("left", "\n")).otherwise(text))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("left").isNotNull(), F.char_length("text")).otherwise(F.col("row")["n_chars"])} if "n_chars" in docs.columns else {"text": F.col("text")}
    return cut.select(*(changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))
