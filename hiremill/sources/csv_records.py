"""CSV records that run over several lines.

A quoted field may hold line breaks, so where a record ends depends on all lines before it. A
line is either entered outside a quoted field or inside one, and sends each case on to one of the
two. Such steps can be combined in any grouping: blocks of lines are summed up side by side, then
the blocks themselves, and no task reads a whole file in order.

A quoted field starts with a double quote and closes at its next undoubled one, which must stand
before a comma, a line break or the file's end. A quote that does not close this way does not
reach beyond its own line: the record ends there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.session import materialize

# Consecutive line numbers that one task puts in order.
BLOCK = 1_000_000
# Text up to the next undoubled quote.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# Whole fields, each with the comma after it, and then a quote that is still open at the end of the line.
OPENS = rf'(?:(?:"{QUOTED}"|[^",][^,]*+|),)*+"{QUOTED}\z'


def state_after(df: DataFrame, groups: list[str], order: str) -> DataFrame:
    """Follow two states (false and true) through the rows of each group.

    Each row says where it leads ``from_false`` and ``from_true``. These columns come to say
    where the group's rows up to and including this one lead from the state before the group.
    """
    rows = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odd = lambda n: n % 2 == 1
    turn = (F.col("from_false") & ~F.col("from_true")).cast("int")
    fixed = F.when(F.col("from_false") == F.col("from_true"), F.struct("from_false", "__turns"))
    df = df.withColumn("__turns", F.sum(turn).over(rows)).withColumn("__fixed", F.last(fixed, ignorenulls=True).over(rows))
    since = odd(F.col("__turns") - F.coalesce("__fixed.__turns", F.lit(0)))
    ends = lambda state: F.coalesce("__fixed.from_false", F.lit(state)) != since
    return df.withColumns({"from_false": ends(False), "from_true": ends(True)}).drop("__turns", "__fixed")


def join_records(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """The records of each file: file_name, line_no (of the first line), line (the whole text, with its line breaks).

    ``lines`` has the same columns, one row per line in ``line_no`` order.
    """
    starts = lambda pattern: F.col("line").rlike(rf"\A{pattern}")
    closes: Column = (F.when(starts(rf'{QUOTED}"(?:,|\z)'), F.lit(True))
                      .when(~starts(rf"{QUOTED}\z"), F.lit(False)))  # NULL: the quoted field goes on
    lines = lines.select("file_name", "line_no", "line", F.floor(F.col("line_no") / block).alias("block"), closes.alias("closes"),
                         starts(OPENS).alias("opens"), starts(rf'{QUOTED}",{OPENS}').alias("opens_again"))
    file, group = ["file_name"], ["file_name", "block"]

    # Whether a quote left open on a line is closed as it should be: what the next line with an undoubled quote says.
    later = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    first = lines.groupBy(*group).agg(F.min_by("closes", F.when(F.col("closes").isNotNull(), F.col("line_no"))).alias("closes"))
    first = first.select(*group, F.first("closes", ignorenulls=True).over(later(file, "block")).alias("beyond"))
    lines = lines.join(first, group).withColumn("closed", F.coalesce(
        F.first("closes", ignorenulls=True).over(later(group, "line_no")), "beyond", F.lit(False)))

    goes_on = F.when(F.col("closes").isNull(), F.lit(True)).otherwise(F.col("closes") & F.col("opens_again") & F.col("closed"))
    lines = state_after(lines.withColumns({"from_false": F.col("opens") & F.col("closed"), "from_true": goes_on}), group, "line_no")

    # The record of a line is the last one that starts by then. Which lines start one depends on how the block is entered.
    previous = Window.partitionBy(*group).orderBy("line_no")
    cases = {"false": False, "true": True}
    lines = lines.withColumns({f"inside_{c}": F.lag(f"from_{c}", 1, state).over(previous) for c, state in cases.items()})
    lines = lines.withColumns({f"record_{c}": F.max(F.when(~F.col(f"inside_{c}"), F.col("line_no"))).over(previous) for c in cases})
    copied = F.count("*").over(previous.rangeBetween(Window.currentRow, Window.currentRow)) > 1
    # Written, as both the blocks and their lines are read from here on.
    lines = materialize(lines.withColumn("copied", copied).select(
        *group, "line_no", "line", "copied", *(f"{what}_{c}" for what in ("from", "record") for c in cases)), "csv-lines")

    as_entered = lambda what: F.when(F.col("entered"), F.col(f"{what}_true")).otherwise(F.col(f"{what}_false"))
    in_order = Window.partitionBy(*file).orderBy("block")
    blocks = state_after(lines.groupBy(*group).agg(*(F.max_by(f"from_{c}", "line_no").alias(f"from_{c}") for c in cases),
                                                   *(F.max(f"record_{c}").alias(f"record_{c}") for c in cases)), file, "block")
    blocks = blocks.withColumn("entered", F.lag("from_false", 1, False).over(in_order)).select(*group, "entered", F.max(
        as_entered("record")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    lines = lines.join(blocks, group).select("file_name", F.coalesce(as_entered("record"), "carried").alias("record"), "line_no", "line",
                                             as_entered("from").alias("goes_on"), "copied")

    # Only records of several lines have to be gathered.
    whole = F.coalesce((F.col("record") == F.col("line_no")) & ~F.col("goes_on") & ~F.col("copied"), F.lit(False))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    gathered = lines.where(~whole).groupBy("file_name", "record").agg(text.alias("line")).withColumnRenamed("record", "line_no")
    return lines.where(whole).select("file_name", "line_no", "line").unionByName(gathered)
