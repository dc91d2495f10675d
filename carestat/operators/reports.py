"""Monthly enrollment reports: from a cell table ``(file, sheet, row, col, value)`` to one long fact
table ``(year, month, town, age, regulation, setting, enrollments)``.

Two layouts exist. Older reports (file names with 2016 or 2017) carry month and
year in the file name and put a ``Service Settings`` / ``Municipality`` header
pair near the top of each age sheet. Newer reports carry the period on the
first sheet and put a ``Service Type`` / ``Town (Child Residence)`` header pair
further down. Every step is a join or aggregate over cells, keyed by
(file, sheet), so a corpus of any size is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestat.functions.text import alias_towns, suppressed_count, title_case

MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Age group of each data sheet, by sheet position.
AGE_BY_SHEET = {1: "Infant/Toddler", 2: "Preschool", 3: "School Aged"}
# Village and historical names that stand for a town: first matching substring wins.
TOWN_ALIASES = [("Terryville", "Plymouth"), ("Pomfret", "Pomfret"), ("Windham", "Windham")]
HEADER_MARKERS = ["Service Settings", "Service Type"]
TOWN_HEADERS = ["Municipality", "Town (Child Residence)"]
OLD_LAYOUT_YEARS = ["2016", "2017"]


def report_period(cells: DataFrame, old_layout_years=OLD_LAYOUT_YEARS) -> DataFrame:
    """``(file, year, month)`` per workbook.

    Older files: from the name, month = first three letters before the first ``-``,
    year = the text after it. Others: the first ``mm/dd/yyyy`` on the first line of
    sheet 0 that mentions ``period``.
    """
    files = cells.select("file").distinct()
    old = F.exists(F.array(*[F.lit(y) for y in old_layout_years]), lambda y: F.col("file").contains(y))
    parts = F.split(F.col("file"), "-")
    by_name = files.where(old).select(
        "file", F.trim(parts[1]).alias("year"), F.substring(F.trim(parts[0]), 1, 3).alias("month"))
    period_lines = cells.where((F.col("sheet") == 0) & F.lower(F.col("value")).contains("period")).groupBy("file").agg(
        F.min_by("value", F.struct("row", "col")).alias("line"))
    date = F.regexp_extract("line", r"(\d+)/(\d+)/(\d+)", 0)
    by_line = period_lines.join(files.where(~old), "file").select(
        "file",
        F.trim(F.split(date, "/")[2]).alias("year"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                     F.trim(F.split(date, "/")[0]).try_cast("int")).alias("month"),
    )
    return by_name.unionByName(by_line)


def locate_headers(cells: DataFrame) -> DataFrame:
    """Header cells of each age sheet: ``(file, sheet, col, regulation, setting)``.

    The upper header row is the first row whose first cell is a header marker; the
    lower one follows it. Upper labels of merged cells carry right. Settings repeat
    between regulations; one repeated under the same regulation keeps its first column.
    """
    data = cells.where(F.col("sheet") >= 1)
    marker = data.where((F.col("col") == 0) & F.trim(F.col("value")).isin(*HEADER_MARKERS)).groupBy(
        "file", "sheet").agg(F.min("row").alias("top"))
    head = data.join(marker, ["file", "sheet"]).where(F.col("row").isin(F.col("top"), F.col("top") + 1))
    top = head.where(F.col("row") == F.col("top")).select("file", "sheet", "col", F.col("value").alias("upper"))
    low = head.where(F.col("row") == F.col("top") + 1).select("file", "sheet", "col", F.col("value").alias("lower"), "top")
    cols = low.join(top, ["file", "sheet", "col"], "full")
    # A header has one row per column of one sheet: these windows see a few dozen rows each.
    w = Window.partitionBy("file", "sheet").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    carried = cols.withColumn("regulation", F.last("upper", ignorenulls=True).over(w)).where(F.col("lower").isNotNull())
    first = Window.partitionBy("file", "sheet", "regulation", "lower").orderBy("col")
    kept = carried.withColumn("n", F.row_number().over(first)).where("n = 1")
    top_row = marker.select("file", "sheet", "top")
    return kept.drop("top").join(top_row, ["file", "sheet"]).select(
        "file", "sheet", "col", "regulation", F.col("lower").alias("setting"), "top")


def unpivot_report(cells: DataFrame, town_rules=TOWN_ALIASES) -> DataFrame:
    """Long rows ``(file, town, age, regulation, setting, enrollments)`` of every report.

    A data row is any row below the headers whose first cell is a town: rows whose
    town mentions ``Total`` or ``Note:`` are left out (totals are recomputed, notes
    are not towns). Newlines in a setting become spaces; a setting mentioning
    ``Total`` is a distinct count and labels both regulation and setting ``Total``.
    Counts lose ``*`` markers; blank, ``-`` and missing are 0.
    """
    headers = locate_headers(cells)
    town_cols = headers.where(F.col("setting").isin(*TOWN_HEADERS)).select(
        "file", "sheet", F.col("col").alias("town_col"))
    towns = cells.join(town_cols, ["file", "sheet"]).where(F.col("col") == F.col("town_col")).join(
        headers.select("file", "sheet", "top").distinct(), ["file", "sheet"]).where(F.col("row") > F.col("top") + 1)
    towns = towns.select("file", "sheet", "row", title_case(F.col("value")).alias("town")).where(
        ~F.col("town").contains("Total") & ~F.col("town").contains("Note:"))
    towns = towns.withColumn("town", alias_towns(F.col("town"), list(town_rules)))
    measures = headers.where(~F.col("setting").isin(*TOWN_HEADERS) & ~F.col("setting").contains("Town"))
    grid = towns.join(measures, ["file", "sheet"])
    values = cells.select("file", "sheet", "row", "col", "value")
    filled = grid.join(values, ["file", "sheet", "row", "col"], "left")
    setting = F.translate(F.col("setting"), "\n", " ")
    is_total = setting.contains("Total")
    age = F.element_at(F.create_map(*[x for k, v in AGE_BY_SHEET.items() for x in (F.lit(k), F.lit(v))]), F.col("sheet"))
    out = filled.select(
        "file", "town", age.alias("age"),
        F.when(is_total, F.lit("Total")).otherwise(F.col("regulation")).alias("regulation"),
        F.when(is_total, F.lit("Total")).otherwise(setting).alias("setting"),
        suppressed_count(F.col("value")).alias("enrollments"),
    )
    return out.where(F.col("age").isNotNull())


def enrollment_history(cells: DataFrame, town_rules=TOWN_ALIASES, old_layout_years=OLD_LAYOUT_YEARS) -> DataFrame:
    """All report workbooks as one long fact table, each row with the year and month of its report (null when unknown)."""
    facts = unpivot_report(cells, town_rules)
    return facts.join(report_period(cells, old_layout_years), "file", "left").select(
        "year", "month", *[c for c in facts.columns if c != "file"])
