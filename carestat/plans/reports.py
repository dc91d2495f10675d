"""Spreadsheet report jobs: report links from stored pages and the long enrollment history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestat.operators import reports as ops
from carestat.sources import pages
from carestat.sources.tables import Tables


def report_links(spark: SparkSession, data_dir: str, include=("files", "uploads"), suffix: str = ".xlsx",
                 exclude=("2015", "Counts-by-Town")) -> DataFrame:
    """Links to monthly spreadsheet reports in the stored pages, with file names."""
    return pages.report_links(Tables(spark, data_dir).pages, include, suffix, exclude)


# Reference SQL (DuckDB dialect) with the default link rules.
REPORT_LINKS_SQL = r"""
WITH h AS (
  SELECT DISTINCT page_id, href FROM (
    SELECT page_id, unnest(regexp_extract_all(html, 'href\s*=\s*"([^"]*)"', 1)) AS href FROM pages
    UNION ALL
    SELECT page_id, unnest(regexp_extract_all(html, 'href\s*=\s*''([^'']*)''', 1)) AS href FROM pages))
SELECT page_id, href, regexp_extract(href, '[^/]*$') AS name FROM h
WHERE (href LIKE '%files%' OR href LIKE '%uploads%') AND href LIKE '%.xlsx'
  AND href NOT LIKE '%2015%' AND href NOT LIKE '%Counts-by-Town%'
"""


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of every stored report workbook."""
    return ops.report_period(Tables(spark, data_dir).report_cell)


def unpivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three age sheets of every report as long rows of town, age, regulation, setting and count."""
    return ops.unpivot_report(Tables(spark, data_dir).report_cell)


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored monthly reports as one fact table of enrollments by month, town, age, regulation and setting."""
    return ops.enrollment_history(Tables(spark, data_dir).report_cell)


def run_enrollment_history(spark: SparkSession, workbook_folder: str, out_path: str,
                           old_layout_years=None) -> DataFrame:
    """Decode every report workbook in ``workbook_folder`` and write the long fact table.

    The cell table feeds several joins (periods, headers, town rows, counts), so it is
    decoded once and checkpointed to the session's checkpoint folder first.
    """
    from carestat.session import require_checkpoint_dir
    from carestat.sources.sinks import write_table
    from carestat.sources.workbooks import read_workbooks

    require_checkpoint_dir(spark)
    cells = read_workbooks(spark, workbook_folder).checkpoint()
    facts = ops.enrollment_history(cells, old_layout_years=list(old_layout_years or ops.OLD_LAYOUT_YEARS))
    write_table(facts, out_path)
    return spark.read.parquet(out_path)
