"""Links to published spreadsheet reports, found in stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOUBLE_QUOTED = r"""href\s*=\s*"([^"]*)\""""
SINGLE_QUOTED = r"""href\s*=\s*'([^']*)'"""


def report_links(pages: DataFrame, include=("files", "uploads"), suffix: str = ".xlsx",
                 exclude=("2015", "Counts-by-Town")) -> DataFrame:
    """``(page_id, href, name)`` for each distinct report link of each page.

    A link qualifies when it contains one of ``include``, ends with ``suffix`` and
    contains none of ``exclude`` (all case-sensitive); ``name`` is the text after
    its last ``/``.
    """
    hrefs = F.array_union(
        F.regexp_extract_all(F.col("html"), F.lit(DOUBLE_QUOTED), 1),
        F.regexp_extract_all(F.col("html"), F.lit(SINGLE_QUOTED), 1),
    )
    links = pages.select("page_id", F.explode(F.array_distinct(hrefs)).alias("href"))
    keep = F.col("href").endswith(suffix)
    keep &= F.lit(False) if not include else F.exists(F.array(*[F.lit(i) for i in include]), lambda s: F.col("href").contains(s))
    for e in exclude:
        keep &= ~F.col("href").contains(e)
    return links.where(keep).select("page_id", "href", F.substring_index("href", "/", -1).alias("name"))
