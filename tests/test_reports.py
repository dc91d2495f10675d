"""Report link extraction against reference SQL and hand-made pages."""

from carestat.plans import reports as plan
from carestat.sources import pages
from tests.compare import assert_same_rows


def test_report_links_matches_reference_sql(spark, data_dir, duck):
    assert_same_rows(plan.report_links(spark, data_dir), duck.execute(plan.REPORT_LINKS_SQL))


def test_report_links_rules(spark):
    # Made-up page with report links in both quote styles.
    html = ("<a href=\"/wp-content/uploads/2019/03/Jan-2019-Report.xlsx\">a</a>"
            "<a href='/files/reports/Feb-2016.xlsx'>b</a><a href=\"/files/2015-old.xlsx\">c</a>"
            "<a href=\"/files/Counts-by-Town.xlsx\">d</a><a href=\"/uploads/summary.pdf\">e</a>"
            "<a href=\"/other/Mar-2017.xlsx\">f</a><a href='/files/reports/Feb-2016.xlsx'>again</a>")
    df = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    got = {(r.href, r.name) for r in pages.report_links(df).collect()}
    assert got == {("/wp-content/uploads/2019/03/Jan-2019-Report.xlsx", "Jan-2019-Report.xlsx"),
                   ("/files/reports/Feb-2016.xlsx", "Feb-2016.xlsx")}
    wide = {r.href for r in pages.report_links(df, include=("other",), suffix=".xlsx", exclude=()).collect()}
    assert wide == {"/other/Mar-2017.xlsx"}


def test_a_setting_under_two_regulations_keeps_both_columns(spark):
    from carestat.operators.reports import locate_headers

    rows = [["Service Settings", "Licensed", None, "License Exempt", None], ["Municipality", "Center", "Center", "Center", "Home"]]
    cells = [("f", 1, r, c, v) for r, row in enumerate(rows) for c, v in enumerate(row) if v]
    found = locate_headers(spark.createDataFrame(cells, "file string, sheet long, row long, col long, value string")).collect()
    assert {(r["col"], r["regulation"], r["setting"]) for r in found if r["col"]} == {
        (1, "Licensed", "Center"), (3, "License Exempt", "Center"), (4, "License Exempt", "Home")}


def test_published_counts(spark):
    texts = ["12", " 12* ", "1,204", "*", "-", "", None, "n/a", "1,204.5"]
    from carestat.functions.text import suppressed_count

    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r["n"] for r in rows.orderBy("i").select(suppressed_count(rows["t"]).alias("n")).collect()]
    assert found == [12.0, 12.0, 1204.0, 0.0, 0.0, 0.0, 0.0, None, 1204.5]
