"""Report workbooks: XLSX decoding and the reshaping of both report layouts."""

from carestat.operators import reports
from carestat.sources import workbooks
from tests.workbook_files import write_xlsx

# Made-up report layouts with invented towns and counts.
OLD_SHEET = [
    [None],
    ["Service Settings", "Licensed", None, "License Exempt", None],
    ["Municipality", "Centers", "Family Child\nCare Homes", "Relative Care", "Total\nEnrollment"],
    ["ANDOVER", "12", "3*", "-", "14"],
    ["terryville center", "", "1", "2", "3"],
    ["State Total", "100", "100", "100", "100"],
]
NEW_SUMMARY = [["Report ID 7"], ["Reporting period: 03/01/2019 - 03/31/2019"]]
NEW_SHEET = [
    ["Age Category"], [None], [None], [None], [None],
    ["Service Type", "Licensed", None, "Total"],
    ["Town (Child Residence)", "Centers", "Centers", "Total\nEnrollment"],
    ["Bolton", "4", "9", "4"],
    ["Note: counts under 5 are starred", None, None, None],
]


def _expected():
    old = [("2017", "Jan", t, age, r, s, v) for age in ("Infant/Toddler", "Preschool", "School Aged") for t, r, s, v in [
        ("Andover", "Licensed", "Centers", 12.0), ("Andover", "Licensed", "Family Child Care Homes", 3.0),
        ("Andover", "License Exempt", "Relative Care", 0.0), ("Andover", "Total", "Total", 14.0),
        ("Plymouth", "Licensed", "Centers", 0.0), ("Plymouth", "Licensed", "Family Child Care Homes", 1.0),
        ("Plymouth", "License Exempt", "Relative Care", 2.0), ("Plymouth", "Total", "Total", 3.0)]]
    new = [("2019", "Mar", "Bolton", age, r, s, v) for age in ("Infant/Toddler", "Preschool", "School Aged")
           for r, s, v in [("Licensed", "Centers", 4.0), ("Total", "Total", 4.0)]]
    return sorted(old + new)


def test_xlsx_round_trip_and_history(spark, tmp_path):
    write_xlsx(str(tmp_path / "January-2017-report.xlsx"), [[["summary"]], OLD_SHEET, OLD_SHEET, OLD_SHEET])
    write_xlsx(str(tmp_path / "monthly-report-7.xlsx"), [NEW_SUMMARY, NEW_SHEET, NEW_SHEET, NEW_SHEET])
    cells = workbooks.read_workbooks(spark, str(tmp_path))
    assert cells.where("file = 'January-2017-report.xlsx' AND sheet = 1 AND row = 3 AND col = 2").first().value == "3*"
    periods = {r.file: (r.year, r.month) for r in reports.report_period(cells).collect()}
    assert periods == {"January-2017-report.xlsx": ("2017", "Jan"), "monthly-report-7.xlsx": ("2019", "Mar")}
    got = sorted(tuple(r) for r in reports.enrollment_history(cells).collect())
    assert got == _expected()


def test_history_job_writes_the_fact_table(spark, tmp_path):
    from carestat.plans.reports import run_enrollment_history

    books = tmp_path / "books"
    books.mkdir()
    write_xlsx(str(books / "January-2017-report.xlsx"), [[["summary"]], OLD_SHEET, OLD_SHEET, OLD_SHEET])
    write_xlsx(str(books / "monthly-report-7.xlsx"), [NEW_SUMMARY, NEW_SHEET, NEW_SHEET, NEW_SHEET])
    written = run_enrollment_history(spark, str(books), str(tmp_path / "history"))
    assert sorted(tuple(r) for r in written.collect()) == _expected()
