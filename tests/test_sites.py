"""Site directory, roster, legislators and stored lookups on made-up sheets and answers."""

from collections import defaultdict

import pytest

from carestat.operators import legislators as leg
from carestat.operators.profiles import YEAR_BUILT, YEAR_BUILT_REBASED
from carestat.plans import census, sites
from carestat.sources import sheets
from carestat.sources.tables import SCHEMAS, Tables, sheet_rows


def person(name, title, district):
    return {"id": f"id-{name}", "name": name, "party": "P", "current_role": {"title": title, "district": district}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up sites, children and answers, with repeated and empty answers and sites that share a code."""
    out = tmp_path_factory.mktemp("sites")

    def site(name, code, address, town="Alba", zip_code="06000", **more):
        return {"site_sheet": {"site_name": name, "facility_code": code, "address": address, "town": town,
                               "zip_code": zip_code, **more}}

    def child(first, code, **more):
        return {"student_sheet": {"region": "East", "first_name": first, "last_name": "Orr", "date_of_birth": "3/2/2016",
                                  "facility_code": code, "family_town": "alba_ ", "site_town": "ALBA",
                                  "household_size": "2", "annual_income": "$10,000", **more}}

    rows = [
        site("A", "12", "1 Elm", all_spaces="30", town_code="#N/A"), site("B", " 0012?", "2 Elm"), site("C", "99", "9 Far"),
        site("D", None, None, zip_code=None), site(None, "77", "9 Far", town="Zeta"),
        child("Ann", "Annex to 12"), child("ANN", "12 or 99"), child("Bo", "99", household_size="SPED"),
        child("Cy", None, annual_income="unknown", family_town=None), child("Site", "12", region="x_ECE Site Details"),
        {"income_limit": {"family_size": 2, "federal_poverty_level_200_pct": 20000.0}},
    ]
    schema = SCHEMAS["source_sheet"]
    spark.createDataFrame([{"sheet_row": i, **r} for i, r in enumerate(rows)], schema).write.parquet(
        f"{out}/source_sheet.parquet")
    at = {"x": -72.0, "y": 41.0, "city": "ALBA"}
    answers = [
        {"address": "1 Elm Alba CT 06000", "matches": [{**at, "x": -1.0}]},  # replaced by the next
        {"address": "1 Elm Alba CT 06000", "matches": [at, {**at, "y": 1.0}]},
        {"address": "1 Elm Alba CT 06000", "matches": []},  # empty: the one before stays
        {"address": "2 Elm Alba CT 06000", "matches": [at]},
        {"address": "1 Main Alba CT", "matches": [{**at, "y": 42.0}]},
        {"lat": 41.0, "lon": -72.0, "results": [person("Old", "State Senator", "1"), person("Sen", "State Senator", "1"),
                                              person("Rep", "State Representative", "7")]},
        {"lat": 42.0, "lon": -72.0, "results": []},
    ]
    import datetime as dt
    spark.createDataFrame([{"answer_id": i, "answered_at": dt.datetime(2020, 1, 1 + i), **a} for i, a in enumerate(answers)],
                          SCHEMAS["lookup_answer"]).write.parquet(f"{out}/lookup_answer.parquet")
    return str(out)


def test_sites_are_located_with_fallback_and_share_legislators(spark, folder):
    located = {r.sheet_row: (r.latitude, r.longitude, r.census_town)
               for r in sites.geocode_sites_with_fallback(spark, folder).collect()}
    centre = (42.0, -72.0, "ALBA")
    assert located == {0: (41.0, -72.0, "ALBA"), 1: (41.0, -72.0, "ALBA"), 2: centre, 3: centre, 4: (None, None, "")}
    directory = sites.site_directory(spark, folder)
    assert len(directory.columns) == 14 + len(leg.LEGISLATOR_COLUMNS)
    rows = {r.site_name: r for r in directory.collect()}
    assert set(rows) == {"A", "B", "C", "D"}
    assert (rows["A"].all_spaces, rows["A"].town_code, rows["B"].facility_code) == (30, None, "FC0000000012")
    assert [rows[n].senator_full_name for n in "ABCD"] == ["Sen", "Sen", None, None]


def test_roster_holds_no_personal_column_and_every_child_once(spark, folder):
    roster = sites.student_roster(spark, folder)
    personal = {"first_name", "middle_name", "last_name", "date_of_birth", "sasid", "street_address", "sheet_row"}
    assert not personal & set(roster.columns)
    rows = sorted(roster.collect(), key=lambda r: r.unique_name_id)
    assert [(r.unique_name_id, r.is_duplicate, r.representative_full_name, r.household_size) for r in rows] == [
        (0, True, "Rep", 2), (0, True, "Rep", 2), (1, False, None, None), (2, False, None, 2)]
    counts = {tuple(r) for r in sites.children_by_legislator(spark, folder).collect()}
    assert counts == {("senate", "1", "Sen", "P", 2, 1, 2, 2), ("house", "7", "Rep", "P", 2, 1, 2, 2),
                      ("senate", None, None, None, 2, 2, 1, 0), ("house", None, None, None, 2, 2, 1, 0)}


def test_refresh_lists_missing_keys_and_writes_the_newest_answers(spark, folder, tmp_path):
    missing = {tuple(r) for r in sites.site_lookup_refresh(spark, folder, str(tmp_path / "lookups")).collect()}
    assert missing == {("address", "9 Far Alba CT 06000", None, None, 1), ("address", "9 Far Zeta CT 06000", None, None, 1),
                       ("address", "1 Main Zeta CT", None, None, 1), ("point", None, 42.0, -72.0, 2)}
    written = {r.address: (r.answer_id, r.matches[0].x)
               for r in spark.read.parquet(str(tmp_path / "lookups" / "addresses")).collect()}
    assert written == {"1 Elm Alba CT 06000": (1, -72.0), "2 Elm Alba CT 06000": (3, -72.0), "1 Main Alba CT": (4, -72.0)}
    assert [r.answer_id for r in spark.read.parquet(str(tmp_path / "lookups" / "points")).collect()] == [5]


def test_shared_and_vacant_seats(spark):
    # Made-up districts and people; the second state repeats district 1.
    areas = spark.createDataFrame([("senate", "09001", "09", "001", None), ("senate", "44001", "44", "001", None)],
                                  "level string, geo_id string, state_id string, senate_district_id string, house_district_id string")
    people = spark.createDataFrame([("09", "A", "P", "upper", "1"), ("09", "B", "P", "upper", "001"), ("09", "C", "P", "lower", "1")],
                                   "state_id string, name string, current_party string, current_chamber string, current_district string")
    got = sorted((r.geo_id, r.legislator_name or "") for r in leg.district_roster(areas, people, "senate").collect())
    assert got == [("09001", "A"), ("09001", "B"), ("44001", "")]


def test_bundled_features_equal_a_plain_loop(spark, data_dir):
    t = Tables(spark, data_dir)
    rules = sheet_rows(t.source_sheet, "bundle_rule").collect()
    values = {(r.geo_id, r.field): r.value for r in t.town_profile.collect()}
    towns, fields = {g for g, _ in values}, {f for _, f in values}
    parts, matched = defaultdict(list), set()
    for rule in rules:
        for field in fields:
            if field == rule.field or (rule.is_substring and rule.field in field):
                matched.add(field)
                if rule.target:
                    parts[rule.target].append((field, rule.weight))
    want = {}
    for town in towns:
        for target, of in parts.items():
            known = [values.get((town, field)) for field, _ in of]
            want[town, target] = None if None in known else sum(w * v for (_, w), v in zip(of, known))
    first = min(v for (_, f), v in values.items() if f == YEAR_BUILT and v)
    for (town, field), value in values.items():
        if field == YEAR_BUILT:
            want[town, f"{YEAR_BUILT_REBASED}{int(first)}"] = max((value or 0) - first, 0)
        elif field not in matched:
            want[town, field] = value
    got = {(r.geo_id, r.feature): r.value for r in census.bundle_features(spark, data_dir).collect()}
    assert got == pytest.approx(want)


def _as_file(rows, headers, path):
    """Writes made-up rows as an exported sheet: headers with brackets, line breaks and spaces, columns nobody needs."""
    import csv

    typed = {h: h for h in headers} | {
        "Child First Name": "Child First Name ", "SASID if available": "SASID (if available) ",
        "PROGRAM/SITE/SUBGRANTEE Registry Licensed Name ALL [ECE Division Contact List]":
            "PROGRAM/SITE/SUBGRANTEE \n(Registry Licensed Name)\n(ALL) [ECE Division Contact List]",
        "Total All Spaces Sum Spaces Feb 2020": "Total All Spaces (Sum) Spaces Feb 2020", "FACILITY CODE ECIS & PSIS": "FACILITY CODE (ECIS & PSIS)",
    }
    with open(path, "w", newline="") as out:
        writer = csv.writer(out, delimiter="\t")
        writer.writerow(["", *[typed[h] for h in headers], "Notes", "Notes"])
        for row in rows:
            writer.writerow(["x", *[row[c] for c in headers.values()], "a\nb", ""])


def test_exported_sheets_give_the_same_tables(spark, folder, tmp_path):
    source = Tables(spark, folder).source_sheet
    files = {}
    for name, headers in (("student_sheet", sheets.STUDENT_HEADERS), ("site_sheet", sheets.SITE_HEADERS)):
        files[name] = str(tmp_path / f"{name}.tsv")
        _as_file([r.asDict() for r in sheet_rows(source, name).collect()], headers, files[name])
    out = str(tmp_path / "out")
    sites.run_sheet_files(spark, folder, files["student_sheet"], files["site_sheet"], out)
    for name, job in (("student_roster", sites.student_roster), ("site_directory", sites.site_directory)):
        expected = job(spark, folder)
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == expected.columns
        assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))


def test_missing_column_is_named(spark, tmp_path):
    (tmp_path / "s.tsv").write_text("Town Code\tTOWN [ECE]\n1\tAlba\n")
    with pytest.raises(ValueError, match="ZIP"):
        sheets.scan_sheet(spark, str(tmp_path / "s.tsv"), sheets.SITE_HEADERS)
