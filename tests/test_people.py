"""Identity codes, duplicate flags and text cleaning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carestat.functions import text
from carestat.operators import identity
from carestat.plans import people as plan
from tests.compare import assert_same_rows

CASES = [
    (plan.identity_codes, plan.IDENTITY_CODES_SQL),
    (plan.exact_duplicate_flag, plan.EXACT_DUPLICATE_FLAG_SQL),
    (plan.compose_address, plan.COMPOSE_ADDRESS_SQL),
    (plan.facility_code, plan.FACILITY_CODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same_rows(job(spark, data_dir), duck.execute(sql))


def test_title_case_examples(spark):
    rows = [("o'brien mary-jo",), ("  JOSÉ   ",), ("mcdonald3rd",), ("",), (None,), ("ÅSA-öberg",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(text.title_case(F.col("s"))).collect()]
    assert got == ["O'Brien Mary-Jo", "  José   ", "Mcdonald3Rd", "", None, "Åsa-Öberg"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("abcXYZ éÉ'-_1\t"), max_size=12), min_size=1, max_size=8))
def test_title_case_equals_python_title(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(text.title_case(F.col("s"))).collect()]
    assert got == [w.title() for w in words]


def test_clean_label_is_idempotent_and_case_blind(spark):
    rows = [("new_haven ",), ("NEW HAVEN",), ("\tnew haven",), ("terryville_center",)]
    rules = [("Terryville", "Plymouth"), ("Pomfret", "Pomfret"), ("Windham", "Windham")]
    df = spark.createDataFrame(rows, "s string").select(text.alias_towns(text.clean_label(F.col("s")), rules).alias("t"))
    once = [r.t for r in df.collect()]
    twice = [r[0] for r in df.select(text.alias_towns(text.clean_label(F.col("t")), rules)).collect()]
    assert once == ["New Haven", "New Haven", "New Haven", "Plymouth"] and twice == once


def test_facility_code_rules(spark):
    rows = [("12345 or 54321",), ("Annex to 77?",), ("123456789012",), (None,), ("0146341",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(text.facility_code(F.col("c"), {"0146341": "1460341"})).collect()]
    assert got == ["FC0000012345", "FC0000000077", "FC123456789012", None, "FC0001460341"]


def test_identity_code_null_fields_are_equal(spark):
    rows = [("a", None, "x", "y"), ("b", None, "X", "Y"), ("c", "m", "x", "y")]
    df = spark.createDataFrame(rows, "id string, middleName string, firstName string, lastName string").withColumn(
        "birthdate", F.lit(None).cast("date"))
    codes = {r.child_id: r.identity_code for r in identity.identity_codes(df).collect()}
    assert codes == {"a": 0, "b": 0, "c": 1}
    flags = {r.child_id: (r.is_duplicate, r.copies) for r in identity.exact_duplicate_flag(df).collect()}
    assert flags == {"a": (True, 2), "b": (True, 2), "c": (False, 1)}
