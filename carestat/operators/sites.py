"""Site directory and student roster: spreadsheets typed as text, cleaned and enriched.

Sites get coordinates from stored geocoder answers; students get income limits and the
legislators of their site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.functions import text
from carestat.operators.identity import identity_key
from carestat.operators.legislators import LEGISLATOR_COLUMNS, newest_point_answers
from carestat.operators.ranking import dense_rank

STATE = "CT"
# Region of roster rows that describe a site rather than a child.
SITE_DETAILS_REGION = "x_ECE Site Details"
# Facility codes known to be entered wrongly, with their corrections.
FACILITY_CORRECTIONS = {"0280411 / 0280341": "280341", "0146341": "1460341", "0571941": "571841",
                        "0103211": "1032111"}
SITE_COLUMNS = ["site_name", "full_address", "preschool_spaces", "infant_toddler_spaces", "school_age_spaces",
                "all_spaces", "facility_code", "town_code", "address", "town", "zip_code", "latitude", "longitude",
                "census_town"]
# Roster columns that identify a child, and one that describes the program.
ROSTER_DROPPED = ["sheet_row", "first_name", "middle_name", "last_name", "date_of_birth", "sasid",
                  "street_address", "program_total_spaces"]


def newest_address_answers(answers: DataFrame) -> DataFrame:
    """The newest usable answer of each address: ``(address, answer_id, answered_at, matches)``.

    An answer is usable when one of its matches has both coordinates; a tie in time goes
    to the larger ``answer_id``.
    """
    usable = answers.where(F.col("address").isNotNull() & (F.size(located_matches(F.col("matches"))) > 0))
    newest = usable.groupBy("address").agg(
        F.max_by(F.struct("answer_id", "answered_at", "matches"), F.struct("answered_at", "answer_id")).alias("a"))
    return newest.select("address", "a.*")


def located_matches(matches: Column) -> Column:
    return F.filter(matches, lambda m: m["x"].isNotNull() & m["y"].isNotNull())


def geocode_with_fallback(sites: DataFrame, answers: DataFrame) -> DataFrame:
    """Sites with coordinates and census town from stored answers: the full address first, else the town centre.

    ``answers`` holds one usable answer per address. Adds ``lookup_address`` (a placeholder
    street when none is known), ``fallback_address``, ``address_used`` (null when neither
    has an answer), ``latitude``, ``longitude`` and ``census_town`` ('' when unknown).
    """
    state, no_zip = F.lit(STATE), F.lit(None).cast("string")
    asked = sites.withColumns({
        "lookup_address": text.lookup_address(F.col("address"), F.col("town"), state, F.col("zip_code")),
        "fallback_address": text.lookup_address(no_zip, F.col("town"), state, no_zip),
    })
    for key in ("lookup", "fallback"):
        hits = answers.select(F.col("address").alias(f"{key}_address"),
                              located_matches(F.col("matches"))[0].alias(f"{key}_hit"))
        asked = asked.join(hits, f"{key}_address", "left")
    hit = F.coalesce("lookup_hit", "fallback_hit")
    return asked.select(
        *sites.columns, "lookup_address", "fallback_address",
        F.when(F.col("lookup_hit").isNotNull(), F.col("lookup_address"))
        .when(F.col("fallback_hit").isNotNull(), F.col("fallback_address")).alias("address_used"),
        hit["y"].alias("latitude"), hit["x"].alias("longitude"), F.coalesce(hit["city"], F.lit("")).alias("census_town"),
    )


def site_directory(sites: DataFrame) -> DataFrame:
    """The fourteen directory columns and the legislators of located, named sites; numbers typed, bad ones null."""
    numbers = {c: text.coerce_number(F.col(c)).cast("long")
               for c in SITE_COLUMNS if c.endswith("_spaces") or c == "town_code"}
    address = text.compose_address(F.col("address"), F.col("town"), F.lit(STATE), F.col("zip_code"))
    return sites.where(F.col("site_name").isNotNull()).withColumns(numbers | {"full_address": address}).select(
        *SITE_COLUMNS, *LEGISLATOR_COLUMNS)


def student_roster(sheet: DataFrame, limits: DataFrame, legislators: DataFrame) -> DataFrame:
    """De-identified, enriched student roster: one row per child row of ``sheet``.

    Adds the birth month, a code and a duplicate flag for the exact name and birth date,
    drops personal columns, cleans labels, incomes and facility codes, and joins
    ``limits`` by household size and ``legislators`` (one row per code) by facility code.
    """
    keyed = sheet.where(~F.col("region").eqNullSafe(SITE_DETAILS_REGION)).withColumn(
        "identity", identity_key("first_name", "middle_name", "last_name", "date_of_birth"))
    people = dense_rank(keyed.groupBy("identity").agg(F.count(F.lit(1)).alias("copies")), ["identity"],
                        out="unique_name_id")
    cleaned = keyed.join(people, "identity").withColumns({
        "birth_month": text.birth_month(F.col("date_of_birth")),
        "is_duplicate": F.col("copies") > 1,
        **{c: text.clean_label(F.col(c)) for c in ("race", "ethnicity", "family_town", "site_town")},
        "annual_income": text.coerce_number(F.col("annual_income")),
        "facility_code": text.facility_code(F.col("facility_code"), FACILITY_CORRECTIONS),
        "household_size": text.household_size(F.col("household_size")).cast("long"),
    }).drop("identity", "copies", *ROSTER_DROPPED)
    same_town = F.coalesce(F.col("family_town") == F.col("site_town"), F.lit(False))
    return (
        cleaned.withColumn("attends_site_in_hometown", same_town)
        .join(limits.withColumnRenamed("family_size", "household_size"), "household_size", "left")
        .join(legislators, "facility_code", "left")
    )


def children_by_legislator(roster: DataFrame) -> DataFrame:
    """Roster rows counted per legislator of both chambers; rows without a known one share a row of nulls."""
    seats = F.array(*[
        F.struct(F.lit(chamber).alias("chamber"), F.col(f"{office}_district").alias("district"),
                 F.col(f"{office}_full_name").alias("legislator_name"), F.col(f"{office}_party").alias("legislator_party"))
        for chamber, office in (("senate", "senator"), ("house", "representative"))])
    key = ["chamber", "district", "legislator_name", "legislator_party"]
    low_income = F.col("annual_income") < F.col("federal_poverty_level_200_pct")
    # Counting per child first splits the rows of the largest group before they meet.
    per_child = roster.withColumn("seat", F.explode(seats)).groupBy(
        *[F.col(f"seat.{c}").alias(c) for c in key], "unique_name_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("attends_site_in_hometown").alias("hometown"),
        F.count_if(low_income).alias("low_income"))
    return per_child.groupBy(*key).agg(
        F.sum("rows").alias("children"), F.count("unique_name_id").alias("distinct_children"),
        F.sum("hometown").alias("hometown_children"), F.sum("low_income").alias("low_income_children"))


def missing_answers(sites: DataFrame, point_answers: DataFrame) -> DataFrame:
    """What is still to be asked: addresses without a usable answer and located points without legislators.

    ``sites`` are the rows of :func:`geocode_with_fallback`. A site needs its own address
    when that has no answer, and its town centre too when that has none either. ``sites``
    in the result counts the sites that need the key.
    """
    needed = F.array_distinct(F.when(F.col("address_used").isNull(), F.array("lookup_address", "fallback_address"))
                              .when(F.col("address_used") != F.col("lookup_address"), F.array("lookup_address")))
    addresses = sites.select(F.explode(needed).alias("address")).groupBy("address").agg(
        F.count(F.lit(1)).alias("sites"))
    points = sites.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).agg(F.count(F.lit(1)).alias("sites"))
    points = points.join(newest_point_answers(point_answers), ["lat", "lon"], "left_anti")
    columns = ["kind", "address", "lat", "lon", "sites"]
    nothing = F.lit(None)
    return addresses.withColumns({"kind": F.lit("address"), "lat": nothing.cast("double"), "lon": nothing.cast("double")}
                                 ).select(*columns).unionByName(
        points.withColumns({"kind": F.lit("point"), "address": nothing.cast("string")}).select(*columns))
