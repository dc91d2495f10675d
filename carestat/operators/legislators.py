"""Legislators: newest usable lookup answer per point, its fields attached to sites and students,
and chamber rosters joined onto district boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.functions.text import zero_pad

# Prefix of the output columns and the word that marks the office in an answer.
OFFICES = {"senator": "Senator", "representative": "Representative"}
LEGISLATOR_COLUMNS = ["person_id", *[
    f"{office}_{field}" for office in OFFICES
    for field in ("district", "full_name", "first_name", "last_name", "party")]]
# Roster value of each district level and the boundary column that holds its id.
CHAMBERS = {"senate": ("upper", "senate_district_id"), "house": ("lower", "house_district_id")}


def _holders(results: Column, *words: str) -> Column:
    def holds(person: Column) -> Column:
        title = person["current_role"]["title"]
        found = title.contains(words[0])
        for word in words[1:]:
            found = found | title.contains(word)
        return found
    return F.filter(results, holds)


def newest_point_answers(answers: DataFrame) -> DataFrame:
    """The newest usable answer of each point: ``(lat, lon, answer_id, answered_at, results)``.

    An answer is usable when it names a senator or a representative; a tie in time goes
    to the larger ``answer_id``.
    """
    usable = answers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                           & (F.size(_holders(F.col("results"), *OFFICES.values())) > 0))
    newest = usable.groupBy("lat", "lon").agg(
        F.max_by(F.struct("answer_id", "answered_at", "results"), F.struct("answered_at", "answer_id")).alias("a"))
    return newest.select("lat", "lon", "a.*")


def flatten_legislators(answers: DataFrame, results: str = "results") -> DataFrame:
    """Adds eleven legislator fields to every lookup answer.

    The last senator and the last representative listed win, since predecessors come
    first; ``person_id`` is the id of the last of either. A missing office gives nulls.
    """
    found = F.col(results)
    columns = {"person_id": F.try_element_at(_holders(found, *OFFICES.values()), F.lit(-1))["id"]}
    for office, word in OFFICES.items():
        person = F.try_element_at(_holders(found, word), F.lit(-1))
        columns |= {
            f"{office}_district": person["current_role"]["district"], f"{office}_full_name": person["name"],
            f"{office}_first_name": person["given_name"], f"{office}_last_name": person["family_name"],
            f"{office}_party": person["party"],
        }
    return answers.select("*", *[value.alias(name) for name, value in columns.items()])


def attach_legislators(sites: DataFrame, answers: DataFrame) -> DataFrame:
    """Every located site with the legislators of its point (``latitude``, ``longitude``); nulls without an answer."""
    people = flatten_legislators(newest_point_answers(answers)).select(
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), *LEGISLATOR_COLUMNS)
    return sites.join(people, ["latitude", "longitude"], "left").select(*sites.columns, *LEGISLATOR_COLUMNS)


def legislators_by_facility(sites: DataFrame) -> DataFrame:
    """One row of legislators per ``facility_code``.

    Several sites can share a code: the first in the sheet with a known legislator speaks for it.
    """
    known = sites.where(F.col("facility_code").isNotNull() & F.col("person_id").isNotNull())
    first = known.groupBy("facility_code").agg(F.min_by(F.struct(*LEGISLATOR_COLUMNS), "sheet_row").alias("l"))
    return first.select("facility_code", "l.*")


def district_roster(boundaries: DataFrame, roster: DataFrame, level: str) -> DataFrame:
    """District boundaries of ``level`` ('senate' or 'house') with that chamber's legislators.

    District numbers repeat between states, so roster rows meet a boundary on the state
    and the district padded to three digits. A seat with two people gives two rows, a
    vacant one a row of null names.
    """
    chamber, district_col = CHAMBERS[level]
    seats = roster.where(F.col("current_chamber") == chamber).select(
        "state_id", zero_pad(F.trim("current_district"), 3).alias(district_col),
        F.col("name").alias("legislator_name"), F.col("current_party").alias("legislator_party"),
    )
    return boundaries.where(F.col("level") == level).join(seats, ["state_id", district_col], "left").select(
        *boundaries.columns, "legislator_name", "legislator_party")
