"""Monthly funded-enrollment snapshots from the normalized program database.

A funding row counts in month P when it, its enrollment, child and family are not
soft-deleted; its space's source S has a reporting period of type S for P; its first
period (of type S) is on or before P; its last period is null, not of type S, or on
or after P; and the enrollment has not exited by the period start.

Plan shape: the joins to enrollment, child, family and income run once at funding
grain; only then is each funding row expanded to its months by an equi join on the
funding source against the reporting-period table, whose size is fixed by the
calendar (one row per source and month), so it is broadcast. Expanding last keeps
every shuffle at funding grain, however many months a backfill covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.sources.tables import Tables

SNAPSHOT_COLUMNS = [
    "source_child_id", "funding_id", "organization_id", "organization_name", "site_id", "site_name",
    "facility_code", "site_region", "title_one", "site_license_number", "enrollment_id",
    "family_determination_id", "family_id", "reporting_period", "reporting_period_start", "reporting_period_end",
    "has_sasid", "funding_space_id", "first_reporting_period", "last_reporting_period", "family_det_id",
    "birth_month", "is_born_in_ct", "foster", "american_indian_or_alaska_native", "asian",
    "black_or_african_american", "native_hawaiian_or_pacific_islander", "white", "hispanic_or_latinx_ethnicity",
    "gender", "dual_language_learner", "receives_disability_services", "family_town", "family_state",
    "family_zip_code", "family_homelessness", "funding_space_time", "funding_space_age_group", "funding_source",
    "enrollment_age_group", "enrollment_entry", "enrollment_exit", "family_size", "family_income",
    "family_income_not_disclosed",
]


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def not_deleted(df: DataFrame, column: str = "deletedDate") -> DataFrame:
    return df.where(F.col(column).isNull())


def utc_micros(ts: str | dt.datetime) -> int:
    """Microseconds since the epoch of a timestamp given in UTC (naive values are UTC)."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def utc_timestamp(ts: str | dt.datetime) -> Column:
    """A timestamp literal pinned to UTC, independent of the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(ts)))


def latest_per_key(
    df: DataFrame, key: str, order_col: str, tie_col: str, keep: list[str]
) -> DataFrame:
    """Newest row per ``key`` by ``order_col`` (nulls last), ties broken by highest ``tie_col``.

    Written as a grouped ``max`` over a struct, so the choice is a partial
    (map-side) aggregate: a key with many rows never has to be sorted in one task.
    """
    fields = [F.col(order_col).isNotNull().alias("__has"), F.col(order_col).alias("__ord"), F.col(tie_col).alias("__tie")]
    fields += [F.col(c).alias(c) for c in keep]
    best = F.max(F.struct(*fields)).alias("__best")
    return df.groupBy(key).agg(best).select(key, F.col("__best.__tie").alias(tie_col), *[F.col("__best." + c).alias(c) for c in keep])


def latest_family_income(income_determination: DataFrame) -> DataFrame:
    """Current income determination per family: newest non-deleted, ties to the highest id."""
    latest = latest_per_key(
        not_deleted(income_determination), "familyId", "determinationDate", "id",
        ["income", "numberOfPeople", "incomeNotDisclosed", "determinationDate"],
    )
    return latest.select(
        F.col("familyId").alias("family_id"), F.col("id").alias("determination_id"), "income",
        F.col("numberOfPeople").alias("number_of_people"), F.col("incomeNotDisclosed").alias("income_not_disclosed"),
        F.col("determinationDate").alias("determination_date"),
    )


def months_in_range(reporting_period: DataFrame, start, end) -> DataFrame:
    """Reporting periods whose month lies in ``[start, end]``; bounded by the calendar, so broadcast."""
    start, end = as_date(start), as_date(end)
    return F.broadcast(
        reporting_period.where(F.col("period").between(F.lit(start), F.lit(end))).select(
            F.col("type").alias("rp_type"), F.col("period").alias("reporting_period"),
            F.col("periodStart").alias("reporting_period_start"), F.col("periodEnd").alias("reporting_period_end"),
        )
    )


def funding_windows(funding: DataFrame, funding_space: DataFrame, reporting_period: DataFrame) -> DataFrame:
    """Non-deleted funding rows with their space attributes and first/last period months.

    The first period must exist with the space's source; a last period that is null
    or not of that source leaves the funding open-ended.
    """
    space = funding_space.select(
        F.col("id").alias("fundingSpaceId"), F.col("source").alias("funding_source"),
        F.col("ageGroup").alias("funding_space_age_group"), F.col("time").alias("funding_space_time"),
    )
    periods = F.broadcast(reporting_period.select("id", "type", "period"))
    first = periods.select(F.col("id").alias("firstReportingPeriodId"), F.col("type").alias("funding_source"),
                           F.col("period").alias("first_reporting_period"))
    last = periods.select(F.col("id").alias("lastReportingPeriodId"), F.col("type").alias("funding_source"),
                          F.col("period").alias("last_reporting_period"))
    return (
        not_deleted(funding)
        .select("id", "enrollmentId", "fundingSpaceId", "firstReportingPeriodId", "lastReportingPeriodId")
        .join(space, "fundingSpaceId")
        .join(first, ["firstReportingPeriodId", "funding_source"])
        .join(last, ["lastReportingPeriodId", "funding_source"], "left")
        .select(
            F.col("id").alias("funding_id"), "enrollmentId", F.col("fundingSpaceId").alias("funding_space_id"),
            "funding_source", "funding_space_age_group", "funding_space_time", "first_reporting_period",
            "last_reporting_period",
        )
    )


def snapshot(
    t: Tables,
    start,
    end,
    enrollment: DataFrame | None = None,
) -> DataFrame:
    """Snapshot rows for every month in ``[start, end]``; one row per (funding, month).

    ``enrollment`` replaces the enrollment table (already filtered for deletion);
    by default it is the non-deleted enrollment table.
    """
    start, end = as_date(start), as_date(end)
    windows = funding_windows(t.funding, t.funding_space, t.reporting_period).where(
        (F.col("first_reporting_period") <= F.lit(end))
        & (F.col("last_reporting_period").isNull() | (F.col("last_reporting_period") >= F.lit(start)))
    )
    enr = not_deleted(t.enrollment) if enrollment is None else enrollment
    enr = enr.select(
        F.col("id").alias("enrollmentId"), F.col("childId").alias("source_child_id"), F.col("siteId").alias("site_id"),
        F.col("ageGroup").alias("enrollment_age_group"), F.col("entry").alias("enrollment_entry"),
        F.col("exit").alias("enrollment_exit"),
    )
    child = not_deleted(t.child_record).select(
        F.col("id").alias("source_child_id"), F.col("familyId").alias("family_id"),
        F.col("sasid").isNotNull().alias("has_sasid"),
        F.trunc("birthdate", "month").alias("birth_month"),
        F.coalesce(F.col("birthState") == F.lit("CT"), F.lit(False)).alias("is_born_in_ct"),
        "foster",
        F.col("americanIndianOrAlaskaNative").alias("american_indian_or_alaska_native"), "asian",
        F.col("blackOrAfricanAmerican").alias("black_or_african_american"),
        F.col("nativeHawaiianOrPacificIslander").alias("native_hawaiian_or_pacific_islander"), "white",
        F.col("hispanicOrLatinxEthnicity").alias("hispanic_or_latinx_ethnicity"), "gender",
        F.col("dualLanguageLearner").alias("dual_language_learner"),
        F.col("receivesDisabilityServices").alias("receives_disability_services"),
    )
    family = not_deleted(t.household).select(
        F.col("id").alias("family_id"), F.col("town").alias("family_town"), F.col("state").alias("family_state"),
        F.col("zipCode").alias("family_zip_code"), F.col("homelessness").alias("family_homelessness"),
    )
    income = latest_family_income(t.income_determination).select(
        "family_id", F.col("determination_id").alias("family_determination_id"), "income", "number_of_people",
        F.col("income_not_disclosed").alias("family_income_not_disclosed"),
    )
    # Household and income are both keyed by family: joined first, they share one partitioning.
    family = family.join(income, "family_id", "left")
    # Sites with their organization form a dimension far smaller than the spells; broadcasting it
    # (size checked) keeps a very large site from gathering its rows in one shuffle partition.
    site = t.care_site.select(
        F.col("id").alias("site_id"), F.col("organizationId").alias("organization_id"),
        F.col("siteName").alias("site_name"), F.col("facilityCode").alias("facility_code"),
        F.col("region").alias("site_region"), F.col("titleI").alias("title_one"),
        F.col("licenseNumber").alias("site_license_number"),
    ).join(
        t.provider_org.select(F.col("id").alias("organization_id"), F.col("providerName").alias("organization_name")),
        "organization_id",
    )
    # Children and families grow with the program, and few columns of a compressed file look small:
    # merging them keeps every task from holding all of them.
    base = (
        windows.join(enr, "enrollmentId")
        .join(child.hint("merge"), "source_child_id")
        .join(family.hint("merge"), "family_id")
        .join(site, "site_id")
    )
    months = months_in_range(t.reporting_period, start, end)
    expanded = base.join(
        months,
        (base["funding_source"] == months["rp_type"])
        & (base["first_reporting_period"] <= months["reporting_period"])
        & (base["last_reporting_period"].isNull() | (base["last_reporting_period"] >= months["reporting_period"])),
    ).where(F.col("enrollment_exit").isNull() | (F.col("enrollment_exit") > F.col("reporting_period_start")))
    foster = F.col("foster") == F.lit("Yes")
    derived = {
        "family_size": F.when(foster, F.lit(1).cast("long")).otherwise(F.col("number_of_people")),
        "family_income": F.when(foster, F.lit(0.0)).otherwise(F.col("income")),
        "family_det_id": F.col("family_determination_id").cast("double"),
        "enrollment_id": F.col("enrollmentId"),
    }
    return expanded.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in SNAPSHOT_COLUMNS])


def snapshot_audit(snapshot_rows: DataFrame) -> DataFrame:
    """Per month: repeated funding or enrollment ids, exits on or before the month, first periods after it."""
    return (
        snapshot_rows.groupBy("reporting_period")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count(F.lit(1)) - F.count_distinct("funding_id")).alias("duplicate_fundings"),
            (F.count(F.lit(1)) - F.count_distinct("enrollment_id")).alias("duplicate_enrollments"),
            F.count_if(F.col("enrollment_exit").isNotNull() & (F.col("enrollment_exit") <= F.col("reporting_period")))
            .alias("exits_on_or_before"),
            F.count_if(F.col("first_reporting_period") > F.col("reporting_period")).alias("first_after_period"),
        )
        .withColumn(
            "passed",
            (F.col("duplicate_fundings") == 0) & (F.col("exits_on_or_before") == 0) & (F.col("first_after_period") == 0),
        )
    )
