"""Jobs over the enrollment database: monthly snapshots and the reports built on them.

Every function takes the Spark session and the folder holding the program tables
and returns a lazy DataFrame; the ``run_*`` functions also write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.operators import enrollment as enr
from carestat.operators import snapshots as snap
from carestat.sources.sinks import write_partitions, write_table
from carestat.sources.tables import Tables

DEFAULT_MONTH = "2021-03-01"
BACKFILL_START, BACKFILL_END = "2020-07-01", "2021-03-01"
CALENDAR_START, CALENDAR_END = "2019-07-01", "2022-06-01"

# Income limits by family size: 75% of state median income, 200% of the federal
# poverty level, the state median income and the poverty level (published program table).
INCOME_LIMITS = [
    (1, 43895.0, 24280.0, 58526.666666666664, 12140.0),
    (2, 57400.0, 32920.0, 76533.33333333333, 16460.0),
    (3, 70906.0, 41560.0, 94541.33333333333, 20780.0),
    (4, 84413.0, 50200.0, 112550.66666666667, 25100.0),
    (5, 97919.0, 58840.0, 130558.66666666667, 29420.0),
    (6, 111452.0, 67480.0, 148602.66666666666, 33740.0),
    (7, 113957.0, 76120.0, 151942.66666666666, 38060.0),
    (8, 116489.0, 84760.0, 155318.66666666666, 42380.0),
    (9, 119022.0, 93400.0, 158696.0, 46700.0),
    (10, 121554.0, 102040.0, 162072.0, 51020.0),
    (11, 124086.0, 110680.0, 165448.0, 55340.0),
    (12, 126619.0, 119320.0, 168825.33333333334, 59660.0),
]
INCOME_LIMIT_COLUMNS = ["family_size", "state_median_income_75_pct", "federal_poverty_level_200_pct",
                        "state_median_income", "federal_poverty_level"]


def enrollment_snapshot(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Funded enrollments of one reporting month, one row per counting funding row."""
    return snap.snapshot(Tables(spark, data_dir), month, month)


def enrollment_snapshot_backfill(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                                 end: str = BACKFILL_END) -> DataFrame:
    """The monthly snapshot for every month of ``[start, end]``, stacked."""
    return snap.snapshot(Tables(spark, data_dir), start, end)


def run_snapshot_backfill(spark: SparkSession, data_dir: str, out_path: str, start: str = BACKFILL_START,
                          end: str = BACKFILL_END) -> None:
    """Write the backfill partitioned by ``reporting_period``, replacing only the months written."""
    write_partitions(enrollment_snapshot_backfill(spark, data_dir, start, end), out_path, "reporting_period")


def run_enrollment_snapshot(spark: SparkSession, data_dir: str, out_path: str, month: str = DEFAULT_MONTH) -> None:
    """Write one month as a partition of the snapshot table, replacing any earlier copy of it."""
    write_partitions(enrollment_snapshot(spark, data_dir, month), out_path, "reporting_period")


def snapshot_as_of(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                   as_of: str = "2021-04-15 00:00:00") -> DataFrame:
    """The month's snapshot as the enrollment table stood at ``as_of`` (UTC).

    Enrollment rows loaded after ``as_of`` are ignored; rows deleted after it still count.
    """
    t = Tables(spark, data_dir)
    cut = snap.utc_timestamp(as_of)
    enrollment = t.enrollment.where(
        (F.col("createdDate") <= cut) & (F.col("deletedDate").isNull() | (F.col("deletedDate") > cut))
    )
    return snap.snapshot(t, month, month, enrollment=enrollment)


def snapshot_audit(spark: SparkSession, data_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Per-month checks of the backfill: repeated ids, early exits, late first periods."""
    return snap.snapshot_audit(enrollment_snapshot_backfill(spark, data_dir, start, end))


def latest_family_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest non-deleted income determination per family."""
    return snap.latest_family_income(Tables(spark, data_dir).income_determination)


def funded_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding spaces with usable capacity (sources CDC and SS, capacity known)."""
    return enr.funded_capacity(Tables(spark, data_dir).funding_space)


def capacity_utilization(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                         end: str = BACKFILL_END) -> DataFrame:
    """Funded enrollments against capacity per funding space and month."""
    t = Tables(spark, data_dir)
    return enr.capacity_utilization(enr.funded_capacity(t.funding_space), snap.snapshot(t, start, end), start, end)


def monthly_enrollment_counts(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                              end: str = BACKFILL_END) -> DataFrame:
    """Dashboard counts per month, funding source and age group."""
    return enr.monthly_enrollment_counts(enrollment_snapshot_backfill(spark, data_dir, start, end))


def site_daily_census(spark: SparkSession, data_dir: str, start: str = CALENDAR_START,
                      end: str = CALENDAR_END) -> DataFrame:
    """Children enrolled at each site on the first day of each month."""
    t = Tables(spark, data_dir)
    return enr.site_daily_census(t.enrollment, t.child_record, start, end)


def late_loaded_enrollments(spark: SparkSession, data_dir: str, start: str = CALENDAR_START,
                            end: str = CALENDAR_END) -> DataFrame:
    """Per month, active spells and those loaded after the month ended."""
    return enr.late_loaded_enrollments(Tables(spark, data_dir).enrollment, start, end)


def enrollment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits per site and month."""
    return enr.enrollment_churn(Tables(spark, data_dir).enrollment)


def funding_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing check of every funding row."""
    t = Tables(spark, data_dir)
    return enr.funding_validation(t.funding, t.funding_space, t.reporting_period, t.enrollment)


def run_funding_validation(spark: SparkSession, data_dir: str, quarantine_path: str, counts_path: str) -> DataFrame:
    """Write failing funding rows to a quarantine table and the count per issue as a side table.

    The checked rows are persisted once, so both outputs come from one evaluation.
    """
    checked = funding_validation(spark, data_dir).persist()
    try:
        write_table(checked.where(~F.col("ok")), quarantine_path)
        write_table(checked.where(~F.col("ok")).groupBy("issue").count(), counts_path)
    finally:
        checked.unpersist()
    return checked


def funding_source_transitions(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                               end: str = BACKFILL_END) -> DataFrame:
    """Children whose funding sources change between consecutive months."""
    return enr.funding_source_transitions(enrollment_snapshot_backfill(spark, data_dir, start, end), start, end)


def income_limits(spark: SparkSession, rows=None) -> DataFrame:
    """The income-limit table by family size (``rows`` overrides the default table)."""
    schema = "family_size long, state_median_income_75_pct double, federal_poverty_level_200_pct double, " \
             "state_median_income double, federal_poverty_level double"
    return spark.createDataFrame(rows or INCOME_LIMITS, schema)


def income_thresholds(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, limits=None) -> DataFrame:
    """Snapshot rows with state median income and poverty limits for their family size.

    The limit table has one row per family size, a parameter of the job rather than
    data, so broadcasting it is bounded.
    """
    rows = enrollment_snapshot(spark, data_dir, month).select("funding_id", "family_size", "family_income")
    return rows.join(F.broadcast(income_limits(spark, limits)), "family_size", "left").select(
        "funding_id", "family_size", "family_income", *INCOME_LIMIT_COLUMNS[1:]
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# snapshot jobs return; the test suite compares the Spark jobs with it.
SNAPSHOT_RANGE_SQL = """
WITH calendar AS (SELECT id, type AS source, period AS month, periodStart AS opens, periodEnd AS closes FROM reporting_period),
paid AS (  -- fundings with the months they cover; a last month of another source leaves the end open
  SELECT grant_.id AS funding_id, grant_.enrollmentId AS spell, space.id AS funding_space_id, space.source AS funding_source,
    space.time AS funding_space_time, space.ageGroup AS funding_space_age_group, begins.month AS first_reporting_period,
    (SELECT month FROM calendar WHERE id = grant_.lastReportingPeriodId AND source = space.source) AS last_reporting_period
  FROM (FROM funding WHERE deletedDate IS NULL) AS grant_, funding_space AS space, calendar AS begins
  WHERE space.id = grant_.fundingSpaceId AND begins.id = grant_.firstReportingPeriodId AND begins.source = space.source),
newest AS (
  SELECT familyId AS family_id, arg_max(income_determination, (coalesce(determinationDate, DATE '0001-01-01'), id)) AS found
  FROM income_determination WHERE deletedDate IS NULL GROUP BY familyId),
place AS (
  SELECT care_site.id AS site_id, siteName AS site_name, facilityCode AS facility_code, region AS site_region, titleI AS title_one,
    licenseNumber AS site_license_number, provider_org.id AS organization_id, providerName AS organization_name
  FROM care_site, provider_org WHERE provider_org.id = organizationId),
person AS (
  SELECT kid.id AS source_child_id, sasid IS NOT NULL AS has_sasid, CAST(date_trunc('month', birthdate) AS DATE) AS birth_month,
    birthState IS NOT DISTINCT FROM 'CT' AS is_born_in_ct, foster, americanIndianOrAlaskaNative AS american_indian_or_alaska_native,
    asian, blackOrAfricanAmerican AS black_or_african_american,
    nativeHawaiianOrPacificIslander AS native_hawaiian_or_pacific_islander, white,
    hispanicOrLatinxEthnicity AS hispanic_or_latinx_ethnicity, gender, dualLanguageLearner AS dual_language_learner,
    receivesDisabilityServices AS receives_disability_services, home.id AS family_id, home.town AS family_town,
    home.state AS family_state, home.zipCode AS family_zip_code, home.homelessness AS family_homelessness
  FROM child_record AS kid, household AS home
  WHERE home.id = kid.familyId AND kid.deletedDate IS NULL AND home.deletedDate IS NULL)
SELECT source_child_id, funding_id, organization_id, organization_name, site_id, site_name, facility_code, site_region, title_one,
  site_license_number, spell AS enrollment_id, found.id AS family_determination_id, family_id, month AS reporting_period,
  opens AS reporting_period_start, closes AS reporting_period_end, has_sasid, funding_space_id, first_reporting_period,
  last_reporting_period, CAST(found.id AS DOUBLE) AS family_det_id, birth_month, is_born_in_ct, foster,
  american_indian_or_alaska_native, asian, black_or_african_american, native_hawaiian_or_pacific_islander, white,
  hispanic_or_latinx_ethnicity, gender, dual_language_learner, receives_disability_services, family_town, family_state,
  family_zip_code, family_homelessness, funding_space_time, funding_space_age_group, funding_source,
  stay.ageGroup AS enrollment_age_group, stay.entry AS enrollment_entry, stay.exit AS enrollment_exit,
  if(foster = 'Yes', 1, found.numberOfPeople) AS family_size, if(foster = 'Yes', 0.0, found.income) AS family_income,
  found.incomeNotDisclosed AS family_income_not_disclosed
FROM paid
JOIN calendar ON calendar.source = funding_source AND month >= first_reporting_period
  AND month <= coalesce(last_reporting_period, month) AND month >= DATE '{start}' AND month <= DATE '{end}'
JOIN {enrollment} AS stay ON stay.id = spell AND coalesce(stay.exit > opens, true)
JOIN place ON site_id = stay.siteId
JOIN person ON source_child_id = stay.childId
LEFT JOIN newest USING (family_id)
"""

LIVE_ENROLLMENT = "(SELECT * FROM enrollment WHERE deletedDate IS NULL)"


def snapshot_range_sql(start: str, end: str, enrollment: str = LIVE_ENROLLMENT) -> str:
    return SNAPSHOT_RANGE_SQL.format(start=start, end=end, enrollment=enrollment)


ENROLLMENT_SNAPSHOT_SQL = snapshot_range_sql(DEFAULT_MONTH, DEFAULT_MONTH)
ENROLLMENT_SNAPSHOT_BACKFILL_SQL = snapshot_range_sql(BACKFILL_START, BACKFILL_END)
SNAPSHOT_AS_OF_SQL = snapshot_range_sql(
    DEFAULT_MONTH, DEFAULT_MONTH,
    "(SELECT * FROM enrollment WHERE createdDate <= TIMESTAMPTZ '2021-04-15 00:00:00+00' "
    "AND (deletedDate IS NULL OR deletedDate > TIMESTAMPTZ '2021-04-15 00:00:00+00'))",
)
SNAPSHOT_AUDIT_SQL = f"""
SELECT reporting_period, count(*) AS n_rows, count(*) - count(DISTINCT funding_id) AS duplicate_fundings,
  count(*) - count(DISTINCT enrollment_id) AS duplicate_enrollments,
  count(*) FILTER (WHERE enrollment_exit IS NOT NULL AND enrollment_exit <= reporting_period) AS exits_on_or_before,
  count(*) FILTER (WHERE first_reporting_period > reporting_period) AS first_after_period,
  (count(*) - count(DISTINCT funding_id)) = 0
    AND count(*) FILTER (WHERE enrollment_exit IS NOT NULL AND enrollment_exit <= reporting_period) = 0
    AND count(*) FILTER (WHERE first_reporting_period > reporting_period) = 0 AS passed
FROM ({ENROLLMENT_SNAPSHOT_BACKFILL_SQL}) GROUP BY reporting_period
"""
LATEST_FAMILY_INCOME_SQL = """
SELECT familyId AS family_id, id AS determination_id, income, numberOfPeople AS number_of_people,
  incomeNotDisclosed AS income_not_disclosed, determinationDate AS determination_date
FROM (SELECT *, row_number() OVER (PARTITION BY familyId ORDER BY determinationDate DESC NULLS LAST, id DESC) rn
      FROM income_determination WHERE deletedDate IS NULL) WHERE rn = 1
"""
FUNDED_CAPACITY_SQL = """
SELECT id AS funding_space_id, source AS funding_source, ageGroup AS funding_space_age_group,
  time AS funding_space_time, organizationId AS organization_id, capacity
FROM funding_space WHERE source IN ('CDC', 'SS') AND capacity IS NOT NULL AND capacity <> -1
"""
CAPACITY_UTILIZATION_SQL = f"""
WITH cap AS ({FUNDED_CAPACITY_SQL}),
months AS (SELECT CAST(m AS DATE) AS reporting_period
           FROM range(DATE '{BACKFILL_START}', DATE '{BACKFILL_END}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)),
snap AS ({ENROLLMENT_SNAPSHOT_BACKFILL_SQL}),
funded AS (SELECT funding_space_id, reporting_period, count(DISTINCT funding_id) AS funded FROM snap GROUP BY ALL)
SELECT cap.funding_space_id, months.reporting_period, cap.organization_id, cap.funding_source, cap.capacity,
  coalesce(funded.funded, 0) AS funded,
  CASE WHEN cap.capacity <> 0 THEN coalesce(funded.funded, 0) / cap.capacity END AS utilization
FROM cap CROSS JOIN months
LEFT JOIN funded ON funded.funding_space_id = cap.funding_space_id AND funded.reporting_period = months.reporting_period
"""
MONTHLY_ENROLLMENT_COUNTS_SQL = f"""
SELECT reporting_period, funding_source, funding_space_age_group, count(DISTINCT source_child_id) AS children,
  count(DISTINCT funding_id) AS fundings, count(DISTINCT family_id) AS families, avg(family_income) AS mean_income
FROM ({ENROLLMENT_SNAPSHOT_BACKFILL_SQL}) GROUP BY ALL
"""
SITE_DAILY_CENSUS_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS month
                FROM range(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)),
spells AS (
  SELECT e.* FROM enrollment e
  WHERE e.deletedDate IS NULL AND e.entry IS NOT NULL
    AND e.childId IN (SELECT id FROM child_record WHERE deletedDate IS NULL))
SELECT siteId AS site_id, month, count(DISTINCT childId) AS children, count(*) AS spells,
  count(DISTINCT childId) FILTER (WHERE ageGroup = 'InfantToddler') AS infant_toddler,
  count(DISTINCT childId) FILTER (WHERE ageGroup = 'Preschool') AS preschool,
  count(DISTINCT childId) FILTER (WHERE ageGroup = 'SchoolAge') AS school_age
FROM spells JOIN months ON spells.entry <= months.month AND (spells.exit IS NULL OR spells.exit > months.month)
GROUP BY ALL
"""
LATE_LOADED_ENROLLMENTS_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS month
                FROM range(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)),
agg AS (
  SELECT month, count(e.id) AS active,
    count(e.id) FILTER (WHERE epoch_us(e.createdDate) >= epoch_us(CAST(month + INTERVAL 1 MONTH AS DATE)::TIMESTAMP)) AS late
  FROM months LEFT JOIN enrollment e ON e.deletedDate IS NULL AND e.entry IS NOT NULL AND e.entry <= month
    AND (e.exit IS NULL OR e.exit > month)
  GROUP BY month)
SELECT month, active, late, CASE WHEN active > 0 THEN late / active END AS late_share FROM agg
"""
ENROLLMENT_CHURN_SQL = """
WITH ev AS (
  SELECT siteId, CAST(date_trunc('month', entry) AS DATE) AS month, 1 AS e, 0 AS x FROM enrollment
  WHERE deletedDate IS NULL AND entry IS NOT NULL
  UNION ALL
  SELECT siteId, CAST(date_trunc('month', exit) AS DATE), 0, 1 FROM enrollment
  WHERE deletedDate IS NULL AND exit IS NOT NULL)
SELECT siteId AS site_id, month, sum(e) AS entries, sum(x) AS exits FROM ev GROUP BY ALL
"""
FUNDING_VALIDATION_SQL = """
SELECT f.id AS funding_id,
  CASE WHEN f.deletedDate IS NOT NULL THEN 'deleted'
       WHEN fs.id IS NULL THEN 'no_space'
       WHEN NOT EXISTS (SELECT 1 FROM enrollment e WHERE e.id = f.enrollmentId) THEN 'no_enrollment'
       WHEN p1.id IS NULL THEN 'first_period_mismatch'
       WHEN f.lastReportingPeriodId IS NOT NULL AND p2.id IS NULL THEN 'last_period_mismatch'
       WHEN p2.period < p1.period THEN 'last_before_first' END AS issue
FROM funding f
LEFT JOIN funding_space fs ON fs.id = f.fundingSpaceId
LEFT JOIN reporting_period p1 ON p1.id = f.firstReportingPeriodId AND p1.type = fs.source
LEFT JOIN reporting_period p2 ON p2.id = f.lastReportingPeriodId AND p2.type = fs.source
"""
FUNDING_VALIDATION_SQL = f"SELECT funding_id, issue, issue IS NULL AS ok FROM ({FUNDING_VALIDATION_SQL})"
INCOME_THRESHOLDS_SQL = (
    "WITH lim(family_size, state_median_income_75_pct, federal_poverty_level_200_pct, state_median_income, "
    "federal_poverty_level) AS (VALUES "
    + ", ".join(str(tuple(r)) for r in INCOME_LIMITS)
    + f") SELECT s.funding_id, s.family_size, s.family_income, lim.state_median_income_75_pct, "
    f"lim.federal_poverty_level_200_pct, lim.state_median_income, lim.federal_poverty_level "
    f"FROM ({ENROLLMENT_SNAPSHOT_SQL}) s LEFT JOIN lim ON lim.family_size = s.family_size"
)
FUNDING_SOURCE_TRANSITIONS_SQL = f"""
WITH snap AS ({ENROLLMENT_SNAPSHOT_BACKFILL_SQL}),
src AS (SELECT DISTINCT source_child_id AS child, reporting_period AS m, funding_source AS s FROM snap),
months AS (SELECT CAST(m AS DATE) AS m FROM range(DATE '{BACKFILL_START}', DATE '{BACKFILL_END}', INTERVAL 1 MONTH) t(m)),
cm AS (SELECT DISTINCT child, months.m AS m1, CAST(months.m + INTERVAL 1 MONTH AS DATE) AS m2
       FROM src JOIN months ON src.m = months.m OR src.m = CAST(months.m + INTERVAL 1 MONTH AS DATE)),
a AS (SELECT cm.child, cm.m2, src.s FROM cm JOIN src ON src.child = cm.child AND src.m = cm.m1
      WHERE NOT EXISTS (SELECT 1 FROM src s2 WHERE s2.child = cm.child AND s2.m = cm.m2 AND s2.s = src.s)),
b AS (SELECT cm.child, cm.m2, src.s FROM cm JOIN src ON src.child = cm.child AND src.m = cm.m2
      WHERE NOT EXISTS (SELECT 1 FROM src s1 WHERE s1.child = cm.child AND s1.m = cm.m1 AND s1.s = src.s)),
t AS (
  SELECT a.child, a.m2, a.s AS f, b.s AS tt FROM a JOIN b ON a.child = b.child AND a.m2 = b.m2
  UNION ALL SELECT a.child, a.m2, a.s, '(none)' FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.child = a.child AND b.m2 = a.m2)
  UNION ALL SELECT b.child, b.m2, '(none)', b.s FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.child = b.child AND a.m2 = b.m2))
SELECT m2 AS month_to, f AS from_source, tt AS to_source, count(DISTINCT child) AS children FROM t GROUP BY ALL
"""


def approx_income_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate income quartiles of current determinations by household size.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / ``accuracy``), so a very large group costs no more memory than a small one.
    """
    latest = snap.latest_family_income(Tables(spark, data_dir).income_determination).where(F.col("income").isNotNull())
    q = F.percentile_approx("income", [0.25, 0.5, 0.75], accuracy)
    return latest.groupBy("number_of_people").agg(F.count(F.lit(1)).alias("families"), q.alias("q")).select(
        "number_of_people", "families", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def income_eligibility_by_month(spark: SparkSession, data_dir: str, start: str = BACKFILL_START,
                                end: str = BACKFILL_END, limits=None) -> DataFrame:
    """Per month and funding source: funded children with a known income and family size, and how
    many of them are below 75% of state median income and below 200% of the poverty level.

    Snapshot rows are joined to the income-limit table (one row per family size,
    broadcast) and counted with distinct children per group.
    """
    rows = enrollment_snapshot_backfill(spark, data_dir, start, end).select(
        "reporting_period", "funding_source", "source_child_id", "family_size", "family_income")
    lim = F.broadcast(income_limits(spark, limits))
    joined = rows.join(lim, "family_size", "left")
    known = F.col("family_income").isNotNull() & F.col("state_median_income_75_pct").isNotNull()
    return joined.groupBy("reporting_period", "funding_source").agg(
        F.count_distinct("source_child_id").alias("children"),
        F.count_distinct(F.when(known, F.col("source_child_id"))).alias("with_income"),
        F.count_distinct(F.when(known & (F.col("family_income") < F.col("state_median_income_75_pct")),
                                F.col("source_child_id"))).alias("below_smi_75"),
        F.count_distinct(F.when(known & (F.col("family_income") < F.col("federal_poverty_level_200_pct")),
                                F.col("source_child_id"))).alias("below_fpl_200"),
    )


INCOME_ELIGIBILITY_BY_MONTH_SQL = (
    "WITH lim(family_size, state_median_income_75_pct, federal_poverty_level_200_pct, state_median_income, "
    "federal_poverty_level) AS (VALUES " + ", ".join(str(tuple(r)) for r in INCOME_LIMITS)
    + f"), s AS ({ENROLLMENT_SNAPSHOT_BACKFILL_SQL}) "
    "SELECT s.reporting_period, s.funding_source, count(DISTINCT s.source_child_id) AS children, "
    "count(DISTINCT s.source_child_id) FILTER (WHERE s.family_income IS NOT NULL AND lim.family_size IS NOT NULL) AS with_income, "
    "count(DISTINCT s.source_child_id) FILTER (WHERE s.family_income IS NOT NULL AND lim.family_size IS NOT NULL "
    "AND s.family_income < lim.state_median_income_75_pct) AS below_smi_75, "
    "count(DISTINCT s.source_child_id) FILTER (WHERE s.family_income IS NOT NULL AND lim.family_size IS NOT NULL "
    "AND s.family_income < lim.federal_poverty_level_200_pct) AS below_fpl_200 "
    "FROM s LEFT JOIN lim ON lim.family_size = s.family_size GROUP BY ALL"
)
