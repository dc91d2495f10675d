"""Months kept as bits: the dates come back, and jobs hold a child's months as one row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from carestat.plans import enrollment, geography


@pytest.mark.parametrize("job", [geography.children_per_district, geography.children_per_town_month], ids=lambda job: job.__name__)
def test_no_task_holds_all_children_or_families(spark, data_dir, job):
    plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and ("source_child_id#" in line or "family_id#" in line or "familyId#" in line)]
    assert joins and not [line for line in joins if "BroadcastHashJoin" in line]
