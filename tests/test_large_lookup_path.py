"""The fact built with shuffle joins and hot-provider splitting (the path for
lookups too large to broadcast) equals the fact built with broadcasts."""

from pyspark.sql import functions as F

from claimstar import jobs
from claimstar.plans.model import (
    DIM_DOCTORS,
    _select_schema,
    department_groups,
    doctor_groups,
    fact_from_prepared,
    hot_provider_keys,
    number_departments,
    number_doctors,
    number_procedures,
    prepare_lines,
    procedure_groups,
)
from claimstar.session import store_table


def test_shuffle_path_matches_broadcast_path(spark, sample_dir):
    lines = jobs.staging(spark, sample_dir).medicare
    prepared = store_table(prepare_lines(lines), "prepared")
    doctors_full = store_table(number_doctors(doctor_groups(prepared)), "doctors")
    doctors = _select_schema(doctors_full, DIM_DOCTORS)
    procedures = store_table(number_procedures(procedure_groups(prepared)), "procedures")
    departments = store_table(number_departments(department_groups(prepared)), "departments")

    hot = hot_provider_keys(doctors_full, 0.05)
    assert hot().count() >= 1  # the sample has a laboratory above 5% of all lines

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    expected = rows(fact_from_prepared(prepared, doctors, procedures, departments))
    # Spark would broadcast these small test tables on its own; switch that
    # off so the shuffle joins really run.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = fact_from_prepared(prepared, doctors, procedures, departments,
                                      max_broadcast_rows=0, hot_doctors=hot)
        plan = shuffled._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in plan and "Union" in plan and "BroadcastHashJoin" in plan
        assert rows(shuffled) == expected
        assert shuffled.agg(F.count_distinct("claim_id")).first()[0] == len(expected)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_session_settings_choose_the_shuffle_path(spark, sample_dir):
    expected = sorted(tuple(r) for r in jobs.specialty_collection_rate(spark, sample_dir).collect())
    keys = {"claimstar.lookup.maxBroadcastRows": "0", "claimstar.lookup.hotShare": "0.05",
            "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        got = sorted(tuple(r) for r in jobs.specialty_collection_rate(spark, sample_dir).collect())
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
