"""Physical plans: filters reach the scan, no Python UDF runs, keys are numbered in parallel."""


from martkit.operators.extract import watermark_range
from martkit.plans import facts, silver
from martkit.plans.inputs import source_as_bronze


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_range_is_pushed_to_parquet(spark, odd_dir):
    df = watermark_range(source_as_bronze(spark, odd_dir), "Date_ID", "DT03500", "DT04000").select("Revenue")
    p = plan(df)
    assert "PushedFilters" in p and "GreaterThan(Date_ID,DT03500)" in p and "LessThanOrEqual(Date_ID,DT04000)" in p
    assert "ReadSchema: struct<Revenue:bigint,Date_ID:string>" in p


def test_report_plans_stay_in_the_jvm(spark, odd_dir):
    for df in (silver.units_report_job(spark, odd_dir), facts.key_lookup_branch_job(spark, odd_dir)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_units_report_aggregates_before_shuffle(spark, odd_dir):
    p = silver.units_report_job(spark, odd_dir)._jdf.queryExecution().sparkPlan().toString()
    assert p.count("HashAggregate") >= 2


def test_feed_validation_splits_each_line_once(spark, odd_dir):
    from martkit.plans.feed_checks import feed_validation_job

    assert plan(feed_validation_job(spark, odd_dir)).count("regexp_extract_all") == 1


def test_fact_upsert_copies_untouched_dates_without_shuffle(spark, odd_dir):
    from martkit.operators.upsert import fact_upsert
    from martkit.plans.facts import aggregate_to_grain, star_key_join
    from martkit.plans.inputs import stored_dimensions, stored_fact
    from martkit.plans.silver import silver_build
    from martkit.schema import FACT_COLUMNS, FACT_KEYS

    grains = aggregate_to_grain(star_key_join(silver_build(source_as_bronze(spark, odd_dir)), stored_dimensions(spark, odd_dir)))
    merged = fact_upsert(stored_fact(spark, odd_dir).select(*FACT_COLUMNS), grains, FACT_KEYS, prune_on="dim_date_key")
    p = merged._jdf.queryExecution().sparkPlan().toString()
    assert "LeftAnti" in p and "BroadcastHashJoin" in p


def test_duplicate_audit_groups_only_after_the_shuffle(spark):
    """Tasks that read the source must not hold its distinct sales in memory."""
    from martkit.plans.audits import duplicate_load_audit
    from martkit.schema import SALES_SCHEMA

    source = spark.createDataFrame([], SALES_SCHEMA).selectExpr("*", "timestamp'2024-01-01' AS loaded_at")
    source = source.unionByName(spark.range(1).selectExpr(*[f"CAST(id AS {f.dataType.simpleString()}) AS {f.name}" for f in SALES_SCHEMA.fields], "timestamp'2024-01-01' AS loaded_at"))
    plan = duplicate_load_audit(source)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange") :]
