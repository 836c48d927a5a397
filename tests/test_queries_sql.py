"""Every job with DuckDB SQL beside it returns exactly what the SQL returns, on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.  Orders that a
query promises (the units report, the preview) are checked separately.
"""

import pytest

from martkit.plans import audits, backfill, dimensions, extracts, extracts_sql, facts, feed_checks, live, mart_sql, repair, reports, silver, star, sync, watermark
from tests.duck import assert_same_rows, duck_rows

CASES = [
    (silver.silver_build_job, mart_sql.SILVER_SQL),
    (silver.units_report_job, mart_sql.UNITS_REPORT_SQL),
    (silver.silver_preview_job, mart_sql.SILVER_PREVIEW_SQL),
    (dimensions.dim_branch_initial_job, mart_sql.DIM_BRANCH_INITIAL_SQL),
    (dimensions.dim_dealer_initial_job, mart_sql.DIM_DEALER_INITIAL_SQL),
    (dimensions.dim_model_initial_job, mart_sql.DIM_MODEL_INITIAL_SQL),
    (dimensions.dim_date_initial_job, mart_sql.DIM_DATE_INITIAL_SQL),
    (dimensions.dim_branch_incremental_job, mart_sql.DIM_BRANCH_INCREMENTAL_SQL),
    (dimensions.dim_dealer_incremental_job, mart_sql.DIM_DEALER_INCREMENTAL_SQL),
    (dimensions.dim_model_incremental_job, mart_sql.DIM_MODEL_INCREMENTAL_SQL),
    (dimensions.dim_date_incremental_job, mart_sql.DIM_DATE_INCREMENTAL_SQL),
    (dimensions.new_members_branch_job, mart_sql.NEW_MEMBERS_BRANCH_SQL),
    (dimensions.dimension_drift_branch_job, mart_sql.DIMENSION_DRIFT_BRANCH_SQL),
    (dimensions.new_members_dealer_job, mart_sql.NEW_MEMBERS_DEALER_SQL),
    (dimensions.dimension_drift_dealer_job, mart_sql.DIMENSION_DRIFT_DEALER_SQL),
    (dimensions.next_key_per_dimension_job, mart_sql.NEXT_KEY_PER_DIMENSION_SQL),
    (facts.key_lookup_branch_job, mart_sql.KEY_LOOKUP_BRANCH_SQL),
    (facts.fact_build_overwrite_job, mart_sql.FACT_BUILD_OVERWRITE_SQL),
    (facts.fact_build_upsert_job, mart_sql.FACT_BUILD_UPSERT_SQL),
    (facts.fact_refresh_by_date_partition_job, mart_sql.FACT_BUILD_UPSERT_SQL),
    (live.incremental_batch_refresh_job, mart_sql.INCREMENTAL_BATCH_REFRESH_SQL),
    (repair.gold_key_repair_job, mart_sql.GOLD_KEY_REPAIR_SQL),
    (sync.source_change_sync_job, mart_sql.SOURCE_CHANGE_SYNC_SQL),
    (backfill.missed_sales_backfill_job, extracts_sql.MISSED_SALES_BACKFILL_SQL),
    (watermark.watermark_repair_job, extracts_sql.WATERMARK_REPAIR_SQL),
    (star.star_refresh_job, extracts_sql.STAR_REFRESH_SQL),
    (star.star_refresh_rerun_job, extracts_sql.STAR_REFRESH_RERUN_SQL),
    (star.gold_key_integrity_job, extracts_sql.GOLD_KEY_INTEGRITY_SQL),
    (extracts.incremental_extract_job, extracts_sql.INCREMENTAL_EXTRACT_SQL),
    (extracts.watermark_history_job, extracts_sql.WATERMARK_HISTORY_SQL),
    (extracts.extract_restart_job, extracts_sql.EXTRACT_RESTART_SQL),
    (extracts.reset_reload_job, extracts_sql.RESET_RELOAD_SQL),
    (extracts.bronze_inventory_job, extracts_sql.BRONZE_INVENTORY_SQL),
    (extracts.extract_split_plan_job, extracts_sql.EXTRACT_SPLIT_PLAN_SQL),
    (extracts.late_row_audit_job, extracts_sql.LATE_ROW_AUDIT_SQL),
    (live.incremental_star_replay_job, extracts_sql.INCREMENTAL_STAR_REPLAY_SQL),
    (audits.duplicate_load_audit_job, audits.DUPLICATE_LOAD_AUDIT_SQL),
    (audits.member_name_conflicts_job, audits.MEMBER_NAME_CONFLICTS_SQL),
    (audits.null_key_audit_job, audits.NULL_KEY_AUDIT_SQL),
    (audits.date_token_conflicts_job, audits.DATE_TOKEN_CONFLICTS_SQL),
    (audits.date_token_width_audit_job, audits.DATE_TOKEN_WIDTH_AUDIT_SQL),
    (audits.branch_rename_history_job, audits.BRANCH_RENAME_HISTORY_SQL),
    (audits.stored_dim_anomalies_job, audits.STORED_DIM_ANOMALIES_SQL),
    (audits.orphan_fact_keys_job, audits.ORPHAN_FACT_KEYS_SQL),
    (audits.duplicate_fact_grains_job, audits.DUPLICATE_FACT_GRAINS_SQL),
    (audits.fact_source_reconciliation_job, audits.FACT_SOURCE_RECONCILIATION_SQL),
    (reports.revenue_by_branch_category_job, reports.REVENUE_BY_BRANCH_CATEGORY_SQL),
    (reports.gold_revenue_by_date_job, reports.GOLD_REVENUE_BY_DATE_SQL),
    (reports.top_dealers_by_revenue_job, reports.TOP_DEALERS_BY_REVENUE_SQL),
    (reports.yearly_branch_rank_job, reports.YEARLY_BRANCH_RANK_SQL),
    (reports.monthly_revenue_trend_job, reports.MONTHLY_REVENUE_TREND_SQL),
    (reports.category_share_by_year_job, reports.CATEGORY_SHARE_BY_YEAR_SQL),
    (reports.running_units_by_branch_job, reports.RUNNING_UNITS_BY_BRANCH_SQL),
    (reports.revenue_rollup_year_month_job, reports.REVENUE_ROLLUP_YEAR_MONTH_SQL),
    (reports.dealer_count_per_branch_job, reports.DEALER_COUNT_PER_BRANCH_SQL),
    (reports.model_category_catalog_job, reports.MODEL_CATEGORY_CATALOG_SQL),
    (reports.branch_year_over_year_job, reports.BRANCH_YEAR_OVER_YEAR_SQL),
    (reports.daily_sales_snapshot_job, reports.DAILY_SALES_SNAPSHOT_SQL),
    (feed_checks.feed_validation_job, feed_checks.FEED_VALIDATION_SQL),
    (feed_checks.feed_file_summary_job, feed_checks.FEED_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_mart_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_units_report_order(spark, odd_dir):
    rows = silver.units_report_job(spark, odd_dir).collect()

    def key(r):
        return (r.Year is not None, r.Year or 0, r.Total_Units is None, -(r.Total_Units or 0))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_preview_order_is_fixed(spark, odd_dir):
    got = [tuple(r) for r in silver.silver_preview_job(spark, odd_dir).collect()]
    _, want = duck_rows(mart_sql.SILVER_PREVIEW_SQL, odd_dir)
    assert [g[:12] for g in got] == [tuple(w)[:12] for w in want]


def test_feed_validation_finds_every_reason(spark, odd_dir):
    reasons = {r[0] for r in feed_checks.feed_validation_job(spark, odd_dir).select("reason").distinct().collect()}
    assert {"blank", "field_count", "bad_number"} <= reasons


def test_resent_files_are_detected(spark, data_root):
    rows = feed_checks.feed_file_summary_job(spark, f"{data_root}/sf0.1").collect()
    assert any(r.resent_of is not None for r in rows)
