"""DuckDB SQL stating what the extract jobs and the star refresh return.

A recursive query replays the watermark over ``extract_runs``: each run
sees the source rows loaded by its ``run_at``, fixes ``hi`` as their
greatest Date_ID, and lands ``w < Date_ID <= hi`` when its copy succeeded
and ``hi > w``.
"""

from __future__ import annotations

from martkit.plans.mart_sql import (
    DIM_BRANCH_INCREMENTAL_SQL,
    DIM_DATE_INCREMENTAL_SQL,
    DIM_DEALER_INCREMENTAL_SQL,
    DIM_MODEL_INCREMENTAL_SQL,
    FACT_BUILD_UPSERT_SQL,
)

_BUSINESS = (
    "s.Branch_ID, s.Dealer_ID, s.Model_ID, s.Revenue, s.Units_Sold, s.Date_ID, s.\"Day\", s.\"Month\", s.\"Year\", "
    "s.BranchName, s.DealerName, s.Product_Name"
)

# One row per run: run_id, run_at, copy_ok, rows_seen, w_before, hi, w_after, lands.
_WATERMARK_CTE = """
RECURSIVE runs AS (
  SELECT r.run_id, r.run_at, r.copy_ok, ROW_NUMBER() OVER (ORDER BY r.run_id) AS i,
         (SELECT MAX(Date_ID) FROM car_sales_source c WHERE c.loaded_at <= r.run_at) AS hi,
         (SELECT COUNT(*) FROM car_sales_source c WHERE c.loaded_at <= r.run_at) AS rows_seen
  FROM extract_runs r),
wm(i, run_id, run_at, copy_ok, rows_seen, w_before, hi, w_after) AS (
  SELECT i, run_id, run_at, copy_ok, rows_seen, 'DT00000', hi,
         CASE WHEN copy_ok AND hi > 'DT00000' THEN hi ELSE 'DT00000' END
  FROM runs WHERE i = 1
  UNION ALL
  SELECT r.i, r.run_id, r.run_at, r.copy_ok, r.rows_seen, wm.w_after, r.hi,
         CASE WHEN r.copy_ok AND r.hi > wm.w_after THEN r.hi ELSE wm.w_after END
  FROM runs r JOIN wm ON r.i = wm.i + 1),
landing AS (SELECT * FROM wm WHERE copy_ok AND hi > w_before),
landed AS (
  SELECT s.*, l.run_id, l.w_before AS batch_from
  FROM car_sales_source s JOIN landing l
    ON s.Date_ID > l.w_before AND s.Date_ID <= l.hi AND s.loaded_at <= l.run_at)
"""

INCREMENTAL_EXTRACT_SQL = f"""
WITH {_WATERMARK_CTE}
SELECT {_BUSINESS}, CAST(s.run_id AS BIGINT) AS run_id, s.batch_from FROM landed s
"""

EXTRACT_RESTART_SQL = INCREMENTAL_EXTRACT_SQL

WATERMARK_HISTORY_SQL = f"""
WITH {_WATERMARK_CTE}
SELECT CAST(wm.run_id AS BIGINT) AS run_id, wm.copy_ok, CAST(wm.rows_seen AS BIGINT) AS rows_seen,
       wm.w_before AS batch_from, wm.hi AS batch_to,
       CAST((SELECT COUNT(*) FROM landed l WHERE l.run_id = wm.run_id) AS BIGINT) AS rows_landed,
       wm.w_after AS watermark_after
FROM wm
"""

BRONZE_INVENTORY_SQL = f"""
WITH {_WATERMARK_CTE}
SELECT batch_from, CAST(run_id AS BIGINT) AS run_id, CAST(COUNT(*) AS BIGINT) AS row_count,
       MIN(Date_ID) AS min_date_id, MAX(Date_ID) AS max_date_id
FROM landed GROUP BY batch_from, run_id
"""

LATE_ROW_AUDIT_SQL = f"""
WITH {_WATERMARK_CTE}
SELECT {_BUSINESS}, s.loaded_at,
       CASE WHEN s.Date_ID IS NULL THEN 'null_date' ELSE 'late' END AS reason
FROM car_sales_source s
WHERE NOT EXISTS (
  SELECT 1 FROM landing l
  WHERE s.Date_ID > l.w_before AND s.Date_ID <= l.hi AND s.loaded_at <= l.run_at)
"""

RESET_RELOAD_SQL = f"""
SELECT {_BUSINESS}, 'DT00000' AS batch_from
FROM car_sales_source s
WHERE s.Date_ID > 'DT00000' AND s.Date_ID <= (SELECT MAX(Date_ID) FROM car_sales_source)
"""

INCREMENTAL_STAR_REPLAY_SQL = f"""
WITH {_WATERMARK_CTE},
g AS (
  SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID,
         CAST(SUM(Revenue) AS BIGINT) AS Revenue, CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold
  FROM landed GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID)
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, Revenue, Units_Sold,
       CASE WHEN Units_Sold = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END AS RevenuePerUnit
FROM g
"""

_STAR_COUNTS = f"""
SELECT 'silver' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM car_sales_source
UNION ALL SELECT 'dim_branch', CAST(COUNT(*) AS BIGINT) FROM ({DIM_BRANCH_INCREMENTAL_SQL}) t
UNION ALL SELECT 'dim_dealer', CAST(COUNT(*) AS BIGINT) FROM ({DIM_DEALER_INCREMENTAL_SQL}) t
UNION ALL SELECT 'dim_model', CAST(COUNT(*) AS BIGINT) FROM ({DIM_MODEL_INCREMENTAL_SQL}) t
UNION ALL SELECT 'dim_date', CAST(COUNT(*) AS BIGINT) FROM ({DIM_DATE_INCREMENTAL_SQL}) t
UNION ALL SELECT 'factsales', CAST(COUNT(*) AS BIGINT) FROM ({FACT_BUILD_UPSERT_SQL}) t
"""

STAR_REFRESH_SQL = _STAR_COUNTS

STAR_REFRESH_RERUN_SQL = f"SELECT table_name, row_count, false AS changed FROM ({_STAR_COUNTS}) c"

GOLD_KEY_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS dimension,
       CAST(COUNT(*) FILTER (WHERE f.{key} IS NULL) AS BIGINT) AS null_keys,
       CAST(COUNT(*) FILTER (WHERE f.{key} IS NOT NULL
                             AND f.{key} NOT IN (SELECT {key} FROM ({dim_sql}) d)) AS BIGINT) AS orphan_keys
FROM ({FACT_BUILD_UPSERT_SQL}) f"""
    for label, key, dim_sql in (
        ("branch", "dim_branch_key", DIM_BRANCH_INCREMENTAL_SQL),
        ("dealer", "dim_dealer_key", DIM_DEALER_INCREMENTAL_SQL),
        ("model", "dim_model_key", DIM_MODEL_INCREMENTAL_SQL),
        ("date", "dim_date_key", DIM_DATE_INCREMENTAL_SQL),
    )
)

EXTRACT_SPLIT_PLAN_SQL = """
WITH counts AS (SELECT Date_ID, count(*) AS n FROM car_sales_source WHERE Date_ID > 'DT00000' GROUP BY 1),
placed AS (SELECT Date_ID, n, sum(n) OVER (ORDER BY Date_ID) AS up_to, sum(n) OVER () AS total FROM counts),
shares AS (SELECT (16 * up_to + total - 1) // total AS share, max(Date_ID) AS hi, sum(n) AS row_count FROM placed GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY share) AS INTEGER) AS range_no,
       lag(hi, 1, 'DT00000') OVER (ORDER BY share) AS lo, hi, CAST(row_count AS BIGINT) AS row_count
FROM shares
"""

_GRAIN_SUMS = """SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID,
         CAST(SUM(Revenue) AS BIGINT) AS Revenue, CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold"""
_SAME_GRAIN = " AND ".join(f"{{0}}.{c} IS NOT DISTINCT FROM {{1}}.{c}" for c in ("Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"))

MISSED_SALES_BACKFILL_SQL = f"""
WITH {_WATERMARK_CTE},
late AS (SELECT DISTINCT Branch_ID, Dealer_ID, Model_ID, Date_ID FROM ({LATE_ROW_AUDIT_SQL}) a WHERE reason = 'late'),
old AS ({_GRAIN_SUMS}, COUNT(*) AS n FROM landed GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID),
new AS ({_GRAIN_SUMS} FROM car_sales_source GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID)
SELECT late.*, old.n IS NULL AS is_new, old.Revenue AS old_revenue, old.Units_Sold AS old_units, new.Revenue, new.Units_Sold
FROM late JOIN new ON {_SAME_GRAIN.format("late", "new")} LEFT JOIN old ON {_SAME_GRAIN.format("late", "old")}
"""

# Undone runs leave bronze; the catch-up run lands what is well-formed above the watermark before them.
WATERMARK_REPAIR_SQL = f"""
WITH {_WATERMARK_CTE},
start AS (
  SELECT COALESCE((SELECT MIN(batch_from) FROM landed WHERE NOT regexp_full_match(Date_ID, 'DT[0-9]{{5}}')),
                  (SELECT MAX(w_after) FROM wm), 'DT00000') AS w),
bronze AS (
  SELECT {_BUSINESS} FROM landed s, start WHERE s.batch_from < w
  UNION ALL
  SELECT {_BUSINESS} FROM car_sales_source s, start WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{{5}}') AND s.Date_ID > w),
g AS ({_GRAIN_SUMS} FROM bronze GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID)
SELECT *, CASE WHEN Units_Sold = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END AS RevenuePerUnit
FROM g
"""
