"""DuckDB SQL stating what the silver, dimension and fact jobs return.

Each statement reads the input tables as views named after them
(``car_sales_source``, ``stored_dim_branch``, ...).  Tests run them with
DuckDB over the same Parquet files and compare the results with Spark's.
"""

from __future__ import annotations

from martkit.schema import DIM_BRANCH, DIM_DATE, DIM_DEALER, DIM_MODEL, DimensionSpec

_BUSINESS = (
    "Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, \"Day\", \"Month\", \"Year\", "
    "BranchName, DealerName, Product_Name"
)

SILVER_SQL = f"""
SELECT {_BUSINESS},
       CASE WHEN Model_ID IS NULL THEN NULL
            WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
            ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
       CASE WHEN Units_Sold = 0 THEN NULL
            ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END AS RevenuePerUnit
FROM car_sales_source
"""

UNITS_REPORT_SQL = """
SELECT "Year", BranchName, CAST(SUM(Units_Sold) AS BIGINT) AS Total_Units
FROM car_sales_source
GROUP BY "Year", BranchName
ORDER BY "Year" ASC NULLS FIRST, Total_Units DESC NULLS LAST
"""

SILVER_PREVIEW_SQL = f"""
SELECT * FROM ({SILVER_SQL}) s
ORDER BY Date_ID DESC NULLS LAST, Branch_ID ASC NULLS FIRST, Dealer_ID ASC NULLS FIRST,
         Model_ID ASC NULLS FIRST, Revenue ASC NULLS FIRST, Units_Sold ASC NULLS FIRST,
         "Day" ASC NULLS FIRST, "Month" ASC NULLS FIRST, "Year" ASC NULLS FIRST,
         BranchName ASC NULLS FIRST, DealerName ASC NULLS FIRST, Product_Name ASC NULLS FIRST
LIMIT 5
"""


def _members_sql(spec: DimensionSpec) -> str:
    """Latest row per non-null business key: greatest Date_ID, then greatest attributes."""
    bk = spec.business_key
    if not spec.attributes:
        return f"SELECT DISTINCT {bk} FROM ({SILVER_SQL}) s WHERE {bk} IS NOT NULL"
    attrs = ", ".join(spec.attributes)
    tie = ", ".join(f"{a} DESC NULLS LAST" for a in spec.attributes)
    return f"""
SELECT {bk}, {attrs} FROM (
  SELECT {bk}, {attrs},
         ROW_NUMBER() OVER (PARTITION BY {bk} ORDER BY Date_ID DESC NULLS LAST, {tie}) AS rn
  FROM ({SILVER_SQL}) s WHERE {bk} IS NOT NULL) t
WHERE rn = 1"""


def dimension_initial_sql(spec: DimensionSpec) -> str:
    cols = ", ".join([spec.business_key, *spec.attributes])
    return f"""
SELECT {cols}, CAST(ROW_NUMBER() OVER (ORDER BY {spec.business_key}) AS BIGINT) AS {spec.surrogate_key}
FROM ({_members_sql(spec)}) m
"""


def dimension_incremental_sql(spec: DimensionSpec) -> str:
    bk, key = spec.business_key, spec.surrogate_key
    updated = ", ".join(
        f"CASE WHEN m.{bk} IS NOT NULL THEN m.{a} ELSE s.{a} END AS {a}" for a in spec.attributes
    )
    updated = (", " + updated) if updated else ""
    attrs = "".join(f", m.{a}" for a in spec.attributes)
    return f"""
WITH m AS ({_members_sql(spec)}),
     s AS (SELECT * FROM stored_{spec.name}),
     mx AS (SELECT COALESCE(MAX({key}), 0) AS mk FROM s)
SELECT s.{bk}{updated}, s.{key} FROM s LEFT JOIN m ON s.{bk} = m.{bk}
UNION ALL
SELECT m.{bk}{attrs}, CAST(mx.mk + ROW_NUMBER() OVER (ORDER BY m.{bk}) AS BIGINT) AS {key}
FROM m CROSS JOIN mx
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.{bk} = m.{bk})
"""


DIM_BRANCH_INITIAL_SQL = dimension_initial_sql(DIM_BRANCH)
DIM_DEALER_INITIAL_SQL = dimension_initial_sql(DIM_DEALER)
DIM_MODEL_INITIAL_SQL = dimension_initial_sql(DIM_MODEL)
DIM_DATE_INITIAL_SQL = dimension_initial_sql(DIM_DATE)
DIM_BRANCH_INCREMENTAL_SQL = dimension_incremental_sql(DIM_BRANCH)
DIM_DEALER_INCREMENTAL_SQL = dimension_incremental_sql(DIM_DEALER)
DIM_MODEL_INCREMENTAL_SQL = dimension_incremental_sql(DIM_MODEL)
DIM_DATE_INCREMENTAL_SQL = dimension_incremental_sql(DIM_DATE)

def new_members_sql(spec: DimensionSpec) -> str:
    bk, (name,) = spec.business_key, spec.attributes
    return f"""
WITH m AS ({_members_sql(spec)}),
     c AS (SELECT {bk}, COUNT(*) AS n FROM car_sales_source WHERE {bk} IS NOT NULL GROUP BY {bk})
SELECT m.{bk}, m.{name}, CAST(c.n AS BIGINT) AS "rows"
FROM m JOIN c ON m.{bk} = c.{bk}
WHERE NOT EXISTS (SELECT 1 FROM stored_{spec.name} s WHERE s.{bk} = m.{bk})
"""


def name_drift_sql(spec: DimensionSpec) -> str:
    bk, (name,) = spec.business_key, spec.attributes
    return f"""
WITH m AS ({_members_sql(spec)})
SELECT s.{spec.surrogate_key}, s.{bk}, s.{name} AS stored_name, m.{name} AS incoming_name
FROM stored_{spec.name} s JOIN m ON s.{bk} = m.{bk}
WHERE s.{name} IS DISTINCT FROM m.{name}
"""


NEW_MEMBERS_BRANCH_SQL = new_members_sql(DIM_BRANCH)
NEW_MEMBERS_DEALER_SQL = new_members_sql(DIM_DEALER)
DIMENSION_DRIFT_BRANCH_SQL = name_drift_sql(DIM_BRANCH)
DIMENSION_DRIFT_DEALER_SQL = name_drift_sql(DIM_DEALER)

NEXT_KEY_PER_DIMENSION_SQL = """
SELECT 'branch' AS dimension, CAST(MAX(dim_branch_key) AS BIGINT) AS max_key,
       CAST(COALESCE(MAX(dim_branch_key) + 1, 1) AS BIGINT) AS next_key FROM stored_dim_branch
UNION ALL
SELECT 'dealer', CAST(MAX(dim_dealer_key) AS BIGINT), CAST(COALESCE(MAX(dim_dealer_key) + 1, 1) AS BIGINT) FROM stored_dim_dealer
UNION ALL
SELECT 'model', CAST(MAX(dim_model_key) AS BIGINT), CAST(COALESCE(MAX(dim_model_key) + 1, 1) AS BIGINT) FROM stored_dim_model
UNION ALL
SELECT 'date', CAST(MAX(dim_date_key) AS BIGINT), CAST(COALESCE(MAX(dim_date_key) + 1, 1) AS BIGINT) FROM stored_dim_date
"""

KEY_LOOKUP_BRANCH_SQL = """
SELECT c.*, s.dim_branch_key
FROM car_sales_source c LEFT JOIN stored_dim_branch s ON c.Branch_ID = s.Branch_ID
"""

FACT_BUILD_OVERWRITE_SQL = f"""
WITH src AS ({SILVER_SQL}),
     db AS ({DIM_BRANCH_INITIAL_SQL}), dd AS ({DIM_DEALER_INITIAL_SQL}),
     dm AS ({DIM_MODEL_INITIAL_SQL}), dt AS ({DIM_DATE_INITIAL_SQL})
SELECT src.Revenue, src.Units_Sold, src.RevenuePerUnit,
       dd.dim_dealer_key, db.dim_branch_key, dm.dim_model_key, dt.dim_date_key
FROM src
LEFT JOIN db ON src.Branch_ID = db.Branch_ID
LEFT JOIN dd ON src.Dealer_ID = dd.Dealer_ID
LEFT JOIN dm ON src.Model_ID = dm.Model_ID
LEFT JOIN dt ON src.Date_ID = dt.Date_ID
"""

FACT_BUILD_UPSERT_SQL = f"""
WITH src AS ({SILVER_SQL}),
     db AS ({DIM_BRANCH_INCREMENTAL_SQL}), dd AS ({DIM_DEALER_INCREMENTAL_SQL}),
     dm AS ({DIM_MODEL_INCREMENTAL_SQL}), dt AS ({DIM_DATE_INCREMENTAL_SQL}),
     keyed AS (
       SELECT src.Revenue, src.Units_Sold,
              dd.dim_dealer_key, db.dim_branch_key, dm.dim_model_key, dt.dim_date_key
       FROM src
       LEFT JOIN (SELECT * FROM db WHERE Branch_ID IS NOT NULL) db ON src.Branch_ID = db.Branch_ID
       LEFT JOIN (SELECT * FROM dd WHERE Dealer_ID IS NOT NULL) dd ON src.Dealer_ID = dd.Dealer_ID
       LEFT JOIN (SELECT * FROM dm WHERE Model_ID IS NOT NULL) dm ON src.Model_ID = dm.Model_ID
       LEFT JOIN (SELECT * FROM dt WHERE Date_ID IS NOT NULL) dt ON src.Date_ID = dt.Date_ID),
     g AS (
       SELECT CAST(SUM(Revenue) AS BIGINT) AS Revenue, CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold,
              dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key
       FROM keyed GROUP BY dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key)
SELECT Revenue, Units_Sold,
       CASE WHEN Units_Sold = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END AS RevenuePerUnit,
       dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key
FROM g
UNION ALL
SELECT f.Revenue, f.Units_Sold, f.RevenuePerUnit, f.dim_dealer_key, f.dim_branch_key, f.dim_model_key, f.dim_date_key
FROM stored_fact f
WHERE NOT EXISTS (
  SELECT 1 FROM g
  WHERE g.dim_dealer_key IS NOT DISTINCT FROM f.dim_dealer_key
    AND g.dim_branch_key IS NOT DISTINCT FROM f.dim_branch_key
    AND g.dim_model_key IS NOT DISTINCT FROM f.dim_model_key
    AND g.dim_date_key IS NOT DISTINCT FROM f.dim_date_key)
"""

# The same upsert when only sales above the star's newest date count.
INCREMENTAL_BATCH_REFRESH_SQL = FACT_BUILD_UPSERT_SQL.replace(
    "FROM car_sales_source",
    "FROM (SELECT * FROM car_sales_source"
    " WHERE Date_ID > COALESCE((SELECT MAX(Date_ID) FROM stored_dim_date), 'DT00000')) batch",
)


def _repaired_dimension_sql(spec: DimensionSpec) -> str:
    """CTEs: the repaired dimension, and every removed key with the one that replaces it."""
    name, bk, key = spec.name, spec.business_key, spec.surrogate_key
    return f"""
least_{name} AS (SELECT {bk}, MIN({key}) AS kept FROM stored_{name} WHERE {bk} IS NOT NULL GROUP BY {bk}),
repaired_{name} AS (SELECT s.* FROM stored_{name} s JOIN least_{name} l ON s.{bk} = l.{bk} AND s.{key} = l.kept),
keys_{name} AS (SELECT s.{key} AS removed, l.kept FROM stored_{name} s LEFT JOIN least_{name} l ON s.{bk} = l.{bk}
                WHERE l.kept IS NULL OR s.{key} <> l.kept)"""


def _gold_key_repair_sql() -> str:
    refreshed = FACT_BUILD_UPSERT_SQL.replace("FROM stored_fact f", "FROM repaired_fact f")
    keys = []
    for spec in (DIM_DEALER, DIM_BRANCH, DIM_MODEL, DIM_DATE):
        name, key = spec.name, spec.surrogate_key
        refreshed = refreshed.replace(f"FROM stored_{name}", f"FROM repaired_{name}")
        # New keys start above the greatest key that the dimension held before.
        refreshed = refreshed.replace(f"COALESCE(MAX({key}), 0) AS mk FROM s", f"COALESCE(MAX({key}), 0) AS mk FROM stored_{name}")
        keys.append(f"CASE WHEN {name}.removed IS NULL THEN f.{key} ELSE {name}.kept END AS {key}")
    joins = " ".join(f"LEFT JOIN keys_{s.name} {s.name} ON f.{s.surrogate_key} = {s.name}.removed" for s in (DIM_DEALER, DIM_BRANCH, DIM_MODEL, DIM_DATE))
    dims = ",".join(map(_repaired_dimension_sql, (DIM_DEALER, DIM_BRANCH, DIM_MODEL, DIM_DATE)))
    return f"""
WITH {dims},
pointed AS (SELECT f.Revenue, f.Units_Sold, {', '.join(keys)} FROM stored_fact f {joins}),
summed AS (SELECT CAST(SUM(Revenue) AS BIGINT) AS Revenue, CAST(SUM(Units_Sold) AS BIGINT) AS Units_Sold,
                  dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key
           FROM pointed GROUP BY dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key),
repaired_fact AS (SELECT *, CASE WHEN Units_Sold = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END AS RevenuePerUnit
                  FROM summed)
SELECT * FROM ({refreshed}) refreshed
"""


GOLD_KEY_REPAIR_SQL = _gold_key_repair_sql()

_KEYS = "dim_dealer_key, dim_branch_key, dim_model_key, dim_date_key"

# Stored and summed grains side by side; only those that differ are listed.
SOURCE_CHANGE_SYNC_SQL = f"""
WITH fresh AS ({FACT_BUILD_UPSERT_SQL.replace("FROM stored_fact f", "FROM (SELECT * FROM stored_fact WHERE false) f")}),
     old AS (SELECT {_KEYS}, COUNT(*) AS n, CAST(SUM(Revenue) AS BIGINT) AS old_revenue, CAST(SUM(Units_Sold) AS BIGINT) AS old_units
             FROM stored_fact GROUP BY {_KEYS}),
     compared AS (
       SELECT {", ".join(f"CASE WHEN o.n IS NULL THEN n.{k} ELSE o.{k} END AS {k}" for k in _KEYS.split(", "))},
              CASE WHEN o.n IS NULL THEN 'insert' WHEN n.known IS NULL THEN 'delete'
                   WHEN o.n > 1 OR o.old_revenue IS DISTINCT FROM n.Revenue OR o.old_units IS DISTINCT FROM n.Units_Sold THEN 'update' END AS change,
              o.old_revenue, o.old_units, n.Revenue, n.Units_Sold
       FROM old o FULL JOIN (SELECT *, true AS known FROM fresh) n
         ON {" AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in _KEYS.split(", "))})
SELECT * FROM compared WHERE change IS NOT NULL
"""
