import math

from martkit.plans import reports
from tests.duck import duck_rows


def _within(values, q, v):
    n = len(values)
    lo = max(0, math.floor(q * n - 0.01 * n))
    hi = min(n - 1, math.ceil(q * n + 0.01 * n))
    return values[lo] - 1e-9 <= v <= values[hi] + 1e-9


def test_revenue_per_unit_quantiles_rank_error(spark, odd_dir):
    got = {r.model_category: r for r in reports.revenue_per_unit_quantiles_job(spark, odd_dir).collect()}
    _, rows = duck_rows(
        """SELECT CASE WHEN strpos(Model_ID, '-') = 0 THEN Model_ID ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END c,
                  list(CAST(Revenue AS DOUBLE) / Units_Sold)
           FROM car_sales_source WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold <> 0 GROUP BY 1""",
        odd_dir,
    )
    assert set(got) == {c for c, _ in rows}
    for c, vals in rows:
        vals = sorted(vals)
        assert got[c].n == len(vals)
        assert _within(vals, 0.5, got[c].p50) and _within(vals, 0.9, got[c].p90)


def test_approx_distinct_models_within_bounds(spark, odd_dir):
    got = {r.Branch_ID: r for r in reports.approx_distinct_models_per_branch_job(spark, odd_dir).collect()}
    _, rows = duck_rows(
        "SELECT Branch_ID, COUNT(DISTINCT Model_ID), COUNT(*) FROM car_sales_source WHERE Branch_ID IS NOT NULL GROUP BY 1",
        odd_dir,
    )
    assert set(got) == {b for b, _, _ in rows}
    for b, exact, n in rows:
        assert got[b].sales_rows == n
        if exact < 100:
            assert got[b].models == exact
        assert math.floor(exact * 0.95) <= got[b].models <= math.ceil(exact * 1.05)


def test_arrival_lag_quantiles(spark, odd_dir):
    got = {r.Year: r for r in reports.arrival_lag_quantiles_job(spark, odd_dir).collect()}
    _, rows = duck_rows(
        """SELECT "Year", list((epoch_us(loaded_at) - epoch_us(make_timestamp("Year", "Month", "Day", 0, 0, 0))) / 86400e6)
           FROM car_sales_source WHERE try_cast(make_date("Year", "Month", "Day") AS DATE) IS NOT NULL GROUP BY 1""",
        odd_dir,
    )
    assert set(got) == {y for y, _ in rows}
    for y, vals in rows:
        vals = sorted(vals)
        r = got[y]
        assert r.n == len(vals)
        assert abs(r.max_lag - vals[-1]) < 1e-9
        assert _within(vals, 0.5, r.p50) and _within(vals, 0.99, r.p99)
