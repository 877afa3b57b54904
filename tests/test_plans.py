"""Physical plans stay JVM-side, never pair rows blindly, and push filters to the scan."""

import pytest

from tarmac.plans import bookings, fact, passengers, routes


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fact.curated_fact, routes.curation_route, passengers.passenger_dimension,
                                 bookings.latest_booking_state])
def test_no_python_and_no_cartesian(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_changed_since_reaches_the_scan_and_prunes_columns(spark, small_dir):
    text = plan_text(bookings.bookings_changed_since(spark, small_dir))
    scan = next(line for line in text.splitlines() if "PushedFilters" in line)
    pushed = scan[scan.index("PushedFilters"):scan.index("ReadSchema")]
    assert "GreaterThan(_fivetran_synced" in pushed
    read_schema = scan[scan.index("ReadSchema"):]
    assert "total_amount" not in read_schema and "booking_status" in read_schema


def test_route_counts_avoid_the_distinct_expand(spark, small_dir):
    text = plan_text(routes.route_traffic_counts(spark, small_dir))
    assert "Expand" not in text and "Generate" in text


def test_fact_spreads_null_ticket_keys_and_limits_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(fact.curated_fact(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(coalesce(tk_ticket_id" in text
    limits = [line for line in text.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits)
