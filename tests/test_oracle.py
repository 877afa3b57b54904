"""Spark jobs against independently written DuckDB SQL over the same tables."""

import pytest

from tarmac.plans import bookings, fact, journeys, passengers, profiling, quality, reports, revenue, routes, staging
from tests.conftest import assert_same_rows, duck_rows

P = passengers.PASSENGER_SQL

CASES = {
    "stage_booking": (staging.stage_booking, staging.STAGED_TABLE_SQL["booking"]),
    "stage_passenger": (staging.stage_passenger, staging.STAGED_TABLE_SQL["passenger"]),
    "stage_segment": (staging.stage_segment, staging.STAGED_TABLE_SQL["segment"]),
    "stage_ticket": (staging.stage_ticket, staging.STAGED_TABLE_SQL["ticket"]),
    "stage_ticket_segment": (staging.stage_ticket_segment, staging.STAGED_TABLE_SQL["ticket_segment"]),
    "stage_ticket_passenger": (staging.stage_ticket_passenger, staging.STAGED_TABLE_SQL["ticket_passenger"]),
    "live_segments": (staging.live_segments, staging.LIVE_SEGMENTS_SQL),
    "staging_cast_failures": (staging.cast_failure_report, staging.STAGING_CAST_FAILURES_SQL),
    "latest_booking_state": (bookings.latest_booking_state, bookings.LATEST_BOOKING_STATE_SQL),
    "current_bookings": (bookings.current_bookings, bookings.CURRENT_BOOKINGS_SQL),
    "booking_sync_cutoff": (bookings.booking_sync_cutoff, bookings.BOOKING_SYNC_CUTOFF_SQL),
    "bookings_changed_since": (bookings.bookings_changed_since, bookings.BOOKINGS_CHANGED_SINCE_SQL),
    "distinct_routes": (routes.distinct_routes, routes.DISTINCT_ROUTES_SQL),
    "route_monthly_traffic": (routes.route_monthly_traffic, routes.ROUTE_MONTHLY_TRAFFIC_SQL),
    "booking_lead_time_bands": (fact.booking_lead_time_bands, fact.BOOKING_LEAD_TIME_BANDS_SQL),
    "booking_traveller_counts": (fact.booking_traveller_counts, fact.BOOKING_TRAVELLER_COUNTS_SQL),
    "confirmed_booking_passenger_counts": (fact.confirmed_booking_passenger_counts,
                                           fact.CONFIRMED_BOOKING_PASSENGER_COUNTS_SQL),
    "source_freshness_profile": (profiling.source_freshness_profile, profiling.SOURCE_FRESHNESS_PROFILE_SQL),
    "source_orphan_references": (profiling.source_orphan_references, profiling.SOURCE_ORPHAN_REFERENCES_SQL),
    "source_volume_anomalies": (profiling.source_volume_anomalies, profiling.SOURCE_VOLUME_ANOMALIES_SQL),
    "ticket_segment_fact": (revenue.ticket_segment_fact, revenue.TICKET_SEGMENT_FACT_SQL),
    "route_revenue": (revenue.route_revenue, revenue.ROUTE_REVENUE_SQL),
    "booking_status_transitions": (reports.booking_status_transitions, reports.BOOKING_STATUS_TRANSITIONS_SQL),
    "month_end_booking_position": (reports.month_end_booking_position, reports.MONTH_END_BOOKING_POSITION_SQL),
    "passenger_cohort_retention": (reports.passenger_cohort_retention, reports.PASSENGER_COHORT_RETENTION_SQL),
    "booking_ticket_reconciliation": (reports.booking_ticket_reconciliation, reports.BOOKING_TICKET_RECONCILIATION_SQL),
    "traveller_trip_metrics": (journeys.traveller_trip_metrics, journeys.TRAVELLER_TRIP_METRICS_SQL),
    "broken_connections": (journeys.broken_connections, journeys.BROKEN_CONNECTIONS_SQL),
    "passenger_snapshot": (passengers.passenger_snapshot, P["passenger_snapshot"]),
    "passenger_history_replay": (passengers.passenger_history_replay, P["passenger_history_replay"]),
    "passenger_version_metrics": (passengers.passenger_version_metrics, P["passenger_version_metrics"]),
    "dim_passenger": (passengers.dim_passenger, P["dim_passenger"]),
    "current_passengers": (passengers.current_passengers, P["current_passengers"]),
    "top_passengers_by_lifetime_value": (passengers.top_passengers_by_lifetime_value,
                                         P["top_passengers_by_lifetime_value"]),
    "passenger_age_groups": (passengers.passenger_age_groups, P["passenger_age_groups"]),
    "passenger_contact_profile": (passengers.passenger_contact_profile, P["passenger_contact_profile"]),
    "passenger_metrics_as_of": (passengers.passenger_metrics_as_of, P["passenger_metrics_as_of"]),
    "booking_passenger_version_join": (passengers.booking_passenger_version_join,
                                       P["booking_passenger_version_join"]),
    "passenger_history_closures": (passengers.passenger_history_closures, P["passenger_history_closures"]),
    "passenger_change_frequency": (passengers.passenger_change_frequency, P["passenger_change_frequency"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_independent_sql(spark, data_root, which, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{which}"
    assert_same_rows(job(spark, data_dir), duck_rows(data_dir, sql))


@pytest.mark.parametrize("name", sorted(quality.QUALITY_SQL))
def test_quality_jobs_match_sql_over_the_fact(spark, data_root, tmp_path, name):
    data_dir = f"{data_root}/odd"
    fact.curated_fact(spark, data_dir).write.parquet(f"{tmp_path}/fact")
    sql = f"WITH f AS (SELECT * FROM read_parquet('{tmp_path}/fact/*.parquet')) " + quality.QUALITY_SQL[name]
    assert_same_rows(getattr(quality, name)(spark, data_dir), duck_rows(data_dir, sql))
