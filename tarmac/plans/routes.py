"""Route dimension: traffic, seasonality, regions, haul class and popularity
per directed city pair, computed from live flight legs.

A route is the pair (departure_city, arrival_city) as stored: case, spaces
and accents matter and a NULL city is a value of its own.

All distinct counts come from one pass. Each leg is exploded into up to four
tagged values (segment, booking, airline, flight number); a first aggregation
on (route, tag, value) deduplicates them with a map-side partial aggregate and
a second one counts per route. That replaces Spark's generic rewrite of eight
distinct aggregates (which expands every row nine-fold) and keeps a busy route
from landing in one task: the first shuffle is keyed by the value as well.
Leg statistics (mean duration, first and last date) ride along as partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.functions import derive
from tarmac.functions.keys import surrogate_key
from tarmac.plans.staging import LIVE_SEGMENTS_SQL, live_segments
from tarmac.session import fresh_location
from tarmac.sources.catalog import publish_table, publish_view
from tarmac.sources.sinks import write_table

ROUTE = ["departure_city", "arrival_city"]
SEASON_COLUMNS = ["winter_flight_count", "spring_flight_count", "summer_flight_count", "autumn_flight_count"]
KIND_SEGMENT, KIND_BOOKING, KIND_AIRLINE, KIND_FLIGHT = 0, 1, 2, 3
COUNTED = {KIND_SEGMENT: "segment_id", KIND_BOOKING: "booking_id", KIND_AIRLINE: "airline", KIND_FLIGHT: "flight_number"}


def _season_bit(date: Column) -> Column:
    month = F.month(date)
    expr = F.when(date.isNull(), F.lit(0))
    for i, (_, months) in enumerate(derive.SEASONS):
        expr = expr.when(month.isin(months), F.lit(1 << i))
    return expr.otherwise(F.lit(0))


def route_order() -> list[Column]:
    """Routes by city text in code-point order, NULL after all text."""
    return [F.col(c).asc_nulls_last() for c in ROUTE]


def route_measures(legs: DataFrame, kinds: Sequence[int] = tuple(COUNTED)) -> DataFrame:
    """Per route: distinct segment, booking, airline and flight-number counts,
    distinct segments per season, mean duration and first and last departure.

    Only the ``kinds`` of value asked for are shuffled; counts of others are 0, and the statistics need segments.
    """
    tagged = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(COUNTED[k]).alias("value")) for k in kinds))
    # Entries of the first kind are kept even with a NULL value, so that every leg feeds the statistics and every route is there.
    kept = F.filter(tagged, lambda t: (t["kind"] == kinds[0]) | t["value"].isNotNull())
    exploded = legs.select(
        *ROUTE,
        F.explode(kept).alias("t"),
        _season_bit(F.col("departure_date")).alias("season_bit"),
        "duration_minutes",
        "departure_date",
    )
    is_seg = F.col("t.kind") == KIND_SEGMENT
    per_value = exploded.groupBy(*ROUTE, F.col("t.kind").alias("kind"), F.col("t.value").alias("value")).agg(
        F.bit_or("season_bit").alias("seasons"),
        F.sum(F.when(is_seg, F.col("duration_minutes"))).cast("long").alias("duration_sum"),
        F.count(F.when(is_seg, F.col("duration_minutes"))).alias("duration_n"),
        F.min(F.when(is_seg, F.col("departure_date"))).alias("first_date"),
        F.max(F.when(is_seg, F.col("departure_date"))).alias("last_date"),
    )
    kind = F.col("kind")
    segment = (kind == KIND_SEGMENT) & F.col("value").isNotNull()
    seasons = [
        F.count_if(segment & ((F.col("seasons").bitwiseAND(1 << i)) != 0)).alias(name)
        for i, name in enumerate(SEASON_COLUMNS)
    ]
    duration_n = F.sum("duration_n")
    return per_value.groupBy(*ROUTE).agg(
        F.count_if(segment).alias("segment_count"),
        *seasons,
        F.count_if((kind == KIND_BOOKING) & F.col("value").isNotNull()).alias("total_booking_count"),
        F.count_if(kind == KIND_AIRLINE).alias("airline_count"),
        F.count_if(kind == KIND_FLIGHT).alias("flight_number_count"),
        F.when(duration_n > 0, F.sum("duration_sum").cast("double") / duration_n).alias("avg_duration_minutes"),
        F.min("first_date").alias("first_service_date"),
        F.max("last_date").alias("last_service_date"),
    )


def with_popularity_rank(routes: DataFrame) -> DataFrame:
    """Number routes 1..n by distinct bookings, most first; ties by cities.

    The numbering needs one ordered pass over the routes. Routes are
    aggregated city pairs, so their number is bounded by the square of the
    number of distinct city spellings, not by data volume.
    """
    w = Window.orderBy(F.col("total_booking_count").desc(), *route_order())
    return routes.withColumn("popularity_rank", F.row_number().over(w).cast("long"))


def curate_routes(legs: DataFrame, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The curated route table (everything but the hashed route key)."""
    m = route_measures(legs)
    seasons = [F.col(c) for c in SEASON_COLUMNS]
    routes = m.select(
        derive.route_code("departure_city", "arrival_city").alias("route_code"),
        *ROUTE,
        derive.city_region("departure_city").alias("departure_region"),
        derive.city_region("arrival_city").alias("arrival_region"),
        "segment_count",
        *SEASON_COLUMNS,
        "total_booking_count",
        "airline_count",
        "flight_number_count",
        "avg_duration_minutes",
        "first_service_date",
        "last_service_date",
    )
    routes = with_popularity_rank(routes)
    return routes.select(
        *[c for c in routes.columns if c != "popularity_rank"][:16],
        derive.route_type("departure_region", "arrival_region").alias("route_type"),
        derive.haul_category("avg_duration_minutes").alias("distance_category"),
        "popularity_rank",
        derive.is_seasonal(seasons, F.col("segment_count")).alias("is_seasonal_route"),
        derive.peak_season(seasons).alias("peak_season"),
        F.lit(run.run_ts).cast("timestamp_ntz").alias("_dbt_created_at"),
        F.lit(run.run_ts).cast("timestamp_ntz").alias("_dbt_updated_at"),
        F.lit(run.run_id).alias("_dbt_invocation_id"),
    )


def route_mart_columns(curated: list[str]) -> list[Column | str]:
    """Columns of the mart view over the curated routes: the hashed route key first."""
    return [surrogate_key("departure_city", "arrival_city").alias("dw_route_id"), *curated]


def route_dimension(curated_routes: DataFrame) -> DataFrame:
    return curated_routes.select(*route_mart_columns(curated_routes.columns))


# ---- jobs over the raw segment table ---------------------------------------------


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directed city pair flown by a live leg, with its route code."""
    legs = live_segments(spark, data_dir).select(*ROUTE).distinct()
    return legs.select(*ROUTE, derive.route_code("departure_city", "arrival_city").alias("route_code"))


def route_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each route end and whether the route is domestic."""
    legs = live_segments(spark, data_dir).select(*ROUTE).distinct()
    dep, arr = derive.city_region("departure_city"), derive.city_region("arrival_city")
    return legs.select(*ROUTE, dep.alias("departure_region"), arr.alias("arrival_region"),
                       derive.route_type(dep, arr).alias("route_type"))


def route_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct segments, bookings, airlines and flight numbers per route."""
    m = route_measures(live_segments(spark, data_dir))
    return m.select(*ROUTE, "segment_count", "total_booking_count", "airline_count", "flight_number_count")


def route_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct live legs per route departing in each northern season."""
    return route_measures(live_segments(spark, data_dir), [KIND_SEGMENT]).select(*ROUTE, *SEASON_COLUMNS)


def route_service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scheduled duration and first and last departure date per route."""
    return live_segments(spark, data_dir).groupBy(*ROUTE).agg(
        F.avg("duration_minutes").alias("avg_duration_minutes"), F.min("departure_date").alias("first_service_date"),
        F.max("departure_date").alias("last_service_date"))


def route_haul_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short, medium or long haul from the mean scheduled duration."""
    m = route_service_stats(spark, data_dir)
    return m.select(*ROUTE, "avg_duration_minutes", derive.haul_category("avg_duration_minutes").alias("distance_category"))


def route_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the busiest season holds over 40% of a route's legs, and which."""
    m = route_measures(live_segments(spark, data_dir), [KIND_SEGMENT])
    seasons = [F.col(c) for c in SEASON_COLUMNS]
    return m.select(*ROUTE, derive.is_seasonal(seasons, F.col("segment_count")).alias("is_seasonal_route"),
                    derive.peak_season(seasons).alias("peak_season"))


def route_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All routes numbered by distinct bookings, most popular first."""
    m = route_measures(live_segments(spark, data_dir), [KIND_BOOKING]).select(*ROUTE, "total_booking_count")
    return with_popularity_rank(m)


def top_routes_by_bookings(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most-booked routes (a top-k report: Spark keeps only k rows per task)."""
    m = route_measures(live_segments(spark, data_dir), [KIND_BOOKING]).select(*ROUTE, "total_booking_count")
    best = m.orderBy(F.col("total_booking_count").desc(), *route_order()).limit(top)
    w = Window.orderBy(F.col("total_booking_count").desc(), *route_order())
    return best.select(
        F.row_number().over(w).cast("long").alias("popularity_rank"),
        *ROUTE,
        derive.route_code("departure_city", "arrival_city").alias("route_code"),
        "total_booking_count",
    )


# Entries of a sketch, as a power of two: routes with fewer distinct values are exact, others within about 1%.
SKETCH_LOG_ENTRIES = 14


def route_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct segments and bookings per route, from one pass of theta sketches.

    Sketches and not values are shuffled, so a busy route costs no more than any other.
    """
    sketch = lambda c: F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(c, SKETCH_LOG_ENTRIES)), F.lit(0)).cast("double")
    return live_segments(spark, data_dir).groupBy(*ROUTE).agg(
        sketch("segment_id").alias("approx_segment_count"), sketch("booking_id").alias("approx_booking_count"))


def monthly_traffic(legs: DataFrame) -> DataFrame:
    """Distinct live legs and bookings per route and departure month (NULL month
    for legs without a date), deduplicated per value before the per-route count."""
    tagged = F.array(F.struct(F.lit(KIND_SEGMENT).alias("kind"), F.col("segment_id").alias("value")),
                     F.struct(F.lit(KIND_BOOKING).alias("kind"), F.col("booking_id").alias("value")))
    month = F.trunc("departure_date", "month").alias("departure_month")
    values = legs.select(*ROUTE, month, F.explode(tagged).alias("t")).where(F.col("t.value").isNotNull())
    distinct = values.select(*ROUTE, "departure_month", "t.kind", "t.value").distinct()
    return distinct.groupBy(*ROUTE, "departure_month").agg(
        F.count_if(F.col("kind") == KIND_SEGMENT).alias("segment_count"),
        F.count_if(F.col("kind") == KIND_BOOKING).alias("booking_count"))


def route_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct live legs and bookings per route and departure month, the
    monthly series behind a route's seasonality."""
    return monthly_traffic(live_segments(spark, data_dir))


def curation_route(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    return curate_routes(live_segments(spark, data_dir, run), run)


def dim_route(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN, target: str | None = None) -> DataFrame:
    """Route dimension: the curated routes are written in full as the table
    ``curation_route`` at ``target`` (default: a new folder under the session's
    storage root) and exposed as the view ``mart.dim_route``, hashed route key first."""
    curated = curation_route(spark, data_dir, run)
    path = target or fresh_location(spark, "curation_route")
    write_table(curated, path)
    publish_table(spark, "curation.curation_route", path, curated.schema)
    return publish_view(spark, "mart.dim_route", route_mart_columns(curated.columns), "curation.curation_route")


# ---- independent SQL (DuckDB) that tests compare with

DISTINCT_ROUTES_SQL = ("SELECT DISTINCT departure_city, arrival_city, departure_city || '-' || arrival_city AS route_code "
                       f"FROM ({LIVE_SEGMENTS_SQL})")


def _monthly_sql() -> str:
    return ("SELECT departure_city, arrival_city, CAST(date_trunc('month', departure_date) AS DATE) AS departure_month, "
            "count(DISTINCT segment_id) AS segment_count, count(DISTINCT booking_id) AS booking_count "
            f"FROM ({LIVE_SEGMENTS_SQL}) GROUP BY ALL")


ROUTE_MONTHLY_TRAFFIC_SQL = _monthly_sql()
