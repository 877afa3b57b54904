"""Passenger history, point-in-time booking metrics and the passenger dimension.

Metrics accumulate a passenger's latest bookings up to each version's end.
One customer (an agency account) can hold a large share of all bookings, so
bookings are first reduced to one row per (passenger, booking day) with a
map-side partial aggregate; per passenger that leaves at most one row per
calendar day. Running totals over those days are then matched to version ends
with an as-of window, never pairing every booking with every version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.functions import derive
from tarmac.functions.keys import surrogate_key
from tarmac.operators import history as hist
from tarmac.plans.bookings import LATEST_BOOKING_STATE_SQL, latest_bookings
from tarmac.plans.staging import STAGED_TABLE_SQL, staged
from tarmac.session import fresh_location
from tarmac.sources.catalog import publish_table, publish_view
from tarmac.sources.sinks import read_table, write_table

KEY = "passenger_id"
# Monthly snapshot schedule used to rebuild history from the change log.
HISTORY_FIRST_RUN = dt.datetime(2023, 2, 1)
HISTORY_LAST_RUN = dt.datetime(2026, 7, 1)
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)

METRIC_COLUMNS = ["total_bookings", "first_booking_date", "last_booking_date", "lifetime_value", "avg_booking_value"]


def monthly_runs(first: dt.datetime = HISTORY_FIRST_RUN, last: dt.datetime = HISTORY_LAST_RUN) -> list[dt.datetime]:
    """Midnight of each month's first day from ``first`` to ``last``."""
    runs, cur = [], first
    while cur <= last:
        runs.append(cur)
        cur = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return runs


def passenger_history(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Type-2 history as if the snapshot had run on the first of every month."""
    return hist.replay_runs(staged(spark, data_dir, "passenger", run), KEY, monthly_runs())


def snapshot_now(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """One snapshot run with no earlier history: one open version per live passenger."""
    return hist.snapshot_run(None, staged(spark, data_dir, "passenger", run), KEY, run.run_ts)


# ---- point-in-time metrics ------------------------------------------------------------


def daily_bookings(bookings: DataFrame) -> DataFrame:
    """One row per (passenger, booking day): bookings, summed amounts, amount count."""
    return (
        bookings.where(F.col(KEY).isNotNull() & F.col("booking_date").isNotNull())
        .groupBy(KEY, "booking_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"),
             F.count("total_amount").alias("n_amount"))
    )


def version_metrics(versions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per version (key, valid_from, valid_to): bookings whose day starts before
    the version's end, counted, dated, summed and averaged."""
    days = daily_bookings(bookings)
    running = Window.partitionBy(KEY).orderBy("booking_date").rowsBetween(Window.unboundedPreceding, 0)
    events = days.select(
        KEY,
        F.col("booking_date").cast("timestamp_ntz").alias("__t"),
        F.lit(1).alias("__kind"),
        F.sum("n").over(running).alias("__n"),
        F.sum("amount").over(running).alias("__amount"),
        F.sum("n_amount").over(running).alias("__n_amount"),
        F.min("booking_date").over(running).alias("__first"),
        F.col("booking_date").alias("__last"),
    )
    probes = versions.select(KEY, F.col(hist.VALID_TO).alias("__t"), F.lit(0).alias("__kind"),
                             hist.VALID_FROM, hist.VALID_TO)
    # A probe sorts before a booking day starting at the same instant: only days
    # strictly before the version end count.
    merged = probes.unionByName(events, allowMissingColumns=True)
    w = Window.partitionBy(KEY).orderBy("__t", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.select(
        "*", *[F.last(c, ignorenulls=True).over(w).alias(c + "_asof")
               for c in ["__n", "__amount", "__n_amount", "__first", "__last"]]
    ).where(F.col("__kind") == 0)
    n_amount = F.col("__n_amount_asof")
    return carried.select(
        KEY, hist.VALID_FROM, hist.VALID_TO,
        F.coalesce(F.col("__n_asof"), F.lit(0)).cast("long").alias("total_bookings"),
        F.col("__first_asof").alias("first_booking_date"),
        F.col("__last_asof").alias("last_booking_date"),
        F.coalesce(F.col("__amount_asof"), F.lit(0)).cast("decimal(38,3)").alias("lifetime_value"),
        F.when(n_amount > 0, F.col("__amount_asof").cast("double") / n_amount).alias("avg_booking_value"),
    )


def dimension_rows(history: DataFrame, metrics: DataFrame, as_of: Column) -> DataFrame:
    """The passenger dimension: profile fields, metrics and validity per version.

    Age follows the published formula (birth year minus the year of ``as_of``).
    """
    keys = [KEY, hist.VALID_FROM, hist.VALID_TO]
    joined = history.join(metrics, keys, "left")
    return joined.select(
        surrogate_key(KEY).alias("dw_passenger_id"),
        KEY, "booking_id", "first_name", "last_name",
        derive.full_name("first_name", "last_name").alias("full_name"),
        "email",
        derive.email_domain("email").alias("email_domain"),
        "phone", "date_of_birth",
        derive.age_reversed_year_difference("date_of_birth", as_of).alias("age"),
        derive.age_group(derive.age_reversed_year_difference("date_of_birth", as_of)).alias("age_group"),
        "gender", "nationality",
        (F.col("passenger_type") == "adult").alias("is_adult"),
        "passenger_type",
        F.col("frequent_flyer_number").isNotNull().alias("has_frequent_flyer"),
        "frequent_flyer_number",
        F.coalesce("total_bookings", F.lit(0)).cast("long").alias("total_bookings"),
        "first_booking_date", "last_booking_date",
        F.coalesce("lifetime_value", F.lit(0)).cast("decimal(38,3)").alias("lifetime_value"),
        "avg_booking_value",
        hist.VALID_FROM, hist.VALID_TO,
        (F.col(hist.VALID_TO) == hist.open_end()).alias("is_current"),
        hist.UPDATED_AT, hist.SCD_ID,
    )


def build_dimension(history: DataFrame, bookings: DataFrame, run: RunContext = DEFAULT_RUN) -> DataFrame:
    versions = history.select(KEY, hist.VALID_FROM, hist.VALID_TO)
    return dimension_rows(history, version_metrics(versions, bookings), F.lit(run.run_ts.date()))


# ---- jobs -----------------------------------------------------------------------------


def _bookings(spark: SparkSession, data_dir: str, run: RunContext) -> DataFrame:
    return latest_bookings(staged(spark, data_dir, "booking", run))


def _stored(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def passenger_snapshot(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN,
                       target: str | None = None) -> DataFrame:
    """One snapshot run over the current source with no earlier history, stored
    as the table ``passenger_history`` (swapped in only after a complete write)."""
    return _stored(snapshot_now(spark, data_dir, run), target or fresh_location(spark, "passenger_history"))


def passenger_history_replay(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN,
                             target: str | None = None) -> DataFrame:
    """Passenger history after monthly snapshot runs over the change log, stored
    as the table ``passenger_history`` (swapped in only after a complete write)."""
    return _stored(passenger_history(spark, data_dir, run), target or fresh_location(spark, "passenger_history"))


def passenger_history_checks(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Broken intervals in passenger history (none for a correct history)."""
    return hist.history_violations(passenger_history(spark, data_dir, run), KEY)


def passenger_history_closures(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Versions closed by deletion or disappearance, and whether the passenger returned."""
    return hist.closed_by_absence(passenger_history(spark, data_dir, run), KEY)


def passenger_version_metrics(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Booking metrics accumulated up to each passenger version's end."""
    versions = passenger_history(spark, data_dir, run).select(KEY, hist.VALID_FROM, hist.VALID_TO)
    return version_metrics(versions, _bookings(spark, data_dir, run))


def passenger_dimension(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Every passenger version with profile fields and point-in-time metrics (not stored)."""
    return build_dimension(passenger_history(spark, data_dir, run), _bookings(spark, data_dir, run), run)


def dim_passenger(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN, target: str | None = None) -> DataFrame:
    """The passenger dimension written in full as the table ``curation_passenger``
    at ``target`` (default: a new folder under the session's storage root) and
    exposed unchanged as the view ``mart.dim_passenger``."""
    path = target or fresh_location(spark, "curation_passenger")
    stored = _stored(passenger_dimension(spark, data_dir, run), path)
    publish_table(spark, "curation.curation_passenger", path, stored.schema)
    return publish_view(spark, "mart.dim_passenger", stored.columns, "curation.curation_passenger")


def current_passengers(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The open version of each passenger from the dimension."""
    dim = passenger_dimension(spark, data_dir, run)
    return dim.where("is_current").select(KEY, "dw_passenger_id", "full_name", "email_domain", "age_group",
                                          "total_bookings", "lifetime_value", hist.VALID_FROM)


def top_passengers_by_lifetime_value(spark: SparkSession, data_dir: str, top: int = 20,
                                     run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The ``top`` current passengers by lifetime value (a top-k report)."""
    order = [F.col("lifetime_value").desc(), F.col(KEY).asc()]
    best = current_passengers(spark, data_dir, run).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("value_rank"),
                       KEY, "lifetime_value", "total_bookings")


def passenger_age_groups(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Age in completed years on the run date, and its band, per current passenger."""
    snap = snapshot_now(spark, data_dir, run)
    age = derive.age_completed_years("date_of_birth", F.lit(run.run_ts.date()))
    return snap.select(KEY, "date_of_birth", age.alias("age"), derive.age_group(age).alias("age_group"))


def passenger_contact_profile(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Full name, email domain, frequent-flyer and adult flags per current passenger."""
    snap = snapshot_now(spark, data_dir, run)
    return snap.select(
        KEY,
        derive.full_name("first_name", "last_name").alias("full_name"),
        derive.email_domain("email").alias("email_domain"),
        F.col("frequent_flyer_number").isNotNull().alias("has_frequent_flyer"),
        (F.col("passenger_type") == "adult").alias("is_adult"),
    )


def passenger_metrics_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The version valid at ``as_of`` with bookings made before that day."""
    at = F.lit(as_of).cast("timestamp_ntz")
    versions = passenger_history(spark, data_dir, run)
    valid = versions.where((F.col(hist.VALID_FROM) <= at) & (F.col(hist.VALID_TO) > at)).select(KEY, hist.VALID_FROM)
    before = _bookings(spark, data_dir, run).where(F.col("booking_date") < F.lit(as_of.date()))
    per_passenger = daily_bookings(before).groupBy(KEY).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("booking_date").alias("last_booking_date"))
    return valid.join(per_passenger, KEY, "left").select(
        KEY, hist.VALID_FROM,
        F.coalesce("n", F.lit(0)).cast("long").alias("total_bookings"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,3)").alias("lifetime_value"),
        "last_booking_date",
    )


def booking_passenger_version_join(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Each latest booking with the passenger version valid at its creation.

    The join is on passenger plus validity; adaptive execution splits a passenger with very many bookings
    over several tasks.
    """
    bookings = _bookings(spark, data_dir, run).select("booking_id", KEY, "created_at")
    versions = passenger_history(spark, data_dir, run).select(
        F.col(KEY).alias("__pid"), hist.VALID_FROM, hist.VALID_TO, "email")
    within = (F.col("created_at") >= F.col(hist.VALID_FROM)) & (F.col("created_at") < F.col(hist.VALID_TO))
    joined = bookings.join(versions, (F.col(KEY) == F.col("__pid")) & within, "left")
    return joined.select("booking_id", KEY, "created_at", hist.VALID_FROM, "email")


# Profile attributes whose changes between consecutive versions are counted.
PROFILE_ATTRIBUTES = ["first_name", "last_name", "email", "phone", "date_of_birth", "gender", "nationality",
                      "passenger_type", "frequent_flyer_number"]


def change_frequency(history: DataFrame) -> DataFrame:
    """Per profile attribute: consecutive version pairs in which it changed
    (NULL-safe) and the passengers with at least one such change.

    The per-passenger window holds that passenger's versions only; the
    per-attribute counts are partial aggregates.
    """
    w = Window.partitionBy(KEY).orderBy(hist.VALID_FROM, hist.VALID_TO)
    pairs = history.select(KEY, *[F.lag(c).over(w).alias(f"__prev_{c}") for c in PROFILE_ATTRIBUTES],
                           *PROFILE_ATTRIBUTES, F.lag(hist.VALID_FROM).over(w).alias("__prev_from"))
    pairs = pairs.where(F.col("__prev_from").isNotNull())
    flags = F.array(*[F.struct(F.lit(c).alias("attribute"), (~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))).alias("changed"))
                      for c in PROFILE_ATTRIBUTES])
    per_attribute = pairs.select(KEY, F.explode(flags).alias("f"))
    return per_attribute.groupBy(F.col("f.attribute").alias("attribute")).agg(
        F.count_if(F.col("f.changed")).alias("changes"),
        F.count_distinct(F.when(F.col("f.changed"), F.col(KEY))).alias("passengers"))


def passenger_change_frequency(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """How often each profile attribute changes between consecutive passenger versions."""
    return change_frequency(passenger_history(spark, data_dir, run))


# ---- independent SQL (DuckDB) that tests compare with -----------------------------------
# History is derived per scheduled run (newest visible row per passenger and run, then
# state changes between consecutive runs), unlike the per-arrival window used above.

_STAGED_PASSENGER_COLUMNS = ["passenger_id", "booking_id", "first_name", "last_name", "email", "phone", "date_of_birth",
                             "gender", "nationality", "passenger_type", "frequent_flyer_number", "_fivetran_deleted",
                             "_fivetran_synced", "_dbt_loaded_at"]
_OPEN_END_SQL = "TIMESTAMP '9999-12-31 23:59:59'"
_SCD_ID_SQL = "md5(passenger_id || '|' || strftime({t}, '%Y-%m-%d %H:%M:%S.%f'))"


def _passenger_sql() -> dict[str, str]:
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in _STAGED_PASSENGER_COLUMNS)
    business = ", ".join(_STAGED_PASSENGER_COLUMNS[:-1])
    snapshot = (
        f"WITH p AS ({STAGED_TABLE_SQL['passenger']}), n AS (SELECT *, row_number() OVER (PARTITION BY passenger_id "
        f"ORDER BY coalesce(_fivetran_synced, _dbt_loaded_at) DESC, {ties}) AS rn FROM p) "
        f"SELECT {business}, _dbt_loaded_at, {_SCD_ID_SQL.format(t='coalesce(_fivetran_synced, _dbt_loaded_at)')} AS _dbt_scd_id, "
        "coalesce(_fivetran_synced, _dbt_loaded_at) AS _dbt_updated_at, coalesce(_fivetran_synced, _dbt_loaded_at) AS "
        f"_dbt_valid_from, {_OPEN_END_SQL} AS _dbt_valid_to FROM n WHERE rn = 1 AND NOT _fivetran_deleted"
    )
    history = (
        f"WITH p AS ({STAGED_TABLE_SQL['passenger']}), runs AS (SELECT unnest(generate_series(TIMESTAMP '2023-02-01', "
        "TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS r), ranked AS (SELECT runs.r, p.*, row_number() OVER "
        f"(PARTITION BY p.passenger_id, runs.r ORDER BY p._fivetran_synced DESC, {ties}) AS rn FROM runs JOIN p ON "
        "p._fivetran_synced <= runs.r), state AS (SELECT *, coalesce(NOT _fivetran_deleted, false) AS live FROM ranked "
        "WHERE rn = 1), chg AS (SELECT *, lag(live) OVER w AS plive, lag(_fivetran_synced) OVER w AS psync FROM state "
        "WINDOW w AS (PARTITION BY passenger_id ORDER BY r)), ev AS (SELECT * FROM chg WHERE (live AND (plive IS NULL "
        "OR NOT plive OR psync <> _fivetran_synced)) OR (NOT live AND coalesce(plive, false))), nx AS (SELECT *, "
        "lead(live) OVER w AS nlive, lead(_fivetran_synced) OVER w AS nsync, lead(r) OVER w AS nr FROM ev WINDOW w AS "
        f"(PARTITION BY passenger_id ORDER BY r)) SELECT {business}, r AS _dbt_loaded_at, "
        f"{_SCD_ID_SQL.format(t='_fivetran_synced')} AS _dbt_scd_id, _fivetran_synced AS _dbt_updated_at, "
        f"_fivetran_synced AS _dbt_valid_from, CASE WHEN nr IS NULL THEN {_OPEN_END_SQL} WHEN nlive THEN nsync ELSE nr "
        "END AS _dbt_valid_to FROM nx WHERE live"
    )
    metrics = (
        f"WITH h AS ({history}), bk AS ({LATEST_BOOKING_STATE_SQL}) SELECT h.passenger_id, h._dbt_valid_from, "
        "h._dbt_valid_to, count(DISTINCT bk.booking_id) AS total_bookings, min(bk.booking_date) AS first_booking_date, "
        "max(bk.booking_date) AS last_booking_date, CAST(coalesce(sum(bk.total_amount), 0) AS DECIMAL(38,3)) AS "
        "lifetime_value, CAST(avg(bk.total_amount) AS DOUBLE) AS avg_booking_value FROM h LEFT JOIN bk ON "
        "h.passenger_id = bk.passenger_id AND CAST(bk.booking_date AS TIMESTAMP) < h._dbt_valid_to GROUP BY ALL"
    )
    age = "year(date_of_birth) - 2026"
    band = ("CASE WHEN {a} IS NULL THEN 'Unknown' WHEN {a} < 2 THEN 'Infant' WHEN {a} < 12 THEN 'Child' WHEN {a} < 18 "
            "THEN 'Minor' WHEN {a} <= 24 THEN 'Young Adult' WHEN {a} <= 34 THEN 'Adult' WHEN {a} <= 54 THEN "
            "'Middle Age' ELSE 'Senior' END")
    full_name = "coalesce(first_name, '') || ' ' || coalesce(last_name, '')"
    dim = (
        f"WITH h AS ({history}), m AS ({metrics}) SELECT md5(h.passenger_id) AS dw_passenger_id, h.passenger_id, "
        f"booking_id, first_name, last_name, {full_name} AS full_name, email, split_part(email, '@', 2) AS email_domain, "
        f"phone, date_of_birth, {age} AS age, {band.format(a=age)} AS age_group, gender, nationality, "
        "passenger_type = 'adult' AS is_adult, passenger_type, frequent_flyer_number IS NOT NULL AS has_frequent_flyer, "
        "frequent_flyer_number, total_bookings, first_booking_date, last_booking_date, lifetime_value, "
        f"avg_booking_value, h._dbt_valid_from, h._dbt_valid_to, h._dbt_valid_to = {_OPEN_END_SQL} AS is_current, "
        "_dbt_updated_at, _dbt_scd_id FROM h JOIN m ON h.passenger_id = m.passenger_id AND h._dbt_valid_from = "
        "m._dbt_valid_from AND h._dbt_valid_to = m._dbt_valid_to"
    )
    current = (f"SELECT passenger_id, dw_passenger_id, full_name, email_domain, age_group, total_bookings, lifetime_value, "
               f"_dbt_valid_from FROM ({dim}) WHERE is_current")
    completed = ("(2026 - year(date_of_birth) - CASE WHEN month(date_of_birth) > 7 OR (month(date_of_birth) = 7 AND "
                 "day(date_of_birth) > 1) THEN 1 ELSE 0 END)")
    as_of = "TIMESTAMP '2025-01-01 00:00:00'"
    return {
        "passenger_snapshot": snapshot,
        "passenger_history_replay": history,
        "passenger_version_metrics": metrics,
        "dim_passenger": dim,
        "current_passengers": current,
        "top_passengers_by_lifetime_value": (
            f"SELECT row_number() OVER (ORDER BY lifetime_value DESC, passenger_id) AS value_rank, passenger_id, "
            f"lifetime_value, total_bookings FROM ({current}) ORDER BY value_rank LIMIT 20"),
        "passenger_age_groups": (f"SELECT passenger_id, date_of_birth, {completed} AS age, {band.format(a=completed)} "
                                 f"AS age_group FROM ({snapshot})"),
        "passenger_contact_profile": (
            f"SELECT passenger_id, {full_name} AS full_name, split_part(email, '@', 2) AS email_domain, "
            f"frequent_flyer_number IS NOT NULL AS has_frequent_flyer, passenger_type = 'adult' AS is_adult "
            f"FROM ({snapshot})"),
        "passenger_metrics_as_of": (
            f"WITH h AS ({history}), bk AS ({LATEST_BOOKING_STATE_SQL}) SELECT h.passenger_id, h._dbt_valid_from, "
            "count(DISTINCT bk.booking_id) AS total_bookings, CAST(coalesce(sum(bk.total_amount), 0) AS DECIMAL(38,3)) "
            "AS lifetime_value, max(bk.booking_date) AS last_booking_date FROM h LEFT JOIN bk ON h.passenger_id = "
            f"bk.passenger_id AND bk.booking_date < DATE '2025-01-01' WHERE h._dbt_valid_from <= {as_of} AND "
            f"h._dbt_valid_to > {as_of} GROUP BY ALL"),
        "booking_passenger_version_join": (
            f"WITH h AS ({history}), bk AS ({LATEST_BOOKING_STATE_SQL}) SELECT bk.booking_id, bk.passenger_id, "
            "bk.created_at, h._dbt_valid_from, h.email FROM bk LEFT JOIN h ON bk.passenger_id = h.passenger_id AND "
            "bk.created_at >= h._dbt_valid_from AND bk.created_at < h._dbt_valid_to"),
        "passenger_history_closures": (
            f"WITH h AS ({history}) SELECT a.passenger_id, a._dbt_valid_from, a._dbt_valid_to, EXISTS (SELECT 1 FROM h b "
            "WHERE b.passenger_id = a.passenger_id AND b._dbt_valid_from > a._dbt_valid_to) AS reopened FROM h a WHERE "
            f"a._dbt_valid_to <> {_OPEN_END_SQL} AND NOT EXISTS (SELECT 1 FROM h b WHERE b.passenger_id = a.passenger_id "
            "AND b._dbt_valid_from = a._dbt_valid_to)"),
    }


PASSENGER_SQL = _passenger_sql()


def _change_frequency_sql() -> str:
    lagged = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in PROFILE_ATTRIBUTES)
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS attribute, passenger_id, {c} IS DISTINCT FROM p_{c} AS changed FROM pairs" for c in PROFILE_ATTRIBUTES)
    return (f"WITH h AS ({PASSENGER_SQL['passenger_history_replay']}), pairs AS (SELECT *, {lagged}, "
            "lag(_dbt_valid_from) OVER w AS p_from FROM h WINDOW w AS (PARTITION BY passenger_id ORDER BY "
            "_dbt_valid_from, _dbt_valid_to) QUALIFY p_from IS NOT NULL) "
            f"SELECT attribute, count(*) FILTER (WHERE changed) AS changes, count(DISTINCT passenger_id) FILTER "
            f"(WHERE changed) AS passengers FROM ({parts}) GROUP BY attribute")


PASSENGER_SQL["passenger_change_frequency"] = _change_frequency_sql()
