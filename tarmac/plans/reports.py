"""Reports on bookings over time: lifecycle, month-end positions, returning customers and tickets against bookings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.operators.changes import DELETED, SYNCED, latest_per_key
from tarmac.plans.bookings import CURRENT_BOOKINGS_SQL
from tarmac.plans.current import CURRENT_SQL, current_rows
from tarmac.plans.passengers import monthly_runs
from tarmac.plans.staging import STAGED_TABLE_SQL, staged


def status_transitions(versions: DataFrame) -> DataFrame:
    """Changes of status between consecutive live versions of a booking, compared in lower case without surrounding spaces."""
    known = versions.where(~F.col(DELETED) & F.col(SYNCED).isNotNull() & F.col("booking_status").isNotNull())
    per_time = latest_per_key(known, ["booking_id", SYNCED], order=F.col(SYNCED), tie_columns=versions.columns)
    status = F.lower(F.trim("booking_status"))
    before = F.lag(status).over(Window.partitionBy("booking_id").orderBy(SYNCED))
    pairs = per_time.select("booking_id", before.alias("from_status"), status.alias("to_status")).where("from_status <> to_status")
    # A booking's repeated changes are added up first, so the distinct count needs no second shuffle of all pairs.
    per_booking = pairs.groupBy("from_status", "to_status", "booking_id").agg(F.count("*").alias("times"))
    return per_booking.groupBy("from_status", "to_status").agg(
        F.sum("times").alias("transition_count"), F.count("*").alias("booking_count"))


def positions(versions: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """Bookings and their value at each instant as known then, by status and currency.

    Each version counts from the first instant that sees it until the next version's. These comings and goings are summed and then
    added up over the instants, so no booking is repeated for every instant that it spans.
    """
    when = F.array(*(F.lit(i).cast("timestamp_ntz") for i in instants))
    seen = F.size(F.filter(when, lambda i: i < F.col(SYNCED)))
    rows = versions.where(F.col(SYNCED) <= F.lit(instants[-1]).cast("timestamp_ntz")).withColumn("__seen", seen)
    newest = latest_per_key(rows, ["booking_id", "__seen"], order=F.col(SYNCED), tie_columns=versions.columns)
    until = F.lead("__seen").over(Window.partitionBy("booking_id").orderBy("__seen"))
    kept = newest.withColumn("__until", until).where(~F.col(DELETED)).select(
        F.lower(F.trim("booking_status")).alias("booking_status"), F.upper(F.trim("currency")).alias("currency"),
        F.explode(F.array(F.struct(F.col("__seen").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("__until").alias("at"), F.lit(-1).alias("sign")))).alias("step"),
        F.coalesce("total_amount", F.lit(0)).alias("amount")).where("step.at is not null")
    groups = ["booking_status", "currency"]
    steps = kept.groupBy(*groups, F.col("step.at").alias("at")).agg(F.sum("step.sign").alias("n"), F.sum(F.col("step.sign") * F.col("amount")).alias("amount"))
    # From here on there are as many rows as statuses, currencies and instants.
    after = F.coalesce(F.lead("at").over(Window.partitionBy(*groups).orderBy("at")), F.lit(len(instants)))
    so_far = Window.partitionBy(*groups).orderBy("at")
    sums = steps.select(
        *groups, "at", after.alias("after"), F.sum("n").over(so_far).alias("booking_count"), F.sum("amount").over(so_far).cast("decimal(38,3)").alias("total_amount"))
    return sums.where("booking_count > 0").withColumn("at", F.explode(F.sequence(F.col("at"), F.col("after") - 1))).select(
        F.element_at(when, F.col("at") + 1).cast("date").alias("as_of_date"), *groups, "booking_count", "total_amount")


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Per month of first booking, the share of its passengers who book again in each later month."""
    month = F.trunc("booking_date", "month")
    active = bookings.where(F.col("passenger_id").isNotNull() & F.col("booking_date").isNotNull()).select("passenger_id", month.alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("passenger_id"))
    months = F.months_between("month", "cohort_month").cast("long")
    counted = active.withColumn("cohort_month", cohort).groupBy("cohort_month", months.alias("months_since_first")).agg(F.count("*").alias("active_passengers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_passengers"))).over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_since_first", size.alias("cohort_size"), "active_passengers",
                          (F.col("active_passengers") / size).alias("retention_rate"))


def reconcile_tickets(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each booking's amount against its tickets' prices in the booking's currency, with the first status that holds."""
    code = lambda c: F.upper(F.trim(c))
    per_currency = tickets.groupBy("booking_id", code("currency").alias("ticket_currency")).agg(
        F.count("*").alias("n"), F.count("total_price").alias("priced"), F.sum("total_price").alias("price"))
    booked = bookings.select(F.col("booking_id").alias("booked_id"), F.col("total_amount").alias("booking_amount"), code("currency").alias("currency"))
    comparable = F.coalesce(F.col("ticket_currency") == F.col("currency"), F.lit(False))
    rows = per_currency.join(booked, F.col("booking_id") == F.col("booked_id"), "full").groupBy(F.coalesce("booking_id", "booked_id").alias("booking_id")).agg(
        F.max(F.col("booked_id").isNotNull()).alias("is_booked"), F.max("booking_amount").alias("booking_amount"), F.max("currency").alias("currency"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ticket_count"),
        F.coalesce(F.sum(F.when(comparable, F.col("price"))), F.lit(0)).cast("decimal(38,3)").alias("ticketed_amount"),
        F.coalesce(F.sum(F.when(comparable, F.col("n") - F.col("priced")).otherwise(F.col("n"))), F.lit(0)).alias("uncompared_tickets"))
    status = (
        F.when(~F.col("is_booked"), "no_booking").when(F.col("ticket_count") == 0, "unticketed")
        .when(F.col("booking_amount").isNull() | (F.col("uncompared_tickets") > 0), "not_comparable")
        .when(F.col("ticketed_amount") == F.col("booking_amount"), "matched").when(F.col("ticketed_amount") < F.col("booking_amount"), "under").otherwise("over")
    )
    return rows.select("booking_id", "booking_amount", "currency", "ticket_count", "ticketed_amount", "uncompared_tickets", status.alias("status"))


# ---- jobs -----------------------------------------------------------------------------


def booking_status_transitions(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """How bookings move through their lifecycle: counts of each change of status."""
    return status_transitions(staged(spark, data_dir, "booking", run))


def month_end_booking_position(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Bookings and their value at every month end as known then, so that reported figures can be reproduced."""
    return positions(staged(spark, data_dir, "booking", run), monthly_runs())


def passenger_cohort_retention(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Do customers come back: retention per month of first booking."""
    return cohort_retention(current_rows(spark, data_dir, "booking", run))


def booking_ticket_reconciliation(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Missing, surplus and unassigned tickets: what each booking costs against the tickets issued for it."""
    return reconcile_tickets(current_rows(spark, data_dir, "booking", run), current_rows(spark, data_dir, "ticket", run))


# ---- independent SQL (DuckDB) that tests compare with

BOOKING_STATUS_TRANSITIONS_SQL = (
    f"WITH v AS (SELECT * FROM ({STAGED_TABLE_SQL['booking']}) WHERE NOT _fivetran_deleted AND _fivetran_synced IS NOT NULL AND booking_status IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY booking_id, _fivetran_synced ORDER BY passenger_id DESC NULLS LAST, booking_date DESC NULLS LAST, booking_status DESC, "
    "total_amount DESC NULLS LAST) = 1), p AS (SELECT booking_id, lower(trim(booking_status)) AS to_status, lag(lower(trim(booking_status))) OVER "
    "(PARTITION BY booking_id ORDER BY _fivetran_synced) AS from_status FROM v) SELECT from_status, to_status, count(*), count(DISTINCT booking_id) FROM p "
    "WHERE from_status <> to_status GROUP BY ALL")
MONTH_END_BOOKING_POSITION_SQL = (
    f"WITH b AS ({STAGED_TABLE_SQL['booking']}), i AS (SELECT unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS t), "
    "s AS (SELECT t, b.* FROM i JOIN b ON b._fivetran_synced <= t QUALIFY row_number() OVER (PARTITION BY t, booking_id ORDER BY _fivetran_synced DESC, "
    "passenger_id DESC NULLS LAST, booking_date DESC NULLS LAST, booking_status DESC NULLS LAST, total_amount DESC NULLS LAST, currency DESC NULLS LAST, "
    "booking_channel DESC NULLS LAST, created_at DESC NULLS LAST, _fivetran_deleted DESC NULLS LAST) = 1) "
    "SELECT CAST(t AS DATE), lower(trim(booking_status)) AS st, upper(trim(currency)) AS cu, count(*), coalesce(sum(total_amount), 0) FROM s "
    "WHERE NOT _fivetran_deleted GROUP BY ALL")
PASSENGER_COHORT_RETENTION_SQL = (
    f"WITH b AS (SELECT passenger_id, date_trunc('month', booking_date) AS m FROM ({CURRENT_BOOKINGS_SQL}) WHERE passenger_id IS NOT NULL AND booking_date IS NOT NULL), "
    "f AS (SELECT passenger_id, min(m) AS c FROM b GROUP BY 1), n AS (SELECT c, count(*) AS size FROM f GROUP BY 1) "
    "SELECT CAST(f.c AS DATE) AS cm, datediff('month', f.c, b.m) AS k, any_value(size), count(DISTINCT b.passenger_id), count(DISTINCT b.passenger_id) / any_value(size) "
    "FROM b JOIN f USING (passenger_id) JOIN n ON n.c = f.c GROUP BY f.c, k")
BOOKING_TICKET_RECONCILIATION_SQL = (
    CURRENT_SQL + ", k AS (SELECT booking_id FROM bk UNION SELECT booking_id FROM tk), r AS (SELECT k.booking_id, bk.booking_id AS b, bk.total_amount AS amount, "
    "upper(trim(bk.currency)) AS cu, count(tk.ticket_id) AS n, coalesce(sum(tk.total_price) FILTER (WHERE upper(trim(tk.currency)) = upper(trim(bk.currency))), 0) AS price, "
    "count(tk.ticket_id) - count(tk.total_price) FILTER (WHERE upper(trim(tk.currency)) = upper(trim(bk.currency))) AS other "
    "FROM k LEFT JOIN bk ON k.booking_id = bk.booking_id LEFT JOIN tk ON k.booking_id IS NOT DISTINCT FROM tk.booking_id GROUP BY ALL) "
    "SELECT booking_id, amount, cu, n, price, other, CASE WHEN b IS NULL THEN 'no_booking' WHEN n = 0 THEN 'unticketed' WHEN amount IS NULL OR other > 0 THEN 'not_comparable' "
    "WHEN price = amount THEN 'matched' WHEN price < amount THEN 'under' ELSE 'over' END FROM r")
