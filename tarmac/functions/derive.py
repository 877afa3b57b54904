"""Derived attributes of passengers, legs and routes, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# World region of each mapped city (exact text match); every other value is 'Other'.
CITY_REGIONS = {
    "North America": ["New York", "Los Angeles", "Chicago", "Miami", "San Francisco", "Seattle", "Boston", "Denver"],
    "Europe": ["London", "Paris", "Rome", "Barcelona", "Amsterdam", "Berlin", "Prague", "Vienna"],
    "Asia": ["Tokyo", "Singapore", "Bangkok", "Hong Kong", "Seoul"],
    "Oceania": ["Sydney", "Melbourne", "Auckland"],
    "Americas": ["São Paulo", "Buenos Aires", "Mexico City"],
}
OTHER_REGION = "Other"

# Months of each northern-hemisphere season, in the order used to pick a peak.
SEASONS = [("Winter", [12, 1, 2]), ("Spring", [3, 4, 5]), ("Summer", [6, 7, 8]), ("Autumn", [9, 10, 11])]

# Booking-window bands: upper bound of lead days (inclusive) and label; the rest is 'Advance'.
BOOKING_WINDOW_BANDS = [(1, "Last Minute"), (7, "Short Notice"), (30, "Standard")]
BOOKING_WINDOW_LAST = "Advance"

# Haul bands on mean scheduled minutes (inclusive upper bounds); the rest is 'Long Haul'.
HAUL_BANDS = [(180, "Short Haul"), (420, "Medium Haul")]
HAUL_LAST = "Long Haul"

# Age bands: (lowest age, label) from the top; anything below 2, negatives included, is 'Infant'.
AGE_BANDS = [(55, "Senior"), (35, "Middle Age"), (25, "Adult"), (18, "Young Adult"), (12, "Minor"), (2, "Child")]
AGE_LOWEST = "Infant"
AGE_UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a NULL part is empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def email_domain(email: Column | str) -> Column:
    """Text after the first '@' up to the next '@'; empty without '@'; NULL for NULL."""
    return F.split_part(_col(email), F.lit("@"), F.lit(2))


def route_code(departure: Column | str, arrival: Column | str) -> Column:
    """``departure-arrival``; NULL when either city is NULL."""
    return F.concat(_col(departure), F.lit("-"), _col(arrival))


def age_completed_years(birth: Column | str, as_of: Column) -> Column:
    """Age in completed years on ``as_of``; negative for future births."""
    b = _col(birth)
    before_birthday = (F.month(b) > F.month(as_of)) | ((F.month(b) == F.month(as_of)) & (F.dayofmonth(b) > F.dayofmonth(as_of)))
    return (F.year(as_of) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("long")


def age_reversed_year_difference(birth: Column | str, as_of: Column) -> Column:
    """Birth year minus the year of ``as_of``: the dimension's published age formula,
    which is zero or negative for every past birth date."""
    return (F.year(_col(birth)) - F.year(as_of)).cast("long")


def age_group(age: Column | str) -> Column:
    """Age band label; NULL age is 'Unknown'."""
    a = _col(age)
    expr = F.when(a.isNull(), F.lit(AGE_UNKNOWN))
    for lowest, label in AGE_BANDS:
        expr = expr.when(a >= lowest, F.lit(label))
    return expr.otherwise(F.lit(AGE_LOWEST))


def lead_days(booked: Column | str, departs: Column | str) -> Column:
    """Days from booking to departure, negative allowed, as a long."""
    return F.datediff(_col(departs), _col(booked)).cast("long")


def booking_window_category(days: Column | str) -> Column:
    """Band of lead days; negatives are 'Last Minute' and NULL falls into 'Advance'."""
    d = _col(days)
    expr = None
    for upper, label in BOOKING_WINDOW_BANDS:
        expr = F.when(d <= upper, F.lit(label)) if expr is None else expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(BOOKING_WINDOW_LAST))


def city_region(city: Column | str) -> Column:
    """Region of a city by exact text; anything else, or NULL, is 'Other'."""
    c = _col(city)
    expr = None
    for region, cities in CITY_REGIONS.items():
        cond = c.isin(cities)
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(OTHER_REGION))


def route_type(departure_region: Column | str, arrival_region: Column | str) -> Column:
    """'Domestic' when both regions are equal ('Other' to 'Other' included)."""
    return F.when(_col(departure_region) == _col(arrival_region), F.lit("Domestic")).otherwise(F.lit("International"))


def haul_category(mean_minutes: Column | str) -> Column:
    """Haul band of the mean scheduled duration; a NULL mean is 'Long Haul'."""
    m = _col(mean_minutes)
    expr = None
    for upper, label in HAUL_BANDS:
        expr = F.when(m <= upper, F.lit(label)) if expr is None else expr.when(m <= upper, F.lit(label))
    return expr.otherwise(F.lit(HAUL_LAST))


def is_seasonal(season_counts: list[Column], total: Column) -> Column:
    """True when the busiest season holds strictly over 40% of the total (exact)."""
    return F.greatest(*season_counts) * 5 > total * 2


def peak_season(season_counts: list[Column]) -> Column:
    """First season, in Winter, Spring, Summer, Autumn order, holding the maximum."""
    top = F.greatest(*season_counts)
    expr = None
    for (label, _), count in zip(SEASONS, season_counts):
        expr = F.when(count == top, F.lit(label)) if expr is None else expr.when(count == top, F.lit(label))
    return expr
