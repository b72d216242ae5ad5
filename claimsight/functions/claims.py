"""Claim-level predicates and labels that the features are built from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diagnosis-code prefixes that mark a chronic condition (diabetes type 2,
# hypertension, chronic ischemic heart disease, heart failure, asthma,
# migraine). Case-sensitive.
CHRONIC_PREFIXES = ("E11", "I10", "I25", "I50", "J45", "G43")

# Provider specialties counted as specialist care.
SPECIALIST_SPECIALTIES = ("Cardiology", "Endocrinology", "Neurology", "Orthopedics", "Radiology")

# Service-code prefix rules, first match wins; anything else is a procedure.
SERVICE_CATEGORY_RULES = (
    ("99", "evaluation_management"),
    ("8", "laboratory"),
    ("7", "radiology"),
    ("9", "therapy"),
    ("J", "pharmacy"),
)
DEFAULT_SERVICE_CATEGORY = "procedure"


def as_of_date(as_of: str | Column) -> Column:
    """The as-of date, one for all rows or a column of its own."""
    return F.lit(as_of).cast("date")


def age_years(birth_date: Column, as_of: str | Column) -> Column:
    """Whole days from birth to the as-of date over 365.25, truncated toward zero.

    Computed as ``4 * days / 1461`` so the divisor is an integer; for any
    realistic day count the quotient is far from the next integer, so the
    floor is exact. A birth date after the as-of date within a year gives 0.
    """
    days = F.datediff(as_of_date(as_of), birth_date)
    whole = F.floor(F.abs(days) * 4 / F.lit(1461))
    return (F.signum(days) * whole).cast("int")


def is_chronic(diagnosis_code: Column) -> Column:
    cond = None
    for prefix in CHRONIC_PREFIXES:
        c = diagnosis_code.startswith(prefix)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def is_specialist(specialty: Column) -> Column:
    return F.coalesce(specialty.isin(*SPECIALIST_SPECIALTIES), F.lit(False))


def is_er(place_of_service: Column) -> Column:
    return place_of_service.eqNullSafe("ER")


def service_category(service_code: Column) -> Column:
    expr = None
    for prefix, label in SERVICE_CATEGORY_RULES:
        cond = service_code.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DEFAULT_SERVICE_CATEGORY)


def recent_start(as_of: str) -> Column:
    """First day of the recent six-month period: as-of minus six months."""
    return F.add_months(as_of_date(as_of), -6)


def prior_start(as_of: str) -> Column:
    """First day of the prior six-month period: as-of minus twelve months."""
    return F.add_months(as_of_date(as_of), -12)


def is_recent(service_date: Column, as_of: str) -> Column:
    """On or after as-of minus six months, with no upper bound."""
    return service_date >= recent_start(as_of)


def is_prior(service_date: Column, as_of: str) -> Column:
    """From as-of minus twelve months up to but excluding as-of minus six."""
    return (service_date >= prior_start(as_of)) & (service_date < recent_start(as_of))


def trend_period(service_date: Column, as_of: str) -> Column:
    return F.when(is_recent(service_date, as_of), "recent").when(is_prior(service_date, as_of), "prior")
