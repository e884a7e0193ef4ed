"""Column expressions for payment behaviour and affordability features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, nanvl, when

from riskloom.functions.numeric import safe_divide
from riskloom.schemas import DAYS_EMPLOYED_SENTINEL


def sentinel_to_null(
    days_employed: Column, sentinel: int = DAYS_EMPLOYED_SENTINEL
) -> Column:
    """Replace the "not employed" sentinel with null, the convention used in training."""
    return when(days_employed != sentinel, days_employed)


def sentinel_to_zero(
    days_employed: Column, sentinel: int = DAYS_EMPLOYED_SENTINEL
) -> Column:
    """Replace the "not employed" sentinel with zero, the convention used by the logistic scorer."""
    return when(days_employed == sentinel, 0).otherwise(days_employed)


def payment_delay(paid_day: Column, due_day: Column) -> Column:
    """Return the number of days from the due date to the payment. Positive values are late payments."""
    return paid_day - due_day


def days_past_due(delay: Column) -> Column:
    """Return the delay floored at 0. A null or NaN delay is treated as on time."""
    return greatest(nanvl(delay, lit(0.0)), lit(0.0))


def payment_fraction(amount_paid: Column, amount_due: Column) -> Column:
    """Return the fraction of the amount due that was paid. Values above 1 are overpayments."""
    return safe_divide(amount_paid, amount_due)


def credit_to_income_ratio(credit: Column, income: Column) -> Column:
    return safe_divide(credit, income)


def annuity_to_income_ratio(annuity: Column, income: Column) -> Column:
    return safe_divide(annuity, income)


def credit_to_annuity_ratio(credit: Column, annuity: Column) -> Column:
    """Return credit divided by annuity, which approximates the loan term in instalments."""
    return safe_divide(credit, annuity)


def days_employed_percent(days_employed: Column, days_birth: Column) -> Column:
    """Return current job tenure as a fraction of the applicant's age."""
    return safe_divide(sentinel_to_null(days_employed), days_birth)


def income_per_child(income: Column, children: Column) -> Column:
    """Return income per person, counting the applicant and their children."""
    return safe_divide(income, children + 1.0)


def credit_per_child(credit: Column, children: Column) -> Column:
    """Return the loan amount per person, counting the applicant and their children."""
    return safe_divide(credit, children + 1.0)
