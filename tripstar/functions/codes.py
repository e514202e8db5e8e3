"""Code tables of the trip feed and the expressions that decode them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate code labels, by the numeric RatecodeID of the feed.
RATE_CODE_LABELS = {
    1: "standard_rate",
    2: "jfk",
    3: "newark",
    4: "nassau_or_westchester",
    5: "negotiated_fare",
    6: "group_ride",
}

# Payment type labels, by the numeric payment_type of the feed. Code 4
# (dispute) never reaches silver because the payment rule rejects it.
PAYMENT_TYPE_LABELS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}

# Payment codes a silver trip may carry.
VALID_PAYMENT_CODES = (1, 2, 3, 5, 6)
CASH = 2
NO_CHARGE = 3
DISPUTE = 4

# The one payment label that counts as a cancellation.
CANCELLATION_LABEL = "no_charge"


def decode(code: Column, labels: dict[int, str]) -> Column:
    """Map a numeric code to its label; unknown or NULL codes give NULL.

    The comparison is numeric, so a double 1.0 matches code 1 and 1.5
    matches nothing.
    """
    items = sorted(labels.items())
    first_code, first_label = items[0]
    chain = F.when(code == first_code, F.lit(first_label))
    chain = reduce(lambda acc, kv: acc.when(code == kv[0], F.lit(kv[1])), items[1:], chain)
    return chain.otherwise(F.lit(None).cast("string"))


def rate_code_label(code: Column) -> Column:
    return decode(code, RATE_CODE_LABELS)


def payment_type_label(code: Column) -> Column:
    return decode(code, PAYMENT_TYPE_LABELS)


def is_cancellation(label: Column) -> Column:
    """True for no_charge only; voided and NULL are not cancellations."""
    return label.eqNullSafe(F.lit(CANCELLATION_LABEL))
