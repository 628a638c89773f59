"""Identity resolution: link customer accounts that share identifiers."""

import string

from pyspark.sql import DataFrame

from foyer.functions.text import clean_id, extract_digits, is_not_blank
from foyer.operators.components import connected_components
from foyer.operators.frames import aggregate, project
from foyer.operators.joins import lookup_join
from foyer.sources.scratch import materialize

MIN_PHONE_DIGITS = 10


def link_accounts(bookings: DataFrame) -> DataFrame:
    """Group customers who share a pass, email address or phone number, directly or transitively.

    Customers sharing an identifier are linked to their minimum id rather than pairwise, so n customers produce n edges.
    """
    identifiers = materialize(_extract_identifiers(bookings))
    non_null_identifiers = identifiers.filter("value IS NOT NULL")
    shared_identifiers = aggregate(
        non_null_identifiers,
        ["kind", "value"],
        hub="min(customer_id)",
        holders="count(*)",
    ).filter("holders > 1")
    edges = project(
        lookup_join(
            non_null_identifiers, shared_identifiers, ["kind", "value"], how="inner"
        ),
        a="customer_id",
        b="hub",
    )
    components = project(connected_components(edges), "component", customer_id="node")

    customer_passes = lookup_join(
        identifiers.filter("kind = 'pass'"), components, ["customer_id"]
    )
    customer_passes = project(
        customer_passes,
        "customer_id",
        "value",
        component="coalesce(component, customer_id)",
    )
    members = customer_passes.select("customer_id", "component").distinct()
    groups = aggregate(
        members, ["component"], group_id="min(customer_id)", group_size="count(*)"
    ).join(
        aggregate(
            customer_passes, ["component"], group_passes="count(DISTINCT value)"
        ).hint("merge"),
        "component",
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def _extract_identifiers(bookings: DataFrame) -> DataFrame:
    """Return distinct (customer_id, kind, value) rows. Every customer has a row of each kind, possibly with a null value."""
    email = f"translate(trim(user_email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    phone = extract_digits("user_phone")
    stack_args = f"""
        'pass', {clean_id("pass_subscription_id")},
        'email', if(contains(user_email, '@'), {email}, NULL),
        'phone', if(length({phone}) >= {MIN_PHONE_DIGITS}, {phone}, NULL)"""
    customer_bookings = bookings.filter(is_not_blank("user_id"))
    contacts = project(
        customer_bookings,
        "pass_subscription_id",
        "user_email",
        "user_phone",
        customer_id="trim(user_id)",
    )
    return (
        contacts.distinct()
        .selectExpr("customer_id", f"stack(3, {stack_args}) AS (kind, value)")
        .distinct()
    )
