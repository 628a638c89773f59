"""Expose warehouse tables as Spark SQL temporary views."""

from foyer.functions.dates import utc_now
from foyer.operators import quarantine
from foyer.operators.governance import ENGINEER, build_analyst_bookings, mask_for_role
from foyer.plans import names
from foyer.sources.warehouse import Snapshot


def register_views(snapshot: Snapshot, role: str) -> None:
    """Register each table that `role` may read as a temporary view of the same name, masked for that role.

    Engineers can read every table. Other roles can read the dimensions, the marts, and `bookings` in the analyst
    export format; the fact tables would expose individual amounts, and the quarantine table entire source lines.
    The four quarantine monitoring views contain no personal data and are available to all roles.
    """
    for name in snapshot.tables:
        if role == ENGINEER or name in names.DIMENSIONS or name in names.MARTS:
            mask_for_role(snapshot.read(name), role).createOrReplaceTempView(name)
        elif name == names.RAW:
            build_analyst_bookings(snapshot.read(name)).createOrReplaceTempView(name)
        else:
            snapshot.spark.catalog.dropTempView(name)

    if names.QUARANTINE in snapshot.tables:
        quarantine_df = snapshot.read(names.QUARANTINE)
        quarantine.summary(quarantine_df).createOrReplaceTempView("quarantine_summary")
        quarantine.top_errors(quarantine_df).createOrReplaceTempView(
            "quarantine_top_errors"
        )
        quarantine.by_file(quarantine_df).createOrReplaceTempView("quarantine_by_file")
        quarantine.aging(quarantine_df, utc_now().date()).createOrReplaceTempView(
            "quarantine_aging"
        )
