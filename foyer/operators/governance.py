"""Role-based masking of personal and financial data."""

from pyspark.sql import DataFrame

from foyer.functions.masks import mask_amount, mask_email, mask_name, mask_phone
from foyer.functions.text import quoted
from foyer.operators.frames import alias_expressions, project

ENGINEER = "DATA_ENGINEER_ROLE"
ANALYST = "ANALYST_ROLE"
SUPPORT = "SUPPORT_ROLE"
ROLES = (ENGINEER, ANALYST, SUPPORT)

# Maps each sensitive column to its masking function. Applies to all tables.
MASKING_POLICIES = {
    "customer_name": mask_name,
    "customer_email": mask_email,
    "user_email": mask_email,
    "customer_phone": mask_phone,
    "user_phone": mask_phone,
    "total_amount": mask_amount,
    "max_booking_value": mask_amount,
    "min_booking_value": mask_amount,
}

# In customer-level tables, these aggregates leak the booking amount of any customer with a single booking.
CUSTOMER_AMOUNT_COLUMNS = (
    "lifetime_revenue",
    "avg_booking_value",
    "discount_rate_pct",
    "total_spend_during_pass",
)

# The export uses an allowlist because the masked total could be reconstructed from a booking's other amounts.
EXPORT_COLUMNS = """
    row_id booking_id user_id customer_name user_email user_phone venue_id booking_date booking_category quantity
    total_amount
""".split()


def mask_for_role(df: DataFrame, role: str) -> DataFrame:
    """Mask sensitive columns unless `role` is the engineer role. Unknown roles get masked values."""
    return project(df, **_masking_expressions(df, quoted(role)))


def register_masked_view(df: DataFrame, name: str) -> None:
    """Expose `mask_for_role` as a SQL table function, queried as `SELECT * FROM name('ANALYST_ROLE')`.

    This only masks query results. Access to the unmasked files must be controlled through storage permissions.
    """
    df.createOrReplaceTempView(f"{name}_source")
    df.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(viewer_role string) RETURNS TABLE "
        f"RETURN SELECT {', '.join(alias_expressions(_masking_expressions(df, 'viewer_role')))} FROM {name}_source"
    )


def build_analyst_bookings(bookings: DataFrame) -> DataFrame:
    """Select the export columns from raw bookings and mask them for the analyst role."""
    return mask_for_role(bookings.selectExpr(*EXPORT_COLUMNS), ANALYST)


def _masking_expressions(df: DataFrame, role_expr: str) -> dict[str, str]:
    policies = MASKING_POLICIES | dict.fromkeys(
        CUSTOMER_AMOUNT_COLUMNS if "customer_id" in df.columns else (), mask_amount
    )
    mask_exprs = {
        name: f"if({role_expr} = {quoted(ENGINEER)}, {name}, {mask(name)})"
        for name, mask in policies.items()
    }
    return {column: mask_exprs.get(column, column) for column in df.columns}
