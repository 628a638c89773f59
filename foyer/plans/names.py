"""Warehouse table names, grouped by layer."""

# Raw layer.
RAW = "bookings"
QUARANTINE = "quarantine"
LATEST_BOOKINGS = "latest_bookings"
ANALYST_BOOKINGS = "analyst_bookings"

# Dimensions.
CALENDAR = "dim_date"
PLANS = "dim_pass_plan"
BENEFIT_TYPES = "dim_benefit_type"
CUSTOMERS = "dim_customer"
CUSTOMER_VERSIONS = "dim_customer_versions"
CUSTOMER_HISTORY = "customer_history"
MOVIES = "dim_movie"
VENUES = "dim_venue"
DIMENSIONS = (
    CALENDAR,
    PLANS,
    BENEFIT_TYPES,
    CUSTOMERS,
    CUSTOMER_VERSIONS,
    CUSTOMER_HISTORY,
    MOVIES,
    VENUES,
)

# Facts.
FACTS = "fact_bookings"
SUBSCRIPTIONS = "fact_pass_subscription"
REDEMPTIONS = "fact_benefit_redemption"
# Booking facts without dimension keys. This is a projection of the raw table and is not materialized.
BOOKING_ROWS = "booking_rows"

# Marts. The two live marts are maintained by dedicated streaming queries, independently of the star schema.
CUSTOMER_METRICS = "customer_metrics"
REVENUE_DAILY = "revenue_daily"
VENUE_PERFORMANCE = "venue_performance"
VENUE_DAYS = "venue_daily_metrics"
MOVIE_ANALYTICS = "movie_analytics"
BOOKING_TRENDS = "booking_trends"
COHORTS = "customer_cohorts"
PASS_PERFORMANCE = "pass_performance"
PASS_DAILY = "pass_daily_kpis"
LIVE_REVENUE_DAILY = "live_revenue_daily"
LIVE_VENUE_DAYS = "live_venue_daily_metrics"
MARTS = (
    CUSTOMER_METRICS,
    REVENUE_DAILY,
    VENUE_PERFORMANCE,
    VENUE_DAYS,
    MOVIE_ANALYTICS,
    BOOKING_TRENDS,
    COHORTS,
    PASS_PERFORMANCE,
    PASS_DAILY,
    LIVE_REVENUE_DAILY,
    LIVE_VENUE_DAYS,
)

# Job audit tables.
LOAD_HISTORY = "load_history"
REMEDIATION = "last_remediation"
RELOADS = "quarantine_reloads"
CUSTOMER_LOADS = "customer_loads"
REFRESH_LOG = "refresh_log"
RECONCILIATION = "reconciliation"

# Intermediate tables.
CUSTOMER_BOOKINGS = "customer_bookings"
CUSTOMER_DAYS = "customer_days"
VENUE_ACTIVITY = "venue_activity"
REVENUE_DAY_TOTALS = "revenue_day_totals"
PASS_DAY_TOTALS = "pass_day_totals"
