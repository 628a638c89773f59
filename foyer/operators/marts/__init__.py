"""The nine data marts used by dashboards.

Booking counts use distinct ids, while sums and averages include every row, so a duplicated booking is counted once
but contributes its amount twice. Use `find_booking_key_violations` to measure the impact.
"""
