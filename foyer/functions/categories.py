"""Map booking categories to the three lines of business."""

from foyer.functions.conditions import case_when_label
from foyer.functions.text import is_in

MOVIES = "Movies"
MOVIE_SNACKS = "Movies - Snacks"
DINING = "Dining"
FOOD_FESTIVAL = "Food Festival"
EVENTS = "Events"

BUSINESS_LINES = (MOVIES, DINING, EVENTS)
CINEMA_CATEGORIES = (MOVIES, MOVIE_SNACKS)

# Predicates on a trimmed `booking_category`. The marts count snack orders as events, not as movies.
IS_MOVIE = is_in("booking_category", [MOVIES])
IS_DINING = is_in("booking_category", [DINING, FOOD_FESTIVAL])
IS_EVENT = f"NOT ({IS_MOVIE} OR {IS_DINING})"
IS_SNACK_ORDER = is_in("booking_category", [MOVIE_SNACKS])
IS_CINEMA = is_in("booking_category", CINEMA_CATEGORIES)
IS_RESTAURANT = is_in("booking_category", [DINING])

# Column prefix -> predicate for each category split. Rows with a null category match none of them.
CATEGORY_SPLITS = {"movie": IS_MOVIE, "dining": IS_DINING, "event": IS_EVENT}

# Line-of-business label. Unlike in the splits above, a null category defaults to Events.
BUSINESS_LINE = case_when_label({MOVIES: IS_MOVIE, DINING: IS_DINING}, otherwise=EVENTS)
