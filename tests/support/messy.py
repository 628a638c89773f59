"""Generate small random input tables with frequent nulls, whitespace padding, ties, duplicates and conflicts.

All names, addresses, phone numbers and malformed lines are synthetic test data.
"""

from datetime import date, timedelta
from itertools import count
from pathlib import Path
from random import Random

from foyer.sources.schemas import INPUT_SCHEMAS
from tests.support.rows import (
    BENEFIT_CATALOGUE,
    DEFAULT_PASS_PLAN,
    RowValues,
    make_change_record,
    to_csv_line,
    make_landing_lines,
    make_raw_csv_line,
    write_parquet,
)

AMOUNTS = [
    None,
    None,
    0,
    "0.01",
    "-40.25",
    "199.99",
    "250.00",
    "333.33",
    "1500.00",
    "12345.67",
]
DISCOUNTS = [None, None, None, 0, 0, "-5.00", "99.50", "200.00", "260.01"]
EDGE_CASE_DATES = [
    "2024-10-31",
    "2024-12-31",
    "2025-01-01",
    "2025-06-01",
    "2026-04-15",
    "2026-04-16",
    "2031-01-01",
]

# Candidate values to sample for each column.
VALUE_POOLS = {
    "customer_name": [
        None,
        "",
        "Velo",
        " Mira  del Tovan ",
        'Ana "Bo", Ürün',
        "Li 𠮷田",
    ],
    "customer_city": [None, "", "Arden", "Arden", " Arden", "arden", "Brill", "Éze"],
    "booking_category": [
        None,
        "",
        "Movies",
        "Movies",
        " Movies ",
        "movies",
        "Movies - Snacks",
        "Dining",
        "Sports",
    ]
    + ["Food Festival"],
    "ticket_type": [None, "Standard", " Recliner"],
    "quantity": [None, 0, -1, 1, 2, 7],
    "payment_method": [None, "Card", " Wallet"],
    "payment_status": [None, "SUCCESS", "FAILED", "success"],
    "booking_status": [None, "CONFIRMED", "CONFIRMED ", "CANCELLED"],
    "cancellation_date": [None, None, "2025-07-01"],
    "rating": [None, None, "1.0", "3.9", "4.0", "5.0"],
    "loaded_at": ["2026-03-08 02:30:00", "2026-05-01 10:00:00"],
    "source_file": ["2025/01/a.csv", "2025/01/old.csv", " 2025/01/old.csv"],
    "user_state": [None, "North", " South"],
    "user_country": [None, "Kelvaria"],
    "user_segment": [None, "New", "VIP"],
    "user_lifetime_value": [None, "9999.99", "10000.00", "25000.00", "50000.00"],
    "event_name": [None, " ", "Tide", " Tide", "tide", "Compass", "Lantern, Part 2"],
    "genre": [None, None, None, "Drama", " Action"],
    "duration_minutes": [None, 95, 171],
    "venue_name": [None, " ", "Hall"],
    "venue_type": [None, None, "Arena", "Multiplex"],
    "venue_city": [None, None, "Arden", "Brill"],
    "venue_capacity": [None, None, 0, -3, 2, 400],
    "screen_number": [None, "1", " 1"],
    "seating_section": [None, None, " ", "Box", " Stalls"],
    "latitude": [None, "9.000001", "9.000002"],
    "age": [None, "n/a", "-4", "17.5", " 25.4", "25.5", "+36", "55", "56", "2e1"],
    "customer_gender": [None, "Male", " Female", "male"],
    **dict.fromkeys(
        ["ticket_base_amount", "snack_amount", "total_amount", "discount_applied"],
        AMOUNTS,
    ),
    **dict.fromkeys(
        ["convenience_fee", "booking_charge_base", "booking_charge_gst"], AMOUNTS
    ),
    **dict.fromkeys(
        ["pass_ticket_discount", "pass_snack_discount", "pass_dining_voucher"],
        DISCOUNTS,
    ),
    "restaurant_instant_discount": DISCOUNTS,
}

# Synthetic malformed lines. Only some of these defects cause the line to be rejected.
MALFORMED_LINES = [
    "",
    "   ",
    "B9,U1",
    "B9,U1,,,V1,2025-06-02",
    make_raw_csv_line(customer_name='"broken off'),
    make_raw_csv_line(user_id="NULL", quantity="two"),
    make_raw_csv_line(booking_date="2025-02-30"),
    make_raw_csv_line(total_amount="99999999.995"),
    make_raw_csv_line(review_text="x" * 1001),
    make_raw_csv_line(booking_id='"  "', event_date="soon", total_amount=" 12.345 ")
    + ",surplus",
]


def write_messy_tables(output_dir: Path, seed: int) -> None:
    """Generate all input tables from the seed and write them as Parquet files."""
    rng = Random(seed)
    raw_rows = [
        generate_messy_row(rng, row_id) for row_id in rng.sample(range(1, 1000), 400)
    ]
    tables = {
        "bookings": raw_rows,
        "booking_changes": _generate_change_feed(rng, raw_rows),
        "landing_lines": _generate_landing_lines(rng),
        "quarantined_rows": [
            _generate_quarantine_entry(rng, quarantine_id)
            for quarantine_id in range(60)
        ],
        "quarantine_fixes": [
            _generate_quarantine_fix(rng, fix_id) for fix_id in range(150)
        ]
        * 2,
        "pass_plans": [
            DEFAULT_PASS_PLAN | {"pass_plan_key": 1, "is_current": None},
            DEFAULT_PASS_PLAN
            | {"pass_plan_key": 2, "validity_days": 30, "snack_min_order": None},
            DEFAULT_PASS_PLAN
            | {"pass_plan_key": 3, "pass_plan_id": "YEARLY", "plan_price": 700},
        ],
        "plan_price_updates": [
            {"update_id": update_id, "pass_plan_id": plan_id, "plan_price": price}
            for update_id, (plan_id, price) in enumerate(
                [
                    ("QUARTERLY", 210),
                    ("QUARTERLY", 190),
                    ("QUARTERLY", None),
                    ("yearly", 1),
                    (None, 1),
                ]
            )
        ],
        "benefit_types": BENEFIT_CATALOGUE,
        "holidays": [
            {
                "holiday_date": holiday_date,
                "holiday_name": rng.choice([None, "Lantern Day", " Founding Day"]),
            }
            for holiday_date in rng.choices(EDGE_CASE_DATES, k=12)
        ],
    }
    for table_name, rows in tables.items():
        write_parquet(
            output_dir / f"{table_name}.parquet", INPUT_SCHEMAS[table_name], rows
        )


def generate_messy_row(rng: Random, row_id: int) -> RowValues:
    """Generate a raw booking row with skewed IDs that are often duplicated, whitespace-padded or blank."""

    def generate_skewed_id(prefix: str, upper_bound: int) -> str:
        base_id = f"{prefix}{int(upper_bound ** rng.random())}"
        return rng.choice(
            [base_id] * 12
            + [f" {base_id} ", f"{base_id} ", f"{base_id}\t", base_id.lower(), "", " "]
        )

    typical_date = date(2025, 5, 25) + timedelta(
        days=rng.randrange(rng.choice([12, 370]))
    )
    contact_id = rng.randrange(300)
    return {
        "row_id": row_id,
        "booking_id": rng.choice(
            [f"B{row_id}", f"B{row_id}", generate_skewed_id("B", 60)]
        ),
        "user_id": generate_skewed_id("U", 90),
        "venue_id": generate_skewed_id("V", 90),
        "booking_date": rng.choice([typical_date] * 5 + [rng.choice(EDGE_CASE_DATES)]),
        "pass_subscription_id": rng.choice([None, generate_skewed_id("P", 200)]),
        "user_email": rng.choice(
            [
                None,
                "none",
                "a@b@c.example",
                f"m{contact_id}@post.example",
                f" M{contact_id}@Post",
            ]
        ),
        "user_phone": rng.choice(
            [None, "12", f"+999 555-0{contact_id:03d}", f"9995550{contact_id:03d}"]
        ),
        **{column: rng.choice(values) for column, values in VALUE_POOLS.items()},
    }


def _generate_change_feed(rng: Random, raw_rows: list[RowValues]) -> list[RowValues]:
    """Generate four CDC batches of inserts, updates and deletes, with repeated keys and duplicate change records."""
    candidates_by_id = {row["row_id"]: row for row in rng.sample(raw_rows, 70)}
    change_ids = count(1)
    row_ids = count(1000)
    changes = []
    for batch_no in range(1, 5):
        for _ in range(30):
            old_row = rng.choice(list(candidates_by_id.values()))
            new_values = generate_messy_row(rng, old_row["row_id"])
            updated_row = old_row | {
                column: new_values[column]
                for column in rng.sample(sorted(new_values), rng.choice([0, 12]))
            }
            new_row = generate_messy_row(rng, next(row_ids))
            operations = rng.choice(
                [
                    [("INSERT", new_row)],
                    [("DELETE", old_row)],
                    [("DELETE", old_row), ("INSERT", updated_row)],
                ]
            )
            for action, row in operations:
                changes.append(
                    make_change_record(batch_no, next(change_ids), action, row)
                )
                candidates_by_id[row["row_id"]] = row
    changes += rng.sample(changes, 15)
    return rng.sample(changes, len(changes))


def _generate_landing_lines(rng: Random) -> list[RowValues]:
    landing_rows = make_landing_lines("2025/03/header only.csv", [])
    for day, source_file in enumerate(
        ["2025/01/a.csv", "2025/02/b.csv", "2025/01/c.csv", "2025/02/d.csv.tmp"],
        start=1,
    ):
        lines = [
            to_csv_line(generate_messy_row(rng, 2000 + rng.randrange(200)))
            for _ in range(40)
        ] + MALFORMED_LINES
        landing_rows += make_landing_lines(
            source_file, rng.choices(lines, k=60), f"2026-05-{day:02d} 08:00:00"
        )
    return landing_rows


def _generate_quarantine_entry(rng: Random, quarantine_id: int) -> RowValues:
    errors = [
        None,
        ("quantity", "BAD_NUMBER"),
        ("user_id", "MISSING_KEY"),
        (None, "TOO_LONG"),
        ("rating", None),
    ]
    return {
        "quarantine_id": quarantine_id,
        "source_file": rng.choice(["a.csv", "A.csv", "b.csv", f"{quarantine_id}.csv"]),
        "raw_line": rng.choice(MALFORMED_LINES),
        "error_list": rng.choice(
            [None, rng.choices(errors, k=rng.randrange(4)), errors[1:3] * 2]
        ),
        "review_state": rng.choice(
            [None, "PENDING", "PENDING", "RESOLVED", "resolved", "DISCARDED"]
        ),
        "quarantined_at": f"{date(2026, 4, 15) - timedelta(days=rng.choice([-2, 1, 2, 7, 8, 30, 31]))} 23:59:59",
        "resolved_at": rng.choice(
            [None, "2026-03-08 02:30:00.25", "2026-04-20 00:00:00"]
        ),
    }


def _generate_quarantine_fix(rng: Random, fix_id: int) -> RowValues:
    values_by_column = {
        "user_id": [" U7 ", "None"],
        "quantity": ["2", None, "2x"],
        "booking_date": ["2025-02-28", "28/02/2025"],
        "venue_id": ["V2"],
        "total_amount": ["10.005"],
        "review_text": [""],
        "loaded_at": ["never"],
        "QUANTITY": ["1"],
    }
    column = rng.choice(list(values_by_column))
    return {
        "fix_id": fix_id,
        "quarantine_id": rng.randrange(65),
        "column_name": column,
        "new_value": rng.choice(values_by_column[column]),
        "submitted_at": rng.choice(["2026-04-16 09:00:00", "2026-04-17 09:00:00"]),
    }
