"""Tests for ingestion, quarantine and reprocessing, using synthetic malformed lines."""

import os

import pytest

from foyer.operators.quality import DataQualityError
from foyer.plans.lookups import write_benefit_types
from foyer.plans.names import QUARANTINE, RAW
from tests.support.checks import values
from tests.support.rows import bookings, make_benefit_catalogue, make_raw_csv_line

GOOD = make_raw_csv_line(total_amount="10")
FIXABLE = make_raw_csv_line(user_id="", quantity="two", genre="Drama")
BROKEN = 'B1,"U1'


def test_duplicate_benefit_type_is_reported(warehouse, caplog):
    duplicated_df = make_benefit_catalogue().union(make_benefit_catalogue())
    with warehouse.transaction() as transaction:
        write_benefit_types(transaction, duplicated_df)
        assert "benefit_type_id is not unique" in caplog.text
        with pytest.raises(DataQualityError):
            write_benefit_types(transaction, duplicated_df, strict=True)
