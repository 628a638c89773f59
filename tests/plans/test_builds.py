"""Tests for full warehouse builds from the sample tables."""

from dataclasses import replace

import pytest

from foyer.operators.dimensions.history import customer_history
from foyer.operators.frames import assign
from foyer.operators.quality import DataQualityError
from foyer.plans import customers, names
from tests.support.checks import values
from tests.support.rows import bookings


def test_backfill_rejects_history_without_current_version(warehouse, monkeypatch):
    all_expired_df = assign(customer_history(bookings({})), is_current="false")
    monkeypatch.setattr(customers, "customer_history", lambda *_: all_expired_df)
    with pytest.raises(DataQualityError, match="U1"):
        customers.backfill_history(warehouse, bookings({}))
    assert warehouse.latest_version() == 0
