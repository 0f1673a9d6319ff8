from datetime import date

import pytest

from cabledger.feeds import COMMON_COLUMNS, GREEN, YELLOW
from cabledger.months import add_months, month_window


def test_common_columns_match_yellow_schema_in_green_column_order():
    assert (len(YELLOW.columns), len(GREEN.columns)) == (18, 20)
    assert COMMON_COLUMNS == YELLOW.plain_columns
    assert list(COMMON_COLUMNS) == [
        name for name in GREEN.plain_columns if name not in ("ehail_fee", "trip_type")
    ]


def test_month_window_starts_at_anchor_and_crosses_year_boundary():
    assert month_window(3, 2021, 2) == [
        date(2021, 2, 1),
        date(2021, 1, 1),
        date(2020, 12, 1),
    ]


def test_month_window_is_empty_for_zero_months():
    assert month_window(0, 2021, 2) == []


@pytest.mark.parametrize(("n_month", "month"), [(-1, 2), (1, 0), (1, 13)])
def test_month_window_rejects_invalid_arguments(n_month, month):
    with pytest.raises(ValueError):
        month_window(n_month, 2021, month)


def test_add_months_handles_positive_and_negative_offsets():
    assert add_months(date(2020, 12, 1), 1) == date(2021, 1, 1)
    assert add_months(date(2021, 1, 1), -25) == date(2018, 12, 1)
