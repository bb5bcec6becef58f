"""Header rules: normalization, suffixes, the key rename and keep-leftmost."""

from __future__ import annotations

import pytest

from edustar.functions.headers import normalize_header, resolve_master_headers
from edustar.plans.star import check_required_columns, required_column_sides
from edustar.sources.sheets import PROFILE_HEADERS, REVENUE_HEADERS

REV = list(REVENUE_HEADERS.values())
PROF = list(PROFILE_HEADERS.values())


def test_normalize_keeps_everything_but_case_and_spaces():
    assert normalize_header(" Price  (PKR)") == "_price__(pkr)"
    assert normalize_header("User ID") == "user_id"


def test_master_columns_for_the_sheet_headers():
    cols = resolve_master_headers(REV, PROF)
    assert [c.name for c in cols] == [
        "source_file_revenue", "sheet_row_revenue", "transaction_id", "user_id", "date", "price_pkr",
        "product_category", "revenue_model", "payment_status", "source_file_user", "sheet_row_user",
        "age_group", "gender", "region", "educational_board", "primary_subject", "feature_usage",
        "session_duration_min",
    ]
    user = next(c for c in cols if c.name == "user_id")
    assert (user.side, user.source_header) == ("revenue", "User_ID")
    assert [c.position for c in cols] == list(range(1, len(cols) + 1))


def test_same_header_differing_in_case_keeps_the_revenue_value():
    cols = resolve_master_headers(["User_ID", "Region"], ["User ID", "Region"])
    region = [c for c in cols if c.name == "region"]
    assert len(region) == 1 and region[0].side == "revenue"


def test_identical_spelling_gets_suffixes():
    cols = resolve_master_headers(["User_ID", "region"], ["User ID", "Region"])
    names = [c.name for c in cols]
    assert "region_revenue" in names and "region_user" in names and "region" not in names


def test_suffixed_right_key_is_dropped():
    cols = resolve_master_headers(["User_ID", "user_id"], ["User ID"])
    names = [c.name for c in cols]
    assert names == ["user_id", "user_id_revenue"]
    assert next(c for c in cols if c.name == "user_id").source_header == "User_ID"


def test_required_columns_and_sides():
    sides = {c: side for c, _, side in required_column_sides(REV, PROF)}
    assert sides["user_id"] == "both" and sides["date"] == "revenue" and sides["age_group"] == "profile"
    with pytest.raises(ValueError, match="price_pkr"):
        check_required_columns([h for h in REV if h != "Price PKR"] + ["Price (PKR)"], PROF)
