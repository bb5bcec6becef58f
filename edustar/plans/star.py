"""From sheet rows to the star schema: master, fact, user and product dimensions.

Master is built in the analysis's step order:

1. profile headers are normalized;
2. sales are left-joined to the profiles of their user (``User_ID`` to
   ``user_id``), suffixing headers spelled identically on both sides;
3. a suffixed right key is dropped, ``User_ID`` is renamed ``user_id``, every
   header is normalized and, of equal headers, the leftmost is kept;
4. missing prices and durations become 0, missing categories ``Unknown``;
5. rows lacking a transaction id, user id or date are dropped;
6. both ids become bigint, truncated toward zero.

Steps 1 and 3 are schema-only. Steps 4-6 are per-row expressions that run in
the join's stage. The key filter reads sale-side columns only, so Catalyst
moves it below the join, next to the scan; rows that can never match (missing
profile keys) are filtered before the shuffle too.

Sheet order decides "first": master rows are ordered by the sale's position
(``source_file_revenue``, ``sheet_row_revenue``) and then the profile's
(``source_file_user``, ``sheet_row_user``). Rows at equal positions are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edustar.functions.expressions import UNKNOWN
from edustar.functions.headers import normalize_header, resolve_master_headers
from edustar.operators.clean import (
    CATEGORY_FILL_COLUMNS,
    KEY_COLUMNS,
    NUMERIC_FILL_COLUMNS,
    cast_keys,
    fill_category,
    fill_numeric,
    require_keys,
)
from edustar.operators.columns import drop_if_present, keep_leftmost, normalize_headers, project, rename_exact
from edustar.operators.dedupe import keep_first
from edustar.operators.joins import DEFAULT_HOT_KEY_ROWS, enrich
from edustar.sources.sheets import PROFILE_HEADERS, REVENUE_HEADERS, as_sheet

LEFT_KEY = "User_ID"
RIGHT_KEY = "user_id"
SUFFIXES = ("_revenue", "_user")

MASTER_ORDER = ["source_file_revenue", "sheet_row_revenue", "source_file_user", "sheet_row_user"]
FACT_COLUMNS = ["date", "transaction_id", "price_pkr", "session_duration_min", "user_id", "product_category"]
USER_ATTRIBUTES = ["age_group", "gender", "region", "educational_board", "primary_subject"]
PRODUCT_ATTRIBUTES = ["revenue_model"]

# Columns the star schema cannot be built without, by their normalized names.
REQUIRED_COLUMNS = [
    "transaction_id",
    "user_id",
    "date",
    "price_pkr",
    "product_category",
    "revenue_model",
    "session_duration_min",
    "age_group",
    "gender",
    "region",
    "educational_board",
    "primary_subject",
]


def required_column_sides(revenue_headers: list[str], profile_headers: list[str]) -> list[tuple[str, bool, str | None]]:
    """For each required column: whether either sheet has it, and which side ('revenue', 'profile', 'both')."""
    rev = {RIGHT_KEY if h == LEFT_KEY else normalize_header(h) for h in revenue_headers}
    prof = {normalize_header(h) for h in profile_headers}
    out = []
    for col in REQUIRED_COLUMNS:
        in_rev, in_prof = col in rev, col in prof
        side = "both" if in_rev and in_prof else "revenue" if in_rev else "profile" if in_prof else None
        out.append((col, side is not None, side))
    return out


def check_required_columns(revenue_headers: list[str], profile_headers: list[str]) -> None:
    """Stop before any job when a column the star schema needs is in neither sheet."""
    absent = [c for c, present, _ in required_column_sides(revenue_headers, profile_headers) if not present]
    if absent:
        raise ValueError(f"sheets lack required column(s): {', '.join(absent)}")


def revenue_sheet(revenue_rows: DataFrame) -> DataFrame:
    """The revenue row table under its sheet headers."""
    return as_sheet(revenue_rows, REVENUE_HEADERS)


def profile_sheet(profile_rows: DataFrame) -> DataFrame:
    """The profile row table under its sheet headers."""
    return as_sheet(profile_rows, PROFILE_HEADERS)


def joined_sales(
    revenue: DataFrame,
    profiles: DataFrame,
    hot_key_rows: int | str | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Steps 1-3: sales left-joined to profiles, with master's final headers, before any fill.

    ``revenue`` and ``profiles`` carry sheet headers (as decoded from the
    workbooks, plus ``source_file`` and ``sheet_row``). Sale rows lacking a
    user key never reach master, and missing profile keys never match a kept
    sale, so neither enters the join.
    """
    check_required_columns(list(revenue.columns), list(profiles.columns))
    # Fails early if the final headers would collide; the steps below produce the same list.
    resolve_master_headers(list(revenue.columns), list(profiles.columns), LEFT_KEY, RIGHT_KEY, SUFFIXES)
    profiles_n = normalize_headers(profiles)
    identity = [c for c in ("source_file", "sheet_row") if c in revenue.columns]
    joined = enrich(
        revenue,
        profiles_n,
        LEFT_KEY,
        RIGHT_KEY,
        SUFFIXES,
        match_missing=False,
        left_identity=identity or None,
        hot_key_rows=hot_key_rows,
        keep_missing_left=False,
    )
    joined = drop_if_present(joined, [RIGHT_KEY + SUFFIXES[1]])
    joined = rename_exact(joined, {LEFT_KEY: RIGHT_KEY})
    joined = normalize_headers(joined)
    return keep_leftmost(joined)


def master_from_sheets(
    revenue: DataFrame,
    profiles: DataFrame,
    hot_key_rows: int | str | None = DEFAULT_HOT_KEY_ROWS,
    keep_raw_ids: bool = False,
) -> DataFrame:
    """The cleaned wide table of all sales enriched with their users' profiles (steps 1-6).

    With ``keep_raw_ids`` the ids as they were before the cast are added as
    ``raw_transaction_id`` and ``raw_user_id``.
    """
    joined = joined_sales(revenue, profiles, hot_key_rows)
    kept = require_keys(joined, KEY_COLUMNS)
    if keep_raw_ids:
        kept = kept.withColumns({"raw_transaction_id": F.col("transaction_id"), "raw_user_id": F.col("user_id")})
    filled = fill_category(fill_numeric(kept, NUMERIC_FILL_COLUMNS), CATEGORY_FILL_COLUMNS)
    return cast_keys(filled)


def master_table(
    revenue_rows: DataFrame,
    profile_rows: DataFrame,
    hot_key_rows: int | str | None = DEFAULT_HOT_KEY_ROWS,
    keep_raw_ids: bool = False,
) -> DataFrame:
    """Master from the decoded row tables (declared schemas)."""
    return master_from_sheets(revenue_sheet(revenue_rows), profile_sheet(profile_rows), hot_key_rows, keep_raw_ids)


def unfilled_master(revenue_rows: DataFrame, profile_rows: DataFrame, hot_key_rows: int | str | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Master's rows before the fills and casts: joined, with headers fixed and keys required."""
    return require_keys(joined_sales(revenue_sheet(revenue_rows), profile_sheet(profile_rows), hot_key_rows), KEY_COLUMNS)


def fact_table(master: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per master row: date, ids, price, duration and category; not deduplicated."""
    cols = (MASTER_ORDER if with_position else []) + FACT_COLUMNS
    return project(master, cols)


def user_dimension(master: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per user in master, with the attributes of that user's first master row."""
    dim = keep_first(project(master, ["user_id"] + MASTER_ORDER + USER_ATTRIBUTES), ["user_id"], MASTER_ORDER, USER_ATTRIBUTES)
    return dim.select("user_id", *USER_ATTRIBUTES, *(MASTER_ORDER if with_position else []))


def product_dimension(master: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per product category (exact text), with the revenue model of its first master row."""
    dim = keep_first(
        project(master, ["product_category"] + MASTER_ORDER + PRODUCT_ATTRIBUTES),
        ["product_category"],
        MASTER_ORDER,
        PRODUCT_ATTRIBUTES,
    )
    return dim.select("product_category", *PRODUCT_ATTRIBUTES, *(MASTER_ORDER if with_position else []))


def first_sale_per(revenue_rows: DataFrame, key: Column) -> DataFrame:
    """For each value of ``key``, the kept sale row earliest in sheet order.

    One partially aggregated minimum of (position, row) per key, so each task
    ships one row per key; copies at one position are identical.
    """
    kept = require_keys(revenue_rows, ["transaction_id", "user_id", "sale_date"])
    cols = ["source_file", "sheet_row"] + [c for c in revenue_rows.columns if c not in ("source_file", "sheet_row")]
    first = kept.groupBy(key.alias("_key")).agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in revenue_rows.columns])


def user_dimension_from_rows(revenue_rows: DataFrame, profile_rows: DataFrame, with_position: bool = False) -> DataFrame:
    """The user dimension without building all of master.

    A user's first master row comes from their earliest kept sale (master is
    ordered by sale position first), so only that sale per user is joined to
    the profiles: one row per user enters the join, and no key is hot.
    """
    first_sales = first_sale_per(revenue_rows, F.col("user_id").cast("long"))
    return user_dimension(master_table(first_sales, profile_rows, hot_key_rows=None), with_position)


def product_dimension_from_rows(revenue_rows: DataFrame, profile_rows: DataFrame, with_position: bool = False) -> DataFrame:
    """The product dimension from each category's earliest kept sale (category filled as in master)."""
    first_sales = first_sale_per(revenue_rows, F.coalesce(F.col("product_category"), F.lit(UNKNOWN)))
    return product_dimension(master_table(first_sales, profile_rows, hot_key_rows=None), with_position)
