"""Data-quality reports on the sheets and the star schema.

These explain what master does to the input: which sales it drops, which
users it cannot enrich, where the join fans out, which values the fills and
the first-row rule hide. Wherever a question is about keys rather than rows,
the sheets are aggregated per key first and only the aggregates are joined, so
a hot user key costs one row per map task instead of a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edustar.functions.expressions import UNKNOWN, fold_spelling, has_fraction, is_missing
from edustar.operators.clean import (
    CATEGORY_FILL_COLUMNS,
    NUMERIC_FILL_COLUMNS,
    missing_key_condition,
    missing_key_flags,
)
from edustar.operators.dedupe import first_values
from edustar.plans import star
from edustar.plans.star import MASTER_ORDER, PRODUCT_ATTRIBUTES, USER_ATTRIBUTES

_MISSING_FLAGS = {
    "transaction_id": "missing_transaction_id",
    "user_id": "missing_user_id",
    "sale_date": "missing_date",
}


def rejected_sales(revenue_rows: DataFrame) -> DataFrame:
    """Every sale row master drops for a missing key, with one flag per key.

    Copies of a rejected row each appear; rows with all three keys never do.
    """
    cond = missing_key_condition(revenue_rows, list(_MISSING_FLAGS))
    flagged = missing_key_flags(revenue_rows.where(cond), _MISSING_FLAGS)
    return flagged.select("source_file", "sheet_row", *_MISSING_FLAGS.values())


def _valid_user_key(df: DataFrame, col: str = "user_id"):
    return ~is_missing(F.col(col), df.schema[col].dataType)


def profile_counts(profile_rows: DataFrame) -> DataFrame:
    """Profile rows per non-missing user key: (user_key, profiles, positions)."""
    return (
        profile_rows.where(_valid_user_key(profile_rows))
        .groupBy(F.col("user_id").alias("user_key"))
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.count_distinct("source_file", "sheet_row").alias("positions"),
        )
    )


def repeated_profile_users(profile_rows: DataFrame) -> DataFrame:
    """Users with two or more profile rows: the cause of multiplied sales."""
    return (
        profile_counts(profile_rows)
        .where(F.col("profiles") >= 2)
        .select("user_key", F.col("profiles").alias("profile_rows"), "positions")
    )


def join_fanout_by_user(revenue_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Per sale user key: sales, matching profile rows and the joined rows enrichment makes."""
    sales = (
        revenue_rows.where(_valid_user_key(revenue_rows))
        .groupBy(F.col("user_id").alias("user_key"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    profiles = profile_counts(profile_rows).select("user_key", "profiles")
    joined = sales.join(profiles, "user_key", "left").select(
        "user_key", "sales", F.coalesce("profiles", F.lit(0)).cast("long").alias("profiles")
    )
    return joined.withColumn("joined_rows", F.col("sales") * F.greatest(F.lit(1), F.col("profiles")))


def enrichment_match_counts(revenue_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """One row: sales read, sales with keys, kept sales matching a profile, master rows.

    Computed from per-key counts: a kept sale yields max(1, profiles of its
    user) master rows, so master is never materialized. Sales are counted per
    user key before the join, so a hot key is one row.
    """
    kept = ~missing_key_condition(revenue_rows, ["transaction_id", "user_id", "sale_date"])
    per_key = revenue_rows.groupBy(F.when(kept, F.col("user_id")).alias("user_key")).agg(
        F.count(F.lit(1)).alias("read"), F.count_if(kept).alias("sales")
    )
    profiles = profile_counts(profile_rows).select("user_key", "profiles")
    joined = per_key.join(profiles, "user_key", "left")
    return joined.agg(
        F.coalesce(F.sum("read"), F.lit(0)).cast("long").alias("revenue_rows"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce(F.sum(F.when(F.col("profiles").isNotNull(), F.col("sales"))), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.col("sales") * F.greatest(F.lit(1), F.coalesce("profiles", F.lit(0)))), F.lit(0))
        .cast("long")
        .alias("master_rows"),
    )


def file_load_reconciliation(revenue_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Per revenue file: rows read, rows passing the key filter, master rows produced.

    Sales are first counted per (file, user key), so the join to per-user
    profile counts sees one row per file and user, never a hot key's sales.
    """
    keyed = revenue_rows.withColumn("_kept", ~missing_key_condition(revenue_rows, ["transaction_id", "user_id", "sale_date"]))
    per_file_user = keyed.groupBy("source_file", F.when(F.col("_kept"), F.col("user_id")).alias("user_key")).agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("_kept")).alias("kept"),
    )
    profiles = profile_counts(profile_rows).select("user_key", "profiles")
    joined = per_file_user.join(profiles, "user_key", "left")
    return joined.groupBy("source_file").agg(
        F.sum("read").cast("long").alias("rows_read"),
        F.sum("kept").cast("long").alias("rows_kept"),
        F.sum(F.col("kept") * F.greatest(F.lit(1), F.coalesce("profiles", F.lit(0)))).cast("long").alias("master_rows"),
    )


def unmatched_sale_users(master: DataFrame) -> DataFrame:
    """Users whose sales reach the fact table without any profile, with their fact rows."""
    return (
        master.where(F.col("source_file_user").isNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )


def repeated_transaction_ids(master: DataFrame) -> DataFrame:
    """Transaction ids on two or more master rows, with rows and distinct sale positions behind them."""
    return (
        master.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_distinct("source_file_revenue", "sheet_row_revenue").alias("sales"),
        )
        .where(F.col("fact_rows") >= 2)
    )


def category_model_conflicts(master: DataFrame) -> DataFrame:
    """Categories with two or more revenue models in master, and the model the dimension keeps."""
    grouped = master.groupBy("product_category").agg(
        F.count_distinct("revenue_model").alias("models"),
        first_values(MASTER_ORDER, PRODUCT_ATTRIBUTES),
    )
    return grouped.where(F.col("models") >= 2).select(
        "product_category", F.col("models").cast("long"), F.col("_first.revenue_model").alias("kept_model")
    )


def filled_value_counts(unfilled: DataFrame) -> DataFrame:
    """Per fill column, how many master rows were missing the value before the fill."""
    types = {f.name: f.dataType for f in unfilled.schema.fields}
    columns = [c for c in NUMERIC_FILL_COLUMNS + CATEGORY_FILL_COLUMNS if c in types]
    counts = unfilled.agg(*[F.count_if(is_missing(F.col(c), types[c])).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, filled)").select(
        "column", F.col("filled").cast("long")
    )


def first_row_unknown_losses(master: DataFrame) -> DataFrame:
    """Per user attribute: users whose dimension value is 'Unknown' though a later master row had a value.

    One aggregation over master by user: the first row's values and, per
    attribute, whether any row has a real value.
    """
    per_user = master.groupBy("user_id").agg(
        first_values(MASTER_ORDER, USER_ATTRIBUTES),
        *[F.max((F.col(a) != F.lit(UNKNOWN)).cast("int")).alias(f"_real_{a}") for a in USER_ATTRIBUTES],
    )
    counts = per_user.agg(
        *[
            F.count_if((F.col(f"_first.{a}") == F.lit(UNKNOWN)) & (F.col(f"_real_{a}") == 1)).alias(a)
            for a in USER_ATTRIBUTES
        ]
    )
    pairs = ", ".join(f"'{a}', `{a}`" for a in USER_ATTRIBUTES)
    return counts.selectExpr(f"stack({len(USER_ATTRIBUTES)}, {pairs}) AS (attribute, users)").select(
        "attribute", F.col("users").cast("long")
    )


def truncated_id_rows(master_with_raw: DataFrame) -> DataFrame:
    """Master rows whose transaction or user id had a fraction that the cast cut off."""
    return master_with_raw.where(has_fraction(F.col("raw_transaction_id")) | has_fraction(F.col("raw_user_id"))).select(
        "source_file_revenue",
        "sheet_row_revenue",
        "raw_transaction_id",
        "raw_user_id",
        "transaction_id",
        "user_id",
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Sheet positions (file, row) occurring more than once, per table, with their number of copies."""
    parts = [
        df.groupBy("source_file", "sheet_row")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(name).alias("table"), "source_file", "sheet_row", "copies")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def category_spelling_variants(revenue_rows: DataFrame) -> DataFrame:
    """Category spellings that differ only by case or white space from another spelling.

    Rows are counted per exact spelling first (few distinct values), so the
    window that groups spellings by folded form runs over that small table.
    """
    spellings = (
        revenue_rows.where(F.col("product_category").isNotNull())
        .groupBy(F.col("product_category").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded", fold_spelling(F.col("spelling")))
    )
    w = Window.partitionBy("folded")
    return (
        spellings.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("spelling", "folded", F.col("rows").cast("long"))
    )


INTEGRITY_CHECKS = [
    "user_key_repeats",
    "product_key_repeats",
    "fact_without_user",
    "fact_without_product",
    "histogram_total",
    "age_total",
]


def star_schema_integrity(
    fact: DataFrame,
    users: DataFrame,
    products: DataFrame,
    histogram: DataFrame,
    age_counts: DataFrame,
) -> DataFrame:
    """Violation counts of the star schema's laws; every count is 0 on a correct build.

    Fact rows are checked against the dimensions with anti-joins on the keys
    (fact rows are first counted per key, so a hot key is one row).
    """
    def repeats(dim: DataFrame, key: str) -> DataFrame:
        return (
            dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).agg(F.count(F.lit(1)).alias("v"))
        )

    fact_users = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    fact_products = fact.groupBy("product_category").agg(F.count(F.lit(1)).alias("_n"))
    without_user = fact_users.join(users.select("user_id").distinct(), "user_id", "left_anti")
    without_product = fact_products.join(products.select("product_category").distinct(), "product_category", "left_anti")
    checks = {
        "user_key_repeats": repeats(users, "user_id"),
        "product_key_repeats": repeats(products, "product_category"),
        "fact_without_user": without_user.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v")),
        "fact_without_product": without_product.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v")),
        "histogram_total": _total_gap(histogram, "count", fact),
        "age_total": _total_gap(age_counts, "count", users),
    }
    out = None
    for name in INTEGRITY_CHECKS:
        part = checks[name].select(F.lit(name).alias("check"), F.col("v").cast("long").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


def _total_gap(summary: DataFrame, count_col: str, rows: DataFrame) -> DataFrame:
    """|sum of summary counts - rows|, as one row: both sides go through one aggregate."""
    signed = summary.select(F.col(count_col).cast("long").alias("_d")).unionByName(rows.select(F.lit(-1).cast("long").alias("_d")))
    return signed.agg(F.abs(F.coalesce(F.sum("_d"), F.lit(0))).alias("v"))


def assert_integrity(report: DataFrame) -> DataFrame:
    """Fail the job if any integrity count is above zero; returns the report otherwise."""
    bad = [(r["check"], r["violations"]) for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        raise AssertionError(f"star schema integrity violated: {bad}")
    return report


def _kept_sales(revenue_rows: DataFrame) -> DataFrame:
    return revenue_rows.where(~missing_key_condition(revenue_rows, list(_MISSING_FLAGS)))


def category_model_conflicts_from_rows(revenue_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """``category_model_conflicts`` without the enrichment join.

    Master repeats a sale's own category and model on each of its rows, so the
    (category, model) pairs of master are those of the kept sales; the kept
    model comes from each category's earliest sale.
    """
    kept = _kept_sales(revenue_rows).select(
        F.coalesce("product_category", F.lit(UNKNOWN)).alias("product_category"),
        F.coalesce("revenue_model", F.lit(UNKNOWN)).alias("revenue_model"),
    )
    models = kept.groupBy("product_category").agg(F.count_distinct("revenue_model").alias("models"))
    kept_models = star.product_dimension_from_rows(revenue_rows, profile_rows).select(
        "product_category", F.col("revenue_model").alias("kept_model")
    )
    return (
        models.where(F.col("models") >= 2)
        .join(kept_models, "product_category")
        .select("product_category", F.col("models").cast("long"), "kept_model")
    )


def unmatched_sale_users_from_rows(revenue_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """``unmatched_sale_users`` from per-key counts: kept sales whose raw user key has no profile.

    An unmatched sale gives exactly one master row, so counting such sales per
    raw key, dropping keys with a profile, and summing per truncated id is
    exact; only per-key rows are joined.
    """
    per_key = _kept_sales(revenue_rows).groupBy(F.col("user_id").alias("user_key")).agg(F.count(F.lit(1)).alias("n"))
    profile_keys = profile_rows.where(_valid_user_key(profile_rows)).select(F.col("user_id").alias("user_key")).distinct()
    unmatched = per_key.join(profile_keys, "user_key", "left_anti")
    return unmatched.groupBy(F.col("user_key").cast("long").alias("user_id")).agg(
        F.sum("n").cast("long").alias("fact_rows")
    )


def first_row_unknown_losses_from_rows(revenue_rows: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """``first_row_unknown_losses`` from per-key tables, without the enrichment join.

    A user's master rows hold real attribute values only through the profiles
    of the raw user keys of their kept sales, so per raw key the profiles say
    whether any real value exists; those flags are joined per key and rolled
    up to the truncated user id, then compared with the dimension built from
    each user's earliest sale.
    """
    flags = (
        profile_rows.where(_valid_user_key(profile_rows))
        .groupBy(F.col("user_id").alias("user_key"))
        .agg(
            *[
                F.max((F.col(a).isNotNull() & (F.col(a) != F.lit(UNKNOWN))).cast("int")).alias(f"_real_{a}")
                for a in USER_ATTRIBUTES
            ]
        )
    )
    sale_keys = _kept_sales(revenue_rows).select(F.col("user_id").alias("user_key")).distinct()
    per_user = (
        sale_keys.join(flags, "user_key", "left")
        .groupBy(F.col("user_key").cast("long").alias("user_id"))
        .agg(*[F.max(F.coalesce(f"_real_{a}", F.lit(0))).alias(f"_real_{a}") for a in USER_ATTRIBUTES])
    )
    users = star.user_dimension_from_rows(revenue_rows, profile_rows)
    joined = users.join(per_user, "user_id")
    counts = joined.agg(
        *[F.count_if((F.col(a) == F.lit(UNKNOWN)) & (F.col(f"_real_{a}") == 1)).alias(a) for a in USER_ATTRIBUTES]
    )
    pairs = ", ".join(f"'{a}', `{a}`" for a in USER_ATTRIBUTES)
    return counts.selectExpr(f"stack({len(USER_ATTRIBUTES)}, {pairs}) AS (attribute, users)").select(
        "attribute", F.col("users").cast("long")
    )
