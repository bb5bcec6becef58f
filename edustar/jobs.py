"""Runnable jobs: each takes a session and a folder holding the sheet tables.

A folder holds ``revenue_rows.parquet`` and ``profile_rows.parquet`` (decoded
sheets) and ``workbook_files.parquet`` (landed workbooks). Every job reads
those tables, builds its plan with the library's operators and returns a
DataFrame; jobs that write tables write them under a fresh folder in the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edustar.functions.headers import resolve_master_headers
from edustar.operators import clean, columns, reports
from edustar.operators.dedupe import keep_first
from edustar.operators.joins import enrich
from edustar.operators.sampling import sample_exact
from edustar.plans import follow_up, learner_store, learners, ledger, merges, model, preview, publish, quality, sales_reports, star
from edustar.session import materialize, output_dir, write_table
from edustar.sources import workbooks
from edustar.sources.sheets import (
    PROFILE_HEADERS,
    PROFILE_LAYOUT,
    REVENUE_HEADERS,
    REVENUE_LAYOUT,
    read_profile_rows,
    read_revenue_rows,
    read_workbook_files,
)

HISTOGRAM_BINS = 20
SCATTER_SAMPLE_ROWS = 10_000
DEPTHS = [5, 10, 20, 30]


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_revenue_rows(spark, folder), read_profile_rows(spark, folder)


def _master(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    revenue, profiles = _tables(spark, folder)
    return star.master_table(revenue, profiles, **kwargs)


def _normalized_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows under master's normalized headers (``User_ID`` as ``user_id``, ``Date`` as ``date``)."""
    sheet = star.revenue_sheet(read_revenue_rows(spark, folder))
    return columns.normalize_headers(columns.rename_exact(sheet, {star.LEFT_KEY: star.RIGHT_KEY}))


def _normalized_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return columns.normalize_headers(star.profile_sheet(read_profile_rows(spark, folder)))


# ---------------------------------------------------------------- headers


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows with sheet headers lower-cased and spaces turned into '_'; values untouched."""
    return _normalized_profiles(spark, folder)


def master_header_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Master's final column list worked out from the two sheets' headers."""
    revenue, profiles = _tables(spark, folder)
    rev_headers = list(star.revenue_sheet(revenue).columns)
    prof_headers = list(star.profile_sheet(profiles).columns)
    resolved = resolve_master_headers(rev_headers, prof_headers, star.LEFT_KEY, star.RIGHT_KEY, star.SUFFIXES)
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("name", T.StringType(), False),
            T.StructField("side", T.StringType(), False),
            T.StructField("source_header", T.StringType(), False),
        ]
    )
    return spark.createDataFrame([(c.position, c.name, c.side, c.source_header) for c in resolved], schema)


def required_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every column the star schema needs is in one of the sheets; fails naming any absent one."""
    revenue, profiles = _tables(spark, folder)
    rev_headers = list(star.revenue_sheet(revenue).columns)
    prof_headers = list(star.profile_sheet(profiles).columns)
    rows = star.required_column_sides(rev_headers, prof_headers)
    star.check_required_columns(rev_headers, prof_headers)
    schema = "column string, present boolean, side string"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- cleaning steps


def left_join_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale paired with every profile row of its user; missing keys pair with each other."""
    revenue, profiles = _tables(spark, folder)
    joined = enrich(
        star.revenue_sheet(revenue),
        columns.normalize_headers(star.profile_sheet(profiles)),
        star.LEFT_KEY,
        star.RIGHT_KEY,
        star.SUFFIXES,
        match_missing=True,
        left_identity=["source_file", "sheet_row"],
    )
    names = (
        ["source_file_revenue", "sheet_row_revenue"]
        + [c for c in REVENUE_HEADERS if c not in ("source_file", "sheet_row")]
        + ["source_file_user", "sheet_row_user", "profile_user_id"]
        + [c for c in PROFILE_HEADERS if c not in ("source_file", "sheet_row", "user_id")]
    )
    return joined.toDF(*names)


def fill_numeric_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows with missing prices set to 0 (fill columns the table lacks are skipped)."""
    return clean.fill_numeric(_normalized_revenue(spark, folder))


def fill_category_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows with missing categorical values set to 'Unknown'."""
    return clean.fill_category(_normalized_profiles(spark, folder))


def drop_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows that have a transaction id, a user id and a date."""
    return clean.require_keys(_normalized_revenue(spark, folder))


def cast_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Kept revenue rows with both ids truncated to bigint."""
    return clean.cast_keys(clean.require_keys(_normalized_revenue(spark, folder)))


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first profile row of each user in sheet order; missing ids form one group."""
    profiles = _normalized_profiles(spark, folder)
    keyed = profiles.withColumn("user_id", F.when(~F.isnan("user_id"), F.col("user_id")))
    first = keep_first(keyed, ["user_id"], ["source_file", "sheet_row"])
    return first.select(*profiles.columns)


# ---------------------------------------------------------------- star schema


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned wide table of all sales enriched with their users' profiles."""
    return _master(spark, folder)


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of sales: one row per master row, not deduplicated."""
    return star.fact_table(_master(spark, folder))


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transacting user, attributes from that user's first master row."""
    return star.user_dimension_from_rows(*_tables(spark, folder))


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product category with the revenue model of its first master row."""
    return sales_reports.product_models(read_revenue_rows(spark, folder))


def build_star_schema(revenue: DataFrame, profiles: DataFrame, out: str) -> dict[str, DataFrame]:
    """Build master once, write it, and write fact and both dimensions from the written master.

    Returns the written tables read back.
    """
    master = write_table(star.master_from_sheets(revenue, profiles), f"{out}/master")
    fact = write_table(star.fact_table(master), f"{out}/fact")
    users = write_table(star.user_dimension(master), f"{out}/user_dimension")
    products = write_table(star.product_dimension(master), f"{out}/product_dimension")
    return {"master": master, "fact": fact, "user_dimension": users, "product_dimension": products}


def sheets_to_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read both sheet tables with declared schemas, write master, fact and dimensions; return the fact rows."""
    revenue, profiles = _tables(spark, folder)
    out = output_dir(spark, "star")
    tables = build_star_schema(star.revenue_sheet(revenue), star.profile_sheet(profiles), out)
    return tables["fact"]


def star_schema_publish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish master, fact and both dimensions in the folder ``out``, replacing its earlier version as a whole.

    Returns the list of tables. ``publish.read_published`` reads them by name.
    """
    revenue, profiles = _tables(spark, folder)

    def write(path: str) -> list[str]:
        return list(build_star_schema(star.revenue_sheet(revenue), star.profile_sheet(profiles), path))

    return publish.publish_tables(spark, out or output_dir(spark, "published"), write)


def head_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five fact rows in master order; the first five rows of each dimension are written alongside."""
    revenue, profiles = _tables(spark, folder)
    out = output_dir(spark, "preview")
    preview.user_dimension_head(revenue, profiles).write.parquet(f"{out}/user_dimension_head")
    preview.product_dimension_head(revenue, profiles).write.parquet(f"{out}/product_dimension_head")
    return preview.fact_head(revenue, profiles)


# ---------------------------------------------------------------- charts


def age_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transacting users per age group, largest first: the users-by-age bar chart's data."""
    users = star.user_dimension_from_rows(*_tables(spark, folder))
    return reports.value_counts(users, "age_group").select("age_group", F.col("count").cast("long"))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows in 20 equal-width price bins from the minimum to the maximum price."""
    fact = materialize(star.fact_table(_master(spark, folder)).select("price_pkr"))
    return reports.histogram(fact, "price_pkr", HISTOGRAM_BINS)


def price_duration_points(spark: SparkSession, folder: str) -> DataFrame:
    """One (price, session duration) point per master row: the scatter's data."""
    return reports.points(_master(spark, folder), "price_pkr", "session_duration_min")


def price_duration_point_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded uniform sample of exactly min(10,000, rows) scatter points from master."""
    master = materialize(_master(spark, folder).select(*star.MASTER_ORDER, "price_pkr", "session_duration_min"))
    sample = sample_exact(master, star.MASTER_ORDER, SCATTER_SAMPLE_ROWS, seed=42)
    return sample.select("price_pkr", "session_duration_min")


def _stand_in_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows scored by a fixed stand-in: label = price, prediction = 100 * duration."""
    fact = star.fact_table(_master(spark, folder))
    return fact.select(
        F.col("price_pkr").alias("label"), (F.lit(100.0) * F.col("session_duration_min")).alias("prediction")
    )


def mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """n and the mean squared error of a scored table."""
    return model.regression_metrics(_stand_in_scored(spark, folder)).select("n", "mse")


def r2_score(spark: SparkSession, folder: str) -> DataFrame:
    """n and the coefficient of determination of a scored table (can be negative)."""
    return model.regression_metrics(_stand_in_scored(spark, folder)).select("n", "r2")


def identity_line_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest actual price of a scored table: the ends of the identity line."""
    return reports.value_range(_stand_in_scored(spark, folder), "label")


def approx_transacting_users(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct users in the fact table.

    Enrichment never adds or removes a sale's user, so the estimate runs over
    the kept sales' truncated user ids, without the join.
    """
    revenue = read_revenue_rows(spark, folder)
    kept = clean.cast_keys(clean.require_keys(revenue, ["transaction_id", "user_id", "sale_date"]))
    return reports.approx_distinct(kept, "user_id", "users")


def approx_distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct transaction ids in the fact table (kept sales, truncated ids)."""
    revenue = read_revenue_rows(spark, folder)
    kept = clean.cast_keys(clean.require_keys(revenue, ["transaction_id", "user_id", "sale_date"]))
    return reports.approx_distinct(kept, "transaction_id", "transactions")


# ---------------------------------------------------------------- price model


def feature_target(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact row: master position, features = [session duration], label = price."""
    return model.feature_target(_master(spark, folder))


def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with ``is_test``; master is computed once, into a checkpoint the split reads."""
    rows = materialize(model.model_rows(_master(spark, folder)))
    return model.split(rows)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with is_test: exactly ceil(0.2 n) test rows, seeded, partition-independent."""
    return _split_rows(spark, folder).select(*star.MASTER_ORDER, model.FEATURE, model.TARGET, "is_test")


def _fit(split_rows: DataFrame, settings: model.ForestSettings = model.ForestSettings()):
    train = split_rows.where(~F.col("is_test"))
    return model.fit_price_forest(train, settings)


def forest_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Forest predictions for the test rows: the actual-versus-predicted scatter's data."""
    rows = _split_rows(spark, folder)
    forest = _fit(rows)
    scored = model.predict(forest, rows.where(F.col("is_test")))
    return scored.select(*star.MASTER_ORDER, F.col(model.TARGET).alias("label"), "prediction")


def price_prediction_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Forest fitted on training rows once, predicting every fact row."""
    rows = _split_rows(spark, folder)
    forest = _fit(rows)
    scored = model.predict(forest, rows)
    return scored.select(*star.MASTER_ORDER, "is_test", F.col(model.TARGET).alias("label"), "prediction")


def evaluate_price_model(rows: DataFrame, out: str | None = None) -> DataFrame:
    """Fit on training rows, score test rows, write them if ``out`` is given; one row of metrics."""
    forest = _fit(rows)
    test = model.predict(forest, rows.where(F.col("is_test"))).select(
        *star.MASTER_ORDER, F.col(model.TARGET).alias("label"), "prediction"
    )
    if out is not None:
        test = write_table(test, out)
    metrics = model.regression_metrics(test)
    counts = rows.agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    ).first()
    return metrics.select(
        F.lit(counts["n_train"]).cast("long").alias("n_train"),
        F.lit(counts["n_test"]).cast("long").alias("n_test"),
        "mse",
        "r2",
    )


def price_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on 80% of fact rows, predict the rest, report test MSE and R-squared; test rows are written."""
    rows = _split_rows(spark, folder)
    out = output_dir(spark, "model")
    return evaluate_price_model(rows, f"{out}/test_predictions")


def forest_depth_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the forest at depth limits 5, 10, 20 and 30 on one split."""
    rows = _split_rows(spark, folder)
    test = rows.where(F.col("is_test"))
    results = []
    for depth in DEPTHS:
        forest = _fit(rows, model.ForestSettings(max_depth=depth))
        scored = model.predict(forest, test).select(F.col(model.TARGET).alias("label"), "prediction")
        m = model.regression_metrics(scored).first()
        results.append((depth, m["n"], m["mse"], m["r2"]))
    return spark.createDataFrame(results, "depth int, n_test bigint, mse double, r2 double")


# ---------------------------------------------------------------- quality reports


def dropped_revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales master drops for a missing key, with which keys are missing; written as a quarantine."""
    rejected = quality.rejected_sales(read_revenue_rows(spark, folder))
    return write_table(rejected, f"{output_dir(spark, 'quarantine')}/rejected_sales")


def unmatched_sale_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose sales reach the fact table without a profile, with their fact rows."""
    return quality.unmatched_sale_users_from_rows(*_tables(spark, folder))


def repeated_profile_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with more than one profile row."""
    return quality.repeated_profile_users(read_profile_rows(spark, folder))


def repeated_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on more than one fact row, with the distinct sales behind them."""
    return quality.repeated_transaction_ids(_master(spark, folder))


def category_model_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Categories with several revenue models in master, and the one the product dimension keeps."""
    return quality.category_model_conflicts_from_rows(*_tables(spark, folder))


def filled_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per fill column, master rows that received the fill value."""
    revenue, profiles = _tables(spark, folder)
    return quality.filled_value_counts(star.unfilled_master(revenue, profiles))


def first_row_unknown_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per user attribute, users left 'Unknown' by the first-row rule though a later row had a value."""
    return quality.first_row_unknown_losses_from_rows(*_tables(spark, folder))


def enrichment_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales read, kept, matched to a profile, and master rows produced."""
    return quality.enrichment_match_counts(*_tables(spark, folder))


def file_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per revenue file: rows read, kept and master rows produced."""
    return quality.file_load_reconciliation(*_tables(spark, folder))


def join_fanout_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale user key: sales, profiles and the joined rows enrichment produces."""
    return quality.join_fanout_by_user(*_tables(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet positions delivered more than once, in either sheet table."""
    revenue, profiles = _tables(spark, folder)
    return quality.exact_duplicate_rows({"revenue_rows": revenue, "profile_rows": profiles})


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings that differ only by case or white space."""
    return quality.category_spelling_variants(read_revenue_rows(spark, folder))


def truncated_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows whose ids had a fraction the cast cut off."""
    return quality.truncated_id_rows(_master(spark, folder, keep_raw_ids=True))


def star_schema_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the star schema's laws; the job fails if any is above zero."""
    revenue, profiles = _tables(spark, folder)
    tables = build_star_schema(star.revenue_sheet(revenue), star.profile_sheet(profiles), output_dir(spark, "star"))
    histogram = reports.histogram(tables["fact"], "price_pkr", HISTOGRAM_BINS)
    ages = reports.value_counts(tables["user_dimension"], "age_group")
    report = quality.star_schema_integrity(
        tables["fact"], tables["user_dimension"], tables["product_dimension"], histogram, ages
    )
    return quality.assert_integrity(materialize(report))


# ---------------------------------------------------------------- incremental maintenance


def _dimension_merge(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    revenue, profiles = _tables(spark, folder)
    existing_rows, new_rows = merges.split_by_files(revenue)
    build = star.user_dimension if name == "user_dimension" else star.product_dimension
    path = f"{output_dir(spark, 'merge')}/{name}"
    merges.write_in_place(build(star.master_table(existing_rows, profiles), with_position=True), path)
    candidates = build(star.master_table(new_rows, profiles), with_position=True)
    for _ in range(2):  # merging the same batch again must change nothing
        current = merges.read_current(spark, path)
        merges.write_in_place(merges.merge_first_rows(current, candidates, key), path)
    cols = ["user_id", *star.USER_ATTRIBUTES] if name == "user_dimension" else ["product_category", "revenue_model"]
    return merges.read_current(spark, path).select(*cols)


def user_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """A later batch of sales merged into an existing user dimension, written in place."""
    return _dimension_merge(spark, folder, "user_dimension", "user_id")


def product_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """A later batch of sales merged into an existing product dimension, written in place."""
    return _dimension_merge(spark, folder, "product_dimension", "product_category")


def fact_file_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet files loaded file by file in name order; a re-delivered file replaces its copy.

    Files are loaded in two deliveries (the first half of the names, then
    all files again, as a re-delivery would), each replacing what earlier
    loads brought from the same file names. Returns the fact rows with the
    sale's position, written.
    """
    revenue, profiles = _tables(spark, folder)
    out = output_dir(spark, "reload")
    for kind, rows in (("revenue", revenue), ("profiles", profiles)):
        first = merges.first_files(rows)
        for delivery in (rows.join(F.broadcast(first), "source_file", "left_semi"), rows):
            merges.load_files(delivery, f"{out}/{kind}_rows")
            merges.record_loads(delivery.select("source_file"), kind, f"{out}/load_log")
    loaded_revenue = spark.read.parquet(f"{out}/revenue_rows").select(*REVENUE_HEADERS)
    loaded_profiles = spark.read.parquet(f"{out}/profiles_rows").select(*PROFILE_HEADERS)
    master = star.master_table(loaded_revenue, loaded_profiles)
    return write_table(
        master.select(
            F.col("source_file_revenue").alias("source_file"),
            F.col("sheet_row_revenue").alias("sheet_row"),
            *star.FACT_COLUMNS,
        ),
        f"{out}/fact",
    )


def sales_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One current row for each transaction, its latest export, in a ledger updated delivery by delivery.

    The later half of the files arrives first, and then the earlier one.
    """
    earlier, later = merges.split_by_files(read_revenue_rows(spark, folder))
    path = f"{output_dir(spark, 'ledger')}/sales"
    ledger.update_ledger(later, path)
    return ledger.update_ledger(earlier, path)


def _first_file(profiles: DataFrame) -> Column:
    """Whether a profile row comes from the first profile file by name."""
    return F.col("source_file") == F.lit(profiles.agg(F.min("source_file")).first()[0])


def late_profile_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star schema without the first profile file, deliver that file late, and list what it corrects."""
    revenue, profiles = _tables(spark, folder)
    late, out = _first_file(profiles), output_dir(spark, "learners")
    learner_store.create_store(revenue, profiles.where(~late), out)
    return learner_store.deliver_profiles(profiles.where(late), out)


def learner_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Store sheets and star schema, remove the learners of the first profile file, and count rows before and after."""
    revenue, profiles = _tables(spark, folder)
    out = output_dir(spark, "learners")
    learner_store.create_store(revenue, profiles, out)
    return learner_store.erase_learners(profiles.where(_first_file(profiles)), out)


# ---------------------------------------------------------------- workbooks


SHEET_FOLDERS = {"revenue": REVENUE_LAYOUT, "profiles": PROFILE_LAYOUT}


def _folder_kind() -> Column:
    """The folder kind of a landed file: the folder right under ``landing/``."""
    return F.regexp_extract("path", r"(?:^|/)landing/([^/]+)/[^/]*$", 1)


def _data_cells(files: DataFrame, *kinds: str) -> DataFrame:
    """Data cells of the landed workbooks of some folders, with their values."""
    return workbooks.with_values(workbooks.cells(workbooks.unpack(files.where(_folder_kind().isin(*kinds)))))


def workbook_header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The header row of every readable landed workbook, one row per header cell."""
    return workbooks.header_inventory(workbooks.unpack(read_workbook_files(spark, folder)))


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that cannot be decoded as workbooks, to quarantine them."""
    return workbooks.unreadable_workbooks(workbooks.unpack(read_workbook_files(spark, folder)))


def side_workbook_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the competitive-analysis and operational-metrics workbooks, with their headers."""
    return workbooks.decode_cells(_data_cells(read_workbook_files(spark, folder), "competitive", "operations"))


def load_workbooks(files: DataFrame, out: str) -> DataFrame:
    """Load revenue and profile workbooks into tables under ``out``, and report what became of each file.

    Writes ``revenue_rows``, ``profile_rows`` and ``bad_cells``, replacing what
    an earlier load left there, and returns the written ``file_status``: ``path``,
    ``status``, ``data_rows`` and ``bad_cells``. A file is ``unreadable``,
    ``unused`` (neither sales nor profiles), ``empty`` or ``loaded``. Every data
    row is written, whatever its cells hold, so the rows of both tables add up
    to the sum of ``data_rows``.
    """
    parts = workbooks.unpack(files)
    data = materialize(workbooks.with_values(workbooks.cells(parts.where(_folder_kind().isin(*SHEET_FOLDERS)))))
    for kind, layout in SHEET_FOLDERS.items():
        name = "revenue_rows" if kind == "revenue" else "profile_rows"
        write_table(workbooks.decode_rows(data.where(_folder_kind() == kind), layout), f"{out}/{name}")
    write_table(workbooks.bad_cells(data), f"{out}/bad_cells")
    rows = data.groupBy("path", "sheet_row").agg(F.count_if("bad").alias("bad"))
    counts = rows.groupBy("path").agg(F.count("*").alias("data_rows"), F.sum("bad").alias("bad_cells"))
    status = (
        F.when(F.col("kind") == "unreadable", "unreadable")
        .when(~_folder_kind().isin(*SHEET_FOLDERS), "unused")
        .when(F.col("data_rows").isNull(), "empty")
        .otherwise("loaded")
    )
    report = parts.where("kind in ('book', 'unreadable')").join(counts, "path", "left")
    loaded = F.when(status == "loaded", 1).otherwise(0)
    columns = [(F.coalesce(c, F.lit(0)) * loaded).cast("long").alias(c) for c in ("data_rows", "bad_cells")]
    return write_table(report.select("path", status.alias("status"), *columns), f"{out}/file_status")


def workbook_folder_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a plain folder of ``.xlsx`` files, and report what became of each one.

    Sales lie in ``landing/revenue/`` and profiles in ``landing/profiles/``
    under ``folder``. Tables are written to ``out``; see ``load_workbooks``.
    """
    return load_workbooks(workbooks.read_landing_folder(spark, folder), out or output_dir(spark, "workbooks"))


def workbooks_to_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Decode landed revenue and profile workbooks, write them and the star schema; return the fact rows."""
    out = output_dir(spark, "workbooks")
    status = load_workbooks(read_workbook_files(spark, folder), out)
    write_table(status.where("status = 'unreadable'").select("path"), f"{out}/unreadable_workbooks")
    revenue, profiles = (spark.read.parquet(f"{out}/{name}") for name in ("revenue_rows", "profile_rows"))
    tables = build_star_schema(star.revenue_sheet(revenue), star.profile_sheet(profiles), f"{out}/star")
    return tables["fact"]


# ---------------------------------------------------------------- whole analysis


def full_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis once: star schema, price model and the four chart datasets, all written.

    Master is built and written once; every other output reads the written
    tables, and the forest is fitted once. Returns one summary row.
    """
    revenue, profiles = _tables(spark, folder)
    out = output_dir(spark, "report")
    tables = build_star_schema(star.revenue_sheet(revenue), star.profile_sheet(profiles), f"{out}/star")
    master, fact, users = tables["master"], tables["fact"], tables["user_dimension"]
    histogram = write_table(reports.histogram(fact, "price_pkr", HISTOGRAM_BINS), f"{out}/price_histogram")
    ages = write_table(
        reports.value_counts(users, "age_group").select("age_group", F.col("count").cast("long")), f"{out}/age_group_counts"
    )
    write_table(reports.points(master, "price_pkr", "session_duration_min"), f"{out}/price_duration_points")
    rows = model.split(materialize(model.model_rows(master)))
    metrics = evaluate_price_model(rows, f"{out}/test_predictions").first()
    test_points = spark.read.parquet(f"{out}/test_predictions")
    write_table(reports.value_range(test_points, "label"), f"{out}/identity_line_bounds")
    counts = {
        "fact_rows": fact.count(),
        "user_rows": users.count(),
        "product_rows": tables["product_dimension"].count(),
    }
    hist_total = histogram.agg(F.sum("count")).first()[0] or 0
    age_total = ages.agg(F.sum("count")).first()[0] or 0
    if hist_total != counts["fact_rows"] or age_total != counts["user_rows"]:
        raise AssertionError("chart totals disagree with the star schema")
    summary = [(counts["fact_rows"], counts["user_rows"], counts["product_rows"], metrics["n_test"], metrics["mse"], metrics["r2"])]
    return spark.createDataFrame(
        summary, "fact_rows bigint, user_rows bigint, product_rows bigint, test_rows bigint, mse double, r2 double"
    )


# ---------------------------------------------------------------- single steps of master


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows decoded from the landed revenue workbooks (first sheet, first row as header)."""
    return workbooks.decode_rows(_data_cells(read_workbook_files(spark, folder), "revenue"), REVENUE_LAYOUT)


def profile_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows decoded from the landed profile workbooks."""
    return workbooks.decode_rows(_data_cells(read_workbook_files(spark, folder), "profiles"), PROFILE_LAYOUT)


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rows under their sheet headers with the key header ``User_ID`` renamed ``user_id``."""
    sheet = star.revenue_sheet(read_revenue_rows(spark, folder))
    return columns.rename_exact(sheet, {star.LEFT_KEY: star.RIGHT_KEY})


def join_suffix_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The headers both sheets spell identically, suffixed ``_revenue`` and ``_user``, with the join keys.

    Sales are paired with their users' profiles as in master; the columns
    returned are the two keys and every column that received a suffix.
    """
    revenue, profiles = _tables(spark, folder)
    joined = enrich(
        star.revenue_sheet(revenue),
        columns.normalize_headers(star.profile_sheet(profiles)),
        star.LEFT_KEY,
        star.RIGHT_KEY,
        star.SUFFIXES,
        left_identity=["source_file", "sheet_row"],
    )
    names = list(joined.columns)
    keep = [i for i, c in enumerate(names) if c.endswith(star.SUFFIXES[0]) or c.endswith(star.SUFFIXES[1])]
    keys = [names.index(star.LEFT_KEY), names.index(star.RIGHT_KEY)]
    positional = joined.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(
        *[F.col(f"_c{i}").alias(names[i]) for i in keep],
        F.col(f"_c{keys[0]}").alias("sale_user_key"),
        F.col(f"_c{keys[1]}").alias("profile_user_key"),
    )


def dedupe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale joined to its profiles after the header fixes (drop, rename, normalize, keep leftmost), before any fill."""
    revenue, profiles = _tables(spark, folder)
    joined = enrich(
        star.revenue_sheet(revenue),
        columns.normalize_headers(star.profile_sheet(profiles)),
        star.LEFT_KEY,
        star.RIGHT_KEY,
        star.SUFFIXES,
        left_identity=["source_file", "sheet_row"],
    )
    joined = columns.drop_if_present(joined, [star.RIGHT_KEY + star.SUFFIXES[1]])
    joined = columns.normalize_headers(columns.rename_exact(joined, {star.LEFT_KEY: star.RIGHT_KEY}))
    return columns.keep_leftmost(joined)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Master projected to the user dimension's columns, one row per master row (before first-row dedupe)."""
    return columns.project(_master(spark, folder), ["user_id", *star.USER_ATTRIBUTES])


def workbook_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of landed revenue and profile workbooks that can't be loaded, with their text."""
    return workbooks.bad_cells(_data_cells(read_workbook_files(spark, folder), *SHEET_FOLDERS))


def late_sales_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per revenue file, the sales dated before the file's export window."""
    return sales_reports.late_sales_by_file(read_revenue_rows(spark, folder))


def transaction_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids exported again with other values, with the values of each export."""
    return sales_reports.transaction_corrections(read_revenue_rows(spark, folder))


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per product category and month."""
    return sales_reports.revenue_by_category_month(read_revenue_rows(spark, folder))


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each learner's profile."""
    return learners.profile_history(read_profile_rows(spark, folder))


def buyer_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many learners buy again, per month of first purchase and months since then."""
    return learners.buyer_retention(read_revenue_rows(spark, folder))


def _current_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The latest export of each transaction, as in the sales ledger."""
    return ledger.latest_exports(ledger.sales_exports(read_revenue_rows(spark, folder)))


def revenue_by_learner_group(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and buyers by region, age group and product category, with every subtotal."""
    return follow_up.revenue_by_group(_current_sales(spark, folder), user_dimension(spark, folder))


def unpaid_sales_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and pending payments, with the later purchase that settled them, if any."""
    return follow_up.unpaid_sales(materialize(_current_sales(spark, folder)))


def bundle_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of product categories that many learners buy."""
    return follow_up.bundles(_current_sales(spark, folder))
