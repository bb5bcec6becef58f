"""The price model: session duration as the only feature, price as the target.

Rows are split 80/20 with an exact, seeded, partition-independent test size
(``operators.sampling``), a 100-tree bootstrap regression forest is fitted on
the training rows (``operators.forest``), and test error is reported as MSE
and R-squared.

Forest settings follow the analysis: 100 trees, seed 42, bootstrap sampling,
every feature at every split (there is one), any midpoint between two
distinct durations a split candidate, unlimited depth and leaves of one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edustar.operators.forest import StepForest, fit_forest
from edustar.operators.sampling import split_train_test
from edustar.plans.star import MASTER_ORDER

FEATURE = "session_duration_min"
TARGET = "price_pkr"


@dataclass(frozen=True)
class ForestSettings:
    """Regression-forest settings; the defaults are the analysis's."""

    num_trees: int = 100
    seed: int = 42
    max_depth: int | None = None  # None: grow until leaves are pure or hold one duration


def feature_target(master: DataFrame) -> DataFrame:
    """Per fact row: master position, ``features`` = [session_duration_min], ``label`` = price."""
    return master.select(
        *MASTER_ORDER,
        F.array(F.col(FEATURE).cast("double")).alias("features"),
        F.col(TARGET).cast("double").alias("label"),
    )


def model_rows(master: DataFrame) -> DataFrame:
    """The narrow table the model needs: master position, feature and target."""
    return master.select(*MASTER_ORDER, F.col(FEATURE).cast("double"), F.col(TARGET).cast("double"))


def split(rows: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(fraction * n)`` rows, chosen by a seeded hash of the row."""
    return split_train_test(rows, MASTER_ORDER + [FEATURE, TARGET], fraction, seed, "is_test")


def fit_price_forest(train: DataFrame, settings: ForestSettings = ForestSettings()) -> StepForest:
    """Fit the forest on training rows (master position, duration and price)."""
    return fit_forest(
        train,
        FEATURE,
        TARGET,
        MASTER_ORDER,
        num_trees=settings.num_trees,
        seed=settings.seed,
        max_depth=settings.max_depth,
    )


def predict(forest: StepForest, rows: DataFrame) -> DataFrame:
    """Score rows: adds ``prediction``; rows stay distributed, the small model goes to the tasks."""
    return rows.withColumn("prediction", forest.predict_column(F.col(FEATURE)))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mse and r2 over scored rows.

    R-squared is ``1 - SSE / SST`` with the rows' own mean; SST comes from
    Spark's numerically stable population variance. Constant labels give 1
    for perfect predictions and 0 otherwise; fewer than two rows give NULL.
    """
    sq = F.pow(F.col(label) - F.col(prediction), 2)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sq).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    )
    mse = F.when(F.col("n") > 0, F.col("_sse") / F.col("n"))
    return agg.select(F.col("n").cast("long"), mse.cast("double").alias("mse"), r2.cast("double").alias("r2"))
