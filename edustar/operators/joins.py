"""The enrichment join: every sale with the profile rows of its user.

A left outer equi-join on keys that may be named differently on the two sides.
Headers spelled identically on both sides get suffixes, as the analysis
expects. Two details matter at scale:

* **Hot keys.** One institutional account can hold a large share of all
  sales. Keys with at least ``hot_key_rows`` left rows (by default a share of
  the left rows that would fill a good part of one reduce task) are found
  with one partially aggregated count; their left rows are spread over
  ``ceil(rows / hot_key_rows)`` salt buckets by a hash of the row's identity,
  and their (few) right rows are copied once per bucket. The table of hot keys
  has at most ``left rows / hot_key_rows`` entries, so broadcasting it is
  bounded. Adaptive skew-join handling stays on as a second line.
* **Missing keys.** With ``match_missing=True`` NULL and NaN keys on both
  sides count as one value and pair with each other, as a pandas merge does.
  That part is a product of the two missing-key sets; it is computed apart
  from the keyed part and spread over ``missing_key_salts`` tasks, so no single
  task holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edustar.functions.expressions import is_missing
from edustar.functions.headers import suffix_overlaps

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# "auto": a key is hot when it holds more than 1 / (4 x shuffle partitions) of
# the left rows (at least MIN_HOT_KEY_ROWS), i.e. when it alone would fill a
# good part of one reduce task.
DEFAULT_HOT_KEY_ROWS = "auto"
MIN_HOT_KEY_ROWS = 10_000


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, _NUMERIC):
        return "number"
    if isinstance(data_type, T.StringType):
        return "text"
    return data_type.simpleString()


def check_key_types(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> None:
    """Refuse to join a text key to a numeric one (no silent coercion)."""
    lt = left.schema[left_key].dataType
    rt = right.schema[right_key].dataType
    if _kind(lt) != _kind(rt):
        raise TypeError(
            f"cannot join {left_key} ({lt.simpleString()}) to {right_key} ({rt.simpleString()})"
        )


def _positional(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}{i}" for i in range(len(df.columns))])


def hot_keys(left: DataFrame, key: str, hot_key_rows: int) -> DataFrame:
    """Keys holding at least ``hot_key_rows`` rows, with how many salt buckets each gets."""
    counts = left.where(F.col(key).isNotNull()).groupBy(key).count()
    return counts.where(F.col("count") >= hot_key_rows).select(
        F.col(key), F.ceil(F.col("count") / F.lit(hot_key_rows)).cast("int").alias("_salts")
    )


def resolve_hot_key_rows(left: DataFrame, hot_key_rows: int | str | None) -> int | None:
    """The hot-key threshold in rows: as given, or derived from the left row count for "auto"."""
    if hot_key_rows != "auto":
        return hot_key_rows
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_HOT_KEY_ROWS, -(-left.count() // (4 * partitions)))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    salt_source: list[str],
    hot_key_rows: int | str | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Left outer join on ``left_key == right_key`` with hot keys split over salt buckets.

    ``salt_source`` names left columns whose hash spreads a hot key's rows; it
    must be deterministic (row identity), so a recomputed task gets the same
    buckets. Keys must be non-missing on both sides.
    """
    cond: Column = left[left_key] == right[right_key]
    hot_key_rows = resolve_hot_key_rows(left, hot_key_rows)
    if hot_key_rows is None:
        return left.join(right, cond, "left")
    hot = F.broadcast(hot_keys(left, left_key, hot_key_rows).withColumnRenamed(left_key, "_hot_key"))
    salted_left = left.join(hot, left[left_key] == F.col("_hot_key"), "left").select(
        *[left[c] for c in left.columns],
        F.when(
            F.col("_salts").isNotNull(),
            F.pmod(F.xxhash64(*[left[c] for c in salt_source]), F.col("_salts")),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias("_lsalt"),
    )
    salted_right = right.join(hot, right[right_key] == F.col("_hot_key"), "left").select(
        *[right[c] for c in right.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)).alias("_rsalt"),
    )
    joined = salted_left.join(
        salted_right,
        (salted_left[left_key] == salted_right[right_key])
        & (salted_left["_lsalt"] == salted_right["_rsalt"]),
        "left",
    )
    return joined.select(
        *[salted_left[c] for c in left.columns], *[salted_right[c] for c in right.columns]
    )


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    suffixes: tuple[str, str] = ("_revenue", "_user"),
    match_missing: bool = False,
    left_identity: list[str] | None = None,
    hot_key_rows: int | str | None = DEFAULT_HOT_KEY_ROWS,
    missing_key_salts: int | None = None,
    keep_missing_left: bool = True,
) -> DataFrame:
    """Left-join ``left`` to ``right`` on differently named keys, pandas-merge style.

    Output columns: the left headers then the right headers, both keys kept,
    with ``suffixes`` added to headers spelled identically on both sides.
    Unmatched left rows appear once with NULLs on the right; repeated right
    keys multiply rows. Missing keys (NULL, or NaN in float keys) match nothing
    unless ``match_missing`` is set, in which case they all match each other.
    ``left_identity`` names left columns that identify a row (used to spread
    hot keys); it defaults to all left columns. ``keep_missing_left=False``
    leaves out left rows with a missing key, for callers that drop them anyway.
    """
    check_key_types(left, left_key, right, right_key)
    left_headers, right_headers = suffix_overlaps(list(left.columns), list(right.columns), suffixes)
    lkey_index = left.columns.index(left_key)
    rkey_index = right.columns.index(right_key)
    lkey_type = left.schema.fields[lkey_index].dataType
    rkey_type = right.schema.fields[rkey_index].dataType
    identity = left_identity or list(left.columns)
    identity_pos = [f"_l{left.columns.index(c)}" for c in identity]

    lp = _positional(left, "_l")
    rp = _positional(right, "_r")
    lk, rk = f"_l{lkey_index}", f"_r{rkey_index}"
    l_missing = is_missing(F.col(lk), lkey_type)
    r_missing = is_missing(F.col(rk), rkey_type)

    keyed = salted_left_join(
        lp.where(~l_missing), rp.where(~r_missing), lk, rk, identity_pos, hot_key_rows
    )
    if match_missing:
        salts = missing_key_salts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        l_nokey = lp.where(l_missing).withColumn(
            "_lsalt", F.pmod(F.xxhash64(*[F.col(c) for c in identity_pos]), F.lit(salts)).cast("int")
        )
        r_nokey = rp.where(r_missing).withColumn(
            "_rsalt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
        )
        paired = l_nokey.join(r_nokey, l_nokey["_lsalt"] == r_nokey["_rsalt"], "left").select(
            *lp.columns, *rp.columns
        )
        joined = keyed.unionByName(paired)
    elif not keep_missing_left:
        joined = keyed
    else:
        unmatched = lp.where(l_missing).select(
            *lp.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in rp.schema.fields]
        )
        joined = keyed.unionByName(unmatched)
    return joined.toDF(*left_headers, *right_headers)
