"""Header operators: normalize, rename, drop, keep-leftmost and project.

All of them are schema-only: they rename by position with ``toDF`` and select
by position, so the plan stays one projection and names that differ only in
case (or repeat) are handled exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from edustar.functions.headers import normalize_header


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case every header and turn each space into ``_``; values are untouched."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def rename_exact(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename headers that match a key exactly (case-sensitive); absent keys are a no-op."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def drop_if_present(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns whose header equals one of ``names`` exactly; others stay in order."""
    keep = [i for i, c in enumerate(df.columns) if c not in set(names)]
    return _select_positions(df, keep, [df.columns[i] for i in keep])


def keep_leftmost(df: DataFrame) -> DataFrame:
    """Of columns sharing a header, keep only the leftmost; values are not merged."""
    seen: set[str] = set()
    keep = []
    for i, c in enumerate(df.columns):
        if c not in seen:
            seen.add(c)
            keep.append(i)
    return _select_positions(df, keep, [df.columns[i] for i in keep])


def project(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns in the given order; a missing one stops the job, naming it."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")
    return df.select(*names)


def _select_positions(df: DataFrame, positions: list[int], names: list[str]) -> DataFrame:
    tmp = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*tmp).select(*[tmp[i] for i in positions]).toDF(*names)
