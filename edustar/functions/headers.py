"""Header rules that decide master's columns.

These work on header lists only (no rows), in the same order the analysis
applies them:

1. profile headers are normalized (lower case, each space to ``_``);
2. the two tables are joined, and headers spelled identically on both sides
   get the suffixes ``_revenue`` (left) and ``_user`` (right);
3. a suffixed right-hand key (``user_id_user``) is dropped if there is one;
4. the left key ``User_ID`` is renamed ``user_id``;
5. every header is normalized again;
6. of equal headers only the leftmost column stays.

Spark compares column names without regard to case, so the outcome is worked
out here and applied by position (see ``operators.columns``).
"""

from __future__ import annotations

from dataclasses import dataclass


def normalize_header(name: str) -> str:
    """Lower-case a header and turn every single space into ``_``; nothing is trimmed."""
    return name.lower().replace(" ", "_")


@dataclass(frozen=True)
class ResolvedColumn:
    """One column of master: where it comes from and what it is called."""

    position: int  # 1-based position in master
    name: str  # final header
    side: str  # "revenue" or "profile"
    index: int  # 0-based column index on that side
    source_header: str  # header as spelled in the sheet


def suffix_overlaps(
    left: list[str], right: list[str], suffixes: tuple[str, str]
) -> tuple[list[str], list[str]]:
    """Add suffixes to headers spelled identically on both sides (exact, case-sensitive)."""
    common = set(left) & set(right)
    new_left = [h + suffixes[0] if h in common else h for h in left]
    new_right = [h + suffixes[1] if h in common else h for h in right]
    return new_left, new_right


def resolve_master_headers(
    revenue_headers: list[str],
    profile_headers: list[str],
    left_key: str = "User_ID",
    right_key: str = "user_id",
    suffixes: tuple[str, str] = ("_revenue", "_user"),
) -> list[ResolvedColumn]:
    """Work out master's final column list from the two sheet header lists."""
    normalized_profile = [normalize_header(h) for h in profile_headers]
    if left_key not in revenue_headers:
        raise ValueError(f"revenue sheets lack the key header {left_key!r}")
    if right_key not in normalized_profile:
        raise ValueError(f"profile sheets lack the key header {right_key!r}")
    left, right = suffix_overlaps(revenue_headers, normalized_profile, suffixes)
    columns = [("revenue", i, h) for i, h in enumerate(left)] + [
        ("profile", i, h) for i, h in enumerate(right)
    ]
    dropped_right_key = right_key + suffixes[1]
    columns = [c for c in columns if c[2] != dropped_right_key]
    columns = [(s, i, right_key if h == left_key else h) for s, i, h in columns]
    columns = [(s, i, normalize_header(h)) for s, i, h in columns]
    seen: set[str] = set()
    resolved = []
    for side, index, name in columns:
        if name in seen:
            continue
        seen.add(name)
        source = revenue_headers[index] if side == "revenue" else profile_headers[index]
        resolved.append(ResolvedColumn(len(resolved) + 1, name, side, index, source))
    lowered = [c.name.lower() for c in resolved]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"master headers collide when case is ignored: {lowered}")
    return resolved
