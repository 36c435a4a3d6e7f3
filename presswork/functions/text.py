"""String expressions: parameter-name cleaning, id prefixes and composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered literal edits that merge edited and median-suffixed parameter names:
# drop the edit marker, spaces to underscores, drop "_Median", drop "Median", drop newlines.
PARAMETER_NAME_EDITS: tuple[tuple[str, str], ...] = (
    ("(name_edited)", ""),
    (" ", "_"),
    ("_Median", ""),
    ("Median", ""),
    ("\n", ""),
)


def clean_parameter_name(c: Column | str, edits: Sequence[tuple[str, str]] = PARAMETER_NAME_EDITS) -> Column:
    """Apply literal, case-sensitive replacements in order; NULL stays NULL."""
    out = F.col(c) if isinstance(c, str) else c
    for old, new in edits:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters; shorter text passes through whole, NULL stays NULL."""
    return F.left(F.col(c) if isinstance(c, str) else c, F.lit(n))


def strip_whitespace(c: Column | str) -> Column:
    """Remove any leading and trailing whitespace, tabs and newlines included."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def composite_key(*parts: Column | str, sep: str = "") -> Column:
    """Concatenate parts (numbers as decimal text); NULL if any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    return F.concat(*cols)


def first_matching_label(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first rule whose substring occurs in ``c`` (case-sensitive), else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for needle, label in rules:
        cond = F.contains(c, F.lit(needle))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def normalize_serial(c: Column | str, width: int = 10) -> Column:
    """Unit serial for matching: surrounding white space of any kind removed, upper-cased, first ``width`` characters."""
    bare = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
    return F.left(F.upper(bare), F.lit(width))
