"""Column helpers for cleaning labels and deriving flags.

All of them build built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Medal colours that count as a win; anything else (the text NA, null, a
# lower-case spelling) means no medal.
MEDAL_COLOURS = ("Gold", "Silver", "Bronze")

# Outcome label for an entry without a medal.
NO_MEDAL = "DidNotWinMedals"

# The missing-value marker used by the delivered files and the lookup.
NA_TEXT = "NA"

# Merge of world-region labels into broader regions; other labels stay.
REGION_MERGE = {
    "ASIA (EX. NEAR EAST)": "ASIA",
    "LATIN AMER. & CARIB": "LATIN AMERICA",
    "SUB-SAHARAN AFRICA": "AFRICA",
    "NORTHERN AFRICA": "AFRICA",
}

# Cohorts, defined on the unmerged (trimmed) world-region labels.
ASIA_LABELS = ("ASIA (EX. NEAR EAST)",)
AFRICA_LABELS = ("NORTHERN AFRICA", "SUB-SAHARAN AFRICA")

# Leading or trailing white space in any script: Unicode white space plus the
# ASCII separator controls that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove white space of any kind at both ends; null stays null."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def trim_spaces(c: str | Column) -> Column:
    """Remove plain spaces at both ends (SQL ``trim``); tabs stay."""
    return F.trim(col_of(c))


def blank_to_null(c: str | Column, tokens: Iterable[str] = (NA_TEXT, "")) -> Column:
    """Null when the value is one of ``tokens`` (by default ``NA`` or empty)."""
    c = col_of(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def recode(c: str | Column, mapping: Mapping, keep_others: bool = True) -> Column:
    """Whole-value recode. Values not in ``mapping`` pass through, or become
    null when ``keep_others`` is false. Matching is exact and case-sensitive."""
    c = col_of(c)
    items = list(mapping.items())
    if not items:
        return c if keep_others else F.lit(None)
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(c == F.lit(key), F.lit(value))
    return expr.otherwise(c) if keep_others else expr


def membership_flag(c: str | Column, values: Iterable) -> Column:
    """True when the value is one of ``values``; null counts as false."""
    return F.coalesce(col_of(c).isin(*list(values)), F.lit(False))


def is_medal(c: str | Column = "medal") -> Column:
    """True for a medal row (exactly Gold, Silver or Bronze); never null."""
    return membership_flag(c, MEDAL_COLOURS)


def medal_rows(c: str | Column = "medal") -> Column:
    """Filter predicate for medal rows. Unlike ``is_medal`` it is null for a
    null medal (which a filter drops the same way), and it stays a plain
    ``IN`` list that Parquet scans can evaluate."""
    return col_of(c).isin(*MEDAL_COLOURS)


def outcome(c: str | Column = "medal") -> Column:
    """Four-level outcome: the medal colour, or ``DidNotWinMedals``."""
    c = col_of(c)
    return F.when(is_medal(c), c).otherwise(F.lit(NO_MEDAL))


def medal_or_null(c: str | Column = "medal") -> Column:
    """The stored medal with the ``NA`` marker read as missing."""
    return blank_to_null(c, (NA_TEXT,))


def merged_region(c: str | Column = "world_region") -> Column:
    """Trimmed world region with the broad-region merge applied."""
    return recode(strip_whitespace(c), REGION_MERGE)


def numeric_product(a: str | Column, b: str | Column) -> Column:
    """``a * b`` in double; null when either side is missing or not numeric."""
    return col_of(a).try_cast("double") * col_of(b).try_cast("double")


def indicator(c: str | Column, mapping: Mapping) -> Column:
    """Map labels to numbers (e.g. ``{'F': 1, 'M': 0}``); others become null."""
    return recode(c, mapping, keep_others=False)


def recode_by_pattern(c: str | Column, patterns: Mapping[str, object]) -> Column:
    """Replace the whole value by the target of the first regular expression
    that matches it (Java syntax, searched anywhere in the value); values
    matching none pass through."""
    c = col_of(c)
    items = list(patterns.items())
    if not items:
        return c
    expr = F.when(c.rlike(items[0][0]), F.lit(items[0][1]))
    for pattern, target in items[1:]:
        expr = expr.when(c.rlike(pattern), F.lit(target))
    return expr.otherwise(c)


def predicate_to_int(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it does not, null when unknown."""
    return predicate.cast("int")


def fill_missing(c: str | Column, value) -> Column:
    """The value, or ``value`` where it is missing."""
    return F.coalesce(col_of(c), F.lit(value))
