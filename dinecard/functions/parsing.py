"""Row-by-row parsing of the raw text columns of a ledger or export.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and each row is parsed on its own (no format is guessed from other rows).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-first wall-clock time: 4-digit year, 1-2 digit month and day joined by
# '-' or '/', then optionally a space or 'T' and h:mm or h:mm:ss; outer white
# space is allowed.
TXN_TIME_PATTERN = r"^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}(?:[ T]\d{1,2}:\d{2}(?::\d{2})?)?\s*$"

# Decimal amount text: optional minus, digits, optional point and 1-2 decimals;
# outer white space is allowed.
AMOUNT_PATTERN = r"^\s*-?\d+(?:\.\d{1,2})?\s*$"

AMOUNT_TYPE = "decimal(18,2)"


def strip_outer_space(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


# Line ends that a pattern's `$` lets pass at the end of a text, besides white space.
_LINE_ENDS = "\u0085\u2028\u2029"


def parse_txn_time(col: Column) -> Column:
    """Parse raw time text into ``timestamp_ntz``; NULL when it does not parse.

    Text that has the year-first shape is cast as a whole; a missing time part is
    midnight.  The date must exist and the time lie in 00:00:00-23:59:59, so
    '2025-02-30' and '24:00' give NULL.  The expression reads the text once, so a
    filter on its result that Spark moves below other steps stays cheap.
    """
    dashed = F.rtrim(F.replace(col, F.lit("/"), F.lit("-")), F.lit(_LINE_ENDS))
    return F.when(col.rlike(TXN_TIME_PATTERN), dashed.try_cast("timestamp_ntz"))


def parse_amount(col: Column) -> Column:
    """Parse decimal amount text (outer white space ignored) into ``decimal(18,2)``."""
    return F.when(col.rlike(AMOUNT_PATTERN), col.try_cast(AMOUNT_TYPE))
