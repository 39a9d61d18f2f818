"""Column expressions that type the exports' locale-formatted text.

Every function returns a built-in Spark expression, so typing stays inside
whole-stage codegen.  Invalid input gives NULL and never raises, whether ANSI
mode is on or off: each pattern is checked with a regular expression before a
``try_`` conversion runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd/MM/yyyy, two-digit day and month, four-digit year.
DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
DATE_FORMAT = "dd/MM/yyyy"
# HH:mm within 00:00-23:59.
TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d\z"
# A plain decimal number after the locale rewrite: optional sign, digits with
# at most one point, optional exponent.  Excludes NaN, Infinity and suffixes.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Flag tokens of the exports, compared after trimming and upper-casing.
TRUE_TOKENS = ("SIM",)
FALSE_TOKENS = ("NAO", "NÃO")

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space (any ``\\s``) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_present(c: Column | str) -> Column:
    """True when the raw value is not NULL and not empty after trimming white space."""
    return F.coalesce(strip_space(c) != F.lit(""), F.lit(False))


def parse_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` naming a real calendar day → DATE, else NULL."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, DATE_FORMAT))


def parse_time(c: Column | str) -> Column:
    """``HH:mm`` → TIMESTAMP_NTZ on 1970-01-01, else NULL."""
    s = _col(c)
    return F.when(
        s.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(
            F.lit(1970),
            F.lit(1),
            F.lit(1),
            F.substring(s, 1, 2).try_cast("int"),
            F.substring(s, 4, 2).try_cast("int"),
            F.lit(0),
        ),
    )


def parse_amount(c: Column | str) -> Column:
    """``1.234,56`` → DOUBLE.

    White space is trimmed, every ``.`` is deleted and ``,`` becomes the
    decimal point, so ``12.5`` reads as 125 and ``1e3`` as 1000.  Empty or
    unreadable text, NaN and values that overflow to infinity give NULL.
    """
    s = F.translate(strip_space(c), ",.", ".")
    v = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_flag(
    c: Column | str,
    true_tokens: tuple[str, ...] = TRUE_TOKENS,
    false_tokens: tuple[str, ...] = FALSE_TOKENS,
) -> Column:
    """``SIM`` → true, ``NAO``/``NÃO`` → false (after trim and upper-case), else NULL."""
    u = F.upper(F.trim(_col(c)))
    return F.when(u.isin(*true_tokens), F.lit(True)).when(u.isin(*false_tokens), F.lit(False))


def year_of_file(path: Column | str) -> Column:
    """The four digits before ``_`` at the start of the file name, ``''`` if none."""
    return F.regexp_extract(_col(path), r"(?:^|/)(\d{4})_[^/]*$", 1)


def net_cost(
    per_diem: Column | str,
    tickets: Column | str,
    other: Column | str,
    refund: Column | str,
) -> Column:
    """Per diem + tickets + other − refund, each NULL read as 0; never NULL."""
    z = F.lit(0.0)
    return (
        F.coalesce(_col(per_diem), z)
        + F.coalesce(_col(tickets), z)
        + F.coalesce(_col(other), z)
        - F.coalesce(_col(refund), z)
    )
