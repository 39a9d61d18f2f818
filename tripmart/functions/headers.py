"""Header normalisation: raw export headers → snake_case ASCII column names.

Rule: Unicode compatibility decomposition (NFKD), drop every non-ASCII
character, replace each run of characters other than ASCII letters and digits
by one ``_``, trim ``_`` at both ends, lower-case.

Headers are metadata (one line per yearly file), so the rule runs in Python
on the driver when a file's columns are named.  Spark has no NFKD function;
to normalise a whole table of headers, :func:`normalized_name` wraps the same
rule as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _header_rule():
    """Build the normalisation rule as a nested function.

    Nested functions are shipped to Python workers by value, so the pandas
    UDF below runs on executors that do not have this package installed.
    """
    non_alnum = re.compile(r"[^0-9A-Za-z]+")

    def normalize(text: str) -> str:
        ascii_text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
        return non_alnum.sub("_", ascii_text).strip("_").lower()

    return normalize


_RULE = _header_rule()


def normalize_header(text: str) -> str:
    """Normalised column name of one raw header."""
    return _RULE(text)


class HeaderError(ValueError):
    """A file header that cannot name the columns of a table."""


def check_header(names: list[str], raw: list[str], where: str) -> None:
    """Fail on a normalised name that is empty or repeated within one file."""
    empty = [r for r, n in zip(raw, names) if not n]
    if empty:
        raise HeaderError(f"{where}: header(s) {empty!r} normalise to an empty column name")
    seen: dict[str, str] = {}
    for r, n in zip(raw, names):
        if n in seen:
            raise HeaderError(f"{where}: headers {seen[n]!r} and {r!r} both normalise to {n!r}")
        seen[n] = r


def normalized_name(col: Column | str) -> Column:
    """Vectorised :func:`normalize_header` over a column of header texts."""
    rule = _RULE

    def names(headers: pd.Series) -> pd.Series:
        return headers.map(lambda h: None if h is None else rule(h))

    return pandas_udf(names, StringType())(col)
