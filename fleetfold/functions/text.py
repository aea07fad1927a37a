"""Text rules of the settings matrix, written as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that stands for a host's own name in templated settings; the
# double quotes are part of the text written to variable files.
PLACEHOLDER = '"{{ inventory_hostname }}"'

_WS = r"\s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+\z", "")


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove any mix of white space and the given characters at both ends."""
    cls = "[" + _WS + "".join("\\" + ch for ch in chars) + "]"
    return F.regexp_replace(_col(c), rf"^{cls}+|{cls}+\z", "")


def is_missing(c: Column | str) -> Column:
    """True for a null cell, an empty string or the literal text ``nan``."""
    c = _col(c)
    return c.isNull() | (c == "") | (c == "nan")


def missing_to_null(c: Column | str) -> Column:
    """Unify the three spellings of a missing cell into NULL."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def normalize_cell(c: Column | str) -> Column:
    """Missing values become NULL; ``true``/``false`` in any case become lower case.

    Other text, including surrounding white space, is kept as it is, so applying
    the rule twice changes nothing.
    """
    c = missing_to_null(c)
    low = F.lower(c)
    return F.when(low.isin("true", "false"), low).otherwise(c)


def blank(c: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def list_items(c: Column | str, sep: str = ",") -> Column:
    """Split a separated list, strip every item and drop empty items, keeping order."""
    parts = F.split(_col(c), sep)
    return F.filter(F.transform(parts, strip_ws), lambda x: x != "")


def to_number(c: Column | str) -> Column:
    """The number a text denotes after stripping blanks, else NULL (``NA``, ``nan``, ``2F``, empty)."""
    c = _col(c)
    # The cast skips surrounding blanks itself, so the text is searched once and not copied.
    return F.when(c.rlike(rf"^{_WS}*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?{_WS}*\z"), c.try_cast("double"))
