"""Text clean-up for addresses, statuses and loaded strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_state(c: ColumnOrName) -> Column:
    """State code: spaces trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def normalize_city(c: ColumnOrName) -> Column:
    """City: spaces trimmed, each space-separated word capitalised and the
    rest lower-cased; accents are kept."""
    return F.initcap(F.trim(_col(c)))


def normalize_zip(c: ColumnOrName) -> Column:
    """Zip prefix: left-padded with '0' to five characters; longer values keep
    their first five (``lpad`` cuts as well as pads)."""
    return F.lpad(_col(c), 5, "0")


def normalize_status(c: ColumnOrName) -> Column:
    """Order status: spaces trimmed, lower-cased."""
    return F.lower(F.trim(_col(c)))


# Leading or trailing whitespace of any kind, Unicode spaces included.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove surrounding whitespace of any kind (tabs, newlines, Unicode
    spaces), unlike ``trim`` which removes spaces only."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def clean_text(c: ColumnOrName, null_tokens: tuple[str, ...] = ("nan",)) -> Column:
    """Loaded string: surrounding whitespace removed, and a value equal to one
    of ``null_tokens`` (exactly, after stripping) becomes NULL."""
    stripped = strip_whitespace(c)
    if not null_tokens:
        return stripped
    return F.when(stripped.isin(*null_tokens), F.lit(None).cast("string")).otherwise(stripped)
