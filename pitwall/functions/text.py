"""Text cleaning and tolerant parsing of landed values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space of any kind (Spark's trim only drops spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_name(c: Column | str) -> Column:
    """Collapse inner white space runs to one space and trim; empty is null."""
    cleaned = F.trim(F.regexp_replace(_col(c), r"\s+", " "))
    return F.when(cleaned != "", cleaned)


def parse_int(c: Column | str) -> Column:
    """An optional sign plus digits after trimming, else null (``DNQ``, ``n/a``, empty)."""
    s = strip(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """A plain decimal number after trimming, else null (no ``NaN``, no suffixes)."""
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN compares above every number in Spark; treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite(c: Column | str) -> Column:
    """NaN and the infinities are no measured values; treat them as missing."""
    c = _col(c)
    return F.when(F.abs(c) < float("inf"), c)


def canonical_name(c: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """A cleaned name, spelt as ``aliases`` says (spelling to name, any case)."""
    name = clean_name(c)
    if not aliases:
        return name
    spellings = {" ".join(k.split()).lower(): v for k, v in aliases.items()}
    known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
    return F.coalesce(F.try_element_at(known, F.lower(name)), name)


def letter_title(c: Column | str) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    This is the title case of Python's ``str.title``: ``north-wilkes 2nd``
    becomes ``North-Wilkes 2Nd``.  Spark's ``initcap`` only looks at spaces.
    """
    chars = F.split(_col(c), "")
    return F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(
                F.coalesce(~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.lit(True)), F.upper(ch)
            ).otherwise(F.lower(ch)),
        ),
        "",
    )
