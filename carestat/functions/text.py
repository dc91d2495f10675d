"""Text column expressions: title case, labels, town names, facility codes, addresses, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters (any script) alternating with runs of anything else; together they cover the text.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def title_case(c: Column) -> Column:
    """Capitalize the first letter of every maximal run of letters and lower-case the rest.

    ``o'brien mary-jo`` becomes ``O'Brien Mary-Jo``; other characters are unchanged.
    Unlike ``initcap``, a letter after any non-letter (not only after a space) starts
    a new word, which is what identity matching on names needs.
    """
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of every kind (tabs, newlines, spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_label(c: Column) -> Column:
    """Underscores to spaces, outer white space removed, then title case."""
    return title_case(strip_whitespace(F.translate(c, "_", " ")))


def alias_towns(c: Column, rules: list[tuple[str, str]]) -> Column:
    """The town of the first rule whose substring occurs in ``c``; ``c`` itself when none does."""
    out = c
    for needle, town in reversed(rules):
        out = F.when(c.contains(needle), F.lit(town)).otherwise(out)
    return out


def zero_pad(c: Column, width: int) -> Column:
    """Pad on the left with zeros to ``width``; longer values are kept whole, never truncated."""
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def facility_code(c: Column, corrections: dict[str, str] | None = None, width: int = 10) -> Column:
    """Standard facility code: ``FC`` + the code zero-padded to ``width`` digits.

    The text before the first `` or `` is kept, ``Annex to`` and ``?`` are removed,
    outer spaces trimmed, and known bad codes replaced through ``corrections``.
    Null stays null.
    """
    t = F.substring_index(c.cast("string"), " or ", 1)
    t = F.trim(F.replace(F.replace(t, F.lit("Annex to"), F.lit("")), F.lit("?"), F.lit("")))
    if corrections:
        fixes = F.create_map(*[x for k, v in corrections.items() for x in (F.lit(k), F.lit(v))])
        t = F.coalesce(F.try_element_at(fixes, t), t)
    return F.when(c.isNotNull(), F.concat(F.lit("FC"), zero_pad(t, width)))


def compose_address(street: Column, town: Column, state: Column, zip_code: Column) -> Column:
    """Parts joined by single spaces, null parts skipped ('' when all are null)."""
    return F.concat_ws(" ", street, town, state, zip_code)


def lookup_address(street: Column, town: Column, state: Column, zip_code: Column, placeholder: str = "1 Main") -> Column:
    """Address for a lookup service: a town-centre placeholder street when the street is missing."""
    return compose_address(F.coalesce(street, F.lit(placeholder)), town, state, zip_code)


def coerce_number(c: Column) -> Column:
    """Numeric text to double; ``$`` and ``,`` removed; anything unparsable becomes null."""
    return F.translate(F.trim(c.cast("string")), "$,", "").try_cast("double")


def household_size(c: Column) -> Column:
    """Household size text: ``SPED`` is null, ``9 or more`` is 9, other text parsed as a number."""
    t = F.trim(c.cast("string"))
    return F.when(t == "SPED", F.lit(None).cast("double")).when(t == "9 or more", F.lit(9.0)).otherwise(coerce_number(t))


def suppressed_count(c: Column) -> Column:
    """Published counts: ``*`` markers and thousands commas removed; blank, ``-`` and missing become 0, other text null."""
    t = F.trim(F.translate(c.cast("string"), "*,", ""))
    return F.when(c.isNull() | t.isin("", "-"), 0.0).otherwise(t.try_cast("double"))


def birth_month(c: Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yy")) -> Column:
    """First day of the month of a date given as text in one of ``formats``; unparseable is null."""
    parsed = F.coalesce(*[F.try_to_date(c.cast("string"), f) for f in formats])
    return F.trunc(parsed, "month")
