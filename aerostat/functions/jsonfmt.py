"""JSON text built with column expressions, matching Python's ``json.dumps``
with compact separators for the values the reports produce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(c: Column | str) -> Column:
    """A string column as a quoted, escaped JSON string."""
    col = F.col(c) if isinstance(c, str) else c
    # to_json(array(s)) gives ["..."]; drop the surrounding brackets.
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def json_decimal(c: Column | str) -> Column:
    """A double already rounded to at most two places, written as Python writes
    it in JSON: shortest form with at least one decimal (10.0, 0.12, -3.0);
    ``null`` for null."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    cents = F.round(F.abs(x) * F.lit(100.0)).cast("long")
    whole = (cents / F.lit(100)).cast("long")
    part = F.pmod(cents, F.lit(100))
    frac = F.when(F.pmod(part, F.lit(10)) == 0, (part / F.lit(10)).cast("long").cast("string")).otherwise(
        F.lpad(part.cast("string"), 2, "0")
    )
    negative = (x < F.lit(0.0)) | ((x == F.lit(0.0)) & F.startswith(x.cast("string"), F.lit("-")))
    text = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), whole.cast("string"), F.lit("."), frac)
    return F.when(x.isNull(), F.lit("null")).otherwise(text)


def labelled_json(value: Column | str, label: str) -> Column:
    """``{"<label>":<value>}`` with no white space; the value is a two-place
    decimal or null."""
    return F.concat(F.lit("{"), json_string(F.lit(label)), F.lit(":"), json_decimal(value), F.lit("}"))
