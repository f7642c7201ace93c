"""Text forms used in the report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(value: Column) -> Column:
    """Shortest decimal that reads back as the same FLOAT, without exponent.

    Spark prints a FLOAT with its shortest round-trip digits (``2.0``, ``1.5``,
    ``0.33333334``) and switches to ``1.0E-4`` style below 0.001. The digits
    are kept; only a trailing ``.0`` is dropped and an exponent is expanded
    through a decimal cast, which keeps the same digits.
    """
    text = value.cast("string")
    plain = F.when(
        text.contains("E"), text.cast("decimal(38,20)").cast("string")
    ).otherwise(text)
    trimmed = F.when(
        plain.contains("."), F.regexp_replace(F.regexp_replace(plain, r"0+\z", ""), r"\.\z", "")
    ).otherwise(plain)
    return trimmed


def pair_list(pairs: Column, key: str, value: Column) -> Column:
    """``k:v,k:v,`` from an array of structs, keeping array order; every pair ends in a comma.

    ``value`` is a function of one array element returning the value text.
    """
    return F.concat(
        F.array_join(
            F.transform(pairs, lambda p: F.concat(p[key], F.lit(":"), value(p), F.lit(","))),
            "",
        )
    )
