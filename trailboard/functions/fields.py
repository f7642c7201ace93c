"""Column expressions that split and validate one raw upload line.

A line is ``user_id,session_id,camera_id,nb_pics``. It is split like CSV
(comma separator; a field wholly inside double quotes loses the quotes, so a
quoted field may hold commas), then every field is checked strictly:

* ids: optional ``urn:uuid:`` prefix, then 32 hex digits, plain or hyphenated
  8-4-4-4-12, any letter case, nothing else. Canonical form is lower-case and
  hyphenated, so every spelling of one id compares equal.
* counts: optional ``+`` then ASCII digits only, value 0-255.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a quoted field that ends at a comma or the end of the line,
# otherwise everything up to the next comma. The look-behind anchors each
# match at a field start, so empty fields (",,") and a trailing empty field
# are kept. The possessive repeat (*+) never backtracks, so its depth does
# not grow with the length of a quoted field.
_CSV_FIELD = r'(?<=^|,)(?:"(?:[^"]|"")*+"(?=,|\z)|[^,]*)'

_HEX = "[0-9a-fA-F]"
UUID_PATTERN = (
    rf"^(?:urn:uuid:)?(?:{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
    rf"|{_HEX}{{32}})\z"
)
SMALL_INT_PATTERN = r"^\+?[0-9]+\z"

NIL_UUID = "00000000-0000-0000-0000-000000000000"

# Reject reasons, in the order the checks run; the first failing one is kept.
REASONS = ("field_count", "user_id", "session_id", "camera_id", "nb_pics")


def split_fields(line: Column) -> Column:
    """ARRAY<STRING> of the raw CSV fields of ``line`` (quotes still on; see :func:`field`).

    Lines without a double quote take the plain ``split`` path; only quoted
    lines need the quote-aware pattern.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(line, F.lit(_CSV_FIELD), 0)
    )


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line with its outer quotes removed; null if absent.

    Only the four fields of a row are ever unquoted, one by one, which keeps
    the whole parse in generated code (no per-element lambda).
    """
    return _unquote(F.get(fields, index))


def _unquote(value: Column) -> Column:
    quoted = (F.length(value) >= 2) & value.startswith('"') & value.endswith('"')
    inner = F.regexp_replace(F.substring(value, 2, F.length(value) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(value)


def is_uuid(value: Column) -> Column:
    return F.coalesce(value.rlike(UUID_PATTERN), F.lit(False))


def canonical_uuid(value: Column) -> Column:
    """Lower-case hyphenated form of a field that passed :func:`is_uuid`."""
    bare = F.when(value.startswith("urn:uuid:"), F.substring(value, 10, 64)).otherwise(value)
    hex32 = F.lower(F.replace(bare, F.lit("-"), F.lit("")))
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def _digits(value: Column) -> Column:
    # Leading zeros are legal ("007"); drop them so the value check never overflows.
    unsigned = F.when(value.startswith("+"), F.substring(value, 2, 1 << 30)).otherwise(value)
    stripped = F.ltrim(unsigned, F.lit("0"))
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def is_small_int(value: Column) -> Column:
    digits = _digits(value)
    ok = value.rlike(SMALL_INT_PATTERN) & (F.length(digits) <= 3)
    return F.coalesce(ok & (digits.try_cast("int") <= 255), F.lit(False))


def small_int(value: Column) -> Column:
    """SMALLINT value of a field that passed :func:`is_small_int`."""
    return _digits(value).try_cast("smallint")


def reject_reason(fields: Column, unquoted: list[Column] | None = None) -> Column:
    """First failing check of a split line, or null for a valid row.

    ``unquoted`` may pass the four fields already unquoted (as columns), which
    keeps the expression small.
    """
    f = unquoted if unquoted is not None else [field(fields, i) for i in range(4)]
    return (
        F.when(F.size(fields) != 4, F.lit("field_count"))
        .when(~is_uuid(f[0]), F.lit("user_id"))
        .when(~is_uuid(f[1]), F.lit("session_id"))
        .when(~is_small_int(f[2]), F.lit("camera_id"))
        .when(~is_small_int(f[3]), F.lit("nb_pics"))
    )
