"""Scalar expressions shared by the loaders, snapshots and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# Unicode property White_Space, which holds more blanks than \s does; Java and RE2 read it alike.
WHITE_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """A value rendered as property text.

    Integers print in plain decimal, DECIMAL(18,2) with two places and dates as
    yyyy-MM-dd, which is exactly Spark's cast to string for these types.
    """
    return _col(c).cast("string")


def text_or(c: str | Column, default: str) -> Column:
    """Property text with a default for NULL.

    The value is cast to text first: under ANSI mode a coalesce of a decimal and a
    string literal would fail to cast the literal.
    """
    return F.coalesce(as_text(c), F.lit(default))


def path_name(*parts: str | Column, sep: str = "-") -> Column:
    """Cumulative path name ``a-b-c``; NULL when any part is NULL (unlike ``concat_ws``)."""
    cols: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(part))
    return F.concat(*cols)


def json_member(c: str | Column, member: str) -> Column:
    """The JSON text of a top-level member of a JSON object held as text.

    Strings keep their quotes, JSON null gives the text ``null`` and numbers and
    objects their JSON text.  NULL when the text is NULL, not valid JSON, not an
    object or lacks the member.
    """
    parsed = F.try_parse_json(_col(c))
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    value = F.try_variant_get(parsed, f"$.{member}", "variant")
    return F.when(is_object & value.isNotNull(), F.to_json(value))


def variant_kind(value: Column) -> Column:
    """JSON type of a variant: string, number, object, array, boolean or null; NULL for a NULL variant."""
    kind = F.upper(F.schema_of_variant(value))
    return (
        F.when(kind == "VOID", F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.isNotNull(), F.lit("number"))
    )


def json_member_kind(c: str | Column, member: str) -> Column:
    """Shape of a top-level JSON member: invalid, missing, string, number, object, array, boolean or null."""
    parsed = F.try_parse_json(_col(c))
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    value = F.try_variant_get(parsed, f"$.{member}", "variant")
    return F.when(parsed.isNull() | ~is_object, F.lit("invalid")).otherwise(F.coalesce(variant_kind(value), F.lit("missing")))


def stripped(c: str | Column) -> Column:
    """Text without the white space around it, of any script."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")


def seeded_bucket(seed: str, key: str | Column, n: str | Column) -> Column:
    """Reproducible pseudo-random bucket in ``[0, n)`` for a text key.

    The integer whose hexadecimal digits are the first 15 of the MD5 digest of
    ``seed + ':' + key``, modulo ``n``.  Independent of partitioning and run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    h = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.pmod(h, _col(n).cast("bigint"))


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no session or machine time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A deterministic pseudo-random number in ``[0, 1)`` from a seed and columns."""
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
