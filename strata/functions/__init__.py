"""Column expressions built only from Spark's built-in functions (JVM side, codegen friendly)."""

from strata.functions.expressions import (
    WHITE_SPACE,
    as_text,
    json_member,
    json_member_kind,
    ntz_literal,
    path_name,
    seeded_bucket,
    stripped,
    text_or,
    unit_hash,
    variant_kind,
)

__all__ = ["WHITE_SPACE", "as_text", "json_member", "json_member_kind", "ntz_literal", "path_name", "seeded_bucket", "stripped",
           "text_or", "unit_hash", "variant_kind"]
