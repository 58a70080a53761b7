"""Build SQL that computes a 64-bit row hash inside the database, so rows can be compared without fetching them."""

from __future__ import annotations

from pyspark.sql.types import StructType

from stockroute.sources.schemas import TEXT

# The maximum VARCHAR length varies by database. This is Derby's limit, which is also within DB2's.
MAX_VARCHAR_LENGTH = 32_672


def build_row_digest_sql(
    url: str, hash_function: str | None, schema: StructType
) -> str | None:
    """Return a SQL expression that hashes all columns of ``schema``, or None if no hash function is available.

    PostgreSQL needs no setup. Other databases require a ``hash_function`` from VARCHAR to BIGINT. In that case, a row
    with text too long for a VARCHAR gets a null digest and is therefore always treated as changed.
    """
    if hash_function:
        return _build_portable_digest_sql(hash_function, schema)
    if url.startswith("jdbc:postgresql:"):
        columns = ", ".join(f'"{name}"' for name in schema.names)
        return f"('x' || substr(md5(ROW({columns})::text), 1, 16))::bit(64)::bigint"
    return None


def _build_portable_digest_sql(hash_function: str, schema: StructType) -> str:
    column_exprs, overflow_checks = [], ["1 = 0"]
    for field in schema:
        column = value = f'"{field.name}"'
        if field.dataType == TEXT:
            value = f"{hash_function}(CAST({column} AS VARCHAR({MAX_VARCHAR_LENGTH})))"
            overflow_checks.append(f"LENGTH({column}) > {MAX_VARCHAR_LENGTH}")
        column_exprs.append(
            f"CASE WHEN {column} IS NULL THEN '-' ELSE CAST({value} AS CHAR(40)) END"
        )
    concat_expr = " || '|' || ".join(column_exprs)
    return f"CASE WHEN {' OR '.join(overflow_checks)} THEN CAST(NULL AS BIGINT) ELSE {hash_function}({concat_expr}) END"
