"""String expressions for quoting, normalisation and hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the separators U+001C to U+001F. The highest code point is U+3000 (ideographic space).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal_sql(text: str) -> str:
    """Build a SQL string literal, hex-encoded so that no character needs escaping."""
    return f"string(X'{text.encode().hex()}')"


def normalize_name(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace and convert to upper case with full Unicode case mapping."""
    name = quoted(column)
    # Trimming with a character list is slow, so skip it for strings that start and end with visible ASCII.
    is_trimmed = (
        f"{name} BETWEEN '!' AND '~' AND substring({name}, -1) BETWEEN '!' AND '~'"
    )
    return F.expr(f"upper(if({is_trimmed}, {name}, btrim({name}, '{WHITE_SPACE}')))")


def hash_sql(expressions: Iterable[str]) -> str:
    """Build SQL for a fast 64-bit hash. Null flags are included because Spark's ``xxhash64`` skips nulls."""
    return f"xxhash64({', '.join(f'{expr}, {expr} IS NULL' for expr in expressions)})"


def fingerprint_sql(expressions: Iterable[str]) -> str:
    """Build SQL for a SHA-256 digest that distinguishes nulls from empty strings and preserves field boundaries.

    Shuffling the 32-byte digest instead of the full record makes distinct counts several times cheaper.
    """
    string_casts = ", ".join(f"cast({expr} AS string)" for expr in expressions)
    return f"unhex(sha2(to_json(array({string_casts})), 256))"


def partition_token(column: str) -> Column:
    """Build a short, path-safe partition value (slug plus hash) for each distinct input, including null.

    Spark's partition directories conflate nulls with empty strings, and some file systems are case-insensitive.
    """
    slug = f"left(regexp_replace(lower(coalesce({quoted(column)}, '')), '[^a-z0-9]+', '_'), 24)"
    return F.expr(f"concat({slug}, '-', lower(hex({hash_sql([quoted(column)])})))")
