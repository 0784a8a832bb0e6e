"""Exact numeric parsing and arithmetic for measure columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from claimloom.functions.text import quoted

# In Java regexes, \d and \s match ASCII only.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PLAIN_COUNT_PATTERN = r"\A\d{1,18}\z"
_PLAIN_AMOUNT_PATTERN = r"\A\d{1,15}+(?:\.\d*+)?\z"

# Relative tolerance within which a difference between doubles is treated as floating-point error.
_TIE_TOLERANCE = 1e-14


def parse_count(column: str) -> Column:
    """Parse a column as bigint. Blank, malformed, fractional and out-of-range values become null, never zero."""
    string_sql = f"cast({quoted(column)} AS string)"
    # A number is an integer if and only if rounding it preserves its significant digits.
    is_integer = f"{_significant_digits_sql(string_sql)} = {_significant_digits_sql('cast(nearest AS string)')}"
    fallback_sql = _nearest_decimal_sql(
        string_sql,
        "decimal(19,0)",
        f"if({is_integer}, try_cast(nearest AS bigint), NULL)",
    )
    return _parse_number(string_sql, _PLAIN_COUNT_PATTERN, "bigint", fallback_sql)


def parse_amount(column: str) -> Column:
    """Parse a column as decimal(18,2), rounding HALF_UP. Blank, malformed and out-of-range values become null."""
    string_sql = f"cast({quoted(column)} AS string)"
    return _parse_number(
        string_sql,
        _PLAIN_AMOUNT_PATTERN,
        "decimal(18,2)",
        _nearest_decimal_sql(string_sql, "decimal(18,2)", "nearest"),
    )


def _parse_number(
    string_sql: str, fast_path_pattern: str, data_type: str, fallback_sql: str
) -> Column:
    # Validate with a regex before casting: casts accept values that are not valid measures, and each failed cast
    # incurs the cost of an exception.
    return expr(f"""
        CASE WHEN {string_sql} = '' THEN NULL
             WHEN {string_sql} RLIKE r'{fast_path_pattern}' THEN cast({string_sql} AS {data_type})
             WHEN {string_sql} RLIKE r'{_NUMBER_PATTERN}' THEN {fallback_sql}
        END""")


def _nearest_decimal_sql(string_sql: str, decimal_type: str, result_sql: str) -> str:
    """Build SQL that evaluates ``result_sql`` with ``nearest`` bound to the number rounded to ``decimal_type``.

    Accepts any numeric notation. The lambda keeps this rarely used path out of codegen. Inlined for ten columns,
    it produces a method too large for the JVM to JIT-compile, and parsing takes 50% longer.
    """
    # The cast rejects '0e50', takes minutes on '1e-99999999' and throws on '1e2147483647', so short-circuit
    # zeros and exponents that underflow or overflow regardless of the mantissa.
    exponent = rf"cast(regexp_substr({string_sql}, r'(?<=[eE])[+-]?\d+') AS double)"
    max_exponent = f"(length({string_sql}) + 20)"
    is_zero = (
        f"{_significant_digits_sql(string_sql)} = '' OR {exponent} < -{max_exponent}"
    )
    nearest_sql = f"try_cast(if({is_zero}, '0', if({exponent} > {max_exponent}, NULL, {string_sql})) AS {decimal_type})"
    return f"transform(array({nearest_sql}), nearest -> {result_sql})[0]"


def _significant_digits_sql(string_sql: str) -> str:
    return rf"btrim(regexp_replace({string_sql}, r'[eE].*|\D', ''), '0')"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is 0."""
    return expr(
        f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"
    )


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide an amount by an integer, rounding HALF_UP to two decimal places. Return null if the denominator is 0.

    The quotient is first truncated to exactly three decimal places to avoid double rounding. Decimal division
    rounds at its own scale, which could round up a value just below the midpoint.
    """
    scaled = f"cast({numerator} AS decimal(28,2)) * 1000"
    thousandths = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return expr(f"cast({thousandths} / 1000 AS decimal(28,2))")


def cost_per_claim(cost: str = "tot_drug_cst", claims: str = "tot_clms") -> Column:
    """Compute cost per claim, using whole cents so that equal rates produce identical doubles."""
    return expr(
        f"try_divide(rint(cast({cost} AS double) * 100), cast({claims} AS double) * 100)"
    )


def exceeds(value: str, threshold: str) -> Column:
    """Check whether a positive double exceeds a positive threshold by more than floating-point error."""
    return expr(f"({value}) > ({threshold}) * (1 + {_TIE_TOLERANCE}D)")
