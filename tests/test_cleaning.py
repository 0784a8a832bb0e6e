"""Tests for parsing and cleaning. All records and malformed values are synthetic."""

import re
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.functions.numbers import parse_amount, parse_count, rounded_ratio
from claimloom.functions.text import WHITE_SPACE, partition_token, normalize_name
from claimloom.operators.cleaning import clean
from claimloom.operators.slices import Slice, filter_slice
from claimloom.reports import totals
from claimloom.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows


def texts(spark, values):
    return spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))


def parse_with_spark(spark, values):
    rows = collect_rows(
        texts(spark, values).select(
            "text", parse_count("text").alias("n"), parse_amount("text").alias("x")
        )
    )
    return {text: (count, amount) for text, count, amount in rows}


def parse_reference(text):
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None, None
    number = Decimal(text.strip())
    amount = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=999))
    is_count = number == int(number) and -(2**63) <= number < 2**63
    return int(number) if is_count else None, amount if abs(amount) < 10**16 else None


def test_numeric_parsing_matches_decimal_reference(spark):
    integer_parts = [
        "",
        "0",
        "12",
        "0012",
        "1200",
        "9" * 16,
        str(2**63 - 1),
        str(2**63),
        "0" * 45 + "7",
    ]
    fractional_parts = [
        "",
        ".",
        ".0",
        ".5",
        ".005",
        ".00499999999999999999999999999999999999999",
        ".995",
        "." + "0" * 44 + "1",
    ]
    exponents = ["", "e0", "E+2", "e-2", "e45", "e-45", "e"]
    values = [
        "".join(parts)
        for parts in product(
            ["", "+", "-", " \t"],
            integer_parts,
            fractional_parts,
            exponents,
            ["", "\n"],
        )
    ]
    assert parse_with_spark(spark, values) == {
        text: parse_reference(text) for text in values
    }


def test_invalid_numbers_parse_to_null_not_zero(spark):
    invalid_values = [
        None,
        "",
        " ",
        "*",
        "NaN",
        "inf",
        "1,234",
        "$5",
        "12d",
        "1_000",
        "0x10",
        "١٢",
        "\xa012",
        "12\x00",
        "1 2",
    ]
    assert set(parse_with_spark(spark, invalid_values).values()) == {(None, None)}


def test_extreme_exponents_do_not_fail_or_hang(spark):
    zero = Decimal("0.00")
    expected = {
        "0e99999999999999999999": (0, zero),
        "1e-99999999": (None, zero),
        "1e-99999999999999999999": (None, zero),
        "1e99999999": (None, None),
        "1e2147483647": (None, None),
        "1e99999999999999999999": (None, None),
    }
    assert parse_with_spark(spark, list(expected)) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(WHITE_SPACE + "aZ~!ßŉéǆﬁ\u200b\ufeff\x00😀", max_size=6),
        min_size=150,
        max_size=150,
    )
)
def test_normalize_name_trims_and_uppercases_using_unicode_rules(spark, names):
    normalized = collect_rows(texts(spark, names).select(normalize_name("text")))
    assert normalized == [(name.strip().upper(),) for name in names]


def test_rounded_ratio_rounds_half_away_from_zero_to_two_decimals(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (1005, 1000),
        (2, 3),
        (5 * 10**14 - 1, 10**17),
        (9 * 10**15, 1),
        (1, 0),
    ]
    ratios_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["a", "b"])).select(
        rounded_ratio("a", "b")
    )

    def expected_ratio(a, b):
        return Decimal(int(abs(Fraction(a, b)) * 100 + Fraction(1, 2))) / (
            100 if a * b > 0 else -100
        )

    assert collect_rows(ratios_df) == [
        (expected_ratio(a, b) if b else None,) for a, b in pairs
    ]


def test_partition_tokens_are_path_safe_and_unique(spark):
    values = [
        None,
        "",
        " ",
        "MD",
        "md",
        "MD ",
        "..",
        "a/b",
        "a=b",
        "é",
        "x" * 3000,
        "x" * 3001,
    ]
    tokens = [
        token
        for (token,) in collect_rows(
            texts(spark, values).select(partition_token("text"))
        )
    ]
    assert len(set(tokens)) == len(values)
    assert all(re.fullmatch(r"[a-z0-9_-]{2,41}", token) for token in tokens)


def test_clean_is_idempotent(spark, odd_dir):
    cleaned_df = clean(read_table(spark, odd_dir, "source_records"))
    assert clean(cleaned_df).schema == cleaned_df.schema
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_clean_skips_missing_columns_and_includes_extra_columns_in_deduplication(spark):
    arrow_table = pa.table(
        {"brnd_name": [" a", "A", "a"], "odd.name `x`": ["one", "one", "One"]}
    )
    cleaned_df = clean(spark.createDataFrame(arrow_table))
    assert cleaned_df.columns == arrow_table.column_names
    assert_same_rows(cleaned_df, [("A", "one"), ("A", "One")])


def test_slice_with_mixed_case_columns_matches_expected_totals(spark):
    columns = [
        "Prscrbr_NPI",
        "Prscrbr_State_Abrvtn",
        "Brnd_Name",
        "Gnrc_Name",
        "Tot_Clms",
        "Tot_Drug_Cst",
    ]
    # Synthetic records; the expected totals below were calculated by hand.
    rows = [
        ("001", "TX", "Alpha", "Drugx", "40", "4000.10"),
        ("001", "TX", "Alpha", "Drugx", "40", "4000.10"),
        ("001", "TX", " ALPHA", "Drugx", "40.0", "4000.1"),
        ("001", "TX", "Beta", "Drugx", "20", "1000.00"),
        ("002", "tx", "Alpha", "Drugx", "12", "600.00"),
        ("003", "CA", "Alpha", "Drugx", "", "900.00"),
        ("004", None, "Beta", "Drugx", "15", "600.00"),
        ("005", "FL", "Gamma", "Drugx", "11", ""),
        ("006", "MD", "Alpha", "drugx", "99", "9900.00"),
    ]
    source_df = spark.createDataFrame(pa.table(list(zip(*rows)), columns))
    cleaned_df = clean(filter_slice(source_df, Slice("Gnrc_Name", "Drugx")))

    assert collect_rows(totals.dataset_overview(cleaned_df)) == [(6, 5, 4, 1, 16.67)]
    assert collect_rows(totals.total_cost_and_claims(cleaned_df)) == [
        (Decimal("6200.10"), 98)
    ]
    assert collect_rows(totals.avg_cost_per_claim(cleaned_df)) == [(63.27,)]
    assert [row[0] for row in collect_rows(totals.top_states_by_cost(cleaned_df))] == [
        "TX",
        "tx",
        None,
        "FL",
    ]
    assert collect_rows(totals.brand_breakdown(cleaned_df)) == [
        ("ALPHA", 2, 52, Decimal("4600.10")),
        ("BETA", 2, 35, Decimal("1600.00")),
        ("GAMMA", 1, 11, None),
    ]
