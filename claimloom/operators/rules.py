"""Source-defined data quality rules for cleaned records and table grain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from claimloom import schema
from claimloom.functions.aggregates import named_exprs
from claimloom.operators.cleaning import clean, coerce_measures, standardize_names
from claimloom.operators.filters import filter_non_empty
from claimloom.operators.lookup import lookup_join, make_lookup
from claimloom.schema import (
    BRAND,
    DRUG,
    MEASURES,
    NPI,
    RECORD_FIELDS,
    RECORD_KEY,
    TOTAL_FIELDS,
)

_SUPPRESSIBLE_COUNTS = (
    schema.CLAIMS,
    schema.PATIENTS,
    schema.SENIOR_CLAIMS,
    schema.SENIOR_PATIENTS,
)
_SUPPRESSED_RANGE_SQL = (
    f"BETWEEN {schema.MIN_SUPPRESSED_COUNT} AND {schema.MAX_SUPPRESSED_COUNT}"
)

# Maps each rule name to SQL conditions, any of which is a violation. Null measures never violate a rule.
RULES = {
    "bad_npi": [f"{NPI} IS NULL", rf"{NPI} NOT RLIKE r'\A[0-9]{{10}}\z'"],
    "missing_drug": [f"coalesce({name}, '') = ''" for name in (BRAND, DRUG)],
    "negative_measure": [f"{measure} < 0" for measure in MEASURES],
    "visible_small_count": [
        f"{count} {_SUPPRESSED_RANGE_SQL}" for count in _SUPPRESSIBLE_COUNTS
    ],
    "senior_over_total": [f"ge65_{total} > {total}" for total in TOTAL_FIELDS],
}

# Maps each age 65+ measure to its suppression flag.
_FLAG_BY_MEASURE = {
    schema.SENIOR_CLAIMS: schema.SENIOR_FLAG,
    schema.SENIOR_FILLS: schema.SENIOR_FLAG,
    schema.SENIOR_COST: schema.SENIOR_FLAG,
    schema.SENIOR_DAYS: schema.SENIOR_FLAG,
    schema.SENIOR_PATIENTS: schema.SENIOR_PATIENT_FLAG,
}


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add ``reasons``, the comma-separated names of the rules that a record violates; empty if none."""
    violations_sql = ", ".join(
        f"if({' OR '.join(conditions)}, '{name}', NULL)"
        for name, conditions in RULES.items()
    )
    return records.selectExpr("*", f"concat_ws(',', {violations_sql}) AS reasons")


def flag_agreement(source: DataFrame) -> DataFrame:
    """Cross-tabulate suppression flags against null values, per year and age 65+ measure.

    A null without a flag indicates data loss rather than suppression. A value that is present despite a flag may
    be a small count that should not have been published.
    """
    stack_args = ", ".join(
        f"'{measure}', ({flag} IN ('*', '#')) IS TRUE, {measure} IS NULL"
        for measure, flag in _FLAG_BY_MEASURE.items()
    )
    return (
        coerce_measures(source)
        .selectExpr(
            schema.YEAR,
            f"stack({len(_FLAG_BY_MEASURE)}, {stack_args}) AS (column_name, flagged, missing)",
        )
        .groupBy(schema.YEAR, "column_name")
        .agg(
            *named_exprs(
                shown="count_if(NOT flagged AND NOT missing)",
                hidden="count_if(flagged AND missing)",
                missing_without_flag="count_if(NOT flagged AND missing)",
                shown_despite_flag="count_if(flagged AND NOT missing)",
            )
        )
    )


def grain_violations(source: DataFrame) -> DataFrame:
    """Return the record keys that still have multiple rows after cleaning, with the columns that differ."""
    keyed = filter_non_empty(standardize_names(source, [BRAND, DRUG]), NPI, BRAND, DRUG)
    keyed = keyed.withColumn("key_hash", xxhash64(*RECORD_KEY))
    # Duplicate keys are rare. Prefiltering on their hashes avoids cleaning and two wide shuffles for the other rows.
    duplicate_hashes = (
        keyed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    candidates = lookup_join(
        keyed, make_lookup(duplicate_hashes, ["key_hash"]), "semi"
    ).drop("key_hash")

    differing_sql = ", ".join(
        f"if(min({field}) < max({field}) OR count({field}) NOT IN (0, count(*)), '{field}', NULL)"
        for field in RECORD_FIELDS
        if field not in RECORD_KEY
    )
    aggregates = named_exprs(
        versions="count(*)",
        differing_columns=f"concat_ws(',', {differing_sql})",
        min_claims="min(tot_clms)",
        max_claims="max(tot_clms)",
    )
    return (
        clean(candidates).groupBy(*RECORD_KEY).agg(*aggregates).filter("versions > 1")
    )
