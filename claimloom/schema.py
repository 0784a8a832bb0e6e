"""Column names and column groups for prescribing records, and the input table schemas.

A record holds one prescriber's totals for one product in one year. The API returns every value as a string and
suppresses counts from 1 to 10 as blanks, so a missing count never means zero.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NPI = "prscrbr_npi"
LAST_NAME = "prscrbr_last_org_name"
FIRST_NAME = "prscrbr_first_name"
CITY = "prscrbr_city"
STATE = "prscrbr_state_abrvtn"
SPECIALTY = "prscrbr_type"
BRAND = "brnd_name"
DRUG = "gnrc_name"
CLAIMS = "tot_clms"
FILLS = "tot_30day_fills"
DAYS = "tot_day_suply"
COST = "tot_drug_cst"
PATIENTS = "tot_benes"
SENIOR_FLAG = "ge65_sprsn_flag"
SENIOR_CLAIMS = "ge65_tot_clms"
SENIOR_FILLS = "ge65_tot_30day_fills"
SENIOR_COST = "ge65_tot_drug_cst"
SENIOR_DAYS = "ge65_tot_day_suply"
SENIOR_PATIENT_FLAG = "ge65_bene_sprsn_flag"
SENIOR_PATIENTS = "ge65_tot_benes"
YEAR = "data_year"
SUPPRESSED = "is_suppressed"

DESCRIPTIVE_FIELDS = (NPI, LAST_NAME, FIRST_NAME, CITY, STATE, SPECIALTY, BRAND, DRUG)
TOTAL_FIELDS = (CLAIMS, FILLS, DAYS, COST, PATIENTS)
SENIOR_FIELDS = (
    SENIOR_FLAG,
    SENIOR_CLAIMS,
    SENIOR_FILLS,
    SENIOR_COST,
    SENIOR_DAYS,
    SENIOR_PATIENT_FLAG,
    SENIOR_PATIENTS,
)
RECORD_FIELDS = (*DESCRIPTIVE_FIELDS, *TOTAL_FIELDS, *SENIOR_FIELDS)

NAME_FIELDS = (LAST_NAME, FIRST_NAME, BRAND, DRUG)
COUNT_FIELDS = (CLAIMS, DAYS, PATIENTS, SENIOR_CLAIMS, SENIOR_DAYS, SENIOR_PATIENTS)
AMOUNT_FIELDS = (FILLS, COST, SENIOR_FILLS, SENIOR_COST)
MEASURES = (*COUNT_FIELDS, *AMOUNT_FIELDS)

RECORD_KEY = (NPI, BRAND, DRUG, YEAR)
PRODUCT_YEAR = (BRAND, DRUG, YEAR)

# Source conventions: the substring that identifies suppression flag columns, and the range of suppressed counts.
FLAG_MARKER = "sprsn_flag"
MIN_SUPPRESSED_COUNT = 1
MAX_SUPPRESSED_COUNT = 10


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def build_string_schema(fields: Iterable[str] = RECORD_FIELDS) -> StructType:
    """Build an all-string schema matching the raw records returned by the API."""
    return _build_schema(**dict.fromkeys(fields, StringType()))


_RAW_TYPES = dict.fromkeys(RECORD_FIELDS, StringType())
_CLEAN_TYPES = (
    _RAW_TYPES
    | dict.fromkeys(COUNT_FIELDS, LongType())
    | dict.fromkeys(AMOUNT_FIELDS, DecimalType(18, 2))
)

RAW_RECORDS = _build_schema(**_RAW_TYPES, data_year=IntegerType())
CLEAN_RECORDS = _build_schema(
    **_CLEAN_TYPES, data_year=IntegerType(), is_suppressed=BooleanType()
)
REVISIONS = _build_schema(
    revision_id=LongType(),
    published_at=TimestampType(),
    received_at=TimestampType(),
    withdrawn=BooleanType(),
    **_RAW_TYPES,
    data_year=IntegerType(),
)
RUNS = _build_schema(
    run_id=LongType(),
    data_year=IntegerType(),
    filter_field=StringType(),
    filter_value=StringType(),
    page_size=IntegerType(),
    started_at=TimestampType(),
)
PAGES = _build_schema(
    page_id=LongType(),
    run_id=LongType(),
    page_offset=LongType(),
    http_status=IntegerType(),
    fetched_at=TimestampType(),
    body=StringType(),
)
SLICES = _build_schema(
    slice_id=LongType(), filter_field=StringType(), filter_value=StringType()
)
