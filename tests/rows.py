"""Builders for small test tables. All prescribers, drugs and responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom import schema
from claimloom.schema import AMOUNT_FIELDS, CLAIMS, RECORD_FIELDS, SUPPRESSED, YEAR

Record = dict[str, Any]

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_COLUMN_ALIASES = {
    "npi": schema.NPI,
    "last": schema.LAST_NAME,
    "first": schema.FIRST_NAME,
    "city": schema.CITY,
    "state": schema.STATE,
    "specialty": schema.SPECIALTY,
    "brand": schema.BRAND,
    "drug": schema.DRUG,
    "claims": schema.CLAIMS,
    "fills": schema.FILLS,
    "days": schema.DAYS,
    "cost": schema.COST,
    "patients": schema.PATIENTS,
    "year": schema.YEAR,
}


def _make_record(**values: Any) -> Record:
    defaults = {"npi": "0000000001", "state": "MD", "specialty": "Family", "year": 2021}
    return dict.fromkeys(RECORD_FIELDS) | {
        _COLUMN_ALIASES.get(k, k): v for k, v in (defaults | values).items()
    }


def make_raw_record(**values: Any) -> Record:
    """Build a raw record. Override fields by column name or by alias, such as ``claims``."""
    return _make_record(
        **{"brand": "Alpha", "drug": "Drugx", "claims": "20", "cost": "100"} | values
    )


def make_staged_record(**values: Any) -> Record:
    """Build a cleaned record, flagged as suppressed if its claim count is null."""
    record = _make_record(
        **{"brand": "ALPHA", "drug": "DRUGX", "claims": 20, "cost": 100} | values
    )
    amounts = {
        name: Decimal(f"{record[name]:.2f}")
        for name in AMOUNT_FIELDS
        if record[name] is not None
    }
    return {SUPPRESSED: record[CLAIMS] is None} | record | amounts


def make_revision(
    revision_id: int,
    hour: float,
    withdrawn: bool = False,
    delay_hours: float = 0,
    **values: Any,
) -> Record:
    """Build a revision published ``hour`` hours after ``START``."""
    published_at = START + timedelta(hours=hour)
    return make_raw_record(**values) | {
        "revision_id": revision_id,
        "published_at": published_at,
        "received_at": published_at + timedelta(hours=delay_hours),
        "withdrawn": withdrawn,
    }


def run(
    run_id: int,
    page_size: int = 2,
    field: str = "gnrc_name",
    value: str = "Drugx",
    year: int = 2021,
) -> Record:
    """Build a run record for a paginated extract of one slice."""
    return {
        "run_id": run_id,
        YEAR: year,
        "filter_field": field,
        "filter_value": value,
        "page_size": page_size,
        "started_at": START,
    }


def make_page(
    page_id: int,
    run_id: int,
    offset: int,
    body: list[Record] | str | None,
    status: int | None = 200,
    hour: float = 0,
) -> Record:
    """Build a stored API response. A list of records is serialized to JSON without the year field."""
    if isinstance(body, list):
        body = json.dumps(
            [
                {key: value for key, value in record.items() if key != YEAR}
                for record in body
            ]
        )
    return {
        "page_id": page_id,
        "run_id": run_id,
        "page_offset": offset,
        "http_status": status,
        "fetched_at": START + timedelta(hours=hour),
        "body": body,
    }


def to_arrow_table(rows: Iterable[Record], table_schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def to_dataframe(
    spark: SparkSession,
    rows: Iterable[Record],
    table_schema: StructType = schema.CLEAN_RECORDS,
) -> DataFrame:
    """Convert rows to a DataFrame."""
    return spark.createDataFrame(to_arrow_table(rows, table_schema), table_schema)


def append_parquet_file(
    table_dir: Path, rows: Iterable[Record], table_schema: StructType
) -> None:
    """Write rows to a new Parquet part file in ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, table_schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
