"""CSV snapshots of raw records that round-trip losslessly.

Files are UTF-8 with a header and RFC 4180 quoting. Nulls are written as empty fields and empty strings as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain newlines, so the files are not splittable and must stay small.
_RECORDS_PER_FILE = 1_000_000


def write_snapshot(records: DataFrame, path: str) -> None:
    """Write a CSV snapshot to ``path``, overwriting any existing one."""
    records.write.mode("overwrite").options(
        maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_OPTIONS
    ).csv(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV snapshot, failing on malformed rows or a header that does not match ``schema``."""
    # Spark reads strings equal to nullValue (empty by default) as null. A random sentinel preserves empty strings.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        enforceSchema=False,
    )
