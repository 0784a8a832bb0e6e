"""Holdout split of prescribers, excluded from training so that out-of-sample error can be measured."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from claimloom.schema import NPI


def held_out() -> Column:
    """Flag prescribers whose NPI ends in 0 or 5 (about 20%) as the holdout set."""
    return expr(f"coalesce(right({NPI}, 1) IN ('0', '5'), false) AS held_out")
