"""Load one drug's warehouse table, and run the dashboard analyses on any loaded table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.operators.ranking import with_position
from claimloom.reports import totals
from claimloom.schema import BRAND, DRUG, LAST_NAME, NPI, STATE
from claimloom.sinks.catalog import replace_table
from claimloom.sinks.parquet import publish
from claimloom.workspace import run_concurrently

_SUBJECT_COLUMNS = (BRAND, NPI, LAST_NAME, STATE)


def load_and_analyse(
    records: DataFrame, drug: str, storage_path: str, table_name: str
) -> DataFrame:
    """Replace ``table_name`` with the drug's clean records and analyse it. A failed load keeps the previous table."""
    spark = records.sparkSession
    replace_table(
        spark, table_name, publish(records.filter(col(DRUG) == drug), storage_path)
    )
    return analyse_table(spark, table_name)


def analyse_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return a table's overview, cost per claim, brand breakdown and top records, with one metric per row."""
    table = spark.table(table_name)
    brands, top_records = run_concurrently(
        spark,
        lambda: with_position(totals.brand_breakdown(table), totals.brand_sort_order()),
        lambda: with_position(
            totals.top_records_by_claims(table), totals.record_sort_order()
        ),
    )
    analyses = {
        "overview": totals.dataset_overview(table).withColumn("position", lit(1)),
        "cost_per_claim": totals.avg_cost_per_claim(table, "decimal(28,2)").withColumn(
            "position", lit(1)
        ),
        "brands": brands,
        "top_records": top_records,
    }
    return reduce(DataFrame.union, map(_unpivot_metrics, analyses, analyses.values()))


def _unpivot_metrics(analysis_name: str, report: DataFrame) -> DataFrame:
    columns = [column.lower() for column in report.columns]
    metrics = [
        column for column in columns if column not in (*_SUBJECT_COLUMNS, "position")
    ]
    stack_args = ", ".join(
        f"'{metric}', cast({metric} AS decimal(28,2))" for metric in metrics
    )
    subject_exprs = [
        f"string({column if column in columns else 'NULL'}) AS {column}"
        for column in _SUBJECT_COLUMNS
    ]
    return report.selectExpr(
        "*", f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    ).selectExpr(
        f"'{analysis_name}' AS analysis",
        "int(position) AS rank",
        "metric",
        *subject_exprs,
        "value",
    )
