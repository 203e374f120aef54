"""Clean copies of the fact tables: usable records once each, the rest set aside with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.sources.schemas import BRANCHES, CATEGORIES, PAYROLL, PRICES
from affordability.sources.sinks import ensure_checkpoint_dir, read_stored, replace_table
from affordability.sources.tables import Sources

#: Name of the stored table of bad records.
REJECTED = "rejected_records"


def judged_records(facts: DataFrame, code: str, codes: DataFrame, code_needed: bool) -> DataFrame:
    """Each record of a fact table once, with ``copies`` and the array ``reasons``, empty for a usable one.

    Rows that share an ``id`` are copies, equal in all columns; they are
    combined before the shuffle, so a record repeated very often costs no more.
    """
    known = codes.select(F.col("code").alias(code), F.lit(True).alias("_known")).distinct()
    unknown: Column = F.col("_known").isNull()
    if not code_needed:
        unknown = unknown & F.col(code).isNotNull()
    reasons = F.array_compact(F.array(F.when(F.col("value").isNull(), "missing_value"), F.when(unknown, "unknown_code")))
    records = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
    return records.join(known, code, "left").select(*facts.columns, "copies", reasons.alias("reasons"))


def _fact_tables(src: Sources) -> tuple:
    return (PAYROLL, src.payroll, "industry_branch_code", src.branches), (PRICES, src.prices, "category_code", src.categories)


def usable_records(src: Sources) -> list[DataFrame]:
    """The usable payroll records and the usable price records, each once."""
    judged = [(facts, judged_records(facts, code, codes, code_needed=name == PRICES)) for name, facts, code, codes in _fact_tables(src)]
    return [records.filter(F.size("reasons") == 0).select(*facts.columns) for facts, records in judged]


def clean_fact_tables(spark: SparkSession, src: Sources, dest: str) -> DataFrame:
    """Store cleaned copies of both fact tables and a table of the bad records under ``dest``.

    A record is bad if its value is NULL or its code is not in the code list; a
    payroll record without a code is an all-industry figure and fine.  Returns
    one row per bad record and reason.  A second run replaces all three tables.
    """
    ensure_checkpoint_dir(spark)
    rejected = []
    for name, facts, code, codes in _fact_tables(src):
        judged = judged_records(facts, code, codes, code_needed=name == PRICES).checkpoint()
        replace_table(judged.filter(F.size("reasons") == 0).select(*facts.columns), f"{dest}/{name}")
        rejected.append(
            judged.select(
                F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.explode("reasons").alias("reason"),
                F.col(code).cast("string").alias("code"), "copies",
            )
        )
    bad = rejected[0].unionByName(rejected[1])
    replace_table(bad, f"{dest}/{REJECTED}")
    return read_stored(spark, f"{dest}/{REJECTED}", like=bad)


# ------------------------------------------------------------ reference SQL


def _rejected_sql(table: str, code: str, codes: str, unknown: str) -> str:
    reasons = (("missing_value", "value IS NULL"), ("unknown_code", f"{unknown} NOT IN (SELECT code FROM {codes})"))
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, CAST(id AS BIGINT) AS id, '{reason}' AS reason, CAST(any_value({code}) AS VARCHAR) AS code, "
        f"count(*) AS copies FROM {table} WHERE {test} GROUP BY id"
        for reason, test in reasons
    )


REJECTED_RECORDS_SQL = "\nUNION ALL\n".join(
    [
        _rejected_sql(PAYROLL, "industry_branch_code", BRANCHES, "industry_branch_code"),
        _rejected_sql(PRICES, "category_code", CATEGORIES, "category_code"),
    ]
)
