"""Jobs over the account-to-station XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhflow.plans.context import Intake
from kwhflow.session import run_folder
from kwhflow.sources import id_map as idm


class InvalidIdMap(ValueError):
    """Raised in strict mode when an id-map document is invalid."""


def id_map_scan(spark: SparkSession, base: str) -> DataFrame:
    """Property entries of every document, text exact, in document order."""
    return idm.scan_documents(Intake(spark, base).table("station_map_docs"))


def id_map_check(spark: SparkSession, base: str) -> DataFrame:
    """Validity and violations of each document."""
    return idm.check_documents(Intake(spark, base).table("station_map_docs"))


def id_map_first_wins(spark: SparkSession, base: str) -> DataFrame:
    """Resolved map: the first entry of each account across valid documents."""
    return idm.resolve_first_wins(Intake(spark, base).table("station_map_docs"))


def load_id_map(spark: SparkSession, docs: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Validate, resolve and save the id map; invalid documents are reported.

    Writes ``<folder>/violations`` (invalid documents) and ``<folder>/id_map``
    (the resolved table) and returns the saved table.  In strict mode any
    invalid document fails the load instead.
    """
    checked = idm.check_documents(docs).where(~F.col("valid"))
    checked.write.parquet(f"{folder}/violations")
    invalid = spark.read.parquet(f"{folder}/violations")
    if strict and not invalid.isEmpty():
        first = invalid.orderBy("doc_id").first()
        raise InvalidIdMap(f"document {first['doc_id']}: {first['first_violation']}")
    idm.id_map(docs).write.parquet(f"{folder}/id_map")
    return spark.read.parquet(f"{folder}/id_map")


def id_map_load(spark: SparkSession, base: str) -> DataFrame:
    """Job: the account-to-station table the intake uses, saved as a table."""
    ctx = Intake(spark, base)
    return load_id_map(spark, ctx.table("station_map_docs"), run_folder(spark, "id_map_load"))
