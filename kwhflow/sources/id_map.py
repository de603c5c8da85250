"""Account-to-station id map, read from XML configuration documents.

Each document is ``<configuration><property><name>account</name>
<value>station</value></property>...</configuration>``.  Element names match
ignoring case, comments are skipped and text is kept exactly (surrounding
spaces and leading zeros included).  A document is valid only when its root
is ``configuration`` and every root child is a ``property`` holding both a
``name`` and a ``value``; invalid documents contribute nothing.  Across the
valid documents, taken in load order, the first entry for an account wins.

Parsing happens on the executors with Spark's built-in XML and XPath
expressions; the documents never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _named(name: str) -> str:
    """XPath predicate: element local name equals ``name`` ignoring case."""
    return f"translate(local-name(), '{_UPPER}', '{_LOWER}') = '{name}'"


_IS_PROP = _named("property")
_HAS_NAME = f"*[{_named('name')}]"
_HAS_VALUE = f"*[{_named('value')}]"
_BAD_CHILD = f"not({_IS_PROP}) or not({_HAS_NAME}) or not({_HAS_VALUE})"


def _lower_known_tags(xml: Column) -> Column:
    """Lower-case the tag names the scan reads, so the XML reader finds them."""
    out = xml
    for tag in ("property", "name", "value"):
        out = F.regexp_replace(out, rf"(?i)<(/?)\s*{tag}(?=[\s>/])", rf"<$1{tag}")
    return out


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per ``property`` child of each document's root, in order.

    Columns: doc_id, position (1-based), account_id, station_id.  Documents
    with a wrong root are still scanned.
    """
    parsed = docs.select(
        "doc_id",
        F.from_xml(_lower_known_tags(F.col("xml_text")),
                   "property ARRAY<STRUCT<name: STRING, value: STRING>>",
                   {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"})
        .alias("doc"),
    )
    return parsed.select(
        "doc_id", F.posexplode(F.col("doc.property")).alias("pos", "entry")
    ).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.name").alias("account_id"),
        F.col("entry.value").alias("station_id"),
    )


def check_documents(docs: DataFrame) -> DataFrame:
    """Violations per document: doc_id, valid, violations, first_violation."""
    xml = F.col("xml_text")
    root_ok = F.lower(F.xpath_string(xml, F.lit("local-name(/*)"))) == F.lit("configuration")
    foreign = F.xpath_int(xml, F.lit(f"count(/*/*[not({_IS_PROP})])"))
    no_name = F.xpath_int(xml, F.lit(f"count(/*/*[{_IS_PROP}][not({_HAS_NAME})])"))
    no_value = F.xpath_int(xml, F.lit(f"count(/*/*[{_IS_PROP}][not({_HAS_VALUE})])"))
    first_foreign = F.xpath_boolean(xml, F.lit(f"boolean(/*/*[{_BAD_CHILD}][1][not({_IS_PROP})])"))
    first_no_name = F.xpath_boolean(xml, F.lit(f"boolean(/*/*[{_BAD_CHILD}][1][not({_HAS_NAME})])"))
    any_bad_child = F.xpath_boolean(xml, F.lit(f"boolean(/*/*[{_BAD_CHILD}])"))
    violations = (F.when(root_ok, 0).otherwise(1) + foreign + no_name + no_value).cast("int")
    first = (F.when(~root_ok, F.lit("wrong_root"))
             .when(~any_bad_child, F.lit(None).cast("string"))
             .when(first_foreign, F.lit("foreign_child"))
             .when(first_no_name, F.lit("missing_name"))
             .otherwise(F.lit("missing_value")))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (violations == 0).alias("valid"),
        violations.alias("violations"),
        first.alias("first_violation"),
    )


def valid_entries(docs: DataFrame) -> DataFrame:
    """Entries of valid documents with their load order."""
    checked = check_documents(docs).where("valid").select("doc_id")
    return (scan_documents(docs)
            .join(checked, "doc_id", "left_semi")
            .join(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "load_order"), "doc_id"))


def resolve_first_wins(docs: DataFrame) -> DataFrame:
    """One row per account: the station of its first entry in load order.

    Columns: account_id, station_id, doc_id, position, entries, stations.
    """
    entries = valid_entries(docs).where(F.col("account_id").isNotNull())
    first = F.min(F.struct("load_order", "position", "doc_id", "station_id"))
    return entries.groupBy("account_id").agg(
        first.alias("first"),
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.count_distinct("station_id").cast("int").alias("stations"),
    ).select(
        "account_id",
        F.col("first.station_id").alias("station_id"),
        F.col("first.doc_id").alias("doc_id"),
        F.col("first.position").alias("position"),
        "entries",
        "stations",
    )


def latest_accounts(docs: DataFrame) -> DataFrame:
    """(account_id, station_id) of the accounts that only the last valid document brought in."""
    valid = check_documents(docs).where("valid").select("doc_id")
    order = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "load_order").join(valid, "doc_id")
    last = order.agg(F.max(F.struct("load_order", "doc_id")).alias("last")).select(F.col("last.doc_id").alias("doc_id"))
    return resolve_first_wins(docs).join(last, "doc_id", "left_semi").select("account_id", "station_id")


def id_map(docs: DataFrame) -> DataFrame:
    """The account-to-station table used by the intake."""
    return resolve_first_wins(docs).select("account_id", "station_id")
