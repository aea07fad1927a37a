"""Jobs over per-site templates and infrastructure template documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfold.operators import create_order, documents, templates
from fleetfold.session import checkpoint, work_dir
from fleetfold.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "template_lines")


def scan_kv_templates(spark: SparkSession, root: str) -> DataFrame:
    return templates.scan_kv_templates(_lines(spark, root))


def scan_inventory_templates(spark: SparkSession, root: str) -> DataFrame:
    return templates.scan_inventory_templates(_lines(spark, root))


def merge_template_layers(spark: SparkSession, root: str) -> DataFrame:
    return templates.merge_template_layers(_lines(spark, root))


def update_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Append unknown template keys to each sheet's catalog and write it back per sheet."""
    fields = read_table(spark, root, "sheet_fields")
    added = checkpoint(templates.update_field_catalog(_lines(spark, root), fields))
    extended = fields.unionByName(
        added.select(
            "sheet_id",
            "field_pos",
            F.col("scope").alias("server_type"),
            "field",
            "default_value",
            F.when(F.col("mandatory"), F.lit("TRUE")).otherwise(F.lit("FALSE")).alias("mandatory"),
        )
    )
    extended.write.mode("overwrite").partitionBy("sheet_id").parquet(work_dir(spark, "field_catalog"))
    return added


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "template_docs")


def flatten_templates(spark: SparkSession, root: str) -> DataFrame:
    """Leaf rows of every document; documents that do not parse are quarantined."""
    docs = _docs(spark, root)
    parsed = checkpoint(documents.parse_documents(docs))
    documents.template_parse_errors(docs, parsed).write.mode("overwrite").parquet(
        work_dir(spark, "template_quarantine")
    )
    return documents.flatten_templates(parsed)


def template_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    return documents.template_parse_errors(docs, documents.parse_documents(docs))


def template_references(spark: SparkSession, root: str) -> DataFrame:
    return documents.template_references(documents.parse_documents(_docs(spark, root)))


def resource_types(spark: SparkSession, root: str) -> DataFrame:
    return documents.resource_types(documents.parse_documents(_docs(spark, root)))


def template_create_order(spark: SparkSession, root: str) -> DataFrame:
    """In which wave each resource can be created, and which ones a cycle keeps from it."""
    return create_order.template_create_order(checkpoint(documents.parse_documents(_docs(spark, root))))


def shared_template_resources(spark: SparkSession, root: str) -> DataFrame:
    """Resources that several templates define identically."""
    return documents.shared_resources(documents.parse_documents(_docs(spark, root)))
