"""Jobs over host backup trees: extraction of facts and the rebuilt sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetfold.operators import backups, catalog, render
from fleetfold.plans.settings_jobs import write_csv_sheets
from fleetfold.session import checkpoint, work_dir
from fleetfold.sources.tables import read_table


def _tree(spark: SparkSession, root: str) -> DataFrame:
    return backups.scan_backup_tree(read_table(spark, root, "backup_lines"))


def scan_backup_tree(spark: SparkSession, root: str) -> DataFrame:
    return _tree(spark, root)


def stored_tree(spark: SparkSession, root: str) -> DataFrame:
    """The parsed backup tree, written once to the shared folder partitioned by backup file.

    Each extractor reads one or two of the four files. Read from the source
    table, every extractor would scan all backup lines again (a filter on the
    path's ending cannot skip Parquet row groups); stored by file, each reads
    only its own partition, and the stored tree also cuts the lineage.
    """
    tree = _tree(spark, root)
    out = work_dir(spark, "backup_tree")
    tree.write.mode("overwrite").partitionBy("file").parquet(out)
    return spark.read.schema(tree.schema).parquet(out).select(*tree.columns)


def distinct_matching_lines(spark: SparkSession, root: str, pattern: str = "zoneinfo") -> DataFrame:
    return backups.distinct_matching_lines(read_table(spark, root, "backup_lines"), pattern)


def extract_timezone(spark: SparkSession, root: str) -> DataFrame:
    return backups.extract_timezone(_tree(spark, root))


def detect_roles(spark: SparkSession, root: str) -> DataFrame:
    return backups.detect_roles(_tree(spark, root))


def parse_process_args(spark: SparkSession, root: str) -> DataFrame:
    return backups.parse_process_args(_tree(spark, root))


def extract_tls_paths(spark: SparkSession, root: str) -> DataFrame:
    tree = stored_tree(spark, root)
    return backups.extract_tls_paths(backups.parse_process_args(tree), backups.detect_roles(tree))


def extract_retention(spark: SparkSession, root: str) -> DataFrame:
    tree = stored_tree(spark, root)
    return backups.extract_retention(tree, backups.detect_roles(tree))


def extract_service_settings(spark: SparkSession, root: str) -> DataFrame:
    tree = stored_tree(spark, root)
    return backups.extract_service_settings(
        tree, backups.parse_process_args(tree), backups.detect_roles(tree)
    )


def extract_access_settings(spark: SparkSession, root: str) -> DataFrame:
    tree = stored_tree(spark, root)
    detected = backups.detect_roles(tree)
    detected = detected.unionByName(backups.qams_roles(backups.parse_process_args(tree), detected))
    return backups.extract_access_settings(tree, detected)


def host_facts(spark: SparkSession, root: str) -> DataFrame:
    """All facts per backed-up host; roles and arguments are checkpointed once for the five extractors."""
    tree = stored_tree(spark, root)
    detected = checkpoint(backups.detect_roles(tree))
    args = checkpoint(backups.parse_process_args(tree))
    return backups.collect_host_facts(tree, detected, args)


def service_topology(spark: SparkSession, root: str) -> DataFrame:
    """Which backed-up host uses which other host's services, and whether that host can serve it."""
    tree = stored_tree(spark, root)
    detected = checkpoint(backups.detect_roles(tree))
    return backups.service_topology(tree, detected, checkpoint(backups.parse_process_args(tree)))


def collect_host_facts(spark: SparkSession, root: str) -> DataFrame:
    return host_facts(spark, root)


def attach_host_facts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts found in each site's backups, added to its sheet as new host columns."""
    facts = checkpoint(host_facts(spark, root))
    return catalog.attach_host_facts(
        read_table(spark, root, "sheet_fields"), read_table(spark, root, "sheet_cells"), facts
    )


def backups_to_sheet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole backup job: extract facts, extend each sheet and write it as ``<sheet>.csv``.

    ``out`` is the folder for the files; without it they go below the checkpoint folder.
    """
    fields = read_table(spark, root, "sheet_fields")
    cells = read_table(spark, root, "sheet_cells")
    facts = checkpoint(host_facts(spark, root))
    added = checkpoint(catalog.attach_host_facts(fields, cells, facts))
    rebuilt = cells.unionByName(added.select(*cells.columns))
    write_csv_sheets(render.sheet_table_cells(fields, rebuilt), out or work_dir(spark, "rebuilt_sheets"))
    return added


def fact_drift(spark: SparkSession, root: str) -> DataFrame:
    """Backed-up facts that disagree with, or are missing from, the host's sheet cells."""
    facts = checkpoint(host_facts(spark, root))
    return catalog.fact_drift(
        read_table(spark, root, "sheet_fields"), read_table(spark, root, "sheet_cells"), facts
    )
