"""Jobs over the settings matrices (``sheet_fields`` and ``sheet_cells``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfold.operators import factor, inventory, matrix, render, validate
from fleetfold.session import checkpoint, work_dir
from fleetfold.sinks import write_text_files, write_workbooks
from fleetfold.sources import workbooks
from fleetfold.sources.tables import read_table


def _fields(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_fields")


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


def filled_settings(spark: SparkSession, root: str) -> DataFrame:
    """Filled settings with each host's market, the input of every factoring rule."""
    return matrix.fill_scoped_defaults(_fields(spark, root), _cells(spark, root), with_market=True)


def unpivot_matrix(spark: SparkSession, root: str) -> DataFrame:
    return matrix.unpivot_matrix(_fields(spark, root), _cells(spark, root))


def matrix_fields(spark: SparkSession, root: str) -> DataFrame:
    return matrix.matrix_fields(_fields(spark, root))


def host_dimension(spark: SparkSession, root: str) -> DataFrame:
    return matrix.host_dimension(_cells(spark, root))


def explode_roles(spark: SparkSession, root: str) -> DataFrame:
    return matrix.explode_roles(_cells(spark, root))


def normalize_values(spark: SparkSession, root: str) -> DataFrame:
    return matrix.normalize_values(_cells(spark, root))


def fill_scoped_defaults(spark: SparkSession, root: str) -> DataFrame:
    return matrix.fill_scoped_defaults(_fields(spark, root), _cells(spark, root))


def unanimous_values(spark: SparkSession, root: str) -> DataFrame:
    return factor.unanimous_values(filled_settings(spark, root), matrix.field_names(_fields(spark, root)))


def majority_values(spark: SparkSession, root: str) -> DataFrame:
    return factor.majority_values(filled_settings(spark, root))


def key_templates(spark: SparkSession, root: str) -> DataFrame:
    return factor.key_templates(filled_settings(spark, root))


def mask_inherited(spark: SparkSession, root: str) -> DataFrame:
    return factor.mask_inherited(filled_settings(spark, root))


def global_layer(spark: SparkSession, root: str) -> DataFrame:
    return factor.global_layer(filled_settings(spark, root), matrix.field_names(_fields(spark, root)))


def _write_layers(spark: SparkSession, layers: DataFrame, name: str) -> DataFrame:
    out = work_dir(spark, name)
    layers.write.mode("overwrite").partitionBy("level").parquet(out)
    return spark.read.parquet(out).select(*factor._LAYER_COLS)


def factor_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Fill defaults, factor losslessly and write the layers table.

    The filled settings feed an aggregation and a join, so they are
    checkpointed once to the shared checkpoint folder; the layers are written
    as a Parquet table partitioned by level and read back.
    """
    settings = checkpoint(filled_settings(spark, root))
    layers = factor.factor_hierarchy(settings, matrix.field_names(_fields(spark, root)))
    return _write_layers(spark, layers, "layers")


def factor_hierarchy_compat(spark: SparkSession, root: str) -> DataFrame:
    """The same job with the original tool's masking rules."""
    settings = checkpoint(filled_settings(spark, root))
    layers = factor.factor_hierarchy_compat(settings, matrix.field_names(_fields(spark, root)))
    return _write_layers(spark, layers, "layers_compat")


def find_missing_mandatory(spark: SparkSession, root: str) -> DataFrame:
    return validate.find_missing_mandatory(_fields(spark, root), _cells(spark, root))


def find_missing_by_role(spark: SparkSession, root: str) -> DataFrame:
    rules = read_table(spark, root, "role_rules")
    return validate.find_missing_by_role(_fields(spark, root), _cells(spark, root), rules)


def package_versions(spark: SparkSession, root: str) -> DataFrame:
    return validate.package_versions(_cells(spark, root))


def role_host_counts(spark: SparkSession, root: str) -> DataFrame:
    return validate.role_host_counts(_cells(spark, root))


def common_pairs(spark: SparkSession, root: str) -> DataFrame:
    return validate.common_pairs(_fields(spark, root), _cells(spark, root))


def residual_pairs(spark: SparkSession, root: str) -> DataFrame:
    return validate.residual_pairs(_fields(spark, root), _cells(spark, root))


def group_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return inventory.group_hierarchy(_cells(spark, root))


def build_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.build_inventory(_cells(spark, root), read_table(spark, root, "template_lines"))


def _sheet_path(path: str = "path"):
    return F.concat_ws("/", F.col("sheet_id").cast("string"), path)


def write_inventory_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Render every sheet's market inventories and write them as ``<sheet>/production_<market>``.

    ``out`` is the folder for the files; without it they go below the checkpoint folder.
    """
    inv = checkpoint(inventory.build_inventory(_cells(spark, root), read_table(spark, root, "template_lines")))
    lines = inventory.inventory_file_lines(inv)
    text = F.concat("line", F.lit("\n"))
    write_text_files(lines, out or work_dir(spark, "inventories"), _sheet_path(), text, ["order"])
    return inventory.write_inventory_files(inv)


def write_var_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Factor every sheet and write one variable file per layer owner, such as ``<sheet>/host_vars/<host>.yml``.

    ``out`` is the folder for the files; without it they go below the checkpoint folder.
    """
    settings = checkpoint(filled_settings(spark, root))
    layers = factor.factor_hierarchy(settings, matrix.field_names(_fields(spark, root)))
    named = checkpoint(render.name_owners(_write_layers(spark, layers, "layers"), settings))
    text = F.concat("line", F.lit("\n"))
    lines = render.var_file_lines(named)
    write_text_files(lines, out or work_dir(spark, "var_files"), _sheet_path(), text, ["order"])
    return render.write_var_files(named)


def write_csv_sheets(table: DataFrame, out: str) -> None:
    """Write every sheet of :func:`render.sheet_table_cells` as ``<sheet>.csv``, cell by cell."""
    path = F.concat(F.col("sheet_id").cast("string"), F.lit(".csv"))
    write_text_files(render.csv_pieces(table), out, path, F.col("piece"), ["row_pos", "col_pos"])


def export_matrix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cell of each sheet's field-by-host table, and one CSV file per sheet.

    ``out`` is the folder for the files; without it they go below the checkpoint folder.
    """
    table = checkpoint(render.sheet_table_cells(_fields(spark, root), _cells(spark, root)))
    write_csv_sheets(table, out or work_dir(spark, "matrices"))
    return table


def export_all_sheets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lines of every sheet's table, and one workbook per sheet that can be edited and uploaded again.

    ``out`` is the folder for the workbooks ``<sheet>.xlsx``; without it they go below
    the checkpoint folder.
    """
    table = checkpoint(render.sheet_table_cells(_fields(spark, root), _cells(spark, root)))
    path = F.concat(F.col("sheet_id").cast("string"), F.lit(".xlsx"))
    write_workbooks(table.withColumn("path", path), out or work_dir(spark, "sheets"), workbooks.DEFAULT_SHEET)
    return render.sheet_table_lines(table)


def export_sheet(spark: SparkSession, root: str, sheet_id: int) -> DataFrame:
    """One sheet as an editable table with a column per host."""
    return render.export_sheet_wide(_fields(spark, root), _cells(spark, root), sheet_id)


def effective_settings(spark: SparkSession, root: str) -> DataFrame:
    """Every host's final settings; values that the layers do not give back are written as a report."""
    layers = factor_hierarchy(spark, root)
    found = checkpoint(
        factor.effective_settings(layers, filled_settings(spark, root), matrix.field_names(_fields(spark, root)))
    )
    lost = found.where(F.col("sheet_value").isNotNull() & ~F.col("value").eqNullSafe(F.col("sheet_value")))
    lost.write.parquet(work_dir(spark, "lost_settings"))
    return found
