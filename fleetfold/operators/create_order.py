"""In which order the resources of template documents can be created.

All resources of a document that need no other one can be created at once, then
those that need only these, and so on. Resources on a dependency cycle, and all
that need them, can never be created. The waves of all documents are settled
together, one join over the remaining needs per wave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfold.operators.documents import resource_needs
from fleetfold.session import checkpoint


def _entries(needs: DataFrame, end: str) -> DataFrame:
    return needs.select(F.col(end).alias("entry")).distinct()


def resources_on_cycles(needs: DataFrame) -> DataFrame:
    """``entry`` of every resource that depends on itself, directly or through others.

    "Depends on" is closed in steps of doubled length. The closure has at most
    the square of one template's resources per document, so pass only the needs
    that are left when everything that can be created is taken away.
    """
    reach, before = needs, -1
    while (count := reach.count()) != before:
        before = count
        further = reach.select(F.col("user").alias("needed"), F.col("needed").alias("end"))
        longer = reach.join(further, "needed").select("user", F.col("end").alias("needed"))
        reach = checkpoint(reach.unionByName(longer).distinct())
    return reach.where("user = needed").select(F.col("user").alias("entry"))


def template_create_order(parsed: DataFrame) -> DataFrame:
    """One row per resource of every parsed document: its wave from 0, and whether it is on a cycle.

    ``wave`` is null for resources on a cycle and for all that depend on one.
    References to parameters, conditions and undeclared names do not count.
    """
    resources = parsed.where("row_kind = 'decl' AND section = 'Resources'").select(
        F.struct("doc_id", F.col("name").alias("resource")).alias("entry")
    )
    needs = checkpoint(resource_needs(parsed))
    ready = checkpoint(resources.distinct().join(_entries(needs, "user"), "entry", "left_anti"))
    waves = []
    while not ready.isEmpty():
        waves.append(ready.withColumn("wave", F.lit(len(waves))))
        rest = checkpoint(needs.join(ready.withColumnRenamed("entry", "needed"), "needed", "left_anti"))
        ready = checkpoint(_entries(needs, "user").join(_entries(rest, "user"), "entry", "left_anti"))
        needs = rest
    waves += [df.withColumn("wave", F.lit(None)) for df in (_entries(needs, "user"), resources_on_cycles(needs))]
    settled = reduce(DataFrame.unionByName, [df.withColumn("on_cycle", F.lit(df is waves[-1])) for df in waves])
    return settled.groupBy("entry").agg(F.max("wave").alias("wave"), F.bool_or("on_cycle").alias("on_cycle")).select(
        "entry.doc_id", "entry.resource", "wave", "on_cycle"
    )
