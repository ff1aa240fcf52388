"""One record per real incident, merged from the reports of all feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import schema
from roadpulse.functions import is_missing


def merged_incidents(reports: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cluster_id, reports, sources, clean columns) for every cluster.

    `reports` has one row per id; `clusters` names each id's cluster_id. Every
    column is settled on its own: it takes the value of the report that landed last
    (the greatest id on a tie) among those that have one, NULL if none has.
    Values aggregate partially, so an incident with very many reports costs one
    row per partition in the shuffle. An incident with a single report, as most
    have, is that report and is not shuffled again."""
    types = {f.name: f.dataType for f in reports.schema.fields}

    def latest(name: str) -> Column:
        order = F.when(~is_missing(name, types[name]), F.struct("received_at", "id"))
        return F.max_by(name, order).alias(name)

    if "cluster_size" not in clusters.columns:
        clusters = clusters.join(clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster_id")
    members = reports.join(clusters.select("id", "cluster_id", "cluster_size"), "id")
    alone = members.filter("cluster_size = 1").select(
        "cluster_id", F.lit(1).cast("long").alias("reports"), F.array_compact(F.array("source")).alias("sources"),
        *[F.when(~is_missing(c, types[c]), F.col(c)).alias(c) for c in schema.CLEAN_COLUMNS])
    return alone.unionByName(members.filter("cluster_size > 1").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("reports"), F.array_sort(F.collect_set("source")).alias("sources"),
        *[latest(c) for c in schema.CLEAN_COLUMNS]))
