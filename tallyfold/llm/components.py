"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.session import new_path, save_table


def _round(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours, then its smaller ones, to the smallest node next to it.

    Takes and returns links from a larger node ``u`` to a smaller node ``v``; no component falls apart.
    """
    both = links.union(links.select("v", "u"))
    nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    links = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    nearest = links.groupBy("u").agg(F.min("v").alias("low"))
    tied = links.join(nearest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return tied.where("u > v").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (columns ``u`` and ``v``) can reach: node, smallest.

    Every round is written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    state, links = None, save_table(ordered, new_path(spark, "links"))
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        links = save_table(_round(links), new_path(spark, "links"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("smallest"))
