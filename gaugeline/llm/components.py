"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``, where the
    component is the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest one, then its smaller neighbours are. Both are
    plain grouped minima and joins, so a node with many links is combined
    before the shuffle, and the number of rounds grows with the logarithm of
    the longest chain. Each round is written to the shared work folder, which
    cuts its lineage.
    """
    spark = links.sparkSession
    root = run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        tied = near.join(low, "a")
        if larger:
            tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            own = low.select("a", F.col("low").alias("b"))
            tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(own)
        return tied.where("a <> b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.where("a <> b").select("a", "b").distinct(), "links")
    before, turn = mark(edges), 0
    while before[0]:
        edges = written(star(star(edges, True), False), f"round={turn}")
        after = mark(edges)
        if after == before:
            break
        before, turn = after, turn + 1
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
