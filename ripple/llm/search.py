"""Exact top-k inner-product search as a Voronoi join of queries and vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.llm.storage import Workspace
from ripple.session import table_path


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    width = max(map(len, vectors), default=0)
    return np.array([np.pad(v, (0, width - len(v))) if len(v) < width else v for v in vectors], np.float64).reshape(len(vectors), width)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of integers, exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if np.abs(a).max() * np.abs(b).max() * width < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def top_products(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 64,
    pivots: int = 16,
    block_rows: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: for each query the ``k`` other vectors of largest inner product.

    Components become ``floor(scale * x)``, so scores are exact integers; ties go to
    the smaller id. ``is_query`` is an SQL condition that marks the queries among the
    vectors. Vectors that are null or hold a null or non-finite component take no
    part, nor do rows without an id; rows that repeat an id count once.

    Every vector joins the group of its nearest pivot (``pivots`` vectors, picked by
    a hash). Summaries of the groups, counts by distance to the pivot, give each group
    of queries a score that its k-th results reach for certain. From the distances
    follows the best score that a vector can have with any query of a group; it is
    sent only to the groups where that is enough. There, blocks of ``block_rows``
    vectors and ``block_queries`` queries are multiplied, and the best k of each block
    are ranked again. Group sizes don't matter, as every block is its own task group.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "search")
    usable = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.expr(is_query).alias("is_query"))
        .where(F.col("id").isNotNull() & usable)
        .withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
        .groupBy("id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")))
    whole = work.save(whole, "vectors")
    centres = matrix(whole.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()["v"])

    def grouped(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = matrix(frame["v"])
            width = max(rows.shape[1], centres.shape[1])
            a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (rows, centres))
            away = np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))
            near = away.argmin(1)
            yield frame.assign(home=near, away=away[np.arange(len(a)), near], norm=np.sqrt((a * a).sum(1)))

    id_type = whole.schema["id"].dataType.simpleString()
    vector_type = "id " + id_type + ", v array<bigint>"
    placed = work.save(whole.mapInPandas(grouped, vector_type + ", is_query boolean, home int, away double, norm double"), "placed")

    # Distances by powers of 2 ** 0.25: few hundred rows a group at most.
    level = F.floor(4 * F.log2(F.col("away") + 1)).alias("level")
    data = placed.groupBy("home", level).agg(F.count("*").alias("n"), F.max("away").alias("far")).toPandas()
    asked = placed.where("is_query").groupBy("home").agg(F.count("*").alias("n"), F.max("away").alias("far"), F.max("norm").alias("norm")).toPandas()

    between, length = centres @ centres.T, np.sqrt((centres * centres).sum(1))
    needs = []
    for group in asked.itertuples():
        # q.x = q.pivot + q.(x - pivot), and q.pivot is within far * |pivot| of the pivots' own product.
        middle, slack = between[group.home], group.far * length
        home = data["home"].to_numpy()
        sure = (middle - slack)[home] - group.norm * data["far"].to_numpy()
        order = np.argsort(-sure)
        enough = np.searchsorted(np.cumsum(data["n"].to_numpy()[order]), k + 1)
        least = sure[order[enough]] if enough < len(order) else -np.inf
        from_distance = (least - middle - slack) / max(group.norm, 1e-9) * (1 - 1e-9) - 1e-6
        sent = int(data["n"][data["far"].to_numpy() >= from_distance[home]].sum())
        parts, shares = -(-sent // block_rows), -(-group.n // block_queries)
        needs += [(int(group.home), j, float(d), int(parts), int(shares)) for j, d in enumerate(from_distance)]
    needs = spark.createDataFrame(needs, "asking int, home int, least double, parts int, shares int")

    part = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sent = (placed.join(F.broadcast(needs), "home").where(F.col("away") >= F.col("least"))  # pivots * pivots rows
            .select("asking", part("parts").alias("part"), every("shares").alias("share"), "id", "v"))
    groups = needs.select(F.col("asking").alias("home"), "parts", "shares").distinct()
    queries = (placed.where("is_query").join(F.broadcast(groups), "home")  # one row a pivot
               .select(F.col("home").alias("asking"), every("parts").alias("part"), part("shares").alias("share"), "id", "v"))
    queries = queries.toDF(*queries.columns)

    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        ids, found = rows["id"].to_numpy(), []
        if len(queries) and len(rows):
            for query, scores in zip(queries["id"], product(matrix(queries["v"]), matrix(rows["v"]))):
                other = ids != query
                own, scores = ids[other], scores[other]
                if len(own) > k:
                    high = scores >= np.partition(scores, -k)[-k]
                    own, scores = own[high], scores[high]
                first = np.lexsort((own, -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": own[first], "score": scores[first]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["asking", "part", "share"]
    found = queries.groupBy(keys).cogroup(sent.groupBy(keys)).applyInPandas(best, f"query_id {id_type}, id {id_type}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all."""
    return top_products(spark.read.parquet(table_path(data_dir, "embeddings")), is_query="vec_id % 20 = 0")
