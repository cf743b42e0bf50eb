"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: centred, projected on their main directions and turned by a rotation learned
on a bounded sample so that signs keep most of the geometry. A code is split into substrings, each indexed
by value. Two codes within a Hamming radius r agree within r/m bits in one of m substrings at least, so
probing the substring indexes retrieves every code within r; those are ranked by the original vectors.

Rows and queries are dealt into blocks, and each (row block, query block) pair is one task of fixed size,
with an index of its own; only the best few per query and block go on.

Defined results: vectors that are NULL, zero, of another length than most, or hold NULL or non-finite
components take no part, as rows or queries; equal scores go to the smaller id; a query that finds fewer
than ``k`` codes in a block is compared with the whole block; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import stage, table

#: Vectors that the rotation and the radius are learned from, at most.
SAMPLE = 8000
PARTS = 4
ROWS, QUERIES = 8192, 4096
#: Share of the sample's true neighbours that the radius must take in.
REACH = 0.985


def learn_rotation(sample: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) whose signs are the code bits of unit vectors."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    bits = min(64, unit.shape[1])
    _, main = np.linalg.eigh(np.cov(unit - centre, rowvar=False).reshape(unit.shape[1], -1))
    main = main[:, ::-1][:, :bits]
    low = (unit - centre) @ main
    turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(bits, bits)))
    for _ in range(rounds):  # the rotation that brings the points closest to their own signs
        u, _, v = np.linalg.svd(np.where(low @ turn >= 0, 1.0, -1.0).T @ low)
        turn = (u @ v).T
    return centre, main @ turn


def codes(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """A 64-bit code for each vector."""
    signs = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - centre) @ projection >= 0
    full = np.zeros((len(vectors), 64), dtype=np.uint8)
    full[:, :signs.shape[1]] = signs
    return np.packbits(full, axis=1).view(np.uint64).ravel()


def learn_radius(sample: np.ndarray, centre: np.ndarray, projection: np.ndarray, k: int) -> int:
    """The Hamming radius that holds ``REACH`` of the true neighbours within the sample."""
    unit, own = sample / np.linalg.norm(sample, axis=1, keepdims=True), codes(sample, centre, projection)
    asked = np.arange(min(300, len(sample)))
    close = unit[asked] @ unit.T
    close[asked, asked] = -2
    best = np.argsort(-close, axis=1)[:, :min(k, len(sample) - 1)]
    if not best.size:
        return 64
    return int(np.quantile(np.bitwise_count(own[asked, None] ^ own[best]), REACH, method="higher"))


class SubstringIndex:
    """Codes by the value of each of their substrings."""

    def __init__(self, values: np.ndarray):
        self.codes = values
        self.keys = [np.unique(values.view(np.uint16).reshape(-1, PARTS)[:, j], return_inverse=True) for j in range(PARTS)]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Positions of all codes at most ``radius`` bits from ``code``."""
        own = np.array([code]).view(np.uint16)
        hit = np.zeros(len(self.codes), dtype=bool)
        for j, (values, place) in enumerate(self.keys):
            hit |= (np.bitwise_count(values ^ own[j]) <= radius // PARTS)[place]
        found = np.flatnonzero(hit)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]


def nearest(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of ``vectors`` (vec_id, embedding) by cosine.

    ``is_query`` is the SQL condition that makes a row a query.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    usable = vectors.select("vec_id", "embedding", F.expr(f"coalesce({is_query}, false)").alias("asks")).where(
        F.col("embedding").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    lengths = usable.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"), F.count_if("asks").alias("q"))
    most = lengths.orderBy(F.desc("n"), "d").first()
    result = "query_id long, vec_id long, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == most.d)
    part = usable.select("embedding").sample(min(1.0, 1.2 * SAMPLE / most.n), seed=11).limit(SAMPLE).toPandas()
    sample = np.array(part["embedding"].tolist() or [[1.0] * most.d], dtype=np.float64)
    centre, projection = learn_rotation(sample)
    radius = learn_radius(sample, centre, projection, k)
    row_blocks, query_blocks = -(-most.n // ROWS), max(1, -(-most.q // QUERIES))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            x = np.array(rows["embedding"].tolist(), dtype=np.float64)
            ids, length = rows["vec_id"].to_numpy(), np.sqrt(np.einsum("ij,ij->i", x, x))
            index = SubstringIndex(codes(x, centre, projection))
            y = np.array(asked["embedding"].tolist(), dtype=np.float64)
            for query_id, q, code in zip(asked["vec_id"], y, codes(y, centre, projection)):
                near = index.within(code, radius)
                if len(near) <= k:
                    near = np.arange(len(ids))
                near = near[ids[near] != query_id]
                score = np.einsum("ij,j->i", x[near], q) / (length[near] * np.sqrt(np.einsum("i,i->", q, q)))
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def every(n: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1))).alias(name)

    def block(n: int, name: str):
        return F.pmod(F.xxhash64("vec_id"), F.lit(int(n))).cast("int").alias(name)

    rows = usable.select("vec_id", "embedding", block(row_blocks, "r"), every(query_blocks, "q"))
    asked = usable.where("asks").select("vec_id", "embedding", every(row_blocks, "r"), block(query_blocks, "q"))
    found = rows.groupBy("r", "q").cogroup(asked.groupBy("r", "q")).applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(table(spark, sf_dir, "embeddings"), "vec_id % 50 = 0", k=5)
