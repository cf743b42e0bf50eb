"""Near-duplicates by SimHash fingerprints: texts whose 64-bit fingerprints differ in few bits.

Each bit of a fingerprint is the majority vote of the hashes of the text's three-word shingles, so texts with
mostly equal wording get close fingerprints. To find all pairs within a radius without comparing pairs, every
distinct fingerprint is sent to each value within half the radius of it. Two fingerprints lie within the radius
exactly if some value receives both: one halfway between them. A value receives only fingerprints within half
the radius of itself, 65 at most for a radius of 2, so no group grows with the table.

Defined results: a text of fewer words than a shingle is one shingle; a NULL, empty or wordless text has the
fingerprint 0 and links like any other; repeated rows share a fingerprint; rows without an id link others but
never name a group; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplens.llm.components import components
from shoplens.llm.staging import stage, table

WIDTH = 3
RADIUS = 2
SEED = 42
#: Shingles of a text that are counted at once.
CHUNK = 1 << 16
LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


def simhash(text: str | None) -> int:
    """The fingerprint of ``text`` as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    ahead = [words[k:] for k in range(min(WIDTH, len(words)))] if len(words) >= WIDTH else [[w] for w in words]
    shingles, votes, n = map(b" ".join, zip(*ahead)), np.zeros(64, dtype=np.int64), max(len(words) - WIDTH + 1, 1)
    for k in range(0, n, CHUNK):
        size = min(CHUNK, n - k)
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for _, s in zip(range(size), shingles)), dtype="<u8", count=size)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([simhash(t) for t in batch], dtype="int64")


def ball(bits: int) -> list[int]:
    """What to flip in a fingerprint to get each value that differs in at most ``bits`` bits, as signed 64-bit masks."""
    masks = [sum(1 << b for b in chosen) for k in range(bits + 1) for chosen in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (u, v) that connect all fingerprints of ``prints`` (print, distinct) lying within ``radius`` bits of each other."""
    if radius % 2:
        raise ValueError("the radius must be even: each of two fingerprints goes half the way")
    sent = prints.select("print", F.explode(F.array(*map(F.lit, ball(radius // 2)))).alias("mask"))
    met = sent.select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    # everything that meets at a value is tied to the least fingerprint there
    met = met.select(F.min("print").over(Window.partitionBy("variant")).alias("u"), F.col("print").alias("v")).where("u != v")
    return met.distinct().where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= radius)


def similar_texts(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(doc_id, print, component_id) of ``docs`` (doc_id, text): linked documents share the smallest id among them."""
    heads = stage(docs.select("doc_id", fingerprint("text").alias("print")), "fingerprints")
    first = stage(heads.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    named = components(stage(links(first.select("print"), radius), "links")).withColumnRenamed("node", "print")
    grouped = first.join(named, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return heads.join(grouped.join(least, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal, and the group of near-duplicates it belongs to."""
    found = similar_texts(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
