"""Ranked lexical search: the documents that best match each of a set of query texts, with exact scores.

A document scores by the query terms it holds: rare terms weigh more, repeats add less and less, and long documents
count their terms for less. All scores are whole numbers, so a cluster of any size gives the same ranking.

1. Every document is reduced to the query terms it holds, with their counts. That index is written once; the
   number of documents, their length and how many hold each term are summed from it.
2. Each task inverts its part of the index into a list of documents per term and answers every query on it. The
   short lists of a query are summed up, which gives one list whose largest sum is known. This list and the long
   ones are then walked through together in the order of documents. Lists that can't lift a document to the
   lowest score still wanted propose no documents; they are only looked up for those that others propose.
3. The best of all parts are ranked. A part returns no more rows than asked for, however many documents tie.

Queries are taken in blocks of bounded size, so that their terms fit every task.

Defined results: a NULL text has no terms; repeated rows are documents (or queries) of their own, texts under one
item_id are one query; equal scores rank by doc_id, NULL last; a query without matches has no rows; other columns
are ignored; empty tables give an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.staging import stage, table

#: ASCII letters and digits and all other characters make terms; what else ASCII has separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of query texts that are searched for at once.
QUERY_BYTES = 32 << 20
#: Index entries that a task holds at once, and documents it walks through between looks at the lowest score wanted.
BLOCK = 1 << 21
STRIDE = 4096
#: Lists are short as long as all of them together have at most one entry per so many documents.
SHORT = 8


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def build_index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of ``docs``: all terms of a document, and those in ``numbers`` with their repeats."""
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n long, terms array<int>, counts array<int>")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                held = Counter(map(numbers.get, words))
                held.pop(None, None)
                sizes.append(len(words))
                found.append(list(held))
                counts.append(list(held.values()))
            columns = [batch["doc_id"], *(pa.array(x, f.type) for x, f in zip((sizes, found, counts), list(arrow)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


class Lists:
    """A part of the index, turned over: for every term the documents that hold it and what it adds to their score."""

    def __init__(self, part: pa.Table, weights: np.ndarray, n_docs: int, all_terms: int):
        self.size = len(part)
        entries = part["terms"].combine_chunks()
        found, counts = entries.flatten().to_numpy(), part["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(self.size), pc.list_value_length(entries).to_numpy())
        lengths = 50 + 50 * part["n"].to_numpy() * n_docs // max(all_terms, 1)
        order = np.argsort(found, kind="stable")
        self.docs = docs[order]
        self.gains = (weights[found] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths[docs])))[order]
        self.ends = np.searchsorted(found[order], np.arange(len(weights) + 1))

    def of(self, query: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(documents, gains) for each term of ``query`` that occurs here."""
        spans = [slice(self.ends[t], self.ends[t + 1]) for t in query.tolist()]
        return [(self.docs[s], self.gains[s]) for s in spans if s.start < s.stop]


def summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list with the total gain of each document."""
    docs, gains = (np.concatenate(x) for x in zip(*lists))
    order = np.argsort(docs, kind="stable")
    starts = np.flatnonzero(np.diff(docs[order], prepend=-1))
    return docs[order][starts], np.add.reduceat(gains[order], starts)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents (below ``size``) whose score is among the ``k`` best so far, their scores, and the new best scores.

    ``top``: the best scores found elsewhere, rising. Documents that tie with the last place are all returned.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    short = max(1, int(np.searchsorted(np.cumsum([len(d) for d, _ in lists]), size // SHORT, "right")))
    walked = sorted([summed(lists[:short]), *lists[short:]], key=lambda x: x[1].max())
    reach = np.cumsum([gains.max() for _, gains in walked])  # what a document can score in a list and all before it
    kept = []
    for low in range(0, size, STRIDE):
        least = top[0] if len(top) == k else 1
        first = int(np.searchsorted(reach, least))
        if first == len(walked):
            break
        found = np.unique(np.concatenate([d[slice(*np.searchsorted(d, (low, low + STRIDE)))] for d, _ in walked[first:]]))
        scores = np.zeros(len(found), dtype=np.int64)
        for at in range(len(walked) - 1, -1, -1):
            docs, gains = walked[at]
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores += np.where(docs[place] == found, gains[place], 0)
            may = scores + (reach[at - 1] if at else 0) >= least
            found, scores = found[may], scores[may]
        kept.append((found, scores))
        top = np.sort(np.concatenate([top, scores]))[-k:]
    found, scores = (np.concatenate(x) for x in zip(*kept)) if kept else (np.zeros(0, np.int64),) * 2
    last = scores >= (top[0] if len(top) == k else 1)
    return found[last], scores[last], top


def _search(docs: DataFrame, items: list[Row], item_type: StructType, k: int) -> DataFrame:
    """The ``k`` best documents, or a few more, of each part of ``docs`` for each of ``items`` (item_id, text)."""
    by_item: dict = {}
    for item in items:
        by_item.setdefault(item.item_id, set()).update(terms(item.text))
    numbers = {t: i for i, t in enumerate(sorted(set().union(*by_item.values())))}
    queries = [(item, np.array(sorted(numbers[t] for t in own))) for item, own in by_item.items() if own]
    index = stage(build_index(docs, numbers), "index")
    n_docs, all_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))], dtype=np.int64)
    schema = StructType([*item_type, docs.schema["doc_id"], *StructType.fromDDL("score long")])
    arrow = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, entries = [], 0
        for batch in batches:
            waiting.append(batch)
            entries += len(batch["terms"].flatten())
            if entries >= BLOCK:
                yield pa.Table.from_batches(waiting)
                waiting, entries = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [np.zeros(0, np.int64)] * len(queries)
        for part in blocks(batches):
            lists, ids = Lists(part, weights, n_docs, all_terms), part["doc_id"].combine_chunks()
            by_id = pc.rank(ids, null_placement="at_end", tiebreaker="first").to_numpy()
            for q, (item, query) in enumerate(queries):
                if own := lists.of(query):
                    found, scores, tops[q] = best_documents(own, lists.size, tops[q], k)
                    chosen = np.lexsort((by_id[found], -scores))[:k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(chosen), arrow.field(0).type), ids.take(pa.array(found[chosen])), pa.array(scores[chosen])], schema=arrow)

    return index.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` (doc_id, text) that best match each of ``items`` (item_id, text)."""
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    item_type = StructType([items.schema["item_id"]])
    found = reduce(DataFrame.unionAll, [_search(docs, items.where(block == b).select("item_id", "text").collect(), item_type, k) for b in range(blocks)])
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def matching_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark text, which shows where benchmark material has leaked into the corpus."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=50)
