"""Removal of long passages that occur more than once, byte for byte.

A byte goes if a 200-byte string over it also starts elsewhere in the corpus. Sorting every suffix would
do; here only suffixes that can have a twin are sorted:

1. Each 200-byte string is represented by its least 48-byte piece in hash order. Equal strings have equal
   pieces, and neighbouring strings mostly share theirs. A string also holds the 76 bytes before its piece or
   the 76 behind it; these widen the piece, so that a common line in different contexts makes many small
   groups. Strings whose wide piece occurs once in the corpus are unique.
2. For the rest, the stretch of text around each piece is sent to the task of that piece. Equal stretches
   are counted, not repeated, so thousands of copies weigh as much as two.
3. There the suffixes are sorted. Prefix polynomial hashes compare two suffixes: a binary search over the
   length finds their common extension, and the bytes behind it their order. Suffixes that agree on 200
   bytes are compared byte by byte before they count as equal.
4. Where a long passage stands in so many contexts that its stretches would crowd one task, their 200-byte
   strings are counted one by one instead, spread by their own hashes.

Defined results: a NULL or empty text has no bytes; texts under 200 bytes are kept; a repeated row is a
copy like any other; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import broadcast_if_few, stage, table

LENGTH = 200
PIECE = 48
SIDE = (LENGTH - PIECE) // 2
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Suffixes that are sorted together, about.
TOGETHER = 1 << 20
#: Different stretches around one piece that a single task sorts; the strings of more are counted.
MOST_TOGETHER = 20_000
#: Ids of so many documents with repeats are broadcast to find their texts (8 bytes each); more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0..n, modulo 2**64."""
    out = np.full(n + 1, BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``: equal strings have equal hashes wherever they start."""

    def __init__(self, data: np.ndarray):
        self.up = powers(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:-1], out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` bytes from ``a`` and from ``b`` hash alike (a before b, element by element)."""
        left = (self.sums[a + n] - self.sums[a]) * self.up[b - a]
        return left == self.sums[b + n] - self.sums[b]

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``most``, by binary search."""
        a, b = np.minimum(a, b), np.maximum(a, b)
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), most, dtype=np.int64)
        for _ in range(int(most).bit_length()):
            mid = (low + high + 1) >> 1
            fits = self.same(a, b, mid)
            low, high = np.where(fits, mid, low), np.where(fits, high, mid - 1)
        return low


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which suffixes at ``starts`` share their first ``length`` bytes with another one.

    The suffixes are sorted: runs of a common prefix are split by the eight bytes behind that prefix, whose
    length comes from the hashes, until every run agrees on ``length`` bytes or is a single suffix.
    """
    found = np.zeros(len(starts), dtype=bool)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    hashes = PrefixHashes(data)
    order, run = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    depth = np.zeros(len(starts), dtype=np.int64)
    while len(order):
        key = np.ascontiguousarray(eight[starts[order] + depth]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((key, run))
        order, run, key = order[by], run[by], key[by]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (run[1:] != run[:-1]) | (key[1:] != key[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(order)))
        several = np.repeat(size > 1, size)
        order, size = order[several], size[size > 1]
        if not len(order):
            break
        first = np.cumsum(size) - size
        head = np.repeat(starts[order[first]], size)
        extent = np.minimum.reduceat(hashes.common(starts[order], head, length), first)
        whole = np.repeat(extent >= length, size)
        twins, heads = starts[order[whole]], head[whole]
        same = np.ones(len(twins), dtype=bool)
        for k in range(0, length, 8):  # the hashes only propose; the bytes decide
            at = min(k, length - 8)
            same &= (eight[twins + at] == eight[heads + at]).all(axis=1)
        if not same.all():
            raise ArithmeticError("two different strings share a polynomial hash; use another BASE")
        found[order[whole]] = True
        order, run, depth = order[~whole], np.repeat(np.arange(len(size)), size)[~whole], np.repeat(np.minimum(extent, length - 8), size)[~whole]
    return found


def pieces(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, last start, hash) for each run of 200-byte strings of ``data`` that share their wide piece."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return (np.zeros(0, dtype=np.int64),) * 3
    prefix = PrefixHashes(np.frombuffer(data, dtype=np.uint8))
    m = len(data) - PIECE + 1
    # shifted to a common power, so that equal pieces are equal numbers
    value = (prefix.sums[PIECE:] - prefix.sums[:-PIECE]) * _inverse_powers(m)
    value = (value ^ (value >> np.uint64(32))) * MIX
    value ^= value >> np.uint64(29)
    width = LENGTH - PIECE + 1
    rank = (value & ~np.uint64(0xFFFFFFFF)) | np.arange(m, dtype=np.uint64)
    blocks = np.full(-(-m // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:m] = rank
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.flatnonzero(np.diff(least)) + 1
    low, high = np.concatenate([[0], change]), np.concatenate([change - 1, [n - 1]])
    piece = least[low]
    last = piece - SIDE  # the last string with SIDE bytes before the piece
    before, behind = low <= last, high > last
    first = np.concatenate([piece[before] - SIDE, piece[behind]])
    wide = (prefix.sums[first + SIDE + PIECE] - prefix.sums[first]) * _inverse_powers(m)[first]
    wide[:before.sum()] ^= MIX  # the sides never meet
    wide = (wide ^ (wide >> np.uint64(32))) * MIX
    wide ^= wide >> np.uint64(29)
    return (np.concatenate([low[before], np.maximum(low, last + 1)[behind]]), np.concatenate([np.minimum(high, last)[before], high[behind]]),
            wide.view(np.int64))


_INVERSE = np.ones(1, dtype=np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    global _INVERSE
    if len(_INVERSE) < n:
        out = np.full(max(n, 1 << 17), pow(int(BASE), -1, 1 << 64), dtype=np.uint64)
        out[0] = 1
        _INVERSE = np.multiply.accumulate(out)
    return _INVERSE[:n]


def _as_bytes(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8") if isinstance(t, str) else b"" for t in texts]


def _piece_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [pieces(t) for t in _as_bytes(batch["text"])]
        if found:
            low, high, value = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(x[0]) for x in found]), "low": low, "high": high, "piece": value})


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, data, runs in zip(batch["doc_id"], _as_bytes(batch["text"]), batch["runs"]):
            if len(runs):
                yield pd.DataFrame([(doc_id, r["piece"], r["low"], data[r["low"]:r["high"] + LENGTH]) for r in runs],
                                   columns=["doc_id", "piece", "low", "stretch"])


def _repeated_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For stretches in order of their piece: runs of starts, inside the stretch, whose string occurs elsewhere."""

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows["stretch"].tolist()
        sizes = np.array([len(t) for t in texts])
        offsets = np.cumsum(sizes) - sizes
        count = sizes - LENGTH + 1
        starts = np.repeat(offsets - (np.cumsum(count) - count), count) + np.arange(count.sum())
        twice = equal_suffixes(np.frombuffer(b"".join(texts), dtype=np.uint8), starts)
        twice |= np.repeat(rows["n"].to_numpy() > 1, count)
        owner = np.repeat(np.arange(len(rows)), count)
        cuts = np.flatnonzero((twice[1:] != twice[:-1]) | (owner[1:] != owner[:-1])) + 1
        a, b = np.append(0, cuts), np.append(cuts, len(twice))
        a, b = a[twice[a]], b[twice[a]]
        k = owner[a]
        return pd.DataFrame({"k1": rows["k1"].to_numpy()[k], "piece": rows["piece"].to_numpy()[k], "from": starts[a] - offsets[k], "to": starts[b - 1] - offsets[k]})

    held, waiting = [], 0
    for batch in batches:
        held.append(batch)
        waiting += int(batch["stretch"].str.len().sum())
        if waiting > TOGETHER:
            rows = pd.concat(held, ignore_index=True)
            rest = rows["piece"] == rows["piece"].iloc[-1]  # its stretches may go on in the next batch
            if not rest.all():
                yield solve(rows[~rest].reset_index(drop=True))
                held, waiting = [rows[rest]], int(rows["stretch"][rest].str.len().sum())
    if held:
        rows = pd.concat(held, ignore_index=True)
        if len(rows):
            yield solve(rows)


def _counted_starts(alike: DataFrame) -> DataFrame:
    """What ``_repeated_starts`` finds, by counting every string of the stretches ``alike`` (piece, k1, n, stretch)."""
    each = alike.select("piece", "k1", "n", "stretch", F.explode(F.sequence(F.lit(0), F.length("stretch") - LENGTH)).alias("from"))
    string = F.substring("stretch", F.col("from") + 1, F.lit(LENGTH))
    each = each.select("piece", "k1", "n", "from", F.xxhash64(string).alias("h1"), F.hash(string).alias("h2"), string.alias("string"))
    twice = each.groupBy("piece", "h1", "h2").agg(F.sum("n").alias("n"), F.min("string").alias("a"), F.max("string").alias("b")).where("n > 1")
    twice = twice.where(F.when(F.col("a") == F.col("b"), True).otherwise(F.raise_error(F.lit("two different strings share their hashes")))).select("piece", "h1", "h2")
    return each.join(stage(twice, "repeated-strings"), ["piece", "h1", "h2"], "left_semi").select("k1", "piece", "from", F.col("from").alias("to"))


def _without(data: bytes, runs) -> tuple[bytes, int]:
    """``data`` without the strings that start in ``runs``, and the number of gaps."""
    kept, at, gaps = [], 0, 0
    end = -1
    for a, b in sorted((r["a"], r["b"]) for r in runs):
        if a > end:
            kept.append(data[at:a])
            gaps += 1
        end = max(end, b + LENGTH)
        at = end
    return b"".join(kept) + data[at:], gaps


def _among(docs: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` that have ``runs`` (doc_id, runs; staged) together with them, and those that have none.

    Only ids are broadcast: the runs of a document can be many.
    """
    ids = broadcast_if_few(runs.select("doc_id"), MOST_BROADCAST)
    return docs.join(ids, "doc_id", "left_semi").join(runs, "doc_id"), docs.join(ids, "doc_id", "left_anti")


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): for documents with repeated passages, the runs [a, b] of byte positions where repeated strings start."""
    body = docs.select("doc_id", "text")
    rows = stage(body.mapInPandas(_piece_rows, "doc_id long, low int, high int, piece long"), "pieces", "zstd")
    twice = rows.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece")
    twice = stage(twice, "repeated-pieces")  # the join can then split a common piece over several tasks
    runs = stage(rows.join(twice, "piece").groupBy("doc_id").agg(F.collect_set(F.struct("low", "high", "piece")).alias("runs")), "piece-runs")
    parts = _among(body, runs)[0].mapInPandas(_stretches, "doc_id long, piece long, low int, stretch binary")
    parts = stage(parts.withColumn("k1", F.xxhash64("stretch", F.length("stretch"))), "stretches", "zstd")
    alike = parts.groupBy("piece", "k1").agg(F.count("*").alias("n"), F.first("stretch").alias("stretch"))
    crowded = parts.select("piece", "k1").distinct().groupBy("piece").count().where(F.col("count") > MOST_TOGETHER)
    crowded = stage(crowded.select("piece"), "crowded")
    some = not crowded.isEmpty()
    crowded = broadcast_if_few(crowded, MOST_BROADCAST)
    few = alike.join(crowded, "piece", "left_anti") if some else alike
    found = few.repartition("piece").sortWithinPartitions("piece").mapInPandas(_repeated_starts, "k1 long, piece long, `from` int, `to` int")
    if some:
        found = found.unionByName(_counted_starts(alike.join(crowded, "piece", "left_semi")))
    placed = parts.select("doc_id", "piece", "k1", "low").join(found, ["piece", "k1"])
    return placed.groupBy("doc_id").agg(F.collect_set(F.struct((F.col("low") + F.col("from")).alias("a"), (F.col("low") + F.col("to")).alias("b"))).alias("runs"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): the bytes of each text that no repeated passage covers."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        return _remove_repeats(docs)
    # passages are found by id, so rows that share one, or have none, need another meanwhile
    numbered = stage(docs.select("text", F.col("doc_id").alias("own_id"), F.monotonically_increasing_id().alias("doc_id")), "numbered")
    return _remove_repeats(numbered).join(numbered.select("doc_id", "own_id"), "doc_id").select(F.col("own_id").alias("doc_id"), "n_bytes", "n_spans", "kept")


def _remove_repeats(docs: DataFrame) -> DataFrame:

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = _as_bytes(batch["text"])
            done = [_without(t, r) for t, r in zip(texts, batch["runs"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t) for t in texts], "n_spans": [g for _, g in done], "kept": [k for k, _ in done]})

    some, none = _among(docs.select("doc_id", "text"), stage(find_repeats(docs), "repeats"))
    whole = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return some.mapInPandas(cut, "doc_id long, n_bytes long, n_spans long, kept binary").unionByName(
        none.select("doc_id", F.length(whole).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_spans"), whole.alias("kept")))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages of 200 bytes and more leave of every document."""
    left = remove_repeats(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
