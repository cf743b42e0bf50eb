"""Packing documents into fixed-length token sequences, in order, with little padding.

The documents of a partition form one token stream. Windows of at most ``size`` tokens are cut from it by
dynamic programming over allowed cut points: the cost of a window is its padding plus a penalty for the
kind of cut at its end (none at a document's end, small at a sentence's end, larger inside a sentence). The
best previous cut lies in a sliding range, so a monotone queue finds it in constant time. A window whose
length is a power of two needs no padding and is a transition of its own.

No shuffle is needed and memory is bounded by one block of tokens plus the longest document. Sequences are
numbered by partition, so a task that runs again produces the same ids.

Defined results: a NULL or empty text is one end-of-text token; repeated rows are packed as often as they
occur; an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import table

SIZE = 4096
SENTENCE_CUT = 4
INNER_CUT = 32
PER_SEQUENCE = 8
#: Cut points lie at least this many tokens apart (ends of documents always count).
SPACING = 48
BLOCK = 1 << 19
#: Separates words that are tokenized together.
MARK = "0"
#: Words whose ids a worker remembers, at about 200 bytes each.
CACHED_WORDS = 1_000_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def split_sentences(text: str) -> list[str]:
    """``text`` cut at line feeds and at the space behind a full stop, exclamation or question mark."""
    for mark in ".!?":
        text = text.replace(f"{mark} ", f"{mark}\n")
    return text.split("\n")


class WordTokens:
    """Token ids, as little-endian 32-bit bytes, of texts; words seen before are looked up.

    Valid for tokenizers that ignore case, whose tokens never span white space, and that make one token of a digit.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.plain, self.known = Tokenizer.from_file(path), Tokenizer.from_file(path), {"": b""}
        self.plain.normalizer = None  # it only puts ASCII letters in lower case
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def sentences(self, texts: Iterable[str]) -> list[list[bytes]]:
        """The ids of each sentence of each text; words that aren't known yet are tokenized all at once."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        split = [[sentence.split(" ") for sentence in split_sentences(text)] for text in texts]
        new = set(chain.from_iterable(chain.from_iterable(split))).difference(self.known)
        marked = [w for w in new if MARK in w]
        for k in range(0, len(marked), 20_000):
            part = marked[k:k + 20_000]
            self.known.update(zip(part, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        new.difference_update(marked)
        self._learn(self.plain, [w for w in new if w.isascii()], str.lower)
        self._learn(self.tokenizer, [w for w in new if not w.isascii()], str)
        look = self.known.__getitem__
        return [[b"".join(map(look, words)) for words in text] for text in split]

    def _learn(self, tokenizer, words: list[str], prepared: Callable[[str], str]) -> None:
        """Tokenize ``words`` as one text, which is faster than one by one, with a mark that none of them holds between them."""
        if not words:
            return
        ids = np.array(tokenizer.encode_batch_fast([prepared(f" {MARK} ".join(words))], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.append(4 * np.flatnonzero(ids == self.mark), 4 * len(ids)).tolist()
        data = ids.tobytes()
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *(e + 4 for e in ends)], ends)), strict=True))


@cache
def word_tokens(path: str) -> WordTokens:
    """The one ``WordTokens`` of this process: the tasks of an executor's worker share what it has learned."""
    return WordTokens(path)


def cut_points(sentences: Iterable[int], total: int) -> list[tuple[int, int]]:
    """Cut points (position, penalty) inside a document of ``total`` tokens: spaced sentence ends, and points inside long sentences."""
    points, last, at = [], 0, 0
    for n in sentences:
        at += n
        while at - last > 8 * SPACING:
            last += 4 * SPACING
            points.append((last, INNER_CUT))
        if at - last >= SPACING and at < total:
            points.append((at, SENTENCE_CUT))
            last = at
    return points


def choose_cuts(points: list[tuple[int, int]], size: int = SIZE) -> list[int]:
    """Window ends with the least padding plus penalties; ``points`` rise from above 0 and end with the stream.

    Neighbouring points must lie at most ``size`` apart.
    """
    at, cost, back = [0], [0], [-1]
    place = {0: 0}
    queue: deque[int] = deque([0])
    powers = [1 << k for k in range(8, size.bit_length() - 1)]
    for pos, penalty in points:
        while at[queue[0]] < pos - size:
            queue.popleft()
        i = queue[0]
        best = cost[i] + size - (pos - at[i])
        for p in powers:
            k = place.get(pos - p)
            if k is not None and cost[k] < best:
                best, i = cost[k], k
        n = len(at)
        at.append(pos)
        cost.append(best + penalty + PER_SEQUENCE)
        back.append(i)
        place[pos] = n
        value = cost[n] + pos
        while queue and cost[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(n)
    cuts, k = [], len(at) - 1
    while k > 0:
        cuts.append(at[k])
        k = back[k]
    return cuts[::-1]


def _rest(start: int, end: int, size: int) -> list[int]:
    """Cuts of the stream's last window: whole, or in powers of two where that costs less than its padding."""
    n = end - start
    if n & (n - 1) == 0 or size - n <= n.bit_count() * (INNER_CUT + PER_SEQUENCE):
        return [end]
    cuts = []
    while n:
        start += 1 << (n.bit_length() - 1)
        n -= 1 << (n.bit_length() - 1)
        cuts.append(start)
    return cuts


def pack_stream(docs: Iterable[tuple[int, bytes, list[tuple[int, int]]]], size: int = SIZE) -> Iterator[tuple]:
    """Pieces (doc_id, start, length, doc_tokens, sequence, offset, ids) of documents given as (doc_id, ids, cut points)."""
    held: deque[list] = deque()  # [doc_id, ids, tokens packed so far, its points]
    waiting, sequence = 0, 0

    def emit(length: int) -> Iterator[tuple]:
        offset = 0
        while offset < length:
            doc_id, ids, done, _ = held[0]
            total = len(ids) // 4
            n = min(total - done, length - offset)
            yield doc_id, done, n, total, sequence, offset, ids[4 * done:4 * (done + n)]
            offset += n
            held[0][2] += n
            if held[0][2] == total:
                held.popleft()

    def flush(last: bool) -> Iterator[tuple]:
        nonlocal waiting, sequence
        points, at = [], 0
        for _, ids, done, inner in held:
            points += [(at + p - done, c) for p, c in inner if p > done]
            at += len(ids) // 4 - done
            points.append((at, 0))
        cuts = choose_cuts(points, size) if points else []
        if cuts:
            before = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = _rest(before, cuts[-1], size) if last else []
        start = 0
        for end in cuts:
            yield from emit(end - start)
            sequence += 1
            start = end
        waiting -= start

    for doc_id, ids, inner in docs:
        held.append([doc_id, ids, 0, inner])
        waiting += len(ids) // 4
        if waiting >= BLOCK:
            yield from flush(False)
    yield from flush(True)


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = SIZE) -> DataFrame:
    """Pack ``docs`` (doc_id, text) with the tokenizer file ``tokenizer``, which every executor must have.

    Returns one row per piece with its token ids; a sequence is its pieces by offset.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(tokenizer)
        first = TaskContext.get().partitionId() << 40

        def tokenized():
            for batch in batches:
                texts = batch["text"].fillna("").tolist()
                for k in range(0, len(texts), 500):
                    part = texts[k:k + 500]
                    for doc_id, found in zip(batch["doc_id"].iloc[k:k + 500], words.sentences(part)):
                        ids = b"".join(found) + end
                        yield doc_id, ids, cut_points((len(s) // 4 for s in found), len(ids) // 4)

        rows = []
        names = [c.split()[0] for c in PIECES.split(", ")]
        for row in pack_stream(tokenized(), size):
            rows.append((*row[:4], first + row[4], *row[5:]))
            if len(rows) == 2000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    # ids go as text: pandas would round large ones beside a NULL
    packed = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, PIECES.replace("doc_id long", "doc_id string"))
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens: where each piece of it lies, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, sf_dir, "documents"), path, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
