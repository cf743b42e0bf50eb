"""Token counts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a character; dynamic programming keeps
the best score up to there and how many pieces gave it. Of equally good splits the one whose last piece
starts first wins, as in the usual unigram tokenizers. Characters that no piece covers count one token per
UTF-8 byte. Pieces never cross a word's start, so words are counted one by one and remembered.

Defined results: a NULL or empty text has no tokens; repeated rows are counted one by one; other columns stay.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import table

START = "▁"
UNKNOWN = 10.0
CACHED_WORDS = 1_000_000


def load_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece file, without its control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=path)
    return {m.id_to_piece(i): m.get_score(i) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}


class PieceCounter:
    """Counts the tokens of texts under ``vocabulary``."""

    def __init__(self, vocabulary: dict[str, float]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.singles = {p for p in vocabulary if len(p) == 1}
        self.unknown = min(vocabulary.values()) - UNKNOWN
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of the best split of ``word``."""
        n = len(word)
        best, count = [0.0] + [float("-inf")] * n, [0] * (n + 1)
        done = 0
        for end, (length, score) in self.pieces.iter(word):  # by end, longest piece first
            while done < end:
                self._single(word, done, best, count)
                done += 1
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[end + 1 - length] + 1
        while done < n:
            self._single(word, done, best, count)
            done += 1
        return count[n]

    def _single(self, word: str, at: int, best: list[float], count: list[int]) -> None:
        """Close the position behind character ``at``: if that is no piece itself, it may stand alone as bytes."""
        if word[at] not in self.singles and best[at] + self.unknown > best[at + 1]:
            best[at + 1], count[at + 1] = best[at] + self.unknown, count[at] + len(word[at].encode("utf-8", "replace"))

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, total = self.known, 0
        for w in text.replace(START, " ").removeprefix(" ").split(" "):
            n = known.get(w)
            if n is None:
                n = known[w] = self.word(START + w)
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with ``n_tokens`` of its text; every executor must have ``vocabulary_file``."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(load_vocabulary(vocabulary_file))
        for texts in batches:
            yield texts.map(counter.text).astype("int64")

    return docs.withColumn("n_tokens", F.pandas_udf(run, "long")("text"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the public 32k piece vocabulary, by unigram scores."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, sf_dir, "documents").select("doc_id", "text"), path).select("doc_id", "n_tokens")
