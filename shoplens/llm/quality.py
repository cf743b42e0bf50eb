"""Quality rules with thresholds learned per language and source.

Fixed cut-offs misjudge sources that simply look different (code-like pages, tables, another language).
Here each signal's limits come from quantile sketches: one sketch per (language, source), merged into
one per language and one over everything for groups that are too small to speak for themselves. A
document is rejected where a signal lies far outside the middle half of its own group.

Everything is built-in Spark SQL; the sketches are partially aggregated before the shuffle, so a source
holding most of the rows costs no more than any other.

Defined results: a NULL or wordless text has zero counts and fails the base rules; NULL languages and
sources form groups of their own; repeated rows are judged one by one; extra columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import stage, table, without

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Per signal, the least half-width taken for the middle half of a group: a group whose documents are all
#: alike must not reject one for its first symbol.
LEAST_SPREAD = {"symbol_share": 0.02, "repeat_share": 0.02, "dup_line_share": 0.02, "word_length": 1.2}
#: Most documents repeat nothing, so the middle half says little about these signals. At least half the way from
#: the median of all documents to their 99th percentile is taken instead.
RARE = ("repeat_share", "dup_line_share")
REACH = 3.0
LEAST_DOCS = 200


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Repeated windows are found inside the row: each five-word window becomes one number whose low bits
    hold its position, the numbers are sorted, and equal neighbours are compared word by word.
    """
    others = [F.col(c) for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    step = docs.select(*others, body.alias("_t"), F.array_remove(F.split(body, SPACES), "").alias("_w"), lines.alias("_l"))
    step = step.select(
        *others,
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        (F.length("_t") - F.length(F.translate("_t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    low = F.expr("shiftleft(1L, cast(ceil(log2(greatest(n_words, 1L) + 1)) as int)) - 1")
    step = step.select(*others, *counts, "_h", low.alias("_m"))
    window = F.expr(
        "transform(slice(_h, 1, greatest(size(_h) - 4, 0)), (x, i) -> "
        "(xxhash64(x, get(_h, i + 1), get(_h, i + 2), get(_h, i + 3), get(_h, i + 4)) & ~_m) | i)")
    step = step.select(*others, *counts, "_h", "_m", F.sort_array(window).alias("_s"))

    def same(k: str) -> str:
        other = f"get(_s, {k})"
        return (f"coalesce((x & ~_m) = ({other} & ~_m) and get(_h, cast(x & _m as int)) = get(_h, cast({other} & _m as int))"
                f" and get(_h, cast(x & _m as int) + 4) = get(_h, cast({other} & _m as int) + 4), false)")

    found = F.expr(f"sort_array(filter(transform(_s, (x, k) -> if({same('k - 1')} or {same('k + 1')}, x & _m, -1L)), p -> p >= 0))")
    step = step.select(*others, *counts, found.alias("_p"))
    covered = F.expr(f"aggregate(transform(_p, (p, k) -> coalesce(least({WINDOW}L, get(_p, k + 1) - p), {WINDOW}L)), 0L, (a, x) -> a + x)")
    return step.select(*others, *counts, covered.alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _signals() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": 10 * F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
    }


def thresholds(counted: DataFrame) -> DataFrame:
    """One row per (lang, source): lower and upper limit of each signal.

    Documents that fail the base rules don't shape the limits. A group of fewer than ``LEAST_DOCS``
    documents takes those of its language, and a small language those of everything.
    """
    names = list(LEAST_SPREAD)
    usable = counted.where(~base_failed()).select("lang", "source", *[c.cast("double").alias(n) for n, c in _signals().items()])
    own = usable.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(n).alias(n) for n in names])
    own = stage(own, "quality-sketches")
    by_lang = own.groupBy("lang").agg(*[F.kll_merge_agg_double(n).alias(f"{n}_lang") for n in names])
    overall = own.agg(*[F.kll_merge_agg_double(n).alias(f"{n}_all") for n in names])
    sketches = own.withColumnRenamed("lang", "_lang").join(
        by_lang, F.col("_lang").eqNullSafe(F.col("lang")), "left").drop("lang").withColumnRenamed("_lang", "lang")
    sketches = sketches.crossJoin(F.broadcast(overall))  # one row
    limits = []
    for n in names:
        pick = (F.when(F.kll_sketch_get_n_double(n) >= LEAST_DOCS, F.col(n))
                .when(F.kll_sketch_get_n_double(f"{n}_lang") >= LEAST_DOCS, F.col(f"{n}_lang")).otherwise(F.col(f"{n}_all")))
        q1, q3 = (F.kll_sketch_get_quantile_double(pick, F.lit(q)) for q in (0.25, 0.75))
        least = F.lit(LEAST_SPREAD[n])
        if n in RARE:
            middle, top = (F.kll_sketch_get_quantile_double(f"{n}_all", F.lit(q)) for q in (0.5, 0.99))
            least = F.greatest(least, (top - middle) / 2)
        reach = REACH * F.greatest(q3 - q1, least)
        limits += [(q1 - reach).alias(f"{n}_low"), (q3 + reach).alias(f"{n}_high")]
    return sketches.select("lang", "source", *limits)


def judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with base_failed and kept. A group without limits (all of it failed) is judged by the base rules."""
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for n, value in _signals().items():
        usual &= F.coalesce(value.between(F.col(f"{n}_low"), F.col(f"{n}_high")), F.lit(True))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & usual).drop(*limits.columns)


def judged(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source)."""
    counted = stage(text_counts(docs.select("doc_id", "text", "lang", "source")), "quality-counts")
    return judge(counted, thresholds(counted))


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    return without(docs, judged(docs).where("not kept").select("doc_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and repetition counts of every document with the verdict of the quality rules."""
    return judged(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source")
