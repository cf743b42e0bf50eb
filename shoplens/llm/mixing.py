"""Mixing documents so that each domain gets its share of the tokens.

A document rarely belongs to one domain for certain. Classifiers trained on labelled documents (toxic or not,
then poor or good) give each one a probability per domain, and a rate per document (how often it goes into the
mix) is fitted so that the expected tokens of every domain meet its target: least squares over non-negative
rates by projected gradient steps. The gradient of a document depends on its probabilities and on one residual
per domain, so each step is a single aggregation over the scored documents and only a few sums reach the driver.

Defined results: a NULL or empty text has no tokens and still gets a rate; labels without a document, or
with NULLs, are ignored; with labels of fewer than two domains, or labelled documents that have no words in
common, every document gets the labels' shares; an empty table gives an empty result; repeated rows count as often as they occur.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import stage, table, without

DOMAINS = ("good", "poor", "toxic")
#: Share of the mix's tokens that each domain should hold.
TARGETS = {"good": 0.96, "poor": 0.03, "toxic": 0.01}
#: Labelled documents that the classifier is trained on, at most.
MOST_LABELLED = 12_000
#: A word tells documents apart if at least so many labelled ones hold it.
LEAST_DOCS = 3
BREAKS = r"[\x20\x09-\x0D.,]+"
#: Gradient steps, at most, and how many of them may bring nothing.
STEPS = 30
PATIENCE = 3
CLOSE = 1e-3


def domain(quality: Column, toxic: Column) -> Column:
    """The position in ``DOMAINS`` that a label stands for."""
    return F.when(toxic == 1, 2).when(quality == 0, 1).when((quality == 1) & (toxic == 0), 0).cast("double")


def _words(docs: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce("text", F.lit("")))
    return docs.withColumn("_words", F.array_remove(F.split(text, BREAKS), ""))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, tokens, p): the words of each document and its probability for each of ``DOMAINS``."""
    labelled = labels.select("doc_id", domain(F.col("quality"), F.col("toxic")).alias("label")).dropna()
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    train = stage(_words(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("label", "_words"), "labelled")
    seen = {int(r.label): r["count"] for r in train.groupBy("label").count().collect()}
    words = _words(docs.select("doc_id", "text"))
    tokens = F.size("_words").cast("long").alias("tokens")
    held = train.select(F.explode(F.array_distinct("_words")).alias("word")).groupBy("word").count().where(F.col("count") >= LEAST_DOCS)
    if len(seen) < 2 or held.isEmpty():
        shares = [seen.get(k, 0) / sum(seen.values()) if seen else 1 / len(DOMAINS) for k in range(len(DOMAINS))]
        return words.select("doc_id", tokens, F.array(*map(F.lit, shares)).alias("p"))
    # the sample bounds the vocabulary, which stays inside the JVM
    vectors = CountVectorizer(inputCol="_words", outputCol="features", minDF=LEAST_DOCS, vocabSize=(1 << 31) - 1, binary=True).fit(train)
    marked = stage(vectors.transform(train).select("label", "features"), "features")
    toxic = _learned(marked.select((F.col("label") == 2).cast("double").alias("label"), "features"), "toxic")
    poor = _learned(marked.where("label < 2"), "poor")
    t, q = (F.coalesce(F.get(vector_to_array(name), F.lit(1)), F.lit(0.0)) for name in ("toxic", "poor"))
    scored = poor.transform(toxic.transform(vectors.transform(words)))
    return scored.select("doc_id", tokens, F.array((1 - t) * (1 - q), (1 - t) * q, t).alias("p"))


def _learned(rows: DataFrame, name: str) -> LogisticRegressionModel:
    """What tells the two labels of ``rows`` apart; it adds the chances of both as column ``name``.

    The L1 penalty leaves the few words that mark a domain, where L2 would learn the labelled texts by heart. The
    sample is bounded, so one task can hold it, and the driver gets one gradient a step instead of one per task.
    """
    return LogisticRegression(family="binomial", regParam=2e-4, elasticNetParam=1.0, maxIter=50, standardization=False,
                              probabilityCol=name, rawPredictionCol=f"{name}_margin", predictionCol=f"{name}_label").fit(rows.coalesce(1))


def _likeliest() -> Column:
    """The position in ``DOMAINS`` of a document's most likely domain; the first of equally likely ones."""
    return F.array_position("p", F.array_max("p")) - 1


def _rate(steps: list[np.ndarray], share: np.ndarray, keep: float | None, most: float) -> Column:
    """The rate of a document after ``steps``: each moves it along its probabilities and back into its bounds."""
    least = F.lit(0.0) if keep is None else F.when((_likeliest() == 0) & (F.get("p", F.lit(0)) >= keep), 1.0).otherwise(0.0)
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps]) if steps else F.expr("cast(array() as array<array<double>>)")

    def move(rate: Column, s: Column) -> Column:
        change = sum((F.get(s, F.lit(k)) * F.get("p", F.lit(k)) for k in range(len(DOMAINS))), F.lit(0.0))
        return F.least(F.greatest(rate + change, least), F.lit(float(most)))

    unwanted = [k for k in range(len(DOMAINS)) if share[k] == 0]
    return F.when(_likeliest().isin(unwanted), 0.0).otherwise(F.aggregate(moves, F.lit(1.0), move))


def fit_rates(scored: DataFrame, targets: dict[str, float], keep: float | None = None, most: float = 4.0) -> DataFrame:
    """``scored`` with ``rate``: expected tokens by domain meet ``targets``, as far as the bounds allow.

    The mix is as large as the first domain's tokens permit at a rate of 1. No rate is negative or exceeds ``most``.
    With ``keep``, documents of that domain (their most likely one, with at least that probability) never fall
    below 1, even if the targets are then missed.
    Documents of a domain with a target of 0 get a rate of 0; what other documents might hold of it has no say.
    """
    size = len(DOMAINS)
    p = [F.get("p", F.lit(k)) for k in range(size)]
    share = np.array([targets[d] for d in DOMAINS])

    def mix(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens per domain, and how they follow the rates that the last step left free to move on."""
        free = (F.col("rate") > 0) & (F.col("rate") < most) if steps else F.lit(True)
        rated = scored.select("p", "tokens", _rate(steps, share, keep, most).alias("rate"))
        sums = [F.sum(F.col("rate") * F.col("tokens") * x) for x in p] + [F.sum(F.when(free, F.col("tokens") * a * b)) for a in p for b in p]
        found = np.array([x or 0.0 for x in rated.agg(*sums).first()])
        return found[:size] * (share > 0), found[size:].reshape(size, size)

    now, follow = mix([])
    wanted = share / share.sum() * now[0] / (share[0] / share.sum())
    steps: list[np.ndarray] = []
    best, fitted = np.abs(wanted - now).sum(), 0
    while len(steps) < STEPS and best > CLOSE * wanted.sum():
        # steps are scaled by the curvature, so that small domains move as fast as large ones
        steps.append(np.linalg.pinv(follow + 1e-9 * max(np.trace(follow), 1.0) * np.eye(size)) @ (wanted - now))
        now, follow = mix(steps)
        if (off := np.abs(wanted - now).sum()) < (1 - 1e-3) * best:
            best, fitted = off, len(steps)
        elif len(steps) - fitted == PATIENCE:
            break  # the bounds allow no better mix
    steps = steps[:fitted]
    return scored.withColumn("rate", _rate(steps, share, keep, most))


def drop_surplus(docs: DataFrame, labels: DataFrame, targets: dict[str, float], keep: float = 0.0) -> DataFrame:
    """``docs`` thinned out to the target shares: no document is repeated, and those of the first domain all stay."""
    fitted = fit_rates(stage(score(docs, labels), "scored"), targets, keep, most=1.0)
    return without(docs, fitted.where(copies(F.col("rate"), F.col("doc_id")) == 0).select("doc_id"))


def copies(rate: Column, key: Column) -> Column:
    """Whole copies for a rate: its fraction decides by a hash of ``key``, so a repeated run gives the same mix."""
    draw = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Domain probabilities of every document and how often it goes into a mix with the target shares."""
    scored = stage(score(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")), "scored")
    return fit_rates(scored, TARGETS).select(
        "doc_id", "tokens", *[F.get("p", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(DOMAINS)], "rate",
        copies(F.col("rate"), F.col("doc_id")).alias("copies"))
