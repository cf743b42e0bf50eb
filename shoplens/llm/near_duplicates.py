"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their shingle sets overlap by at least ``percent`` of their union. A pair that
similar must share tokens among the first few of each set in any common order, so only prefixes are
compared. The order is by rarity, and prefixes adapt: a document whose prefix tokens would bring many
candidates gets a longer prefix, and in turn a pair must share more prefix tokens before it is verified.

The order of work keeps it linear in the input for most texts:

1. Documents with equal sets collapse to the one with the smallest id.
2. A first pass compares prefixes in hash order, which needs no counts; a document that shares too few of
   these tokens with any other can't have a partner and leaves.
3. The full sets of the rest are counted, which gives the rarity order and the adaptive prefixes.
4. Large families are linked through pivots (per token, the document with the fewest tokens of its own),
   so a family of copies costs a pair per copy, not one per pair of copies. Pairs in one component need no
   check any more; what is left across components is joined in full, so that no link is lost.

Defined results: a text of fewer words than a shingle is one shingle; a NULL or wordless text has none and
links with nothing; repeated rows collapse; other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.quality import SPACES
from shoplens.llm.staging import broadcast_if_few, stage, table, without

#: Ids of so many documents are broadcast to pick their texts (8 bytes each); more are joined by a shuffle.
MOST_BROADCAST = 1_000_000
#: Pairs across components that are joined at once, as a multiple of the prefix tokens; above it another pivot round goes first.
FEW_PAIRS = 0.2
MOST_ROUNDS = 6


def shingles(text: Column, width: int) -> Column:
    """The sorted distinct hashes of the ``width``-word shingles of ``text``, A-Z in lower case."""
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), SPACES), "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def sets(h: Column) -> Column:
        rolled = F.transform(F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))),
                             lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))
        return F.when(F.size(h) >= width, F.array_distinct(rolled)).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(rolled)

    # the one-element array makes the hashes a value that is computed once
    return F.sort_array(F.element_at(F.transform(F.array(hashed), sets), 1))


def _needed(n: str, percent: int) -> str:
    """Tokens that a set of size ``n`` shares with any partner, at least."""
    return f"cast(ceil({percent} * {n} / 100) as int)"


def _possible_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Ids of the documents that may have a partner, from prefixes in hash order. ``sets``: doc_id, n, head."""
    tokens = sets.select("doc_id", "n", F.explode("head").alias("h"))
    common = tokens.groupBy("h").agg(F.count("*").alias("df")).where("df > 1").select("h")
    least = f"greatest(1, cast(ceil(0.05 * {_needed('n', percent)}) as int))"
    return tokens.join(common, "h").groupBy("doc_id", "n").agg(F.count("*").alias("shared")).where(f"shared >= {least}").select("doc_id")


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """Adaptive prefixes: doc_id, n, h and its place in the order, own (tokens no other document has), need (tokens a pair must share)."""
    tokens = sets.select("doc_id", "n", F.explode("shingles").alias("h"))
    common = tokens.groupBy("h").agg(F.count("*").alias("df")).where("df > 1")
    per_doc = tokens.join(common, "h").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("shared"))
    per_doc = per_doc.where(f"size(shared) >= {_needed('n', percent)}")  # bounded by the document's own length
    per_doc = per_doc.withColumn("own", F.expr("n - size(shared)")).withColumn("room", F.expr(f"n - {_needed('n', percent)} + 1 - own"))
    cost = F.expr("aggregate(slice(shared, 1, greatest(room, 0)), 0D, (a, x) -> a + x.df)")
    # never more than a pair must have in common, which matters for short texts
    per_doc = per_doc.withColumn("need", F.least(1 + F.floor(F.log2(1 + cost / 65536)).cast("int"), F.expr(_needed("n", percent))))
    longer = F.expr("slice(shared, 1, greatest(room + need - 1, 0))")
    placed = per_doc.select("doc_id", "n", "own", "need", F.posexplode(longer).alias("at", "k"))
    return placed.select("doc_id", "n", "own", "need", F.col("k.h").alias("h"), (F.col("own") + F.col("at") + 1).alias("place"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose sets overlap enough."""
    a = sets.select(F.col("doc_id").alias("u"), F.col("n").alias("nu"), F.col("shingles").alias("su"))
    b = sets.select(F.col("doc_id").alias("v"), F.col("n").alias("nv"), F.col("shingles").alias("sv"))
    both = F.size(F.array_intersect("su", "sv"))
    return pairs.join(a, "u").join(b, "v").where(100 * both >= percent * (F.col("nu") + F.col("nv") - both)).select("u", "v")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the documents that link with another one. ``sets``: doc_id, n, shingles."""
    keys = stage(_keys(sets, percent), "prefixes")
    size = keys.count()
    near = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    edges, labelled, left = None, keys.withColumn("component", F.col("doc_id")), None
    for k in range(MOST_ROUNDS + 1):
        per_token = labelled.groupBy("h", "component").agg(F.count("*").alias("c")).groupBy("h").agg(
            F.sum("c").alias("all"), F.sum(F.expr("c * c")).alias("inside")).where("all * all > inside")
        before, left = left, per_token.agg(F.coalesce(F.sum(F.expr("(all * all - inside) / 2")), F.lit(0))).first()[0]
        open_keys = labelled.join(per_token.select("h"), "h")
        if k == MOST_ROUNDS or left <= FEW_PAIRS * size or before is not None and left > 0.8 * before:
            break
        # a later round takes other pivots, by a hash that changes with the round
        order = F.struct("own", "doc_id") if k == 0 else F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id")
        pivots = open_keys.groupBy("h").agg(F.min_by(F.struct("doc_id", "n", "component"), order).alias("p")).select(
            "h", F.col("p.doc_id").alias("v"), F.col("p.n").alias("m"), F.col("p.component").alias("other"))
        pairs = open_keys.join(pivots, "h").where(f"component != other and {near}").select(F.col("doc_id").alias("u"), "v").distinct()
        found = _verified(pairs, sets, percent)
        edges = stage(found if edges is None else edges.union(found), "links")
        found = components(edges).withColumnsRenamed({"node": "doc_id", "component": "c"})
        labelled = keys.join(found, "doc_id", "left").withColumn("component", F.coalesce("c", "doc_id")).drop("c")
    # the sizes of a pair fix its overlap, and with it how late its first common tokens can come in either set
    a = open_keys.select("h", F.col("doc_id").alias("u"), "n", F.expr("n - place").alias("behind_u"), F.col("need").alias("need_u"), F.col("component").alias("cu"))
    b = open_keys.select("h", F.col("doc_id").alias("v"), F.col("n").alias("m"), F.expr("n - place").alias("behind_v"), F.col("need").alias("need_v"), F.col("component").alias("cv"))
    overlap = f"ceil({percent} * (n + m) / {100 + percent})"
    early = f"least(behind_u, behind_v) >= {overlap} - least(need_u, need_v)"
    pairs = a.alias("a").join(b.alias("b"), F.expr(f"a.h = b.h and cu < cv and {near} and {early}"))
    pairs = pairs.groupBy("u", "v", "need_u", "need_v").agg(F.count("*").alias("shared")).where("shared >= least(need_u, need_v)")
    found = _verified(pairs.select("u", "v"), sets, percent)
    return components(stage(found if edges is None else edges.union(found), "links"))


def near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs`` (doc_id, text): linked documents share the smallest id among them."""
    sets = docs.select("doc_id", shingles(F.col("text"), width).alias("s"))
    head = F.expr(f"slice(s, 1, size(s) - {_needed('size(s)', percent)} + greatest(1, cast(ceil(0.05 * size(s)) as int)))")
    heads = stage(sets.select("doc_id", F.size("s").alias("n"), F.xxhash64("s").alias("k1"), F.hash("s").alias("k2"), head.alias("head")), "heads")
    first = heads.where("n > 0").groupBy("n", "k1", "k2").agg(F.min("doc_id").alias("first"), F.min_by("head", "doc_id").alias("head"))
    first = stage(first, "distinct-sets")
    likely = stage(_possible_partners(first.withColumnRenamed("first", "doc_id"), percent), "likely")
    chosen = broadcast_if_few(likely, MOST_BROADCAST)
    full = docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    full = stage(full.select("doc_id", shingles(F.col("text"), width).alias("shingles")).withColumn("n", F.size("shingles")), "sets")
    named = _links(full, percent).withColumnRenamed("node", "first")
    return (heads.select("doc_id", "n", "k1", "k2").join(first.drop("head"), ["n", "k1", "k2"], "left").join(named, "first", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each family of near-copies, the one with the smallest id.

    A repeated row goes. Rows without an id stay, and so do different texts under one id, which can't be told apart.
    """
    found = stage(near_duplicates(docs, width, percent), "families")
    copies = found.where("component_id != doc_id").select("doc_id")
    repeated = stage(found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return without(docs, copies)
    texts = docs.join(repeated, "doc_id", "left_semi").select("doc_id", "text").distinct()
    unclear = texts.groupBy("doc_id").count().where("count > 1").select("doc_id")
    left = without(docs, copies.join(unclear, "doc_id", "left_anti"))
    return left.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(left.where("doc_id is null"))


def document_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Families of near-copies among all documents: four-word shingles, 85 % overlap."""
    return near_duplicates(table(spark, sf_dir, "documents"), width=4, percent=85)
