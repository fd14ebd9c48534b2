"""Mix a corpus from its sources in set proportions.

Each source gives a set number of words, as nearly as whole documents allow, drawn without repeats until it is used up and then once
more from its start. Its documents lie in permuted blocks, so what is drawn is a run of blocks.
A splitting tree deals these blocks out among the output shards: at each node, the node's blocks
are split in two halves, and how many of each source's blocks go left follows the multivariate
hypergeometric distribution, as if all blocks had been shuffled. Inside a shard, documents are
ordered at random. No block is ever moved to find this out; only the counts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import set_aside, stored, table

SHARE = 1.5
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 2
#: Blocks of a source: at least so many, and one for each so many documents of the corpus.
BLOCKS, BLOCK_DOCUMENTS = 1024, 1 << 16
#: The tree has this many levels, and the mix 2 ** LEVELS shards.
LEVELS = 4
SEED = 17
#: Columns that give a mixed document's place.
ORDER = ("shard", "rank")

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: The number of marked items among those drawn, for a uniform u in [0, 1): the first pass sums the
#: weights of all outcomes, scaled by the largest so far, and the second stops where they exceed u.
_OUTCOMES = "sequence(greatest(0L, drawn + marked - pool), least(drawn, marked))"
_STEP = "IF(x = greatest(0L, drawn + marked - pool), 0D, s.w + ln((marked - x + 1D) * (drawn - x + 1D) / (x * (pool - marked - drawn + x))))"
HYPERGEOMETRIC = f"""
aggregate({_OUTCOMES},
  named_struct('w', 0D, 'all', aggregate({_OUTCOMES}, named_struct('w', 0D, 'top', 0D, 'sum', 0D),
      (s, x) -> named_struct('w', {_STEP}, 'top', greatest(s.top, {_STEP}), 'sum', s.sum * exp(s.top - greatest(s.top, {_STEP})) + exp({_STEP} - greatest(s.top, {_STEP}))),
      s -> s.top + ln(s.sum)), 'below', 0D, 'x', greatest(0L, drawn + marked - pool)),
  (s, x) -> named_struct('w', {_STEP}, 'all', s.all, 'below', s.below + exp({_STEP} - s.all), 'x', IF(s.below <= u, x, s.x)),
  s -> s.x)"""


def hypergeometric(pool: str, marked: str, drawn: str, u: str) -> str:
    """SQL for how many of the ``marked`` items of a ``pool`` are among those ``drawn``, given a
    uniform number."""
    sql = HYPERGEOMETRIC
    for name, value in (("pool", pool), ("marked", marked), ("drawn", drawn), ("u", u)):
        sql = f"transform(array({value}), {name} -> {sql})[0]"
    return sql


def source_targets(sources: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sources(source, source_size)`` with ``place``, its place by code point, null last, and
    ``target``: a share of all words by weight. A source stops at ``most_repeats`` times its size,
    and the others share what is left over.

    Sources fill up in the order of size by weight. Where the common level of words for each unit
    of weight, worked out as if all sources before were full, is no more than the next one can
    give, that level holds for it and all after it."""
    everything = Window.orderBy(F.col("source").isNull(), "source")  # one row for each source
    by = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("place", F.row_number().over(everything) - 1)
    ranked = ranked.withColumn("weight", F.get(by, F.col("place") % len(weights))).withColumn("most", most_repeats * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    whole = Window.partitionBy()
    left = share * F.sum("source_size").over(whole) - F.sum("most").over(filling) + F.col("most")
    weight_left = F.sum("weight").over(whole) - F.sum("weight").over(filling) + F.col("weight")
    levels = ranked.withColumn("level", left / weight_left).withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
    target = F.least("most", F.coalesce(F.first("level", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * F.col("weight"), "most"))
    return levels.select("source", "source_size", "place", target.alias("target"))


def split_blocks(quotas: DataFrame, levels: int = LEVELS, seed: int = SEED) -> DataFrame:
    """``quotas(place, quota)`` to ``place, ends``: how many of each source's drawn blocks lie in
    the first shard, the first two shards, and so on. Every shard has equally many blocks, but for
    one more or less at each level."""
    node = quotas.agg(F.array_sort(F.collect_list(F.struct("place", "quota"))).alias("q")).select(F.lit(1).cast("long").alias("node"), F.col("q.quota").alias("q"))
    uniform = f"(xxhash64({seed}L, node, size(a.got)) & 9007199254740991L) / 9007199254740992D"
    draw = hypergeometric("a.rest", "k", "a.room", uniform)
    left = f"""aggregate(q, named_struct('rest', total, 'room', total div 2, 'got', cast(array() as array<bigint>)),
      (a, k) -> transform(array({draw}), g -> named_struct('rest', a.rest - k, 'room', a.room - g, 'got', concat(a.got, array(g))))[0], a -> a.got)"""
    for _ in range(levels):
        node = node.withColumn("total", F.expr("aggregate(q, 0L, (a, k) -> a + k)")).withColumn("l", F.expr(left))
        children = F.array(F.struct((2 * F.col("node")).alias("node"), F.col("l").alias("q")), F.struct((2 * F.col("node") + 1).alias("node"), F.expr("zip_with(q, l, (k, g) -> k - g)").alias("q")))
        node = node.select(F.explode(children).alias("c")).select("c.*")
    dealt = node.select("node", F.posexplode("q").alias("place", "n"))
    up_to = dealt.withColumn("end", F.sum("n").over(Window.partitionBy("place").orderBy("node")))
    return up_to.groupBy("place").agg(F.array_sort(F.collect_list("end")).alias("ends"))


def mix_sources(docs: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs(doc_id, source, size)`` with ``source_size``, ``target`` and ``draws``: for each time
    that a document is drawn, the ``shard``, its ``rank`` in the order inside the shard, and the
    ``words`` taken, which are all it has.

    The document in which a source reaches its target is taken if that comes nearer to the target
    than leaving it out. Documents of size zero and documents not drawn have no draws.
    A null source is a source of its own. The same rows give the same mix. Other columns stay,
    but for ones named like a new column."""
    own, new = ["doc_id", "source", "size"], ["source_size", "target", "draws"]
    docs, others = set_aside(docs.drop(*new), own)
    number_of_blocks = max(BLOCKS, -(-docs.count() // BLOCK_DOCUMENTS))
    placed = docs.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(number_of_blocks)))
    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sources = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights, most_repeats)
    sources = stored(sources.withColumn("need", F.round("target").cast("long")), "sources")
    order = Window.partitionBy("place").orderBy("block")
    same = F.col("b.source").eqNullSafe(F.col("s.source"))
    blocks = blocks.alias("b").join(sources.alias("s"), same).select("b.*", "place", "source_size", "target", "need")
    before = F.sum("words").over(order) - F.col("words")
    passes = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda i: F.greatest(F.lit(0).cast("long"), F.col("need") - i * F.col("source_size") - before))
    blocks = blocks.withColumn("open", passes).withColumn("number", F.row_number().over(order) - 1)
    blocks = stored(blocks.drop("words").withColumn("in_source", F.count("*").over(Window.partitionBy("place"))), "blocks")
    quotas = blocks.groupBy("place").agg(F.sum(F.size(F.filter("open", lambda x: x > 0))).alias("quota"))
    blocks = blocks.join(split_blocks(quotas, seed=seed), "place")

    number = F.col("number")
    shards = F.transform("open", lambda x, i: F.struct(x.alias("open"), F.size(F.filter("ends", lambda e: e <= number + i * F.col("in_source"))).alias("shard"), i.alias("again")))
    blocks = blocks.select("source", "block", "source_size", "target", shards.alias("passes"))
    joined = placed.alias("d").join(blocks.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block")))
    joined = joined.select("d.*", "source_size", "target", "passes")
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    joined = joined.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    draws = F.transform(
        "passes",
        lambda p: F.struct(
            p["shard"].alias("shard"),
            F.xxhash64(F.lit(seed + 2), "doc_id", p["again"]).alias("rank"),
            F.when((p["open"] > F.col("start")) & (2 * (p["open"] - F.col("start")) >= F.col("size")), F.col("size")).otherwise(0).alias("words"),
        ),
    )
    return joined.withColumn("draws", F.filter(draws, lambda d: d["words"] > 0)).select(*own, *others, *new)


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of words of ``text`` as ``size``; a null text has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each drawn document once for every draw, with the columns of ``docs``, which
    include ``doc_id``, ``source`` and ``text``, and its ``shard`` and ``rank``, by which the rows are
    ordered. Documents without words are left out."""
    docs = docs.drop(*ORDER)
    columns = docs.columns
    docs, others = set_aside(docs, ["doc_id", "source", "text"])
    mix = mix_sources(with_sizes(docs), **options).select("*", F.explode("draws").alias("draw"))
    mixed = mix.select("doc_id", "source", "text", *others, "draw.shard", "draw.rank").select(*columns, *ORDER)
    return mixed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all documents takes from each of them, beside its source's target."""
    sizes = stored(with_sizes(table(spark, folder, "documents")).select("doc_id", "source", "size"), "sizes")
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")
