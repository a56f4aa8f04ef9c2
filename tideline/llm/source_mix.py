"""Mixing sources to target weights by apportioning equal blocks of words.

Seats in a parliament and blocks of text pose the same question: how many whole units
does each party, or source, get for its share?  Both answers here come from highest
quotients with odd divisors: first for sources, then for the shards of each source.
A shard's documents stand in a seeded random order; the mix takes its first blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.staging import stage

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in one block, the unit of apportionment.
BLOCK_WORDS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str]) -> DataFrame:
    """Add ``quota``: whole seats by highest quotients votes / (2k + 1), per group ``within``.

    ``seats`` names the column with the group's number of seats.  A party surely gets
    the seats that remain after rounding with n seats fewer for n parties, and surely no
    more than with n seats more.  Only the quotients between are ranked, about three for
    each party.  Ties go to the smaller ``party``.  Parties without votes get 0.
    """
    group = Window.partitionBy(*within)
    share = F.col(votes) / F.nullif(F.sum(votes).over(group), F.lit(0))
    n = F.count(F.lit(1)).over(group)
    least = F.floor(F.greatest(F.col(seats) - n, F.lit(0)) * share + 0.5)
    most = F.floor((F.col(seats) + n) * share + 0.5)
    bounded = (parties.withColumn("least", F.coalesce(least, F.lit(0)))
               .withColumn("most", F.coalesce(most, F.lit(0)))
               .withColumn("left", F.col(seats) - F.sum("least").over(group)))
    ranked = Window.partitionBy(*within).orderBy(F.desc("quotient"), "party", "k")
    won = (bounded.where("most > least")
           .select(*within, "party", "left", votes,
                   F.explode(F.sequence("least", F.col("most") - 1)).alias("k"))
           .withColumn("quotient", F.col(votes) / (2 * F.col("k") + 1))
           .withColumn("place", F.row_number().over(ranked))
           .where("place <= left").groupBy(*within, "party").agg(F.count(F.lit(1)).alias("won")))
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"w.{c}")) for c in [*within, "party"]]
    return (bounded.alias("b").join(won.alias("w"), same, "left")
            .select("b.*", (F.col("least") + F.coalesce("won", F.lit(0))).alias("quota"))
            .drop("least", "most", "left"))


def source_targets(sizes: DataFrame, total: Column, most: float) -> DataFrame:
    """Add ``target``: ``total`` words shared by ``weight``, at most ``most`` times a source's size.

    What exceeds a source's limit is shared again among the others by weight.  Sources
    reach their limits in order of limit / weight, so one pass in that order finds the
    common share per weight.  Needs ``source_size`` and a positive ``weight`` per source.
    """
    everything, later = Window.partitionBy(), Window.orderBy("fills_at", "source")
    limit = most * F.col("source_size")
    level = (F.col("total") - F.coalesce(F.sum("limit").over(later.rowsBetween(Window.unboundedPreceding, -1)),
                                         F.lit(0.0))) \
        / F.sum("weight").over(later.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("limit", limit.cast("double"))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("total", total.cast("double"))
            .withColumn("level", level)
            .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("fills_at"),
                                                          F.struct("fills_at", "source"))).over(everything))
            .withColumn("target", F.when(F.col("level").isNull(), F.col("limit"))
                        .otherwise(F.least("limit", F.col("level") * F.col("weight"))))
            .drop("limit", "fills_at", "total", "level"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
                most: float = 2.0, seed: int = 7, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words) to every row of ``docs``.

    The mix holds ``share`` times all words.  ``weights`` has a ``weight`` per ``source``;
    by default sources weigh 3, 1, 2 and so on in code point order, null last.  No
    source gives more than ``most`` times its words.  ``taken`` is how many words the mix
    takes of a row: whole passes over the text, then possibly its first words, as
    ``taken_texts`` cuts them.  At most one place per shard cuts a text.

    Null and empty texts have size 0.  A null source is a source.  Rows with equal id and
    text are treated alike.  The same rows give the same mix in any order or partitioning.
    A source of n documents has about sqrt(n) shards of sqrt(n) documents, so neither a
    large source nor a long list of shards falls to one task.
    """
    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.xxhash64(text))
    narrow = stage(docs.select(F.col(source).alias("source"), place.alias("place"),
                               word_count(F.col(text)).alias("size")), "mix-sizes")
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    if weights is None:
        order = Window.orderBy(F.col("source").asc_nulls_last())
        sources = sources.withColumn("weight", F.element_at(
            F.array(*map(F.lit, (3.0, 1.0, 2.0))), (F.row_number().over(order) - 1) % 3 + 1))
    else:
        sources = (sources.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
                   .select("s.*", F.col("w.weight").cast("double").alias("weight")))
    total = share * F.sum("source_size").over(Window.partitionBy())
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = source_targets(sources, total, most).withColumn("blocks", blocks)
    sources = apportion(sources.withColumn("party", F.col("source")).withColumn("all", F.lit(0)),
                        "target", "blocks", ["all"])
    words = F.least(F.col("quota") * BLOCK_WORDS, (most * F.col("source_size")).cast("long"))
    passes = F.coalesce(F.floor(words / F.nullif("source_size", F.lit(0))), F.lit(0))
    sources = stage(sources.select(
        "source", "source_size", "target", F.ceil(F.sqrt("rows")).alias("shards"), passes.alias("passes"),
        F.round((words - passes * F.col("source_size")) / BLOCK_WORDS).cast("long").alias("rest")), "mix-sources")

    cuts = stage(shard_cuts(narrow, sources), "mix-cuts")
    rows = docs.select(*columns, word_count(F.col(text)).alias("size"), place.alias("_place"))
    rows = (rows.join(sources.withColumnRenamed("source", "_source"),
                      F.col(source).eqNullSafe(F.col("_source")), "left")
            .withColumn("_shard", F.pmod("_place", "shards")))
    cuts = cuts.select(F.col("source").alias("_cut_source"), F.col("shard").alias("_cut_shard"), "cut", "cut_words")
    partly = (F.when(F.col("_place") < F.col("cut"), F.col("size"))
              .when(F.col("_place") == F.col("cut"), F.least("cut_words", "size")).otherwise(0))
    return (rows.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source"))
                      & (F.col("_shard") == F.col("_cut_shard")), "left")
            .select(*columns, "size", "source_size", "target",
                    F.coalesce(F.col("passes") * F.col("size") + partly, F.lit(0)).cast("long").alias("taken")))


def shard_cuts(narrow: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each shard's last, partial pass ends: at which document, and after how many of its words."""
    placed = (narrow.alias("n").join(sources.alias("s"), F.col("n.source").eqNullSafe(F.col("s.source")))
              .select("n.source", "rest", F.pmod("place", "shards").alias("shard"), "place", "size")
              .groupBy("source", "rest", "shard", "place")
              .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies")))
    shards = (placed.groupBy("source", "rest", "shard").agg(F.sum("words").alias("votes"))
              .withColumn("party", F.col("shard")))
    quotas = apportion(shards, "votes", "rest", ["source"]).select("source", "shard", "quota")
    until = Window.partitionBy("source", "shard").orderBy("place")
    left = F.col("quota") * BLOCK_WORDS - (F.col("end") - F.col("words"))
    return (placed.withColumn("end", F.sum("words").over(until)).alias("p")
            .join(quotas.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source"))
                  & (F.col("p.shard") == F.col("q.shard")))
            .select("p.*", "quota").where(left > 0)
            .groupBy("source", "shard")
            .agg(F.max("place").alias("cut"), F.max_by(F.floor(left / F.col("copies")), "place").alias("cut_words")))


def taken_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row for each time the mix takes a text.

    Where the last time takes only the first words, they are joined by single spaces.
    """
    parts = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return (mixed.where("taken > 0").withColumn("_pass", F.explode(parts))
            .withColumn("_words", F.least("size", F.col("taken") - (F.col("_pass") - 1) * F.col("size")))
            .withColumn(text, F.when(F.col("_words") == F.col("size"), F.col(text))
                        .otherwise(F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), " ")))
            .drop("_pass", "_words"))
