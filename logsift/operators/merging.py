"""Merge similar templates without bringing the templates of a block together.

Templates that share a token at the same place find each other through an index on
(block, place, token).  The most frequent template under a key is offered to all
others there, so each template meets at most as many leaders as it has tokens, and
never all templates of its block.  A template follows the leader it is most similar
to, if they are similar enough.

Closest pairs go first: a leader that is closer to a follower than to a leader of its
own takes its followers in, many leaders at a time.  It becomes more general step by
step, in the ways that cover most lines first, as long as it stays similar enough to
what it takes in.  Followers that it does not cover then wait for the next pass.  The
passes end when nobody follows any more.  What comes out depends on the templates and
their counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.config import WILDCARD, MiningConfig
from logsift.session import ensure_checkpoint_dir

BLOCK = ["token_count", "lead"]
TAKEN_IN = 64  # ways to become more general that a leader looks at in one pass


def _tokens(template: str | Column) -> Column:
    return F.split(template, " ")


def general_template(a: str | Column, b: str | Column) -> Column:
    """The template of two others: their common tokens, and wildcards where they differ."""
    return F.array_join(F.zip_with(_tokens(a), _tokens(b), lambda x, y: F.when(x == y, x).otherwise(WILDCARD)), " ")


def covers(general: str, template: str) -> Column:
    """Whether the fixed tokens of ``general`` stand in ``template`` too."""
    same = F.zip_with(_tokens(general), _tokens(template), lambda x, y: (x == WILDCARD) | (x == y))
    return F.forall(same, lambda ok: ok)


def similarity(a: str | Column, b: str | Column, config: MiningConfig) -> Column:
    """Share of places with the same token, or of the tokens of both that they have in common."""
    if config.similarity == "jaccard":
        a, b = (F.array_remove(F.array_distinct(_tokens(t)), WILDCARD) for t in (a, b))
        return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0))
    same = F.zip_with(_tokens(a), _tokens(b), lambda x, y: (x == y) & (x != WILDCARD))
    return F.size(F.filter(same, lambda ok: ok)) / F.size(_tokens(a))


def _followers(templates: DataFrame, config: MiningConfig) -> DataFrame:
    """``id, into, distance``: each template with the leader it is most similar to, if similar enough."""
    key = [*BLOCK, "place", "token"]
    order = F.struct((~F.col("saved")).alias("new"), (-F.col("lines")).alias("fewer"), "id")
    index = templates.select(*BLOCK, order.alias("order"), F.posexplode(_tokens("template")).alias(
        "place", "token")).where(F.col("token") != WILDCARD)
    if config.similarity == "jaccard":
        index = index.withColumn("place", F.lit(0))
    leaders = index.groupBy(*key).agg(F.min("order").alias("leader"))
    offers = index.join(leaders, key).where("leader < order").select("order.id", "leader").distinct()
    texts = templates.select("id", "template")
    distance = 1 - similarity("template", "other", config)
    return (offers.join(texts, "id")
            .join(texts.select(F.col("id").alias("into"), F.col("template").alias("other")), F.col("leader.id") == F.col("into"))
            .groupBy("id").agg(F.min(F.struct(distance.alias("distance"), "leader")).alias("best"))
            .where(F.col("best.distance") <= 1 - config.sim_th + 1e-12)
            .select("id", F.col("best.leader.id").alias("into"), "best.distance"))


def _closest_first(followers: DataFrame) -> DataFrame:
    """The followers that move in this pass: they have none closer of their own, and their leader stays."""
    own = followers.withColumn("own", F.struct("distance", "id"))
    closest = own.groupBy(F.col("into").alias("id")).agg(F.min("own").alias("closest"))
    moving = own.join(closest, "id", "left").where("closest IS NULL OR own < closest").select("id", "into")
    return moving.join(moving.select(F.col("id").alias("into")), "into", "left_anti")


def _grown(moving: DataFrame, config: MiningConfig) -> DataFrame:
    """``into, grown``: what each leader becomes."""
    order = Window.partitionBy("into").orderBy(F.desc("lines"), "general")
    ways = moving.groupBy("into", "general").agg(F.sum("lines").alias("lines")).withColumn(
        "at", F.row_number().over(order)).where(F.col("at") <= TAKEN_IN)

    def take_in(template: Column, way: Column) -> Column:
        similar = similarity(template, way, config) >= config.sim_th - 1e-12
        return F.when(similar, general_template(template, way)).otherwise(template)

    return ways.groupBy("into").agg(F.sort_array(F.collect_list(F.struct("at", "general")))["general"].alias(
        "ways")).select("into", F.aggregate("ways", F.col("ways")[0], take_in).alias("grown"))


def merge_templates(templates: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """``token_count, lead, template, merged`` for each of ``token_count, lead, template, lines, saved``.

    Rows are distinct per block.  Templates with ``saved`` lead before all others, then
    those with more lines.
    """
    ensure_checkpoint_dir(templates.sparkSession)
    lineage = templates.withColumn("merged", F.col("template")).checkpoint()
    block_id = F.xxhash64("lead", "merged")
    while True:
        current = lineage.groupBy(*BLOCK, "merged", block_id.alias("id")).agg(
            F.sum("lines").alias("lines"), F.max("saved").alias("saved")).withColumnRenamed("merged", "template")
        followers = _followers(current, config).checkpoint()
        if followers.isEmpty():
            return lineage.select(*BLOCK, "template", "merged")
        texts = current.select("id", "template", "lines")
        moving = _closest_first(followers).join(texts, "id").join(
            texts.select(F.col("id").alias("into"), F.col("template").alias("leader")), "into").withColumn(
            "general", general_template("leader", "template"))
        grown = _grown(moving, config)
        steps = moving.join(grown, "into").where(covers("grown", "template")).select("id", "grown").unionByName(
            grown.withColumnRenamed("into", "id"))
        lineage = lineage.withColumn("id", block_id).join(steps, "id", "left").withColumn(
            "merged", F.coalesce("grown", "merged")).drop("id", "grown").checkpoint()
