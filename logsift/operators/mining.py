"""Distributed template mining.

Lines are masked and tokenised by JVM expressions, then collapsed to distinct
token lists with their line counts, so the Python step sees each distinct list
once however often it repeats.  Lists are grouped into blocks (token count and
leading token, with the fan-out cap).  Every block is dealt into the same number
of groups by a hash of the list, so a list's group never depends on how many
other lists there are, and a block that carries a third of all lines is shared
out.

Each (block, salt) group is clustered in a fixed order (line count descending,
then text), giving local templates.  Its lists pass through in batches, so a task
holds the templates of one group and never its lists.  Similar local templates
are then merged through an index (see ``merging``).  The result depends only on the
multiset of input lines and the configuration, not on how Spark partitioned the input.

Tagging joins every line to the final template of its token list; the hot-key
side of that join is handled by adaptive skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.config import WILDCARD, MiningConfig
from logsift.functions.drain import Clusterer
from logsift.functions.masking import line_signature
from logsift.functions.online import OnlineMiner
from logsift.operators.merging import BLOCK, merge_templates
from logsift.operators.signatures import capped_leads
from logsift.session import ship_package, stage_table

_GROUP = [*BLOCK, "salt"]
_LOCAL_SCHEMA = "token_count int, lead string, salt long, cluster int, signature string, template string, count long"
ONLINE_SCHEMA = "shard long, object_key string, line_no bigint, raw string, template string"


def _lead_expr(tokens, n_lead: int):
    parts = [F.element_at(tokens, i + 1) for i in range(n_lead)]
    parts = [F.when(p.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(p) for p in parts]
    return parts[0] if n_lead == 1 else F.concat_ws(" ", *parts)


def with_signatures(lines: DataFrame, config: MiningConfig, raw_col: str = "raw") -> DataFrame:
    """Add ``_sig``: the line's tokens joined by single spaces ('' for blank, null for null)."""
    return lines.withColumn("_sig", line_signature(F.col(raw_col), config.mask_rules, config.extra_delimiters))


def token_lists(lines: DataFrame, config: MiningConfig, raw_col: str = "raw") -> DataFrame:
    """(signature, tokens, count) per distinct token list, empty and null lists included.

    Uses the ``_sig`` column when the lines already carry it (see
    ``with_signatures``); tokens hold no delimiter, so splitting the
    signature on single spaces gives them back exactly.
    """
    if "_sig" not in lines.columns:
        lines = with_signatures(lines, config, raw_col)
    return with_tokens(lines.groupBy(F.col("_sig").alias("signature")).agg(F.count(F.lit(1)).alias("count")))


def with_tokens(counts: DataFrame) -> DataFrame:
    tokens = F.when(F.col("signature") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("signature"), " "))
    return counts.select("signature", tokens.alias("tokens"), "count")


def assign_blocks(lists: DataFrame, config: MiningConfig) -> DataFrame:
    """Add token_count, lead (after the fan-out cap) and salt to distinct token lists."""
    keyed = lists.where(F.size("tokens") > 0).select(
        "signature", "tokens", "count", F.size("tokens").cast("int").alias("token_count"),
        _lead_expr(F.col("tokens"), config.lead_tokens).alias("raw_lead"))
    lead_stats = (keyed.groupBy("token_count", F.col("raw_lead").alias("lead"))
                  .agg(F.sum("count").alias("lines")))
    # At most ``max_children`` leads of a token count keep their name, so the lists need no shuffle to find theirs.
    leads = capped_leads(lead_stats, config.max_children).where("kept_lead = lead").select(
        "token_count", F.col("lead").alias("raw_lead"), "kept_lead")
    return (keyed.join(F.broadcast(leads), ["token_count", "raw_lead"], "left")
            .select("signature", "count", "token_count", F.coalesce("kept_lead", F.lit(WILDCARD)).alias("lead"),
                    F.pmod(F.xxhash64("signature"), F.lit(config.groups)).alias("salt")))


def _local_clusters(config: MiningConfig):
    """Cluster groups of token lists that come one after the other, each in one or more batches.

    Yields the cluster of every list, and the template of every cluster once its group is complete.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, clusterer = None, None

        def templates() -> pd.DataFrame:
            found = pd.DataFrame({"cluster": range(clusterer.n), "template": map(clusterer.template, range(clusterer.n))})
            return found.assign(**dict(zip(_GROUP, group)), signature=None, count=0)

        for pdf in batches:
            keys = [pdf[name].to_numpy() for name in _GROUP]
            lists = [signature.split(" ") for signature in pdf["signature"]]
            new = np.zeros(len(pdf), bool)
            for key in keys:
                new[1:] |= key[1:] != key[:-1]
            edges = [0, *np.flatnonzero(new), len(pdf)]
            clusters, done = [], []
            for a, b in zip(edges[:-1], edges[1:]):
                here = tuple(key[a] for key in keys)
                if here != group:
                    if group:
                        done.append(templates())
                    group, clusterer = here, Clusterer(len(lists[a]), config.sim_th, config.similarity)
                clusters += clusterer.add_all(clusterer.encode(lists[a:b]))
            yield pd.concat([pdf.assign(cluster=clusters, template=None), *done])
        if group:
            yield templates()

    return run


def mine_signatures(lines: DataFrame, config: MiningConfig = MiningConfig(), raw_col: str = "raw") -> DataFrame:
    """Final template of every distinct signature: (signature, template, count, token_count, lead).

    A blank line's signature is '' with template ''; null lines give a null
    signature and template.  The distinct lists and the local clusters are
    written to the shared checkpoint folder, so each expensive step runs
    once and a lost executor does not force the Python step to rerun.
    """
    ship_package(lines.sparkSession)
    lists = with_tokens(stage_table(token_lists(lines, config, raw_col).drop("tokens"), "token-lists", "zstd"))
    specials = (lists.where(F.coalesce(F.size("tokens"), F.lit(-1)) <= 0)
                .select("signature", F.col("signature").alias("template"), "count",
                        F.lit(0).alias("token_count"), F.lit(None).cast("string").alias("lead")))
    # An explicit partition count keeps adaptive execution from folding the
    # clustering groups into a few tasks; the groups are CPU-bound, not large.
    parallel = max(2 * lines.sparkSession.sparkContext.defaultParallelism,
                   int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    local = stage_table(assign_blocks(lists, config).select(*_GROUP, "signature", "count")
                        .repartition(parallel, *_GROUP)
                        .sortWithinPartitions(*_GROUP, F.desc("count"), "signature")
                        .mapInPandas(_local_clusters(config), _LOCAL_SCHEMA), "local-clusters", "zstd")
    assigned = local.where(F.col("template").isNull()).drop("template")
    sizes = assigned.groupBy(*_GROUP, "cluster").agg(F.sum("count").alias("lines"))
    found = local.where(F.col("template").isNotNull()).select(*_GROUP, "cluster", "template").join(
        sizes, [*_GROUP, "cluster"]).checkpoint()
    merged = merge_templates(found.groupBy(*BLOCK, "template").agg(F.sum("lines").alias("lines")).withColumn(
        "saved", F.lit(False)), config)
    final = found.join(merged, [*BLOCK, "template"]).select(*_GROUP, "cluster", F.col("merged").alias("template"))
    mined = assigned.join(final, [*_GROUP, "cluster"]).select("signature", "template", "count", *BLOCK)
    return mined.unionByName(specials)


def tag_lines(lines: DataFrame, assignments: DataFrame, config: MiningConfig = MiningConfig(),
              raw_col: str = "raw") -> DataFrame:
    """Every input line with its final template ('' for blank lines, null for null lines)."""
    keyed = lines if "_sig" in lines.columns else with_signatures(lines, config, raw_col)
    amap = assignments.select(F.col("signature").alias("_sig"), F.col("template").alias("_tmpl"))
    joined = keyed.join(amap, "_sig", "left")
    template = (F.when(F.col(raw_col).isNull(), F.lit(None).cast("string"))
                .when(F.col("_sig") == "", F.lit(""))
                .otherwise(F.col("_tmpl")))
    return joined.withColumn("template", template).drop("_sig", "_tmpl")


def mine_and_tag(lines: DataFrame, config: MiningConfig = MiningConfig(), raw_col: str = "raw"):
    """(tagged lines, template summary) for a DataFrame of raw lines.

    The summary comes from the per-signature counts, not from a second pass
    over the tagged lines.
    """
    # Masking is the costliest per-line step; lines are masked once and stored
    # with their signature, then both mining and tagging read that table.
    staged = stage_table(with_signatures(lines, config, raw_col), "signed-lines", "zstd")
    assignments = mine_signatures(staged, config, raw_col)
    tagged = tag_lines(staged, assignments, config, raw_col)
    summary = assignments.groupBy("template").agg(F.sum("count").cast("long").alias("count"))
    return tagged, summary


# --- online mode: one miner per shard, template as of each line's arrival ----------


def with_shards(lines: DataFrame, config: MiningConfig, shards: int) -> DataFrame:
    """The lines with their signature and the shard of their landed object."""
    signature = line_signature(F.col("raw"), config.mask_rules, config.extra_delimiters)
    return lines.select(F.pmod(F.xxhash64("object_key"), F.lit(shards)).alias("shard"), "object_key", "line_no", "raw",
                        signature.alias("signature"))


def _tag_shards(config: MiningConfig):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, miner = None, None
        for pdf in batches:
            for here, part in pdf.groupby("shard", sort=False):
                if here != shard:
                    shard, miner = here, OnlineMiner(config)
                yield part.assign(template=miner.tag(part["signature"].tolist())).drop(columns="signature")

    return run


def tag_lines_online(lines: DataFrame, config: MiningConfig = MiningConfig(), shards: int = 64) -> DataFrame:
    """Tag each line with its template as of its arrival, one miner per shard.

    A shard is a hash bucket of landed objects, read in (object_key, line_no)
    order; whole objects stay together, as when one task reads a set of files.
    ``shards`` is part of what is computed: more shards mean more miners with
    less to learn from each.  Lines pass through a miner in batches, and its state
    is capped by ``max_clusters``, so no task holds a whole shard.
    Masking and tokenising run in the JVM; only the clustering runs in Python.
    """
    ship_package(lines.sparkSession)
    return (with_shards(lines, config, shards).repartition(shards, "shard")
            .sortWithinPartitions("shard", "object_key", "line_no").mapInPandas(_tag_shards(config), ONLINE_SCHEMA))
