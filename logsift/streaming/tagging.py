"""Tag a stream of lines with templates as of their arrival.

Landed objects are dealt into shards, each with a miner of its own.  The miner is
kept in the state store of the stream, so it learns on from batch to batch, and a
restart goes on with what was learnt.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logsift.config import MiningConfig
from logsift.functions.online import OnlineMiner
from logsift.operators.mining import ONLINE_SCHEMA, with_shards
from logsift.session import ship_package

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ShardMiner(StatefulProcessor):
    def __init__(self, config: MiningConfig):
        self.config = config

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState("miner", "miner binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        miner = OnlineMiner.load(bytes(self.saved.get()[0])) if self.saved.exists() else OnlineMiner(self.config)
        # A micro-batch is as large as its trigger allows; its lines go by their place in the landed objects.
        lines = pd.concat(rows).sort_values(["object_key", "line_no"], kind="stable")
        yield lines.assign(template=miner.tag(lines["signature"].tolist())).drop(columns="signature")
        self.saved.update((miner.save(),))

    def close(self) -> None:
        pass


def tag_stream(lines: DataFrame, config: MiningConfig = MiningConfig(), shards: int = 64) -> DataFrame:
    """Streaming ``shard, object_key, line_no, raw, template`` for a stream with the first columns.

    The result for a shard is that of ``mining.tag_lines_online``, provided that its objects
    arrive in the order of their names.
    """
    ship_package(lines.sparkSession)
    return with_shards(lines, config, shards).groupBy("shard").transformWithStateInPandas(
        ShardMiner(config), outputStructType=ONLINE_SCHEMA, outputMode="Append", timeMode="None")


def start_tagging(lines: DataFrame, out: str, checkpoint: str, config: MiningConfig = MiningConfig(), shards: int = 64,
                  available_now: bool = False, trigger: str = "300 seconds"):
    """Write tagged lines as JSON under ``out``; returns the query."""
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKS_DB)
    try:
        writer = tag_stream(lines, config, shards).writeStream.format("json").option("path", out).option(
            "ignoreNullFields", "false").option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
    finally:
        conf.set(STATE_STORE, before)
