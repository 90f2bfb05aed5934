"""Extract the main text of web pages by a minimum cut.

A page is a graph of nodes: runs of text blocks in the same container.  A
classifier says what it costs to call a node content or boilerplate; these are
the capacities from the source and to the sink.  Nodes that follow each other or
share a parent are tied by smoothness edges.  The minimum cut gives the labelling
with the lowest total cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.html_blocks import CONTENT, OTHER_ELEMENT, OTHER_TEXT, PAGE_PART, UNNAMED, Block, blocks
from logsift.session import ship_package

FIT_PAGES = 1000  # pages that train the classifier
# What a node gains as content by its name.  The look of a text can outvote names in class, id and role.
NAMED = {CONTENT: 20.0, UNNAMED: 0.0, PAGE_PART: -2.0, OTHER_TEXT: -5.0, OTHER_ELEMENT: -20.0}
MOST = 6.0  # largest cost that the look of a text alone can give
FOLLOWS, SIBLINGS = 0.5, 0.5  # smoothness between neighbours in page order, and between children of one parent


def page_nodes(page: list[Block]) -> list[list[Block]]:
    """Blocks by node, in the order in which nodes begin."""
    nodes: dict[tuple[int, int], list[Block]] = {}
    for block in page:
        nodes.setdefault(block.node, []).append(block)
    return list(nodes.values())


def look(node: list[Block]) -> list[float]:
    """What a text looks like, whatever its element is called."""
    characters = sum(len(b.text) for b in node)
    words = sum(b.text.count(" ") + 1 for b in node)
    ended = sum(b.text[-1] in ".!?:;。" for b in node)
    return [1.0, np.log(words), min(1.0, sum(b.linked for b in node) / characters), ended / len(node),
            np.log(words / len(node))]


def fit(pages: list[str]) -> np.ndarray:
    """Learn how content looks from the nodes whose elements name them (logistic regression)."""
    nodes = [(look(n), n[0].hint > 0) for page in pages for n in page_nodes(blocks(page)) if n[0].hint]
    if len({named for _, named in nodes}) < 2:
        return np.zeros(5)
    x, y = np.array([features for features, _ in nodes]), np.array([named for _, named in nodes], float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps with a ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights -= np.linalg.solve(curve, x.T @ (p - y) + weights)
    return weights


def minimum_cut(gain: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source.

    ``gain`` is what a node saves as content (negative: as boilerplate), and
    ``ties`` are edges that cost their weight when their ends part.
    """
    source, sink = len(gain), len(gain) + 1
    edges: list[list[int]] = [[] for _ in range(len(gain) + 2)]  # numbers of the edges that leave each node
    to: list[int] = []
    room: list[float] = []  # an edge and its way back have neighbouring numbers

    def add(a: int, b: int, there: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for node, worth in enumerate(gain):
        add(*((source, node) if worth > 0 else (node, sink)), abs(worth), 0.0)
    for a, b, weight in ties:
        add(a, b, weight, weight)
    while True:
        # After Dinic: all shortest ways are filled before the distances are taken again.
        distance = [-1] * len(edges)
        distance[source] = 0
        queue = [source]
        for a in queue:
            for e in edges[a]:
                if room[e] > 1e-9 and distance[to[e]] < 0:
                    distance[to[e]] = distance[a] + 1
                    queue.append(to[e])
        if distance[sink] < 0:
            return [distance[node] >= 0 for node in range(len(gain))]
        tried = [0] * len(edges)
        way: list[int] = []
        while True:
            a = to[way[-1]] if way else source
            if a == sink:
                flow = min(room[e] for e in way)
                for e in way:
                    room[e] -= flow
                    room[e ^ 1] += flow
                del way[next(i for i, e in enumerate(way) if room[e] <= 1e-9):]
                continue
            while tried[a] < len(edges[a]):
                e = edges[a][tried[a]]
                if room[e] > 1e-9 and distance[to[e]] == distance[a] + 1:
                    way.append(e)
                    break
                tried[a] += 1
            else:
                if not way:
                    break
                tried[to[way.pop() ^ 1]] += 1


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The blocks labelled content, one to a line."""
    page = blocks(html or "")
    nodes = page_nodes(page)
    if not nodes:
        return ""
    looks = np.clip(np.array([look(n) for n in nodes]) @ weights, -MOST, MOST)
    gain = [NAMED[n[0].hint] + worth for n, worth in zip(nodes, looks)]
    ties = [(i, i + 1, FOLLOWS) for i in range(len(nodes) - 1)]
    last: dict[int, int] = {}
    for i, node in enumerate(nodes):
        if node[0].parent in last:
            ties.append((last[node[0].parent], i, SIBLINGS))
        last[node[0].parent] = i
    content = {nodes[i][0].node for i, stays in enumerate(minimum_cut(gain, ties)) if stays}
    if not content:
        # A very short article looks like a notice.  Unless all text is named as something else, the likeliest stays.
        unnamed = [i for i, node in enumerate(nodes) if node[0].hint >= UNNAMED]
        content = {nodes[max(unnamed, key=lambda i: gain[i])][0].node} if unnamed else set()
    return "\n".join(block.text for block in page if block.node in content)


def train(pages: DataFrame, html: str = "html", most: int = FIT_PAGES) -> np.ndarray:
    """Fit the classifier on the ``most`` different pages with the smallest hashes.

    Pages are picked by their hashes first; only those picked leave their place, for one task.
    """
    ship_package(pages.sparkSession)
    rows = pages.where(F.col(html).isNotNull()).select(F.xxhash64(html).alias("hash"), F.col(html).alias("html"))
    last = rows.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    if last is None:
        return fit([])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picked = pa.Table.from_batches(batches).sort_by("hash")
        yield pa.record_batch({"weights": pa.array([fit(picked["html"].to_pylist())], pa.list_(pa.float64()))})

    sample = rows.where(F.col("hash") <= last).dropDuplicates(["hash"])
    return np.array(sample.repartition(1).mapInArrow(fitted, "weights array<double>").first()["weights"])


def extract(spark: SparkSession, html: Column, weights: np.ndarray) -> Column:
    """The main text of each page: empty for a null page or one without content."""
    ship_package(spark)

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), weights) for page in pages], pa.string())

    return extracted(html)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    texts = pages.select("page_id", "url", extract(spark, F.col("html"), train(pages)).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
