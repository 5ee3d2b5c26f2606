"""Approximate nearest neighbours: a robust-pruned directed graph in every shard.

Distinct vectors are dealt into shards of bounded size. In each shard a greedy
search proposes neighbours for every vector, and relaxed distance pruning keeps
the diverse ones: a candidate goes if a chosen neighbour is clearly closer to it
than the vector itself. Queries walk each graph with a beam, in blocks, and the
best of all shards are ranked by exact cosine in double precision.

Every query visits every shard, so shards grow with the table once there are
enough of them to keep a cluster busy, up to a bound on their memory. A graph is
sent once for each large block of queries.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm._tables import read_table, written

#: Distinct vectors in a shard, on average, until there are ``FEW_SHARDS``. Then shards grow.
SHARD_VECTORS = 8192
FEW_SHARDS = 64
#: Most components of all vectors in a shard and of all queries in a block, on average.
SHARD_NUMBERS = 1 << 21
BLOCK_NUMBERS = 1 << 22
DEGREE = 32
BEAM = 96
#: How much closer a chosen neighbour must be to a candidate to replace it.
RELAXATION = 1.2
BATCH = 512


def beam_search(vectors: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` vectors that a walk from ``entry`` found
    nearest, nearest first; -1 fills up. All rows have unit length."""
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry, -1]] = True  # a missing link, -1, counts as seen
    ids = np.full((len(queries), beam), -1)
    ids[:, 0] = entry
    near = np.full(ids.shape, -np.inf, np.float32)
    near[:, 0] = queries @ vectors[entry]
    ahead = near.copy()  # the same, but only where the links were not followed yet
    walking = np.arange(len(queries))
    while len(walking):
        at = ahead[walking].argmax(axis=1)
        ahead[walking, at] = -np.inf
        found = links[ids[walking, at]]
        known = seen[walking[:, None], found]
        seen[walking[:, None], found] = True
        score = np.matmul(vectors[found], queries[walking, :, None])[:, :, 0]
        score[known] = -np.inf
        all_ids, all_near, all_ahead = (np.concatenate([x[walking], y], axis=1) for x, y in ((ids, found), (near, score), (ahead, score)))
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        for kept, x in ((ids, all_ids), (near, all_near), (ahead, all_ahead)):
            kept[walking] = np.take_along_axis(x, best, axis=1)
        walking = walking[(ahead[walking] > -np.inf).any(axis=1)]
    ids[near == -np.inf] = -1
    return np.take_along_axis(ids, np.argsort(-near, axis=1, kind="stable"), axis=1)


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point; -1 fills up."""
    candidates = np.sort(candidates, axis=1)
    unusable = (candidates < 0) | (candidates == points[:, None])
    unusable[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    around = vectors[candidates]
    distance = 1 - np.matmul(around, vectors[points][:, :, None])[:, :, 0]
    distance[unusable] = np.inf
    between = RELAXATION * (1 - np.matmul(around, around.transpose(0, 2, 1)))
    rows, chosen = np.arange(len(points)), np.full((len(points), degree), -1)
    for k in range(degree):
        at = distance.argmin(axis=1)
        usable = np.isfinite(distance[rows, at])
        if not usable.any():
            break
        chosen[:, k] = np.where(usable, candidates[rows, at], -1)
        distance[between[rows, at] <= distance] = np.inf
        distance[rows, at] = np.inf
    return chosen


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """The neighbours of every vector and the vector where searches begin."""
    n = len(vectors)
    random = np.random.default_rng(0)
    links = random.integers(0, n, (n, degree))
    entry = int((vectors @ vectors.mean(axis=0)).argmax())
    for points in np.array_split(random.permutation(n), n // BATCH + 1):
        found = beam_search(vectors, links, entry, vectors[points], beam)
        links[points] = robust_prune(vectors, points, np.concatenate([found, links[points]], axis=1), degree)
        # The chosen neighbours learn of the points, as far as pruning keeps them.
        sources, targets = np.repeat(points, degree), links[points].ravel()
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order][targets[order] >= 0], targets[order][targets[order] >= 0]
        known, first, counts = np.unique(targets, return_index=True, return_counts=True)
        back = np.full((len(known), min(int(counts.max(initial=0)), 2 * degree)), -1)
        nth = np.arange(len(targets)) - np.repeat(first, counts)
        within = nth < back.shape[1]
        back[np.repeat(np.arange(len(known)), counts)[within], nth[within]] = sources[within]
        for some in np.array_split(np.arange(len(known)), len(known) // BATCH + 1):
            links[known[some]] = robust_prune(vectors, known[some], np.concatenate([links[known[some]], back[some]], axis=1), degree)
    return links, entry


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def distinct_vectors(rows: DataFrame, ids_kept: int) -> DataFrame:
    """One row per distinct usable vector with its smallest ids. Equal vectors
    would only point at each other in a graph."""
    by_id = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= ids_kept)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def shards_for(vectors: int, length: int) -> int:
    """How many shards hold this many distinct vectors of this length."""
    return max(min(vectors // SHARD_VECTORS, FEW_SHARDS - 1), vectors * length // SHARD_NUMBERS) + 1


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``,
    which has the same columns: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the cosine. Ties go to the smaller id, and a row is no neighbour of
    a query with its id.

    Vectors that are null, zero, or hold null or non-finite numbers take no part
    on either side; all others must have one length. Rows that repeat an id and
    vector count once. With fewer than ``k`` candidates all are returned. Other
    columns are ignored, and an empty table gives an empty result."""

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        return rows.select(F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: x + 0.0).alias("vector")).distinct()

    nodes = written(distinct_vectors(usable(vectors), k + 1), "vectors")
    count, length = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    shards = shards_for(count, length)

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", ignore_index=True)
        original = np.stack(rows["vector"].to_numpy())
        links, entry = build_graph(_unit(original))
        ids = np.full((len(rows), k + 1), -1)
        for at, own in enumerate(rows["ids"]):
            ids[at, : len(own)] = own
        blob = _packed(vectors=original, links=links, entry=np.array(entry), ids=ids)
        return pd.DataFrame({"shard": rows["shard"][:1], "graph": [blob]})

    shard = F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")
    dealt = nodes.withColumn("first", F.col("ids")[0]).withColumn("shard", shard)
    # Graphs take long to build, so each shard has a task of its own.
    dealt = dealt.repartitionById(shards, F.col("shard"))
    graphs = written(dealt.groupBy("shard").applyInPandas(index, "shard int, graph binary"), "graphs")

    asked = usable(queries)
    blocks = asked.count() * length // BLOCK_NUMBERS + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(block: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if block.empty or graph.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        with np.load(io.BytesIO(graph["graph"][0])) as parts:
            original, links, entry, ids = (parts[name] for name in ("vectors", "links", "entry", "ids"))
        unit, best = _unit(original), []
        for start in range(0, len(block), BATCH):
            query_ids = block["id"].to_numpy()[start : start + BATCH]
            asking = np.stack(block["vector"].to_numpy()[start : start + BATCH])
            found = beam_search(unit, links, int(entry), _unit(asking), BEAM)[:, : k + 1]
            at, nth = np.nonzero(found >= 0)
            chosen = found[at, nth]
            a, b = asking[at], original[chosen]
            score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
            pairs = pd.DataFrame(
                {
                    "query_id": np.repeat(query_ids[at], k + 1),
                    "vec_id": ids[chosen].ravel(),
                    "score": np.repeat(score, k + 1),
                }
            )
            pairs = pairs[(pairs["vec_id"] >= 0) & (pairs["vec_id"] != pairs["query_id"])]
            pairs = pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            best.append(pairs.groupby("query_id").head(k))
        return pd.concat(best)

    cells = asked.groupBy("shard", "block").cogroup(graphs.groupBy("shard", "block"))
    found = cells.applyInPandas(search, "query_id long, vec_id long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
