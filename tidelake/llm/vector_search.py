"""Approximate nearest neighbours on robust-pruned directed graphs, one per shard.

Vectors are dealt to shards of about SHARD_ROWS.  In each shard a greedy beam
search proposes neighbours for every vector, and pruning keeps those that no
nearer neighbour covers, which leaves a few diverse edges.  Graphs are stored
as one row per shard; blocks of queries then search every shard, and the best
of all shards are merged.

Equal vectors share one node.  Of each, the smallest identifiers are kept: as
many as a query can return.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import written

# Tasks carry this module's code, so executors need numpy and pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOURS = 20
SHARD_ROWS, QUERY_ROWS = 5000, 1000
#: Edges of a node, beam width, and how much farther than a nearer neighbour a covered one may be.
DEGREE, BEAM, RELAXED = 24, 64, 1.2
AT_A_TIME = 256
#: Nodes of a graph that a search compares first, and how many of them it starts from.  They lead into separate clusters.
ENTRIES, STARTS = 256, 4


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nodes with the largest inner product that each query meets; -1 where there are fewer.

    Each search starts from the best of the nodes ``entries``.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column takes missing edges
    nearness = queries @ points[entries].T
    starts = np.argsort(-nearness, axis=1)[:, :min(STARTS, beam)]
    first = starts.shape[1]
    seen[rows, entries[starts]] = True
    seen[:, -1] = True
    found = np.full((n, beam), -1)
    score = np.full((n, beam), -np.inf, np.float32)
    done = np.ones((n, beam), bool)
    found[:, :first], score[:, :first], done[:, :first] = entries[starts], np.take_along_axis(nearness, starts, 1), False
    active = np.arange(n)
    while len(active):
        next_at = np.where(done[active], -np.inf, score[active]).argmax(1)
        done[active, next_at] = True
        near = edges[found[active, next_at]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        near_score = np.where(fresh, np.einsum("qed,qd->qe", points[near], queries[active]), -np.inf)
        all_found = np.concatenate([found[active], np.where(fresh, near, -1)], 1)
        all_score = np.concatenate([score[active], near_score], 1)
        all_done = np.concatenate([done[active], ~fresh], 1)
        best = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
        at = rows[:len(active)]
        found[active], score[active], done[active] = all_found[at, best], all_score[at, best], all_done[at, best]
        active = active[~done[active].all(1)]
    order = np.argsort(-score, axis=1, kind="stable")
    return found[rows, order]


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each node among its candidates (-1: none)."""
    vectors = points[candidates]
    own = ((vectors - points[nodes][:, None]) ** 2).sum(-1)
    repeated = np.zeros(candidates.shape, bool)
    order = np.argsort(candidates, axis=1, kind="stable")
    same = np.take_along_axis(candidates, order, 1)
    np.put_along_axis(repeated, order, np.concatenate([np.zeros((len(nodes), 1), bool), same[:, 1:] == same[:, :-1]], 1), 1)
    own = np.where((candidates < 0) | (candidates == nodes[:, None]) | repeated, np.inf, own)
    squares = (vectors ** 2).sum(-1)
    out, rows = np.full((len(nodes), DEGREE), -1), np.arange(len(nodes))
    for i in range(DEGREE):
        nearest = own.argmin(1)
        live = np.isfinite(own[rows, nearest])
        if not live.any():
            break
        out[live, i] = candidates[rows, nearest][live]
        chosen = vectors[rows, nearest]
        between = squares + squares[rows, nearest][:, None] - 2 * np.einsum("ncd,nd->nc", vectors, chosen)
        own = np.where(relaxed ** 2 * between <= own, np.inf, own)
        own[rows, nearest] = np.inf
    return out


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (node, DEGREE) and the nodes where searches may start."""
    n = len(vectors)
    # One more dimension gives all points the same length, so that near means a large inner product.
    squares = (vectors ** 2).sum(1)
    points = np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], 1).astype(np.float32)
    rng = np.random.default_rng(3)
    entries = rng.permutation(n)[:ENTRIES]
    edges = rng.integers(0, n, (n, DEGREE))
    for relaxed in (1.0, RELAXED):
        for part in np.array_split(rng.permutation(n), -(-n // AT_A_TIME)):
            met = beam_search(points, edges, entries, points[part], BEAM)
            edges[part] = robust_prune(points, part, np.concatenate([met, edges[part]], 1), relaxed)
        # Edges lead back as well: each node chooses among those it has and those that point at it.
        source, target = np.repeat(np.arange(n), DEGREE), edges.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        nearest = np.lexsort((((points[source] - points[target]) ** 2).sum(1), target))
        source, target = source[nearest], target[nearest]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, 2 * DEGREE), -1)
        back[target[place < 2 * DEGREE], place[place < 2 * DEGREE]] = source[place < 2 * DEGREE]
        for part in np.array_split(np.arange(n), -(-n // AT_A_TIME)):
            edges[part] = robust_prune(points, part, np.concatenate([edges[part], back[part]], 1), relaxed)
    return edges, entries


def usable(vector: Column) -> Column:
    """Vectors that are null, zero, or hold null or non-finite components take no part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors(vec_id, embedding)`` that ``queries`` selects.

    Returns ``query_id, rank, vec_id, score``: largest inner product first, in
    double precision, equal ones by vec_id.  Only vectors of one length are
    compared.  A query with fewer candidates gets all that were found.  Rows
    that repeat a vec_id are expected to be equal; one without is skipped.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    # A limit on ranks applies before the shuffle, so a very common vector stays small.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = written(rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding")
                    .agg(F.sort_array(F.collect_set("vec_id")).alias("members"))
                    .withColumn("node", F.col("members")[0]), "vectors")
    asked = rows.where(queries)
    n_shards = -(-nodes.count() // SHARD_ROWS) or 1
    shard = F.concat_ws(":", F.size("embedding"), F.pmod(F.xxhash64("node"), F.lit(n_shards)))

    def index(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(part["embedding"]).astype(np.float32)
        edges, entries = build_graph(points)
        return pd.DataFrame({"shard": key, "entries": [entries.tobytes()], "nodes": [part["node"].to_numpy(np.int64).tobytes()],
                             "points": [points.tobytes()], "edges": [edges.astype(np.int32).tobytes()]})

    graphs = written(nodes.select(shard.alias("shard"), "node", "embedding").groupBy("shard")
                     .applyInPandas(index, "shard string, entries binary, nodes binary, points binary, edges binary"), "graphs")

    # Equal queries search once.  A block of queries meets each shard of its vectors' length.
    n_blocks = -(-asked.count() // QUERY_ROWS) or 1
    different = asked.groupBy("embedding").agg(F.min("vec_id").alias("asked"))
    blocks = (different.withColumn("block", F.pmod(F.xxhash64("asked"), F.lit(n_blocks)))
              .withColumn("shard", F.explode(F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)),
                                                         lambda i: F.concat_ws(":", F.size("embedding"), i)))))

    def search(key: tuple, part: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        columns = ["asked", "node", "near"]
        if part.empty or graph.empty:
            return pd.DataFrame(columns=columns)
        g, found = graph.iloc[0], []
        nodes = np.frombuffer(g["nodes"], np.int64)
        points = np.frombuffer(g["points"], np.float32).reshape(len(nodes), -1)
        edges = np.frombuffer(g["edges"], np.int32).reshape(len(nodes), -1)
        entries = np.frombuffer(g["entries"], np.int64)
        wanted, ids = np.stack(part["embedding"]).astype(np.float32), part["asked"].to_numpy()
        for i in range(0, len(ids), AT_A_TIME):
            met = beam_search(points, edges, entries, wanted[i:i + AT_A_TIME], max(BEAM, 2 * k))[:, :k + 1]
            exact = np.einsum("qkd,qd->qk", points[met].astype(np.float64), wanted[i:i + AT_A_TIME].astype(np.float64))
            row, column = np.nonzero(met >= 0)
            found.append(pd.DataFrame({"asked": ids[i + row], "node": nodes[met[row, column]], "near": exact[row, column]}))
        return pd.concat(found)

    wanted_by = blocks.select("shard", "block").distinct().toDF("shard", "for_block")
    met = (blocks.groupBy("shard", "block").cogroup(graphs.join(wanted_by, "shard").groupBy("shard", "for_block"))
           .applyInPandas(search, "asked long, node long, near double"))
    best = Window.partitionBy("asked").orderBy(F.desc("near"), "node")
    met = met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    product = F.aggregate(F.zip_with("embedding", "other", lambda a, b: a.cast("double") * b.cast("double")),
                          F.lit(0.0), lambda total, x: total + x)
    nearest = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    # One more than asked for, since a query isn't its own neighbour; only these are repeated for equal queries.
    answers = (met.join(nodes.select("node", "members", F.col("embedding").alias("other")), "node").join(different, "asked")
               .select("asked", product.alias("score"), F.explode("members").alias("vec_id"))
               .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).drop("place"))
    same = asked.join(different, "embedding").select(F.col("vec_id").alias("query_id"), "asked")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (same.join(answers, "asked").where("query_id <> vec_id").withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose vec_id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
