"""Nearest neighbours by multi-probe p-stable hashing.

A table hashes a vector to the cell that its Gaussian projections fall in.
A query visits its own cell and then neighbouring cells, in the order in which
they are likely to hold near vectors: one step across a close cell border first,
several steps across far borders last. Candidates of all tables are merged and
ranked by their exact cosine.

Queries go through the rows in blocks of a fixed size. Every task hashes its own
share of the rows, so no list of candidates is ever shuffled: only each task's
best rows per query are. Queries that meet too few rows, as in small tables, are
compared with all rows.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.shared import stored
from kestrel.session import ship_package

TABLES, PROJECTIONS, WIDTH, PROBES = 20, 8, 1.5, 250
#: Queries sent to all tasks at once.
QUERY_BLOCK = 20_000
#: Rows that a task hashes and searches at once.
ROW_BLOCK = 4_096


class Hashing(NamedTuple):
    """Projections (tables x projections x dimensions), shifts, cell width and the order of probes."""

    planes: np.ndarray
    shifts: np.ndarray
    width: float
    probes: list[tuple[int, ...]]


def probe_order(projections: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of steps by increasing expected distance, as ranks among a query's 2 x ``projections`` cell borders.

    Rank 0 is the closest border. Borders r and 2 x projections - 1 - r belong to
    the same projection, so no set holds both.
    """
    m = projections
    j = np.arange(1, m + 1)
    near = j * (j + 1) / (4 * (m + 1) * (m + 2))
    far = (1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)))[::-1]
    cost = np.concatenate([near, far])
    heap, found = [(cost[0], (0,))], [()]
    while heap and len(found) < probes:
        total, steps = heapq.heappop(heap)
        last = steps[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*steps[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*steps, last + 1)))
        if len({min(s, 2 * m - 1 - s) for s in steps}) == len(steps):
            found.append(steps)
    return found


def make_hashing(dimensions: int, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH, probes: int = PROBES, seed: int = 11) -> Hashing:
    rng = np.random.default_rng(seed)
    return Hashing(rng.normal(size=(tables, projections, dimensions)).astype(np.float32), rng.uniform(0, width, (tables, projections)).astype(np.float32),
                   width, probe_order(projections, probes))


_CELL = 1 << 8


def _cells(vectors: np.ndarray, hashing: Hashing, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector in a table, as one number, and its place inside the cell along every projection."""
    scaled = (vectors.astype(np.float32) @ hashing.planes[table].T + hashing.shifts[table]) / hashing.width
    cell = np.floor(scaled)
    return cell.astype(np.int64) @ (_CELL ** np.arange(cell.shape[1], dtype=np.int64)), scaled - cell


def candidates(queries: np.ndarray, rows: np.ndarray, hashing: Hashing) -> np.ndarray:
    """Which rows each query meets in any of its cells of any table (queries x rows)."""
    met = np.zeros((len(queries), len(rows)), dtype=bool)
    m = hashing.planes.shape[1]
    unit = _CELL ** np.arange(m, dtype=np.int64)
    steps = np.zeros((len(hashing.probes), 2 * m), dtype=np.int64)
    for i, chosen in enumerate(hashing.probes):
        steps[i, list(chosen)] = 1
    for table in range(len(hashing.planes)):
        keys, _ = _cells(rows, hashing, table)
        cells, number = np.unique(keys, return_inverse=True)
        own, inside = _cells(queries, hashing, table)
        borders = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1)
        moves = np.where(borders < m, -1, 1) * unit[borders % m]
        visited = own[:, None] + moves @ steps.T
        place = np.minimum(np.searchsorted(cells, visited), len(cells) - 1)
        hit = cells[place] == visited
        in_cell = np.zeros((len(queries), len(cells)), dtype=bool)
        in_cell[np.nonzero(hit)[0], place[hit]] = True
        met |= in_cell[:, number]
    return met


def valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Keep vectors that have a cosine: not null, not zero, no null or non-finite component. Returns key and vector (doubles)."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.filter(F.col(key).isNotNull() & finite & F.exists(values, lambda x: x != 0)).select(F.col(key).cast("long").alias("key"), values.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _near_one(vectors: np.ndarray) -> np.ndarray:
    """Bring each vector's largest component near 1 by a power of two, so that no square overflows and no digit changes."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0.0))[1][:, None])


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, hashing: Hashing | None, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the candidates of every query among ``rows`` by exact cosine; return query places, row ids and scores of its best ``k``.

    Without a hashing, all rows are candidates. Ties go to the smaller id.
    """
    queries, rows = _near_one(queries), _near_one(rows)
    row_norms, query_norms = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    if hashing is None:
        met = np.ones((len(queries), len(rows)), dtype=bool)
    else:
        met = candidates(queries / query_norms[:, None], rows / row_norms[:, None], hashing)
    met &= query_ids[:, None] != ids[None, :]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for q, near in enumerate(met):
        at = np.flatnonzero(near)
        if len(at) > k:
            rough = (rows[at] @ queries[q]) / row_norms[at]
            at = at[rough >= np.partition(rough, -k)[-k] - 1e-9 * query_norms[q]]
        # Summed row by row, so that equal vectors get equal scores wherever they lie.
        score = (rows[at] * queries[q]).sum(axis=1) / (row_norms[at] * query_norms[q])
        best = np.lexsort((ids[at], -score))[:k]
        found.append((np.full(len(best), q), ids[at][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(rows: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 5, hashing: Hashing | None = None) -> DataFrame:
    """Find the ``k`` rows of largest cosine for every row that meets the condition ``is_query``.

    Returns query_id, rank (from 1), the neighbour's key and score. A row is not
    its own neighbour. Vectors that are null, zero or not finite take no part.
    Those of different lengths have no cosine, so each length is searched among its own. Queries that find fewer than ``k`` rows
    by hashing are searched again among all rows, so only tables with fewer than
    ``k`` others give fewer. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    valid = valid_vectors(rows, key, vector)
    asked = valid_vectors(rows.filter(is_query), key, vector)
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").withColumnRenamed("vec_id", key)
    for length, in valid.select(F.size("vector").alias("n")).distinct().orderBy("n").collect():
        same = F.size("vector") == length
        found = found.unionByName(_nearest(valid.filter(same), asked.filter(same), key, k, hashing or make_hashing(length)))
    return found


def _nearest(valid: DataFrame, queries: DataFrame, key: str, k: int, hashing: Hashing) -> DataFrame:
    """The nearest rows of all queries, where all vectors have one length."""
    hashed = stored(_ranked(valid, queries, hashing, k), "neighbours")
    served = hashed.filter(F.col("rank") == k).select("query_id")
    short = queries.join(served, queries["key"] == served["query_id"], "left_anti")
    ranked = hashed.join(served, "query_id", "left_semi").unionByName(_ranked(valid, short, None, k))
    return ranked.select("query_id", "rank", F.col("vec_id").alias(key), "score")


def _ranked(valid: DataFrame, queries: DataFrame, hashing: Hashing | None, k: int) -> DataFrame:
    """Search for all queries, block by block, and rank what the tasks found: query_id, vec_id, score and rank."""
    schema = "query_id long, vec_id long, score double"
    results = None
    for block in _query_blocks(queries):
        shared = valid.sparkSession.sparkContext.broadcast(block)

        def look(batches, shared=shared):
            query_ids, vectors = shared.value
            for batch in batches:
                for start in range(0, batch.num_rows, ROW_BLOCK):
                    part = batch.slice(start, ROW_BLOCK)
                    place, ids, score = search(query_ids, vectors, part.column("key").to_numpy(), _matrix(part.column("vector")), hashing, k)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[place]), pa.array(ids), pa.array(score)], names=["query_id", "vec_id", "score"])

        found = valid.mapInArrow(look, schema)
        results = found if results is None else results.union(found)
    if results is None:
        results = valid.sparkSession.createDataFrame([], schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _query_blocks(queries: DataFrame):
    """Pass the queries on in blocks of ``QUERY_BLOCK``; one partition at a time is on the Spark driver."""
    ids, vectors = [], []
    for row in queries.toLocalIterator():
        ids.append(row[0])
        vectors.append(row[1])
        if len(ids) == QUERY_BLOCK:
            yield np.array(ids), np.array(vectors)
            ids, vectors = [], []
    if ids:
        yield np.array(ids), np.array(vectors)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector id, among all others."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(embeddings, F.col("vec_id") % 50 == 0)
