"""Nearest neighbours by a forest of random-projection trees, completed exactly.

Each tree halves the vectors again and again by a plane between two random ones.
A query walks all trees through one shared priority queue: the branch whose
planes it is least far on the wrong side of comes next, in whichever tree it is.
The vectors of the leaves it reaches are ranked by their exact cosine.

How many true neighbours those leaves hold depends on the vectors: without
clusters it can be few.  So the first tree is then searched for anything nearer
than what was found.  A vector beyond a plane is at least as far from the query
as the plane is, so a query skips the regions behind planes that are farther
than its last neighbour.  Clustered vectors leave few regions to search;
vectors spread evenly in many dimensions leave nearly all.

The planes are fitted on a bounded sample, so the forest has a bounded size;
every vector is then sorted into its leaves by Spark.  Crowded leaves are split
over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tidewell.llm.frames import map_texts, pick, written

TREES = 4
LEAF_SAMPLE = 32
SAMPLE = 16_384
# Leaves that a query visits over all trees.
VISITS = 96
# Vectors of a leaf that one task compares at once.
CHUNK = 8192
# Planes between the root of the first tree and its regions.
REGION_DEPTH = 6
# Components of vectors, and of queries, that one task holds to search a region.
REGION_COMPONENTS = 4_194_304
# Cosines of one region in memory at once.
COSINES = 4_194_304


def unit_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Original vectors in double precision, and which rows hold a usable one.

    Null vectors, zero vectors and those with null or non-finite components are
    not usable; neither are vectors of another length than ``size``.
    """
    rows = column.to_pylist()
    vectors = np.full((len(rows), size), np.nan)
    for i, row in enumerate(rows):
        if row is not None and len(row) == size:
            vectors[i] = np.array(row, np.float64)
    norms = np.sqrt((vectors ** 2).sum(axis=1))
    return vectors, np.isfinite(norms) & (norms > 0)


class Forest:
    """Planes of all trees in arrays; children below zero are leaves."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int = 17):
        self.planes, self.offsets, self.children, self.roots = [], [], [], []
        self.leaves = 0
        draw = np.random.default_rng(seed)
        for _ in range(trees):
            self.roots.append(self._grow(sample, np.arange(len(sample)), leaf, draw))
        self.planes = np.array(self.planes).reshape(len(self.planes), sample.shape[1])
        self.offsets = np.array(self.offsets)
        self.children = np.array(self.children, np.int64).reshape(-1, 2)

    def _leaf(self) -> int:
        self.leaves += 1
        return -self.leaves

    def _grow(self, sample, rows, leaf, draw) -> int:
        if len(rows) <= leaf:
            return self._leaf()
        for _ in range(3):
            a, b = sample[draw.choice(rows, 2, replace=False)]
            plane = a - b
            size = np.sqrt(plane @ plane)
            if size < 1e-9:
                continue
            along = sample[rows] @ (plane / size)
            offset = np.median(along)
            right = along > offset
            if 0 < right.sum() < len(rows):
                node = len(self.planes)
                self.planes.append(plane / size)
                self.offsets.append(offset)
                self.children.append([0, 0])
                self.children[node] = [self._grow(sample, rows[~right], leaf, draw),
                                       self._grow(sample, rows[right], leaf, draw)]
                return node
        return self._leaf()

    def leaves_of(self, units: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(units), len(self.roots)), np.int64)
        for t, root in enumerate(self.roots):
            at = np.full(len(units), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                nodes = at[inner]
                along = np.einsum("ij,ij->i", units[inner], self.planes[nodes]) - self.offsets[nodes]
                at[inner] = self.children[nodes, (along > 0).astype(np.int64)]
            found[:, t] = at
        return found

    def search(self, unit: np.ndarray, visits: int) -> list[int]:
        """The leaves to visit, nearest first, through one queue over all trees."""
        along = self.planes @ unit - self.offsets if len(self.planes) else np.empty(0)
        queue, found = [(0.0, root) for root in self.roots], []
        queue.sort()
        while queue and len(found) < visits:
            far, node = heappop(queue)
            while node >= 0:
                side = int(along[node] > 0)
                heappush(queue, (max(far, abs(along[node])), int(self.children[node, 1 - side])))
                node = int(self.children[node, side])
            found.append(node)
        return found

    def regions(self, units: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, and regions of the first tree that can hold something within ``reach`` of the row.

        With a reach of zero each row has one region: its own.
        """
        rows, regions = [], []
        open_nodes = [(self.roots[0], np.arange(len(units)), REGION_DEPTH)]
        while open_nodes:
            node, near, depth = open_nodes.pop()
            if node < 0 or not depth:
                rows.append(near)
                regions.append(np.full(len(near), node, np.int64))
                continue
            along = units[near] @ self.planes[node] - self.offsets[node]
            left, right = self.children[node]
            open_nodes.append((left, near[along <= reach[near]], depth - 1))
            open_nodes.append((right, near[along > -reach[near]], depth - 1))
        return np.concatenate(rows), np.concatenate(regions)


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cosines of all queries with all vectors, some queries at a time: the first one's place, and a row for each."""
    queries, vectors = (x / np.sqrt((x ** 2).sum(axis=1, keepdims=True)) for x in (queries, vectors))
    step = max(1, COSINES // len(vectors))
    for start in range(0, len(queries), step):
        yield start, queries[start:start + step] @ vectors.T


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The cosine of each query with the vector in its row, added up in the same way for every pair."""
    return (vectors * queries).sum(axis=1) / (np.sqrt((vectors ** 2).sum(axis=1)) * np.sqrt((queries ** 2).sum(axis=1)))


def _best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, query_id: int,
          near: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of some vectors: different ids and exact cosines, ties by id."""
    ids, vectors = ids[ids != query_id], vectors[ids != query_id]
    scores = _exact(query[None], vectors)
    order = np.lexsort((ids, -scores))
    # Repeated ids count once, with their nearest vector.
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:near]
    return ids[order], scores[order]


def _few_copies(ids: np.ndarray, vectors: list[bytes], most: int) -> list[int]:
    """Rows that hold the ``most`` smallest ids of each different vector."""
    kept, seen = [], {}
    for row in np.argsort(ids, kind="stable").tolist():
        count, last = seen.get(vectors[row], (0, None))
        if count < most and ids[row] != last:
            seen[vectors[row]] = count + 1, ids[row]
            kept.append(row)
    return kept


def nearest(vectors: DataFrame, queries: DataFrame | None = None, near: int = 5,
            id_col: str = "vec_id", vector_col: str = "embedding", trees: int = TREES,
            visits: int = VISITS, sample: int = SAMPLE, leaf_sample: int = LEAF_SAMPLE,
            chunk: int = CHUNK) -> DataFrame:
    """The ``near`` nearest other vectors of each query by cosine: ``query_id, rank, vec_id, score``.

    ``queries`` has the same columns as ``vectors``, which are searched for
    themselves without it.  Ranks start at 1; equal cosines go by the smaller id.
    The forest is fitted on ``sample`` vectors in hash order, and holds all.
    The result is exact; ``trees``, ``visits`` and both samples only decide how
    fast it is found.  Rows without an id or a usable vector take no part, nor do
    vectors of another length than most usable ones have.
    """
    def usable(df: DataFrame) -> DataFrame:
        # NaN counts as greater than infinity.
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        return (pick(df, id=id_col, vector=vector_col).where("id is not null")
                .where((squares > 0) & (squares < float("inf"))))

    rows, asked = usable(vectors), usable(queries if queries is not None else vectors)
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = lengths["size"] if lengths else 0
    rows, asked = (df.where(F.size("vector") == dimensions) for df in (rows, asked))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    found, good = unit_rows(pa.array(list(chosen["vector"]), pa.list_(pa.float64())), dimensions)
    schema = "query_id long, rank int, vec_id long, score double"
    if not good.any():
        return vectors.sparkSession.createDataFrame([], schema)
    units = found[good] / np.sqrt((found[good] ** 2).sum(axis=1, keepdims=True))
    forest = Forest(units, trees, leaf_sample)

    # Vectors travel in the type they came in, and are compared in double precision.
    stored_type = np.float32 if rows.schema["vector"].dataType.elementType == FloatType() else np.float64

    def packed(vectors):
        return [v.tobytes() for v in vectors.astype(stored_type)]

    def unpacked(vectors):
        return np.frombuffer(b"".join(vectors), stored_type).reshape(len(vectors), dimensions).astype(np.float64)

    def read(batch):
        ids = batch.column(0).to_numpy()
        found, good = unit_rows(batch.column(1), dimensions)
        found = found[good]
        return ids[good], packed(found), found / np.sqrt((found ** 2).sum(axis=1, keepdims=True)), good

    def placed(batch):
        ids, found, units, _ = read(batch)
        if len(ids):
            leaves = forest.leaves_of(units)
            places, regions = forest.regions(units, np.zeros(len(units)))
            yield {"tree": np.tile(np.arange(trees), len(ids)), "leaf": leaves.ravel(),
                   "region": np.repeat(regions[np.argsort(places)], trees), "id": np.repeat(ids, trees),
                   "vector": [v for v in found for _ in range(trees)]}

    def asking(batch):
        ids, found, units, _ = read(batch)
        leaves = [forest.search(u, visits) for u in units]
        yield {"leaf": [x for visited in leaves for x in visited],
               "id": np.repeat(ids, [len(x) for x in leaves]),
               "vector": [v for v, x in zip(found, leaves) for _ in x]}

    stored = written(map_texts(rows, "tree int, leaf long, region long, id long, vector binary", placed),
                     "neighbour-leaves")
    questions = map_texts(asked, "leaf long, id long, vector binary", asking)
    # The number of leaves is bounded by the sample, and so is this table.
    parts = F.broadcast(stored.groupBy("leaf").agg(F.ceil(F.count("*") / chunk).cast("int").alias("parts")))
    leaves = stored.join(parts, "leaf").select(
        "leaf", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "id", "vector")
    questions = questions.join(parts, "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "vector")

    def pairs_of(found) -> pa.Table:
        """A table of arrays of queries, vectors and cosines."""
        columns = [np.concatenate(x) for x in zip(*found)] or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    def opened(asked: pa.Table, held: pa.Table):
        """Ids and vectors of both sides; one copy more than asked for, as the query may be among them."""
        ids, vectors = held["id"].to_numpy(), held["vector"].to_pylist()
        kept = _few_copies(ids, vectors, near + 1)
        return (asked["id"].to_numpy(), unpacked(asked["vector"].to_pylist()),
                ids[kept], unpacked([vectors[i] for i in kept]))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pairs_of(())
        query_ids, queries, ids, vectors = opened(asked, held)

        def candidates():
            for start, rough in _cosines(queries, vectors):
                rough[query_ids[start:start + len(rough), None] == ids] = -np.inf
                least = np.partition(rough, -near, axis=1)[:, -near, None] if near < len(ids) else -2
                places, rows = np.nonzero((rough >= least) & (rough > -np.inf))
                yield query_ids[start + places], ids[rows], _exact(queries[start + places], vectors[rows])

        return pairs_of(candidates())

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= near)
                .select("query_id", "rank", "vec_id", "score"))

    pair = "query_id long, vec_id long, score double"
    first = written(ranked(questions.groupBy("leaf", "part").cogroup(leaves.groupBy("leaf", "part"))
                           .applyInArrow(compare, pair)), "neighbour-candidates")

    # What is nearer than the last neighbour found so far can only lie in these regions.
    last = first.where(F.col("rank") == near).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    asked = asked.join(last, "id", "left").select("id", "vector", F.coalesce("least", F.lit(-1.0)).alias("least"))

    def asking_regions(batch):
        ids, found, units, good = read(batch)
        least = batch.column(2).to_numpy()[good]
        # The distance of unit vectors with this cosine, and some room for rounding.
        places, regions = forest.regions(units, np.sqrt(np.maximum(2 - 2 * least, 0) + 1e-12))
        yield {"region": regions, "id": ids[places], "vector": [found[i] for i in places], "least": least[places]}

    held_rows = max(1, REGION_COMPONENTS // dimensions)
    shares = -(-asked.count() // held_rows) or 1
    parts = F.broadcast(stored.where("tree = 0").groupBy("region")
                        .agg(F.ceil(F.count("*") / held_rows).cast("int").alias("parts")))
    regions = stored.where("tree = 0").join(parts, "region").select(
        "region", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "id", "vector")
    questions = (map_texts(asked, "region long, id long, vector binary, least double", asking_regions)
                 .join(parts, "region").select(
        "region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"), "id", "vector", "least"))

    def complete(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pairs_of(())
        query_ids, queries, ids, vectors = opened(asked, held)
        # Rounding differs between ways to add up, so what comes close to the limit stays.
        least = asked["least"].to_numpy() - 1e-9

        def nearer():
            for start, rough in _cosines(queries, vectors):
                for i in np.flatnonzero(rough.max(axis=1) >= least[start:start + len(rough)]):
                    rows = np.flatnonzero(rough[i] >= least[start + i])
                    found, scores = _best(ids[rows], vectors[rows], queries[start + i], query_ids[start + i], near)
                    yield np.full(len(found), query_ids[start + i]), found, scores

        return pairs_of(nearer())

    keys = ("region", "part", "share")
    return ranked(first.select("query_id", "vec_id", "score").unionByName(
        questions.groupBy(*keys).cogroup(regions.groupBy(*keys)).applyInArrow(complete, pair)))
