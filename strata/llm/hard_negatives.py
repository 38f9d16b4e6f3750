"""Hard negatives by exact inner-product search in cover trees.

Vectors of one label are stored in trees of bounded size, cut from an order that
keeps similar vectors together. Each vector gets one more component that brings
all of a tree to the same norm, so the nearest are those with the greatest inner
product. Every node of a tree covers its vectors within a radius that shrinks from
level to level; with it, the distance to the node's centre bounds the inner
products of all it covers.

Blocks of anchors search the trees node by node, the most promising first. Nodes
whose bounds lie outside the score windows still open are skipped, with all below
them; the vectors of the leaves that remain are scored exactly.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.files import create_file, open_random
from strata.llm.frames import shuffle_width
from strata.session import cut_lineage, scratch_path

#: Vectors of a tree, and of a leaf that is not split further.
TREE_ROWS, LEAF_ROWS = 16_384, 64
#: So many rows a centre has to cover to be a node of its own, and so many centres are tried before the rest stay together.
LEAST_COVERED, CENTRES = 8, 32
#: Anchors that search together.
BLOCK_ROWS = 128
#: Up to here, sums of products of whole numbers are exact in floating point.
EXACT = 2.0 ** 53
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x). Rows without an
    id or label and those whose vector is NULL or holds NULL or a non-finite
    number are left out; of several rows of an id one stays."""
    limit = F.lit(float("inf"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact; those beyond 64 bits count as the greatest or smallest number."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = np.dot(whole(a), whole(b).T) if a.shape[1] else np.zeros((len(a), len(b)), object)
    return np.clip(exact, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)


class CoverTree:
    """Vectors in an order in which each node covers the rows ``begin`` to ``end``, the first being its centre.

    ``nodes`` holds begin, end, first child and number of children of each node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, radii: np.ndarray):
        self.ids, self.vectors, self.nodes, self.radii = ids, vectors, nodes, radii
        squares = (vectors ** 2).sum(axis=1)
        self.norm = float(np.sqrt(squares.max(initial=0)))

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors ** 2).sum(axis=1)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])
        order = np.arange(len(ids))
        nodes, radii, at = [[0, len(ids), 0, 0]], [0.0], 0

        def distances(begin: int, end: int) -> np.ndarray:
            return np.sqrt(((lifted[order[begin:end]] - lifted[order[begin]]) ** 2).sum(axis=1))

        leaves: set[int] = set()
        while at < len(nodes):
            begin, end = nodes[at][:2]
            radii[at] = float(distances(begin, end).max(initial=0))
            if at not in leaves and end - begin > LEAF_ROWS and radii[at]:
                sizes, loose = CoverTree.split(order, lifted, begin, end, radii[at] / 2)
                if sizes:
                    nodes[at][2:] = len(nodes), len(sizes) + (loose > 0)
                    if loose:
                        leaves.add(len(nodes) + len(sizes))
                        sizes.append(loose)
                    for last in (begin + np.cumsum(sizes)).tolist():
                        nodes.append([begin, last, 0, 0])
                        radii.append(0.0)
                        begin = last
            at += 1
        return CoverTree(ids[order], vectors[order], np.array(nodes), np.array(radii))

    @staticmethod
    def split(order: np.ndarray, lifted: np.ndarray, begin: int, end: int, radius: float) -> tuple[list[int], int]:
        """Put the rows of a node into the order of its children; returns their
        sizes, and the number of rows left over at the end. Each row that no centre
        covers yet becomes a centre. Rows whose centre covers hardly any others
        are left over, as are all that remain when that is so for most centres."""
        rest, covered, loose, tried, useful = order[begin:end], [], [], 0, 0
        while len(rest) and (tried < CENTRES or useful > tried // 4):
            near = ((lifted[rest] - lifted[rest[0]]) ** 2).sum(axis=1) <= radius ** 2
            enough = near.sum() >= LEAST_COVERED
            (covered if enough else loose).append(rest[near])
            rest, tried, useful = rest[~near], tried + 1, useful + enough
        order[begin:end] = np.concatenate([*covered, *loose, rest])
        return [len(c) for c in covered], end - begin - sum(map(len, covered))

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, ids=self.ids, vectors=self.vectors, nodes=self.nodes, radii=self.radii)
        return out.getvalue()

    @staticmethod
    def load(data: bytes) -> CoverTree:
        stored = np.load(io.BytesIO(data))
        return CoverTree(*(stored[k] for k in ("ids", "vectors", "nodes", "radii")))


def score_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with anything that each node covers."""
    norm = np.maximum(norm, 1.0)
    length = np.sqrt((queries ** 2).sum(axis=1))[:, None]
    along = queries @ centres.T / np.maximum(length, 1e-300) * norm  # with queries as long as the lifted vectors
    away = np.sqrt(np.maximum(2 * norm ** 2 - 2 * along, 0))
    slack = 1e-6 * norm ** 2
    most = norm ** 2 - np.maximum(away - radii, 0) ** 2 / 2 + slack
    least = norm ** 2 - np.minimum(away + radii, 2 * norm) ** 2 / 2 - slack
    return least * length / norm, most * length / norm


class Windows:
    """The ``most`` greatest scores found so far in each score window of each query; of equal scores the smallest ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = low.copy(), high, most
        self.found = np.zeros((3, 0), np.int64)  # window, score, id

    def open(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which queries may find more among scores from ``least`` to ``most``."""
        return ((most[:, None] >= self.low) & (least[:, None] <= self.high)).any(axis=1)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        new, width = [self.found], self.low.shape[1]
        for w in range(width):
            inside = allowed & (scores >= self.low[queries, w, None]) & (scores <= self.high[queries, w, None])
            if inside.sum() > 4 * self.most * len(queries):  # only scores as good as the last one wanted can stay
                ranked = np.where(inside, scores, np.iinfo(np.int64).min)
                at = max(0, ranked.shape[1] - self.most)
                inside &= ranked >= np.partition(ranked, at, axis=1)[:, at, None]
            row, column = np.nonzero(inside)
            new.append(np.stack([queries[row] * width + w, scores[row, column], ids[column]]))
        window, score, number = np.concatenate(new, axis=1)
        order = np.lexsort((number, -score, window))
        window, score, number = window[order], score[order], number[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.most - 1
        self.low.reshape(-1)[window[last]] = score[last]
        self.found = np.stack([window, score, number])[:, rank < self.most]


class Forest:
    """The stored trees, read as searches need them."""

    def __init__(self, directory: list[str]):
        self.directory = directory

    def search(self, ids: np.ndarray, queries: np.ndarray, wanted: Windows, allowed) -> None:
        """Fill ``wanted`` with the best of all stored vectors; ``allowed`` says
        which queries may find vectors of given labels."""
        for uri in self.directory:
            with open_random(uri) as file:
                for batch in pq.ParquetFile(file).iter_batches(1024):
                    trees = batch.to_pydict()
                    same = [i for i, c in enumerate(trees["centre"]) if len(c) == queries.shape[1]]
                    if same:
                        self.descend(ids, queries, wanted, allowed, {k: [v[i] for i in same] for k, v in trees.items()})

    def descend(self, ids: np.ndarray, queries: np.ndarray, wanted: Windows, allowed, trees: dict[str, list]) -> None:
        """Search some trees, the node with the greatest possible score first."""
        may = allowed(np.array(trees["label"]))
        least, most = score_bounds(queries, np.array(trees["centre"], float).reshape(-1, queries.shape[1]),
                                   np.array(trees["radius"]), np.array(trees["norm"]))
        number = count()
        ahead = [(-float(most[may[:, t], t].max()), next(number), least[:, t], most[:, t], t, None, 0)
                 for t in range(len(may[0])) if may[:, t].any()]
        heapq.heapify(ahead)
        while ahead:
            _, _, low, high, t, tree, node = heapq.heappop(ahead)
            some = np.flatnonzero(may[:, t] & wanted.open(low, high))
            if not len(some):
                continue
            if tree is None:
                with open_random(trees["uri"][t]) as file:
                    file.seek(trees["start"][t])
                    tree = CoverTree.load(file.read(trees["bytes"][t]))
            begin, end, first, children = tree.nodes[node]
            if not children:
                others = tree.ids[begin:end] != ids[some, None]
                wanted.offer(some, products(queries[some], tree.vectors[begin:end]), tree.ids[begin:end], others)
                continue
            low, high = score_bounds(queries, tree.vectors[tree.nodes[first:first + children, 0]],
                                     tree.radii[first:first + children], np.array(tree.norm))
            for c in range(children):
                heapq.heappush(ahead, (-float(high[some, c].max()), next(number), low[:, c], high[:, c], t, tree, first + c))


def place_among(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``place``, the number of the nearest of ``pivots`` (0 for vectors of another length)."""

    def nearest(batches):
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            place = np.zeros(len(vectors), np.int32)
            same = [i for i, v in enumerate(vectors) if pivots.size and len(v) == pivots.shape[1]]
            if same:
                place[same] = ((pivots ** 2).sum(axis=1) - 2 * np.array([vectors[i] for i in same]) @ pivots.T).argmin(axis=1)
            yield batch.append_column("place", pa.array(place))

    return rows.mapInArrow(nearest, "vec_id long, label long, vector array<double>, place int")


def plant_trees(placed: DataFrame, folder: str) -> list[str]:
    """Store all rows in cover trees below ``folder``; returns the files that list the trees."""
    dim = F.size("vector")
    ranges = (placed.repartitionByRange(shuffle_width(placed.sparkSession), "label", dim, "place", F.xxhash64("vec_id"))
              .sortWithinPartitions("label", dim, "place"))

    def whole_trees(batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        kind, ids, vectors = None, [], []
        for batch in batches:
            for i, label, vector in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "vector"))):
                if ids and ((label, len(vector)) != kind or len(ids) == TREE_ROWS):
                    yield kind[0], np.array(ids), np.array(vectors, float).reshape(len(ids), -1)
                    ids, vectors = [], []
                kind = label, len(vector)
                ids.append(i)
                vectors.append(vector)
        if ids:
            yield kind[0], np.array(ids), np.array(vectors, float).reshape(len(ids), -1)

    def plant(batches):
        file, listed = None, []
        for label, ids, vectors in whole_trees(batches):
            if file is None:
                uri, file = create_file(folder, ".trees")
            tree, start = CoverTree.build(ids, vectors), file.tell()
            file.write(tree.dump())
            listed.append({"label": label, "centre": tree.vectors[0].tolist(), "radius": tree.radii[0], "norm": tree.norm,
                           "uri": uri, "start": start, "bytes": file.tell() - start})
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pylist(listed)

    listed = f"{folder}/listed"
    schema = "label long, centre array<double>, radius double, norm double, uri string, start long, bytes long"
    ranges.mapInArrow(plant, schema).write.parquet(listed)
    return sorted(placed.sparkSession.read.parquet(listed).inputFiles())


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: float = 256.0, pivots: int = 256) -> DataFrame:
    """Negatives that score almost as high as positives: (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).

    ``rows`` are (vec_id, label, embedding); those that ``anchors`` selects are
    searched for. A score is the inner product with the anchor of vectors whose
    components are floor(scale * x). An anchor's positives are the best
    ``positives`` other rows of its label. For each of them, the best
    ``negatives`` rows of other labels are returned whose score is between
    ``window[0]`` and ``window[1]`` per cent of the positive's. Equal scores rank
    by id. The search is exact; ``pivots`` rows, chosen by a hash of their ids,
    only decide which vectors are stored together.

    Rows without id or label or with a NULL or non-finite component take no part;
    of rows that share an id, that with the smallest label and vector does.
    Vectors are compared with those of the same length. Other columns are ignored
    and no rows give no rows.
    """
    spark = rows.sparkSession
    whole = cut_lineage(whole_vectors(rows, scale))
    total = whole.count()
    chance = F.pmod(F.xxhash64("vec_id", F.lit(13)), F.lit(1 << 40)) < int((1 << 40) * min(1.0, pivots / max(1, total)))
    sample = [r.vector for r in whole.where(chance).select("vector").collect()]
    common = max(map(len, sample), default=0)
    sample = [v for v in sample if len(v) == common]
    placed = cut_lineage(place_among(whole, np.array(sample, float).reshape(len(sample), common)))
    forest = Forest(plant_trees(placed, scratch_path(spark, "trees")))
    asking = placed.where(anchors)
    blocks = asking.repartitionByRange(max(1, -(-asking.count() // BLOCK_ROWS)), "label", "place", F.xxhash64("vec_id"))

    def search(ids: np.ndarray, labels: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        far = np.iinfo(np.int64).max
        near = Windows(np.full((len(ids), 1), -far), np.full((len(ids), 1), far), positives)
        forest.search(ids, queries, near, lambda kinds: labels[:, None] == kinds)
        owner, score, positive = near.found
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        low, high = np.full((len(ids), positives), far), np.full((len(ids), positives), -far)
        low[owner, rank] = [-(-window[0] * s // 100) for s in score.tolist()]
        high[owner, rank] = [window[1] * s // 100 for s in score.tolist()]
        hard = Windows(low, high, negatives)
        forest.search(ids, queries, hard, lambda kinds: labels[:, None] != kinds)
        slot, found, negative = hard.found
        pair = np.searchsorted(owner * positives + rank, slot)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (ids[owner[pair]], positive[pair],
                                   (np.arange(len(slot)) - np.searchsorted(slot, slot) + 1).astype(np.int32),
                                   negative, score[pair], found)], names=[c.split()[0] for c in RESULT.split(", ")])

    def mine(batches):
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for length in np.unique(lengths):
                some = batch.filter(pa.array(lengths == length))
                for at in range(0, len(some), BLOCK_ROWS):
                    block = some.slice(at, BLOCK_ROWS)
                    yield search(block.column("vec_id").to_numpy(), block.column("label").to_numpy(),
                                 np.array(block.column("vector").to_pylist(), float).reshape(len(block), -1))

    return blocks.mapInArrow(mine, RESULT)
