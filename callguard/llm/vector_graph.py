"""Near-duplicate vectors, counted around pivots where they are dense and searched for elsewhere.

Pivots are sampled from all vectors, so a group much larger than a cluster holds some. Vectors in
range of a pivot form a core around the nearest one. Angles to the pivots bound the angle between
a vector and a core: a core wholly in range counts by its size, one out of reach not at all, and
only those on the border are compared. Links with vectors in cores are therefore all found.

The other vectors search a flat graph of pruned neighbour lists for each other. They are dealt to overlapping clusters. In each cluster a graph is built: a vector's nearest
others and some distant ones are candidates, and a candidate is kept unless a kept one lies much
closer to it, which leaves few edges that lead in all directions. The lists of a vector from all
its clusters are united. Then each cluster, with the neighbours that its lists name, searches for
its own vectors: a greedy walk from the medoid nears the query, and once vectors in range are
found, the search spreads through the neighbours of all that are in range. Distances are computed
in double precision, so every link reported is a true one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callguard.llm.batches import saved
from callguard.llm.components import components

MIN_COSINE = 0.93
# Distinct vectors of a cluster, about. Pivots that clusters form around are sampled from all
# vectors and broadcast; beyond MOST_PIVOTS of them clusters grow instead.
CLUSTER_VECTORS = 3000
MOST_PIVOTS = 20_000
OVERLAP = 3
NEAREST, DISTANT, LONGEST_LIST = 48, 16, 32
# How much closer to a kept neighbour a candidate must be to be dropped.
SLACK = 1.2
BEAM = 16
# Vectors compared with a core at once, about.
ASKING_VECTORS = 10_000
# Angles are trusted up to this error; what lies within it is compared.
ANGLE_ERROR = 1e-6


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, scaled to length 1 in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    # Very large or small components would overflow or vanish when squared.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_lists(x: np.ndarray) -> list[np.ndarray]:
    """Neighbour lists of the rows of ``x``."""
    lists = []
    distant = np.unique(np.linspace(0, len(x) - 1, DISTANT).astype(int))
    for lo in range(0, len(x), 512):
        cosines = x[lo : lo + 512] @ x.T
        near = np.argpartition(-cosines, min(NEAREST, len(x) - 1), axis=1)[:, : NEAREST + 1]
        for at, row in enumerate(near, lo):
            options = np.union1d(row, distant)
            options = options[options != at]
            far = np.sqrt(np.maximum(0, 2 - 2 * cosines[at - lo, options]))
            order = np.argsort(far, kind="stable")
            options, far = options[order], far[order]
            between = np.sqrt(np.maximum(0, 2 - 2 * x[options] @ x[options].T))
            kept, open_ = [], np.ones(len(options), dtype=bool)
            while open_.any() and len(kept) < LONGEST_LIST:
                best = int(open_.argmax())
                kept.append(options[best])
                open_ &= SLACK * between[best] > far
                open_[best] = False
            lists.append(np.array(kept, dtype=np.int64))
    return lists


def in_range(x: np.ndarray, lists: list[np.ndarray], medoid: int, query: int, least: float) -> np.ndarray:
    """Rows of ``x`` found with a cosine of at least ``least`` to row ``query``."""
    seen = np.zeros(len(x), dtype=bool)
    found: list[np.ndarray] = []
    seen[[medoid, query]] = True
    pool = np.unique([medoid, query])
    near = x[pool] @ x[query]
    wave = pool
    while len(wave):
        onward = np.unique(np.concatenate([lists[i] for i in wave]))
        onward = onward[~seen[onward]]
        seen[onward] = True
        cosines = x[onward] @ x[query]
        hits = onward[cosines >= least]
        found.append(hits)
        # All in range are followed, and others only while they are among the nearest so far.
        pool, near = np.concatenate([pool, onward]), np.concatenate([near, cosines])
        top = np.argsort(-near, kind="stable")[:BEAM]
        pool, near = pool[top], near[top]
        wave = np.union1d(hits, np.intersect1d(pool, onward))
    out = np.concatenate([*found, [medoid]] if medoid != query and x[medoid] @ x[query] >= least else found)
    return out.astype(np.int64)


def link_near_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                      least: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row.

    Vectors with the same label and length are linked when their cosine is at least ``least``;
    ``n_links`` counts a row's links, ``component_id`` is the smallest id it reaches over links,
    and ``kept`` marks that row. Rows with a null label, and vectors that are null, empty, zero
    or hold null or non-finite components, link with nothing. Equal vectors are searched for
    once and count as many times as they occur, so copies cost nothing extra.

    Every link is a true one. Those of vectors near a pivot are all found; the search among the
    others may miss some, see ``recall``. Pivots are sampled from all vectors, so a dense region
    gets more of them.
    """
    v = F.col("vector")
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                     F.col(vector).cast("array<double>").alias("vector"))
    sound = v.isNotNull() & F.col("label").isNotNull() & F.exists(v, lambda c: c != 0) & F.forall(
        v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    )
    group = F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", F.size(v), v))
    # Equal vectors share a key; -0.0 equals 0.0.
    rows = saved(rows.withColumn("vector", F.transform(v, lambda c: c + 0.0)).withColumn("same", group), "vectors")
    distinct = saved(
        rows.where("same is not null").groupBy("same").agg(
            F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
            F.first("vector").alias("vector"),
        ).withColumn("space", F.xxhash64("label", F.size("vector"))).drop("label"), "distinct_vectors"
    )
    linked = saved(_search(distinct, least), "vector_links")
    counts = linked.where("linked is null").groupBy(F.col("id").alias("_id")).agg(F.sum("n").alias("n"))
    reached = components(linked.where("linked is not null"), "id", "linked")
    result = distinct.join(counts, F.col("id") == F.col("_id"), "left").join(reached, F.col("id") == F.col("node"), "left")
    found = saved(result.select(
        F.col("same").alias("_same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    ), "vector_groups")
    out = rows.join(found, F.col("same") == F.col("_same"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _search(distinct: DataFrame, least: float) -> DataFrame:
    """Rows ``id``, ``n`` with a vector's number of links, and ``id``, ``linked`` that connect the linked ones."""
    spark = distinct.sparkSession
    total = distinct.count()
    wanted = min(MOST_PIVOTS, -(-total // CLUSTER_VECTORS))
    # Each space gets pivots for its share of the vectors, and one at least is not needed:
    # vectors without a pivot of their space form one cluster.
    sample = distinct.orderBy(F.xxhash64("same")).limit(wanted).select("space", "id", "vector").collect()
    by_space: dict[int, list] = {}
    for row in sample:
        by_space.setdefault(row.space, []).append(row)
    pivots = spark.sparkContext.broadcast({
        space: (np.array([row.id for row in rows]), unit_rows(pa.array([row.vector for row in rows], pa.list_(pa.float64()))))
        for space, rows in by_space.items()
    })
    placed = saved(_placed(distinct, pivots, least), "placed_vectors")
    rest = placed.where("core is null").drop("core", "angle")
    return _core_links(placed, pivots, least).unionByName(_graph_links(rest, pivots, least))


def _placed(distinct: DataFrame, pivots, least: float) -> DataFrame:
    """Vectors with the id of the nearest pivot, if that is in range, and the angle to it."""

    def place(batches):
        for batch in batches:
            for part, names, centres in _by_space(batch, pivots.value):
                cosines = unit_rows(part.column(3)) @ centres.T
                near = cosines.argmax(axis=1)
                best = cosines[np.arange(len(near)), near]
                far = ~(best >= least)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[near], mask=far), pa.array(np.arccos(np.minimum(best, 1)), mask=far)],
                    ["id", "space", "copies", "vector", "core", "angle"],
                )

    return distinct.select("id", "space", "copies", "vector").mapInArrow(
        place, "id bigint, space bigint, copies bigint, vector array<double>, core bigint, angle double"
    )


def _by_space(batch: pa.RecordBatch, pivots: dict):
    """Rows of each space in a batch, with its pivots' ids and vectors; without any, one that is in no range."""
    spaces = batch.column(1).to_numpy()
    for space in np.unique(spaces):
        part = batch.filter(pa.array(spaces == space))
        yield part, *pivots.get(space, (np.array([-1]), np.full((1, len(part.column(3)[0])), np.nan)))


def _core_links(placed: DataFrame, pivots, least: float) -> DataFrame:
    """Links with the vectors of cores, as ``_search`` returns them."""
    widest = np.arccos(least)
    facts = placed.where("core is not null").groupBy("core").agg(F.max("angle").alias("radius"), F.sum("copies").alias("copies"))
    # One row for each pivot at most.
    cores = placed.sparkSession.sparkContext.broadcast({row.core: (row.radius, row.copies) for row in facts.collect()})
    fields = ["id", "linked", "n", "core", "home", "copies", "vector"]
    kinds = [pa.int64()] * 6 + [pa.list_(pa.float64())]

    def ask(batches):
        for batch in batches:
            for part, names, centres in _by_space(batch, pivots.value):
                ids, copies, home = part.column(0).to_numpy(), part.column(2).to_numpy(), part.column(4)
                inside = home.is_valid().to_numpy(zero_copy_only=False)
                own = home.fill_null(-1).to_numpy()
                radius, held = np.array([cores.value.get(name, (-np.inf, 0)) for name in names]).T
                angles = np.arccos(np.clip(unit_rows(part.column(3)) @ centres.T, -1, 1))
                # A vector without a core is in range of no pivot, so no core is wholly in its range.
                whole = inside[:, None] & (angles + radius <= widest - ANGLE_ERROR) & (held > 0)
                border = (angles - radius <= widest + ANGLE_ERROR) & ~whole
                n = whole @ held.astype(np.int64) - np.where((whole & (names == own[:, None])).any(axis=1), copies, 0)
                at, core = np.nonzero(whole)
                joined = np.unique(np.stack([own[at], names[core]]), axis=1)
                some = np.flatnonzero(n)
                yield _table(fields, kinds, id=ids[some], n=n[some])
                yield _table(fields, kinds, id=joined[0], linked=joined[1])
                at, core = np.nonzero(border)
                for lo in range(0, len(at), ASKING_VECTORS):
                    rows = at[lo : lo + ASKING_VECTORS]
                    yield _table(fields, kinds, id=ids[rows], core=names[core[lo : lo + ASKING_VECTORS]],
                                 home=home.take(pa.array(rows)), copies=copies[rows], vector=part.column(3).take(pa.array(rows)))

    asked = saved(placed.mapInArrow(ask, "id bigint, linked bigint, n bigint, core bigint, home bigint, copies bigint, "
                                         "vector array<double>"), "core_borders")
    asking = asked.where("core is not null").drop("linked", "n")
    slices = asking.groupBy(F.col("core").alias("_core")).agg(F.ceil(F.count(F.lit(1)) / ASKING_VECTORS).cast("int").alias("slices"))
    members = placed.where("core is not null").select("id", "core", F.col("core").alias("home"), "copies", "vector")
    # Every slice of those that ask meets the whole core. There is a row of slices for each pivot at most.
    dealt = asking.withColumn("asks", F.lit(True)).unionByName(members.withColumn("asks", F.lit(False))).join(
        F.broadcast(slices), F.col("core") == F.col("_core")
    ).withColumn("slice", F.explode(F.expr("if(asks, array(int(pmod(xxhash64(id), slices))), sequence(0, slices - 1))")))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        asking, core = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        ids, others = asking.column("id").to_numpy(), core.column("id").to_numpy()
        copies, held = asking.column("copies").to_numpy(), core.column("copies").to_numpy()
        pivot = table.column("core")[0].as_py()
        outside = asking.column("home").is_null().to_numpy()
        home = np.where(outside, ids, asking.column("home").fill_null(-1).to_numpy())
        x, y = unit_rows(asking.column("vector")), unit_rows(core.column("vector"))
        n, back = np.zeros(len(ids), dtype=np.int64), np.zeros(len(others), dtype=np.int64)
        for lo in range(0, len(ids), 512):
            rows = slice(lo, lo + 512)
            hits = (x[rows] @ y.T >= least) & (ids[rows, None] != others)
            n[rows] = np.where(hits, held, 0).sum(axis=1)
            # Vectors outside all cores are asked by none, so they count for the core here.
            back += np.where(hits[outside[rows]], copies[rows][outside[rows], None], 0).sum(axis=0)
        some, backed, joined = np.flatnonzero(n), np.flatnonzero(back), np.unique(home[n > 0])
        return pa.table({
            "id": np.concatenate([ids[some], others[backed], joined]),
            "linked": pa.array([None] * (len(some) + len(backed)) + [pivot] * len(joined), pa.int64()),
            "n": pa.array([*n[some].tolist(), *back[backed].tolist(), *[None] * len(joined)], pa.int64()),
        })

    compared = dealt.drop("_core", "slices").groupBy("core", "slice").applyInArrow(compare, "id bigint, linked bigint, n bigint")
    # All of a core are linked with its pivot.
    inner = placed.where("core is not null").select("id", F.col("core").alias("linked"), F.lit(None).cast("long").alias("n"))
    return asked.where("core is null").select("id", "linked", "n").unionByName(compared).unionByName(inner)


def _table(fields: list[str], kinds: list[pa.DataType], **columns) -> pa.RecordBatch:
    """A batch of some columns; the other fields are null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([
        pa.array(columns[f], k) if isinstance(columns.get(f), np.ndarray) else columns.get(f, pa.nulls(size, k))
        for f, k in zip(fields, kinds)
    ], fields)


def _graph_links(distinct: DataFrame, pivots, least: float) -> DataFrame:
    """Links among vectors outside all cores, as ``_search`` returns them."""

    def deal(batches):
        for batch in batches:
            for part, _, centres in _by_space(batch, pivots.value):
                if len(centres) == 1:
                    near = np.zeros((part.num_rows, 1), dtype=np.int64)
                else:
                    near = np.argsort(-(unit_rows(part.column(3)) @ centres.T), axis=1, kind="stable")[:, :OVERLAP]
                for rank in range(near.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(near[:, rank]), pa.array(np.full(len(near), rank == 0))],
                        ["id", "space", "copies", "vector", "cluster", "home"],
                    )

    dealt = saved(distinct.select("id", "space", "copies", "vector").mapInArrow(
        deal, "id bigint, space bigint, copies bigint, vector array<double>, cluster bigint, home boolean"
    ), "clusters")

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        lists = pruned_lists(unit_rows(table.column("vector")))
        a = np.repeat(ids, [len(each) for each in lists])
        b = ids[np.concatenate(lists)] if len(a) else a
        # Edges lead both ways.
        return pa.table({"id": np.concatenate([a, b]), "other": np.concatenate([b, a])})

    edges = dealt.groupBy("space", "cluster").applyInArrow(build, "id bigint, other bigint")
    united = saved(edges.groupBy("id").agg(F.collect_set("other").alias("others")), "neighbour_lists")

    # A cluster searches for its home vectors among all its own and those their lists name.
    home = dealt.where("home").select("space", "cluster", "id")
    named = home.join(united, "id").select("space", "cluster", F.explode("others").alias("id"))
    members = dealt.select("space", "cluster", "id").unionByName(named).distinct()
    facts = dealt.where("home").select("id", "copies", "vector", F.col("cluster").alias("home"))
    ready = members.join(facts, "id").join(united, "id", "left")

    def search(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        x = unit_rows(table.column("vector"))
        order = np.argsort(ids)
        lists = []
        for others in table.column("others").to_pylist():
            at = np.searchsorted(ids, others or [], sorter=order)
            at = order[np.minimum(at, len(ids) - 1)]
            lists.append(at[ids[at] == np.array(others or [], dtype=np.int64)])
        medoid = int(np.argmax(x @ x.mean(axis=0)))
        out, groups = [], np.arange(len(ids))
        for query in np.flatnonzero(table.column("home").to_numpy() == table.column("cluster").to_numpy()):
            hits = in_range(x, lists, medoid, query, least)
            if len(hits):
                out.append((ids[query], int(copies[hits].sum())))
                _join(groups, np.append(hits, query))
        roots = np.array([_root(groups, at) for at in range(len(groups))])
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        first = [*[i for i, _ in out], *ids[moved]]
        return pa.table({
            "id": pa.array(first, pa.int64()),
            "linked": pa.array([None] * len(out) + ids[roots[moved]].tolist(), pa.int64()),
            "n": pa.array([n for _, n in out] + [None] * len(moved), pa.int64()),
        })

    return ready.groupBy("space", "cluster").applyInArrow(search, "id bigint, linked bigint, n bigint")


def _root(groups: np.ndarray, at: int) -> int:
    while groups[at] != at:
        groups[at] = groups[groups[at]]
        at = groups[at]
    return int(at)


def _join(groups: np.ndarray, members: np.ndarray) -> None:
    """Put all members into one group; most point to the same group already."""
    roots = sorted({_root(groups, at) for at in np.unique(groups[members])})
    groups[roots] = roots[0]
    groups[members] = roots[0]


def recall(df: DataFrame, result: DataFrame, queries: int = 200, vec_id: str = "vec_id", vector: str = "embedding",
           label: str = "label", least: float = MIN_COSINE) -> float:
    """Share of true links that ``link_near_vectors`` found for some vectors, chosen by a hash.

    The chosen vectors are compared with all rows; only they, a fixed number, are broadcast.
    """
    sound = df.where(F.col(label).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(vec_id).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("v")
    ).where(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & F.exists("v", lambda c: c != 0))
    asked = sound.orderBy(F.xxhash64("id"), "id").limit(queries).collect()

    def count(batches):
        for batch in batches:
            for row, name, v in zip(*(c.to_pylist() for c in batch.columns)):
                x = np.array(v)
                hits = [a.id for a in asked if a.label == name and a.id != row and len(a.v) == len(v)
                        and x @ np.array(a.v) / np.linalg.norm(x) / np.linalg.norm(a.v) >= least]
                yield pa.RecordBatch.from_arrays([pa.array(hits, pa.int64())], ["id"])

    true = sound.mapInArrow(count, "id bigint").groupBy("id").count()
    both = true.join(result, F.col("id") == F.col("vec_id")).agg(
        F.sum("count").alias("all"), F.sum(F.least("count", "n_links")).alias("found")
    ).first()
    return both.found / both.all if both.all else 1.0
