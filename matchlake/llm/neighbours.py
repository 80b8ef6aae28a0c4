"""Exact groups of near-duplicate documents by Jaccard similarity of their word shingles.

Two documents are linked when they share at least three quarters of their
combined shingles. Documents without a common shingle are all equally far apart
(distance 1), so regions are built around shingles: a document lies in the
region of each of its rarest shingles, and has to be in so many regions that no
linked document can miss all of them.

- In a small region every two documents meet. Linked documents meet in many
  regions, and pairs that met too seldom are dropped.
- A large region has a pivot, and each document is compared with the pivot
  only. That links whole groups of near copies at once. Documents that are then
  still in different groups meet in a second join, unless their distances to
  the pivot differ by more than linked documents' can (triangle inequality).

Pairs whose sketches of a few bits for each shingle differ too much are dropped.
Those that remain are compared shingle by shingle, so no link is missed or made up.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.components import components
from matchlake.llm import sieve
from matchlake.llm.words import mix, shingle_hashes, text_groups, word_hashes

#: Entries of a bucket of regions; documents of a small region.
BUCKET, SMALL = 1 << 18, 32
#: Shingles counted together; how often one of them must occur there to be noted, and how many of those are kept.
COUNTED, NOTED, FREQUENT = 1 << 22, 4, 200_000

#: A document in a region: its size, the region's place in its order, and how many frequent shingles end that order.
_ENTRY = np.dtype([("shingle", "<u8"), ("node", "<i8"), ("n", "<i4"), ("place", "<i4"), ("often", "<i4")])


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text."""
    for _, data, offsets in text_groups(texts):
        shingles, starts = shingle_hashes(*word_hashes(data, offsets), size)
        for begin, end in zip(starts.tolist(), starts[1:].tolist()):
            own = np.sort(shingles[begin:end])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own


def _node(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set: equal sets are one node of the graph."""
    total = int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) * 31 + len(shingles)
    return (total + (1 << 63)) % (1 << 64) - (1 << 63)


def _nodes(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, number of shingles and node of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _node(s)) for s in _shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
                                              pa.array([h for _, h in sets], pa.int64())], ["doc_id", "n_shingles", "node"])

    schema = documents.select("doc_id").withColumns({"n_shingles": F.lit(0).cast("long"), "node": F.lit(0).cast("long")}).schema
    return documents.mapInArrow(run, schema)


def _noted(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that occur at least ``NOTED`` times, and how often. Sorts the given array in place, as a copy would take as much again."""
    shingles.sort()
    often = np.unique(shingles[NOTED - 1:][shingles[NOTED - 1:] == shingles[:len(shingles) - NOTED + 1]])
    return often, np.searchsorted(shingles, often, "right") - np.searchsorted(shingles, often)


def _frequent(documents: DataFrame, size: int) -> np.ndarray:
    """Shingles found in many documents, sorted. They only decide in which order shingles are taken."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            together = np.concatenate([np.zeros(0, np.uint64), *sets])
            sets.clear()
            shingles, times = _noted(together)
            yield pa.RecordBatch.from_pydict({"shingle": shingles.view(np.int64), "times": times})

        held = 0
        for batch in batches:
            for own in _shingle_sets(batch.column(0), size):
                sets.append(own)
                held += len(own)
                if held >= COUNTED:
                    yield from counted()
                    held = 0
        yield from counted()

    noted = documents.select("text").mapInArrow(run, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    kept = noted.orderBy(F.desc("times"), "shingle").limit(FREQUENT).select("shingle").toPandas()["shingle"]
    return np.sort(kept.to_numpy(np.int64).view(np.uint64))


def _rarest(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles whose regions a document must be in: the first by an order in which frequent ones come last.

    A linked document lacks at most a quarter of them, so it has one of the first quarter and one more.
    Also returns how many of those taken are frequent.
    """
    needed = len(shingles) // 4 + 1
    place = np.searchsorted(frequent, shingles)
    often = frequent[np.minimum(place, len(frequent) - 1)] == shingles if len(frequent) else np.zeros(len(shingles), bool)
    few = shingles[~often]
    if len(few) >= needed:
        return few[:needed], 0
    return np.concatenate([few, shingles[often][:needed - len(few)]]), needed - len(few)


def _packed(entries: np.ndarray) -> bytes:
    """The first bytes of all entries, then the second ones, and so on: small numbers then compress to nothing.

    Six bytes of a shingle tell the regions of a bucket apart. Two regions taken for one only cost work.
    """
    entries["shingle"] &= np.uint64(0xFFFFFFFFFFFF0000)
    return entries.view(np.uint8).reshape(len(entries), -1).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(_ENTRY.itemsize, -1).T).view(_ENTRY).ravel()


def _entries(documents: DataFrame, size: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Documents with their regions, packed by bucket of regions."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            parts = []
            for own in _shingle_sets(batch.column(0), size):
                if len(own) and (node := _node(own)) not in seen:
                    seen.add(node)
                    rarest, often = _rarest(own, shared.value)
                    part = np.empty(len(rarest), _ENTRY)
                    part["shingle"], part["node"], part["n"] = rarest, node, len(own)
                    part["place"], part["often"] = np.arange(len(rarest)), often
                    parts.append(part)
            if parts:
                entries = np.concatenate(parts)
                bucket = (entries["shingle"] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                entries = entries[order]
                held = np.flatnonzero(np.diff(starts))
                yield pa.RecordBatch.from_pydict({
                    "bucket": held, "entries": [_packed(entries[starts[b]:starts[b + 1]]) for b in held]})

    return documents.select("text").mapInArrow(run, "bucket long, entries binary")


def _meet(bucket: pa.Table, small: int) -> pa.Table:
    """Pairs of documents that meet in the small regions of a bucket, and who is in its large ones."""
    entries = np.concatenate([_unpacked(e) for e in bucket["entries"].to_pylist()])
    entries = entries[np.lexsort((entries["node"], entries["shingle"]))]
    same = entries["shingle"][1:] == entries["shingle"][:-1]
    entries = entries[np.concatenate([[True], ~(same & (entries["node"][1:] == entries["node"][:-1]))])]
    first = np.flatnonzero(np.concatenate([[True], entries["shingle"][1:] != entries["shingle"][:-1]]))
    held = np.diff(np.append(first, len(entries)))
    of_each = np.repeat(held, held)
    large, entries = entries[of_each > small], entries[(of_each > 1) & (of_each <= small)]
    found = []
    for apart in range(1, small):
        a, b = entries[:-apart], entries[apart:]
        meet = a["shingle"] == b["shingle"]
        if not meet.any():
            break
        a, b = a[meet], b[meet]
        able = 4 * np.minimum(a["n"], b["n"]).astype(np.int64) >= 3 * np.maximum(a["n"], b["n"]).astype(np.int64)
        found.append(np.stack([a["node"][able], b["node"][able], a["n"][able], b["n"][able],
                               np.minimum(a["often"], b["often"])[able]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
    pairs = pairs[:, np.lexsort(pairs[:2])]
    first = np.flatnonzero(np.concatenate([[True], (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)])[:pairs.shape[1]])
    times = np.diff(np.append(first, pairs.shape[1]))
    a, b, n_a, n_b, often = pairs[:, first]
    blank = lambda rows: pa.nulls(len(rows), pa.int64())
    column = lambda one, other: pa.chunked_array([pa.array(x) if isinstance(x, np.ndarray) else x for x in (one, other)])
    wide = lambda name: large[name].astype(np.int64)
    return pa.table({
        "region": column(blank(a), large["shingle"].view(np.int64) if len(large) else blank(large)),
        "a": column(a, wide("node")), "b": column(b, blank(large)), "n_a": column(n_a, wide("n")), "n_b": column(n_b, blank(large)),
        "often": column(often, wide("often")), "times": column(times, blank(large)), "place": column(blank(a), wide("place"))})


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of two to four places per shingle: whether an odd number of shingles falls there.

    Two sketches differ in no more bits than their sets in shingles. One of
    twice the size folds to the smaller by exclusive or of its halves.
    """
    places = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((held & 1).astype(bool)).tobytes()


def _of_nodes(documents: DataFrame, wanted: DataFrame, size: int, kind: str,
              value: Callable[[pa.Array, list[int], list[np.ndarray]], pa.Array]) -> DataFrame:
    """A ``value`` of each wanted ``node`` with its number of shingles. Those of other nodes don't leave the task that reads them.

    ``value`` gets the texts of a batch, the places of those wanted, and their shingles.
    """
    held = documents.sparkSession.sparkContext.broadcast(sieve.build(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {_node(own): (place, own) for place, own in enumerate(_shingle_sets(batch.column(0), size)) if len(own)}
            nodes = np.fromiter(found, np.int64, len(found))
            new = [node for node in nodes[sieve.passes(held.value, nodes)].tolist() if node not in seen]
            seen.update(new)
            places, sets = [found[node][0] for node in new], [found[node][1] for node in new]
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), pa.array([len(own) for own in sets], pa.int64()),
                                              value(batch.column(0), places, sets)], ["node", "n", "value"])

    found = documents.select("text").where("text is not null").mapInArrow(run, f"node long, n long, value {kind}")
    return found.join(wanted.distinct(), "node", "left_semi").dropDuplicates(["node"])


def _sketches(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    return _of_nodes(documents, wanted, size, "binary", lambda texts, places, sets: pa.array([_sketch(own) for own in sets], pa.binary()))


def _texts(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """One text of each wanted ``node``, compressed: it takes less room than its shingles, and moves several times."""
    return _of_nodes(documents, wanted, size, "binary", lambda texts, places, sets: pa.array(
        [zlib.compress(texts[place].as_py().encode()) for place in places], pa.binary()))


def _nodes_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) with the sizes and values of both."""
    of = lambda side: values.select(F.col("node").alias(side), F.col("n").alias(f"size_{side}"), F.col("value").alias(f"value_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "size_a", "size_b", "value_a", "value_b")


def _apart_by_sketch(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add to pairs (``a``, ``b``) of how many shingles one has and the other lacks, at ``least``, and their sizes' sum ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, sizes = [], []
            for n_a, n_b, *both in zip(*(column.to_pylist() for column in batch.columns[2:])):
                short, long = sorted((np.frombuffer(sketch, np.uint8) for sketch in both), key=len)
                differ = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short
                least.append(max(abs(n_a - n_b), int(np.bitwise_count(differ).sum())))
                sizes.append(n_a + n_b)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(least, pa.int64()), pa.array(sizes, pa.int64())],
                                             ["a", "b", "least", "n"])

    return _with_values(pairs, sketches).mapInArrow(run, "a long, b long, least long, n long")


def _may_link() -> Column:
    """Of the shingles of two linked documents, counted twice where shared, at most a seventh is in one of them only."""
    return 7 * F.col("least") <= F.col("n")


def _able(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that can be linked: neither sizes nor sketches differ more than those of linked documents."""
    return _apart_by_sketch(pairs, sketches).where(_may_link()).select("a", "b")


def _compared(pairs: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """Add to pairs (``a``, ``b``) how many shingles they share and have together. Only the texts of these pairs move."""
    pairs = pairs.checkpoint()
    texts = _texts(documents, _nodes_of(pairs), size).checkpoint()

    def sets(compressed: pa.Array) -> Iterator[np.ndarray]:
        for text in compressed:
            yield from _shingle_sets(pa.array([zlib.decompress(text.as_py()).decode()], pa.large_string()), size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.array([len(np.intersect1d(a, b, assume_unique=True))
                               for a, b in zip(*(sets(column) for column in batch.columns[-2:]))], np.int64)
            together = batch.column(2).to_numpy() + batch.column(3).to_numpy() - shared
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shared), pa.array(together)], ["a", "b", "shared", "together"])

    return _with_values(pairs, texts).mapInArrow(run, "a long, b long, shared long, together long")


def _linked() -> Column:
    return 100 * F.col("shared") >= 75 * F.col("together")


def _overlap(one: Column, other: Column) -> Column:
    """Shingles that linked documents of these sizes share at least."""
    return F.ceil(3 * (one + other) / 7)


def _fewest_meetings(one: Column, other: Column) -> Column:
    """In how many regions linked documents of these sizes meet at least."""
    return F.least(*(F.floor(n / 4) + 1 - (n - _overlap(one, other)) for n in (one, other)))


def _still_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose documents aren't in one group yet."""
    of = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}"))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            .where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b"))


def _to_pivot(sifted: DataFrame, known: DataFrame) -> DataFrame:
    """Between which bounds the distance of each ``node`` to its ``pivot`` is. Both are the same for pairs whose texts were compared."""
    exact = 1 - F.col("shared") / F.col("together")
    least = 2 * F.col("least") / (F.col("n") + F.col("least"))
    return sifted.join(known, ["a", "b"], "left").select(
        F.col("a").alias("pivot"), F.col("b").alias("node"), F.coalesce(exact, least).alias("nearest"),
        F.coalesce(exact, F.lit(1.0)).alias("farthest"))


def _meet_again(regions: DataFrame, distances: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of documents in large regions that may be linked although they are in different groups.

    Their distances to the pivot can differ by a quarter at most. Where the region
    is that of a frequent shingle, it must be the first that they share: all
    that share an earlier one have met in its region. So each may lack no more
    of its shingles before that place than linked documents can.
    """
    members = (regions.join(distances, ["pivot", "node"], "left").join(labels, "node", "left")
               .fillna(0.0, ["nearest", "farthest"]).withColumn("label", F.coalesce("label", "node"))
               .withColumn("frequent", F.col("place") > F.floor(F.col("n") / 4) - F.col("often")))
    mixed = members.groupBy("region").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    members = members.join(mixed.select("region"), "region").checkpoint()
    one, other = members.alias("one"), members.alias("other")
    overlap = _overlap(F.col("one.n"), F.col("other.n"))
    first = F.greatest(*(F.col(f"{side}.place") - F.col(f"{side}.n") for side in ("one", "other"))) + overlap <= 0
    return (one.join(other, (F.col("one.region") == F.col("other.region")) & (F.col("one.label") < F.col("other.label"))
                     & (F.col("one.nearest") - F.col("other.farthest") <= 0.25 + 1e-9)
                     & (F.col("other.nearest") - F.col("one.farthest") <= 0.25 + 1e-9)
                     & (overlap <= F.least("one.n", "other.n")) & (first | ~F.col("one.frequent")))
            .select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")))


def group(documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5,
          small: int = SMALL) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Words are runs without white space, A-Z in lower case. A text with fewer
    than ``size`` words is one shingle. A null or blank text has none and is
    linked with nothing. ``component_id`` is the least key that can be reached
    over links, the row's own included. Repeated rows are equal texts, and so linked.
    Regions of up to ``small`` documents compare all their pairs, which changes only the work.
    """
    documents = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    nodes = _nodes(documents, size).checkpoint()
    total = nodes.agg(F.sum(F.floor(F.col("n_shingles") / 4) + 1)).first()[0] or 0
    entries = _entries(documents, size, _frequent(documents, size), max(1, math.ceil(total / BUCKET)))
    met = entries.groupBy("bucket").applyInArrow(
        lambda _, bucket: _meet(bucket, small),
        "region long, a long, b long, n_a long, n_b long, often long, times long, place long").checkpoint()

    # pairs that met often enough; meetings at frequent shingles may have been in large regions
    pairs = (met.where("b is not null").groupBy("a", "b", "n_a", "n_b", "often").agg(F.sum("times").alias("times"))
             .where(F.col("times") + F.col("often") >= _fewest_meetings(F.col("n_a"), F.col("n_b"))).select("a", "b")).checkpoint()
    regions = met.where("b is null").select("region", F.col("a").alias("node"), F.col("n_a").alias("n"), "often", "place")
    # a copy with fewer edits is in more of the large regions, so as the pivot it is linked with more of the others
    central = regions.groupBy("node").agg((-F.count("*")).alias("within"))
    pivots = regions.join(central, "node").groupBy("region").agg(F.min(F.struct("within", "node"))["node"].alias("pivot"))
    regions = regions.join(pivots, "region").checkpoint()
    sketches = _sketches(documents, regions.select("node").union(_nodes_of(pairs)), size).checkpoint()
    pairs = _able(pairs, sketches).checkpoint()

    # the larger the corpus, the more documents are in a large region by a common phrase alone: their texts stay where they are
    with_pivot = regions.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    sifted = _apart_by_sketch(with_pivot, sketches).checkpoint()
    known = _compared(sifted.where(_may_link()).select("a", "b"), documents, size).checkpoint()
    links = known.where(_linked()).select("a", "b")
    labels = components(links)
    again = _able(_meet_again(regions, _to_pivot(sifted, known), labels).distinct(), sketches)
    apart = _still_apart(pairs, labels).union(again).distinct()
    more = _compared(apart, documents, size).where(_linked()).select("a", "b").checkpoint()
    labels = components(links.union(more))

    of_node = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = of_node.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (of_node.join(least, "label", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
