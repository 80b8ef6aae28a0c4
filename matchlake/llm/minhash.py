"""Near-duplicate documents by one-permutation hashing.

Every shingle falls into one of a fixed number of bins by its hash, and each
bin keeps its least shingle, so a single hash per shingle signs a whole text. A
bin that stays empty borrows from another one, tried in a random order of its
own; two texts then agree in any bin with a chance equal to their Jaccard
similarity, however short they are.

The bins are cut into bands, and texts that agree in a whole band meet in a
bucket. Within a bucket, edges run from one centre to the others only, so their
number grows with the bucket and not with its square. Each edge is confirmed on
the full sets. Where a bucket still holds several groups after that, those of its
texts whose signatures are alike form families, in which the full sets are
compared across groups. So no link is lost because the centre was the wrong one,
and only as many pairs are passed on as it takes to connect the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.components import components
from matchlake.llm import sieve
from matchlake.llm.words import mix, shingle_hashes, text_groups, word_hashes

#: Bins of a signature, and of a band. Texts at the least similarity, 0.8, miss all 40 bands once in eight million times.
BINS, BAND = 200, 5
#: Linked texts agree in at least this many bins, but for about one pair in a million.
ALIKE = 132
#: Texts of a bucket that are compared in one task; a larger bucket is cut into blocks, and each two blocks meet.
BLOCK = 1_024
#: Shingles of a block at most, but for a single text.
SHINGLES = 1 << 20

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: In which order each bin tries the others when it is empty.
_LENDERS = np.argsort(np.random.Generator(np.random.PCG64(11)).random((BINS, BINS)), axis=1)


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least shingle of every bin, one row for each text; without shingles, all bins are the same."""
    of_text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    least = np.full((len(starts) - 1) * BINS, _EMPTY)
    np.minimum.at(least, of_text * BINS + bins, mix(shingles))
    least = least.reshape(-1, BINS)
    filled = least != _EMPTY
    for text in np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1)):
        tried = filled[text][_LENDERS].argmax(axis=1)
        least[text] = np.where(filled[text], least[text], least[text, _LENDERS[np.arange(BINS), tried]])
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every band."""
    bands = least.reshape(len(least), -1, BAND)
    total = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for place in range(BAND):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, place])
    return total


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts, their sorted distinct shingles and where those of each text start."""
    for _, data, offsets in text_groups(texts):
        shingles, starts = shingle_hashes(*word_hashes(data, offsets), size)
        of_text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        order = np.lexsort((shingles, of_text))
        shingles, of_text = shingles[order], of_text[order]
        new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (of_text[1:] != of_text[:-1])])[:len(shingles)]
        yield shingles[new], np.searchsorted(of_text[new], np.arange(len(starts)))


def _nodes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every set: equal sets are one node of the graph."""
    sums = np.concatenate([np.zeros(1, np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).cumsum(dtype=np.uint64)])
    return mix((sums[starts[1:]] - sums[starts[:-1]]) * np.uint64(31) + np.diff(starts).astype(np.uint64)).view(np.int64)


def _signed(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node`` of every document; the first of a node in each task has its buckets and bins.

    A byte of each bin is enough to estimate a similarity.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            first = 0
            for shingles, starts in _sets(batch.column(1), size):
                sizes, nodes = np.diff(starts), _nodes(shingles, starts)
                new = np.array([n > 0 and node not in seen and not seen.add(node)
                                for n, node in zip(sizes.tolist(), nodes.tolist())], bool)
                least = signatures(shingles, starts)
                shown = lambda rows: pa.array([row.tobytes() if some else None for row, some in zip(rows, new)], pa.binary())
                buckets = [row.tolist() if some else None for row, some in zip(_bands(least).view(np.int64), new)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(nodes),
                     pa.array(buckets, pa.list_(pa.int64())), shown(least.astype(np.uint8))],
                    ["doc_id", "n_shingles", "node", "buckets", "bins"])
                first += len(sizes)

    blank = lambda kind: F.lit(None).cast(kind)
    schema = documents.select("doc_id").withColumns({
        "n_shingles": blank("long"), "node": blank("long"), "buckets": blank("array<long>"), "bins": blank("binary")}).schema
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _texts(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """One text of each wanted ``node``. Texts of other nodes don't leave the task that reads them."""
    held = documents.sparkSession.sparkContext.broadcast(sieve.build(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes = np.concatenate([np.zeros(0, np.int64), *(_nodes(*group) for group in _sets(batch.column(0), size))])
            new = [place for place in np.flatnonzero(sieve.passes(held.value, nodes)).tolist()
                   if nodes[place] not in seen and not seen.add(nodes[place])]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[new]), batch.column(0).take(pa.array(new, pa.int64()))], ["node", "text"])

    return documents.select("text").where("text is not null").mapInArrow(run, "node long, text string").join(
        wanted, "node", "left_semi").dropDuplicates(["node"])


def _links(edges: DataFrame, documents: DataFrame, size: int, least: int) -> DataFrame:
    """Those of the distinct ``edges`` (``a``, ``b``) whose texts share ``least`` hundredths of their shingles."""
    wanted = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = _texts(documents, wanted, size).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            # rows with the same ``a`` follow one another after a merge join: its text is cut up once
            new = np.concatenate([[True], a[1:] != a[:-1]])[:len(a)]
            cut = lambda texts: [shingles[i:j] for shingles, starts in _sets(texts, size) for i, j in zip(starts, starts[1:])]
            centres, others = cut(batch.column(3).take(pa.array(np.flatnonzero(new)))), cut(batch.column(2))
            linked = np.zeros(len(a), bool)
            for row, (centre, other) in enumerate(zip(new.cumsum() - 1, others)):
                shared = len(np.intersect1d(centres[centre], other, assume_unique=True))
                linked[row] = 100 * shared >= least * (len(centres[centre]) + len(other) - shared)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], ["a", "b"])

    # the many texts of a centre's partners move once, and the centre's own text joins them last
    partners = edges.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    both = partners.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_b", "text_a").mapInArrow(run, "a long, b long")


def _forest(label: np.ndarray, side: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of places that connect the rows of a cell as all their ``near`` pairs do: fewer pairs than rows.

    Rows are sorted by side. Within a block each two rows meet; of two blocks,
    those of one meet those of the other. Rows of the same label are connected already.
    """
    tree, pairs = np.arange(len(label)), []
    across = int(np.searchsorted(side, 1)) if len(side) and side[0] == 0 else len(side)
    two = across < len(side)
    for row in range(across if two else len(label)):
        others = np.arange(across if two else row + 1, len(label))
        others = others[(label[others] != label[row]) & (tree[others] != tree[row])]
        others = others[near(row, others)] if len(others) else others
        trees, first = np.unique(tree[others], return_index=True)
        if len(trees):
            pairs += [(row, other) for other in others[first]]
            tree[np.isin(tree, trees)] = tree[row]
    return np.array(pairs, np.int64).reshape(-1, 2)


def _of_cells(cells: pa.Table, payload: str,
              nearness: Callable[[pa.ChunkedArray], Callable[[int, np.ndarray], np.ndarray]]) -> pa.Table:
    """The pairs of every cell; ``nearness`` prepares the ``payload`` of a cell for comparing its rows.

    Rows are taken in the order of their nodes, so texts that meet in many cells are paired alike in all of them.
    """
    cells = cells.sort_by([("cell", "ascending"), ("side", "ascending"), ("node", "ascending")])
    cell, side, node, label = (cells[name].to_numpy() for name in ("cell", "side", "node", "label"))
    bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]])).tolist()
    pairs = [np.zeros((0, 2), np.int64)] + [
        i + _forest(label[i:j], side[i:j], nearness(cells[payload].slice(i, j - i)))
        for i, j in zip(bounds, bounds[1:]) if (label[i:j] != label[i]).any()]
    a, b = np.concatenate(pairs).T
    return pa.table({"a": node[a], "b": node[b], "label_a": label[a], "label_b": label[b]})


def _alike(bins: pa.ChunkedArray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether signatures agree in enough bins."""
    rows = np.frombuffer(b"".join(bins.to_pylist()), np.uint8).reshape(-1, BINS)
    return lambda row, others: (rows[others] == rows[row]).sum(axis=1) >= ALIKE


def _linked(texts: pa.ChunkedArray, size: int, least: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether texts share ``least`` hundredths of their shingles, counted over an index of the cell's shingles."""
    sets = [shingles[i:j] for shingles, starts in _sets(texts.combine_chunks(), size) for i, j in zip(starts, starts[1:])]
    sizes = np.array([len(own) for own in sets])
    starts = np.concatenate([[0], sizes.cumsum()])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(terms, kind="stable")]
    times = np.bincount(terms)
    first = np.concatenate([[0], times.cumsum()])

    def linked(row: int, others: np.ndarray) -> np.ndarray:
        own = terms[starts[row]:starts[row + 1]]
        ends = times[own].cumsum()
        held = holders[np.repeat(first[own] - ends + times[own], times[own]) + np.arange(ends[-1])]
        shared = np.bincount(held, minlength=len(sets))[others]
        return 100 * shared >= least * (sizes[row] + sizes[others] - shared)

    return linked


def _pairs_of_groups(members: DataFrame, groups: DataFrame, payload: str, rows: int, nearness: Callable) -> DataFrame:
    """Pairs that connect the members of each group.

    ``members`` has ``group``, ``node``, ``label`` and the ``payload`` to compare;
    ``groups`` says in how many ``blocks`` each is cut. Each two blocks meet in a
    cell, and tasks take about ``rows`` rows, so no group has to fit into one.
    """
    own = F.pmod(F.hash("node"), F.col("blocks"))
    cells = (members.join(groups.select("group", "blocks"), "group")
             .select("group", "node", "label", payload, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     (F.col("own") > F.col("other")).cast("int").alias("side"), "node", "label", payload))
    tasks = groups.agg(F.sum(F.col("texts") * F.col("blocks"))).first()[0] or 0
    return (cells.groupBy(F.pmod("cell", F.lit(tasks // rows + 1)).alias("task"))
            .applyInArrow(lambda _, of_task: _of_cells(of_task, payload, nearness), "a long, b long, label_a long, label_b long"))


def _across_groups(meetings: DataFrame, signed: DataFrame, labels: DataFrame, documents: DataFrame, size: int, least: int) -> DataFrame:
    """Links between texts that share a bucket but are in different groups so far.

    First, signatures tell families of texts that may be linked. Then the texts
    of each family are compared on their full sets.
    """
    members = meetings.join(labels, "node", "left").select(F.col("bucket").alias("group"), "node", F.coalesce("label", "node").alias("label"))
    mixed = (members.groupBy("group").agg(F.count("*").alias("texts"), F.min("label").alias("one"), F.max("label").alias("other"))
             .where("texts > 2 and one < other").withColumn("blocks", F.ceil(F.col("texts") / BLOCK))).checkpoint()
    near = _pairs_of_groups(members.join(signed.select("node", "bins"), "node"), mixed, "bins", 1 << 15, _alike).distinct().checkpoint()

    # groups found so far stay together, so only their labels have to be connected
    families = components(near.select(F.least("label_a", "label_b").alias("a"), F.greatest("label_a", "label_b").alias("b")).distinct())
    nodes = near.select(F.col("a").alias("node"), F.col("label_a").alias("label")).union(near.select("b", "label_b")).distinct()
    families = (nodes.join(families.select(F.col("node").alias("label"), F.col("label").alias("group")), "label")
                .join(signed.select("node", "n_shingles"), "node")).checkpoint()
    sizes = families.groupBy("group").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.withColumn("blocks", F.ceil(F.greatest(F.col("texts") / BLOCK, F.col("shingles") / SHINGLES))).checkpoint()
    texts = _texts(documents, families.select("node"), size)
    return _pairs_of_groups(families.join(texts, "node"), sizes, "text", 1 << 12, lambda column: _linked(column, size, least)).select("a", "b")


def group(documents: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 4, least: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``documents``.

    Words are runs without white space, A-Z in lower case. A text with fewer
    than ``size`` words is one shingle. A null or blank text has none and is
    linked with nothing. Texts are linked when they share ``least`` hundredths
    of all their shingles, 80 or more. ``component_id`` is the least key that can be
    reached over links, the row's own included, and that row is ``kept``.
    Repeated rows are equal texts, and so linked.
    """
    documents = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    every = _signed(documents, size).checkpoint()
    signed = every.where("buckets is not null").select("node", "n_shingles", "buckets", "bins").dropDuplicates(["node"]).checkpoint()
    in_buckets = signed.select(F.explode("buckets").alias("bucket"), "node")
    shared = in_buckets.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    meetings = in_buckets.join(shared.select("bucket", "centre"), "bucket").checkpoint()

    stars = meetings.where("centre <> node").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = _links(stars, documents, size, least).checkpoint()
    labels = components(links)
    more = _across_groups(meetings.select("bucket", "node"), signed, labels, documents, size, least).checkpoint()
    labels = components(links.union(more))

    of_node = every.select("doc_id", "n_shingles", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = of_node.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return (of_node.join(first, "label", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
