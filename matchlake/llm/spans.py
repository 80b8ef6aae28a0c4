"""Removal of passages that repeat across documents, by ranks of strings of doubling length.

A passage repeats if one of its strings of ``length`` bytes also occurs in a
document with a smaller id. As in building a suffix array by prefix doubling,
positions are first ranked by strings of half that length; those whose half is
unique drop out. The others are ranked again by pairs of half-length ranks,
which stand for strings of the full length.

Not every position is sorted. Of each ``length`` bytes, the half-length string
with the least hash is the anchor. It depends on these bytes alone, so equal
strings have equal anchors, and only anchors (one position in about thirteen)
are sent and sorted, each with a hash of its surroundings: all strings around
it. Where the same surroundings occur with a smaller id, all of them repeat.
Only where one anchor has different surroundings are its strings ranked singly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import in_parts, mix, text_groups

#: Anchors, and anchors with all strings around them, that one group sorts.
ANCHORS, AROUND = 1 << 18, 1 << 15
#: Ranks are sent as this many bytes. Unlike strings of one rank only cost work.
_RANK_BYTES = 5
#: Texts are ranked in groups of about this many bytes; each byte takes some sixty more meanwhile.
_GROUP_BYTES = 1 << 18
#: Anchors whose strings are hashed at a time.
_HASHED = 1 << 11

_BASE = 0xD1342543DE82EF95
_BYTES = np.random.Generator(np.random.PCG64(23)).integers(1, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return out.cumprod(dtype=np.uint64)


_UP, _DOWN = (_powers(base, _GROUP_BYTES + 1) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums along the last axis, from which the hash of any string follows, and the factor for its start."""
    size = data.shape[-1]
    up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size + 1))
    sums = np.zeros((*data.shape[:-1], size + 1), np.uint64)
    np.cumsum(_BYTES[data] * up[:size], axis=-1, out=sums[..., 1:])
    return sums, down


def _ranks(sums: np.ndarray, down: np.ndarray, half: int) -> np.ndarray:
    """A hash of the ``half`` bytes from each position."""
    return mix((sums[..., half:] - sums[..., :-half]) * down[:sums.shape[-1] - half])


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


class Anchors:
    """The anchors of all strings of ``length`` bytes within a group of texts.

    ``rank`` is the hash of an anchor, ``text`` the place of its text,
    ``around`` the hash of its surroundings: all strings of ``length`` bytes
    that hold it, which reach from ``low`` to ``high``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.half = half = length // 2
        self.places = np.zeros(0, np.int64)
        if len(data) >= length:
            sums, down = _sums(data)
            ranks = _ranks(sums, down, half)
            width = length - half + 1
            least = _sliding(ranks, width, np.minimum)
            # a string that runs into the next text has no anchor
            within = np.zeros(len(least) + 1, np.int32)
            begins, ends = offsets[:-1], offsets[1:] - length + 1
            long = ends > begins
            np.add.at(within, begins[long], 1)
            np.add.at(within, ends[long], -1)
            least[within[:-1].cumsum() == 0] = 0
            edge = np.zeros(width - 1, np.uint64)
            self.places = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == ranks)
        self.text = np.searchsorted(offsets, self.places, "right") - 1
        self.low = np.maximum(offsets[self.text], self.places - (length - half))
        self.high = np.minimum(offsets[self.text + 1], self.places + length)
        self.rank = self.around = np.zeros(0, np.uint64)
        if len(self.places):
            self.rank = ranks[self.places]
            shape = ((self.places - self.low) * 2 * length + self.high - self.places).astype(np.uint64)
            self.around = mix(mix((sums[self.high] - sums[self.low]) * down[self.low]) ^ mix(shape))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on: small numbers then compress to nothing."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray | list[bytes], width: int, kind: type) -> np.ndarray:
    """All packed values as one array of 64-bit numbers."""
    parts = [np.frombuffer(each, np.uint8).reshape(width, -1).T for each in
             (column if isinstance(column, list) else column.to_pylist()) if each]
    out = np.zeros((sum(map(len, parts)), 8), np.uint8)
    if parts:
        out[:, :width] = np.concatenate(parts)
    return out.reshape(-1).view(kind)


def _cut(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """An order by key, the distinct keys, and the range of each in that order."""
    order = np.argsort(keys, kind="stable")
    first = _starts(keys[order])
    return order, keys[order][first], list(zip(first.tolist(), np.append(first[1:], len(keys)).tolist()))


def _answers(ids: np.ndarray, around: np.ndarray, is_open: np.ndarray) -> pa.Table:
    """For each id the surroundings that repeat as a whole, and those whose strings are to be ranked singly."""
    order, each, ranges = _cut(ids)
    around, is_open = around[order], is_open[order]
    parts = [(around[a:b], is_open[a:b]) for a, b in ranges]
    return pa.table({"id": each, "whole": pa.array([x[~o].tobytes() for x, o in parts], pa.binary()),
                     "open": pa.array([x[o].tobytes() for x, o in parts], pa.binary())})


def _repeated_anchors(rows: DataFrame, length: int, buckets: int) -> DataFrame:
    """For each ``id`` the surroundings of its anchors that repeat (``whole``) or may do so in part (``open``).

    Of equal surroundings in a batch of rows only the least id is sent on, so a
    passage found in many documents burdens no group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            own = batch.column(0).to_numpy()
            found = [(a.rank, a.around, own[first + a.text]) for first, data, offsets in text_groups(batch.column(1), _GROUP_BYTES)
                     for a in [Anchors(data, offsets, length)]]
            if not found:
                continue
            rank, around, ids = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((ids, around))
            rank, around, ids = rank[order], around[order], ids[order]
            once = _starts(around, ids)
            rank, around, ids = rank[once], around[once], ids[once]
            least = np.zeros(len(ids), bool)
            least[_starts(around)] = True
            for settled, part, keys in ((False, least, rank[least] % np.uint64(buckets)), (True, ~least, ids[~least] % buckets)):
                order, each, ranges = _cut(keys.astype(np.int64))
                columns = [x[part][order] for x in (rank, around, ids)]
                packed = [[_packed(x[a:b]) for a, b in ranges] for x in columns]
                if not settled:  # the highest bytes of a rank aren't needed
                    packed[0] = [p[:_RANK_BYTES * (len(p) // 8)] for p in packed[0]]
                yield pa.RecordBatch.from_pydict({
                    "bucket": each, "settled": np.full(len(each), settled),
                    "ranks": pa.array([b""] * len(each) if settled else packed[0], pa.binary()),
                    "around": pa.array(packed[1], pa.binary()), "ids": pa.array(packed[2], pa.binary())})

    def repeated(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        around, ids = _unpacked(bucket["around"], 8, np.uint64), _unpacked(bucket["ids"], 8, np.int64)
        if key[1].as_py():
            return _answers(ids, around, np.zeros(len(ids), bool))
        rank = _unpacked(bucket["ranks"], _RANK_BYTES, np.uint64)
        order = np.lexsort((ids, around, rank))
        rank, around, ids = rank[order], around[order], ids[order]
        each = _starts(rank, around)
        n_ids = np.diff(np.append(each, len(ids)))
        whole = ids > np.repeat(ids[each], n_ids)
        # an anchor with different surroundings: the least id of each is to show its strings
        anchor = _starts(rank[each])
        several = np.repeat(np.diff(np.append(anchor, len(each))) > 1, np.diff(np.append(anchor, len(each))))
        is_open = np.zeros(len(ids), bool)
        is_open[each[several]] = True
        keep = whole | is_open
        return _answers(ids[keep], around[keep], is_open[keep])

    dealt = rows.select("id", "text").mapInArrow(run, "bucket long, settled boolean, ranks binary, around binary, ids binary")
    answers = dealt.groupBy("bucket", "settled").applyInArrow(repeated, "id long, whole binary, open binary")
    return answers.groupBy("id").agg(F.collect_list("whole").alias("whole"), F.collect_list("open").alias("open"))


def _wanted(anchors: Anchors, lists: list[list[bytes]], fields: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors' surroundings are in their text's list, and the list entry's other field, if it has one."""
    found = [np.frombuffer(b"".join(each), np.uint64).reshape(-1, fields) for each in lists]
    text = np.repeat(np.arange(len(found), dtype=np.uint64), [len(f) for f in found])
    found = np.concatenate([np.zeros((0, fields), np.uint64), *found])
    keys = found[:, 0] ^ mix(text)
    order = np.argsort(keys)
    asked = anchors.around ^ mix(anchors.text.astype(np.uint64))
    if not len(keys):
        return np.zeros(len(asked), bool), asked[:0]
    at = order[np.minimum(np.searchsorted(keys, asked, sorter=order), len(keys) - 1)]
    return keys[at] == asked, found[at, -1]


def _entry(length: int) -> np.dtype:
    """An anchor with the bytes around it, of which those from ``low`` to ``high`` exist."""
    return np.dtype([("rank", "<u8"), ("around", "<u8"), ("id", "<i8"), ("low", "<i2"), ("high", "<i2"),
                     ("bytes", "u1", 2 * length - length // 2)])


def _strings_around(entries: np.ndarray, length: int) -> np.ndarray:
    """For each entry, a hash of every string of ``length`` bytes around its anchor."""
    half = length // 2
    ranks = _ranks(*_sums(entries["bytes"]), half)
    n = length - half + 1
    full = mix(ranks[:, :n] * np.uint64(_BASE) + ranks[:, length - half:length - half + n])
    return mix(full * np.uint64(_BASE) + ranks[:, half:half + n]) if length % 2 else full


def _single_strings(entries: np.ndarray, length: int) -> np.ndarray:
    """For each entry, as bits, which of the strings around its anchor also occur with a smaller id."""
    start = np.arange(length - length // 2 + 1)
    inside = (start >= entries["low"][:, None]) & (start + length <= entries["high"][:, None])
    # hashing takes some thirty times the bytes of its entries meanwhile, so only a few are hashed at a time
    parts = [slice(first, first + _HASHED) for first in range(0, len(entries), _HASHED)]
    strings = np.concatenate([np.zeros(0, np.uint64), *[_strings_around(entries[part], length)[inside[part]] for part in parts]])
    order = np.argsort(strings)
    each = _starts(strings[order])
    bits = np.zeros(len(entries), np.uint64)
    if len(each):
        n_strings = inside.sum(axis=1)
        ids = np.repeat(entries["id"], n_strings)[order]
        repeats = np.zeros(len(order), bool)
        repeats[order] = np.repeat(np.minimum.reduceat(ids, each), np.diff(np.append(each, len(order)))) < ids
        inside[inside] = repeats
        for place in start:
            bits |= inside[:, place].astype(np.uint64) << np.uint64(place)
    return bits


def _repeated_strings(rows: DataFrame, anchored: DataFrame, length: int, buckets: int) -> DataFrame:
    """For each ``id`` the open surroundings (``part``), each followed by the strings in them that repeat."""
    size = 2 * length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            own, lists = batch["id"].to_numpy(), batch["open"].to_pylist()
            found = [np.zeros(0, _entry(length))]
            for first, data, offsets in text_groups(batch["text"], _GROUP_BYTES):
                a = Anchors(data, offsets, length)
                keep, _ = _wanted(a, lists[first:first + len(offsets) - 1])
                entries = np.zeros(int(keep.sum()), _entry(length))
                begin = a.places[keep] - (length - length // 2)
                at = begin[:, None] + np.arange(size)
                entries["low"], entries["high"] = a.low[keep] - begin, a.high[keep] - begin
                inside = (at >= a.low[keep][:, None]) & (at < a.high[keep][:, None])
                entries["bytes"] = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0)
                entries["rank"], entries["around"], entries["id"] = a.rank[keep], a.around[keep], own[first + a.text[keep]]
                found.append(entries)
            entries = np.concatenate(found)
            order, each, ranges = _cut((entries["rank"] % np.uint64(buckets)).astype(np.int64))
            entries = entries[order]
            yield pa.RecordBatch.from_pydict({"bucket": each, "entries": pa.array([entries[a:b].tobytes() for a, b in ranges], pa.binary())})

    def repeated(bucket: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), _entry(length))
        bits = _single_strings(entries, length)
        entries, bits = entries[bits > 0], bits[bits > 0]
        order, each, ranges = _cut(entries["id"])
        parts = np.stack([entries["around"], bits], axis=1)[order]
        return pa.table({"id": each, "part": pa.array([parts[a:b].tobytes() for a, b in ranges], pa.binary())})

    # all columns go along, so that the texts are dealt by id once for this and for the cutting
    dealt = (rows.join(anchored.select("id", "open"), "id").select(*rows.columns, "open")
             .mapInArrow(run, "bucket long, entries binary"))
    return dealt.groupBy("bucket").applyInArrow(repeated, "id long, part binary").groupBy("id").agg(F.collect_list("part").alias("part"))


def _spans(data: np.ndarray, offsets: np.ndarray, whole: list[list[bytes]], part: list[list[bytes]],
           length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of repeated bytes in a group of texts; runs end with their text."""
    a = Anchors(data, offsets, length)
    all_of, _ = _wanted(a, whole)
    some_of, bits = _wanted(a, part, 2)
    single = np.flatnonzero(some_of & ~all_of)
    if len(single):
        n = length - length // 2 + 1
        entry, place = np.nonzero((bits[single][:, None] >> np.arange(n, dtype=np.uint64)) & np.uint64(1))
        begin = a.places[single][entry] - (length - length // 2) + place
    else:
        begin = np.zeros(0, np.int64)
    starts = np.concatenate([a.low[all_of], begin])
    ends = np.concatenate([a.high[all_of], begin + length])
    text = np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort((starts, text))
    starts, ends, text = starts[order], ends[order], text[order]
    reach = np.maximum.accumulate(ends) if len(ends) else ends
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] > reach[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1] if len(first) else ends


def remove_repeats(documents: DataFrame, *, key: str = "doc_id", text: str = "text", keep: list[str],
                   length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts in a row with a smaller key.

    Returns the ``keep`` columns with ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the remaining UTF-8 bytes (a cut may
    split a character; with ``whole_characters``, ``kept`` lacks what is left of it). Strings are judged on the texts as given and never
    cross rows. Null texts are empty; a null key comes before all others; rows
    with equal keys don't take from each other. ``length`` is 126 at most.
    """
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"),
                            *[F.col(c).alias(f"kept {c}") for c in keep])
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_anchors = 2 * n_bytes / (length - length // 2 + 2)
    anchored = _repeated_anchors(rows, length, max(1, math.ceil(n_anchors / ANCHORS))).checkpoint()
    parts = _repeated_strings(rows, anchored, length, max(1, math.ceil(n_anchors / 16 / AROUND)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            whole, part = ([x or [] for x in batch[name].to_pylist()] for name in ("whole", "part"))
            removed, n_spans, kept, sizes = [], [], [], []
            for first, data, offsets in text_groups(batch["text"], _GROUP_BYTES):
                last = first + len(offsets) - 1
                starts, ends = _spans(data, offsets, whole[first:last], part[first:last], length)
                of_text = np.searchsorted(starts, offsets)
                for place, (begin, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                    own = slice(of_text[place], of_text[place + 1])
                    edges = [begin, *np.stack([starts[own], ends[own]], axis=1).ravel().tolist(), end]
                    left = [data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])]
                    removed.append(end - begin - sum(map(len, left)))
                    if whole_characters and removed[-1]:
                        left = [piece.decode("utf-8", "ignore").encode() for piece in left]
                    kept.append(b"".join(left))
                    sizes.append(end - begin)
                    n_spans.append(own.stop - own.start)
            yield pa.RecordBatch.from_arrays(
                [*[batch[f"kept {c}"] for c in keep], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())], [*keep, "n_bytes", "n_removed", "n_spans", "kept"])

    number, schema = F.lit(0).cast("long"), documents.select(*keep)
    schema = schema.withColumns({"n_bytes": number, "n_removed": number, "n_spans": number, "kept": F.lit(b"")}).schema
    return (rows.join(anchored.select("id", "whole"), "id", "left").join(parts, "id", "left")
            .select(*rows.columns, "whole", "part").mapInArrow(cut, schema))
