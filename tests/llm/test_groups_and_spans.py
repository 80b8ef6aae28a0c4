"""Near-duplicate groups and repeated passages, compared with brute force over made-up texts."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import neighbours, spans, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, node string, label string"


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(60)] + ["The", "of"]
    passage = " ".join(rng.choices(words, k=30))
    base = rng.choices(words, k=80)
    rows = [(None, "a text without an id " * 4), (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "x" * 300), (7, "x" * 120)]
    for i in range(10, 40):  # near copies of one text, in a chain of edits
        base[rng.randrange(80)] = rng.choice(words)
        rows.append((i, " ".join(base)))
    for i in range(40, 60):  # different texts that hold one passage
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(3, 60))) + " " + passage))
    rows += [(60, rows[30][1]), (61, rows[30][1]), (61, rows[30][1]), (62, "same id"), (62, "another text with the same id")]
    return [(i, text, "clash", "clash") for i, text in rows]


def brute_force_groups(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, *_) in zip(group, rows):
        least[g] = min(x for x in (least.get(g), i) if x is not None) if i is not None or g in least else None
    return [(i, len(s), least[g] if s else i) for (i, *_), s, g in zip(rows, sets, group)]


def by_text(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("small", [1, 4, 32])
def test_groups_equal_brute_force(spark, small):
    rows = made_up_rows()
    got = neighbours.group(spark.createDataFrame(rows, SCHEMA), small=small)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert by_text(map(tuple, got.collect())) == by_text(brute_force_groups(rows))


def test_texts_without_ids_link_others(spark):
    words = [f"w{i}" for i in range(60)]
    # the first and the last are linked only by way of the text without an id
    rows = [(i, " ".join(words[at:at + 50]), "", "") for i, at in ((1, 0), (None, 5), (2, 10))]
    got = neighbours.group(spark.createDataFrame(rows, SCHEMA))
    assert by_text(map(tuple, got.collect())) == by_text(brute_force_groups(rows)) == by_text([(1, 46, 1), (None, 46, 1), (2, 46, 1)])


def test_entries_of_regions_take_little_room():
    draw = np.random.default_rng(6)
    entries = np.zeros(5_000, neighbours._ENTRY)
    for name, most in (("shingle", 1 << 62), ("node", 1 << 62), ("n", 400), ("place", 100)):
        entries[name] = draw.integers(0, most, len(entries))
    packed = neighbours._packed(entries.copy())
    assert len(pa.Codec("lz4").compress(packed)) < 18 * len(entries)
    back = neighbours._unpacked(packed)
    assert (back["shingle"] >> np.uint64(16) == entries["shingle"] >> np.uint64(16)).all()
    assert all((back[name] == entries[name]).all() for name in ("node", "n", "place", "often"))


def test_only_pairs_that_may_be_linked_move_their_texts(spark):
    draw = np.random.default_rng(4)
    shingles = draw.integers(0, 1 << 64, 900, dtype=np.uint64)
    ends = {1: (0, 400), 2: (50, 450), 3: (0, 533), 4: (200, 600), 5: (500, 900), 6: (0, 1)}  # made-up sets that overlap
    sets = {node: shingles[i:j] for node, (i, j) in ends.items()}
    sketches = spark.createDataFrame([(node, len(own), bytearray(neighbours._sketch(own))) for node, own in sets.items()],
                                     "node long, n long, value binary")
    pairs = spark.createDataFrame([(a, b) for a in sets for b in sets if a < b], "a long, b long")
    assert sorted(map(tuple, neighbours._able(pairs, sketches).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_a_common_phrase_moves_no_texts(spark, monkeypatch):
    draw = random.Random(3)
    # made-up texts that share one phrase only, and two near copies
    rows = [(i, " ".join(["a phrase that everyone uses", *(f"w{draw.randrange(10**6)}" for _ in range(12))]), "", "") for i in range(30)]
    rows.append((30, rows[7][1] + " more", "", ""))
    moved, texts = [], neighbours._texts
    monkeypatch.setattr(neighbours, "_texts", lambda documents, wanted, size: moved.append(wanted.distinct().count()) or texts(documents, wanted, size))
    got = neighbours.group(spark.createDataFrame(rows, SCHEMA), small=1)
    assert by_text(map(tuple, got.collect())) == by_text(brute_force_groups(rows))
    assert max(moved) == 2


def test_frequent_shingles_are_counted_without_copies():
    shingles = np.random.default_rng(2).integers(0, 1 << 18, 1 << 19, dtype=np.uint64)
    each, times = np.unique(shingles, return_counts=True)
    tracemalloc.start()
    got = neighbours._noted(shingles)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (got[0] == each[times >= neighbours.NOTED]).all() and (got[1] == times[times >= neighbours.NOTED]).all()
    assert most < shingles.nbytes


def brute_force_cut(rows, length):
    out, order = [], lambda i: float("-inf") if i is None else i
    data = [(order(i), (text or "").encode()) for i, text, *_ in rows]
    first = {}
    for i, text in data:
        for at in range(len(text) - length + 1):
            string = text[at:at + length]
            first[string] = min(first.get(string, i), i)
    for (i, text), row in zip(data, rows):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        runs = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((row[0], len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [50, 21])
def test_repeated_passages_equal_brute_force(spark, length):
    rows = made_up_rows()
    got = spans.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), keep=["doc_id"], length=length)
    assert by_text(tuple(r[:4]) + (bytes(r[4]),) for r in got.collect()) == by_text(brute_force_cut(rows, length))


def test_ranking_single_strings_takes_little_memory():
    rng = np.random.default_rng(3)
    entries = np.zeros(20_000, spans._entry(50))
    entries["bytes"], entries["id"], entries["high"] = rng.integers(97, 99, (len(entries), 75)), np.arange(len(entries)), 75
    entries["bytes"][1::2] = entries["bytes"][::2]
    tracemalloc.start()
    bits = spans._single_strings(entries, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bits.tolist() == [0, (1 << 26) - 1] * (len(entries) // 2)
    assert peak < 16 * entries.nbytes


def test_long_texts_are_worked_on_in_parts():
    texts = ["first", None, *["é" * 500_000] * 9, "x" * 5_000_000, "", "last"]  # made-up texts of 14 MB in all
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts}).slice(1)
    got = list(words.in_parts(iter([batch])))
    assert pa.Table.from_batches(got) == pa.Table.from_batches([batch])
    assert all(part.num_rows == 1 or sum(len((t or "").encode()) for t in part["text"].to_pylist()) <= words.PART_BYTES for part in got)
    assert len(got) == 5


def test_cuts_leave_whole_characters(spark):
    # made-up texts: both hold a replacement character, and the cut begins and ends inside of characters
    passage = b"\xa9" + b"0123456789" * 6 + b"\xc3"
    texts = [(b"\xc3" + passage + b"\xa8").decode(), ("a\ufffd" + (b"\xc4" + passage + b"\xa7").decode() + "b"), "c\ufffd"]
    rows = [(i, text, "", "") for i, text in enumerate(texts)]
    got = spans.remove_repeats(spark.createDataFrame(rows, SCHEMA), keep=["doc_id"], whole_characters=True)
    assert {r.doc_id: bytes(r.kept).decode() for r in got.collect()} == {0: texts[0], 1: "a\ufffdb", 2: texts[2]}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.group(empty).count() == 0
    assert spans.remove_repeats(empty, keep=["doc_id"]).count() == 0
