"""Signed near duplicates against every pair compared, over made-up rows."""

import random
import re

import numpy as np

from matchlake.llm import minhash

COLUMNS = "doc_id long, text string, kept string, node int"


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def least_reachable(rows):
    """For every row, the number of its shingles and the least id that links lead to."""
    sets = [(key, shingles(text)) for key, text in rows]
    group = list(range(len(sets)))
    for i, (_, one) in enumerate(sets):
        for j, (_, other) in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 80 * len(one | other) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    known = lambda g: min((key for (key, _), of in zip(sets, group) if of == g and key is not None), default=None)
    return sorted(((key, len(own), known(g)) for (key, own), g in zip(sets, group)), key=repr)


def made_up_rows():
    draw = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for size in (1, 3, 4, 5, 9, 40, 41, 120, 400):
        base = draw.choices(words, k=size)
        for _ in range(9):  # chains of edits, so that ends of a chain are linked through its middle only
            rows.append(" ".join(base))
            base = list(base)
            for _ in range(max(1, size // 60)):
                base[draw.randrange(size)] = draw.choice(words)
    boilerplate = " ".join(draw.choices(words, k=60))
    rows += [f"{boilerplate} {' '.join(draw.choices(words, k=k))}" for k in range(1, 40)]
    rows += [None, "", " \n\t", rows[5], rows[5].upper(), rows[5].replace(" ", "\n\n"), "É é", "é É", " "]
    draw.shuffle(rows)
    return [*((n, text) for n, text in enumerate(rows)), (3, rows[3]), (3, "other text"), (None, rows[7]), (None, None)]


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)  # so that some groups are compared in several blocks
    rows = made_up_rows()
    got = minhash.group(spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == least_reachable(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_rows(spark):
    assert minhash.group(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bins_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(5)
    for size in (5, 50, 5_000):
        agree = []
        for _ in range(40):
            one = draw.integers(0, 1 << 64, size, dtype=np.uint64)
            both = np.concatenate([np.sort(one), np.sort(one[size // 5:])])
            least = minhash.signatures(both, np.array([0, size, len(both)]))
            agree.append((least[0] == least[1]).mean())
        assert abs(np.mean(agree) - 0.8) < 0.04
