"""Mined phrases against plain counting, over made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from matchlake.llm import collocations

COLUMNS = "doc_id long, text string, lang string, phrase string, a int"


def counted_plainly(rows, fewest, top):
    times, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            piece = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(piece)
            for size in (1, 2, 3):
                times[lang or "und"].update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, f in times.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= fewest]
        inside = lambda p: any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * f[q] >= 50 * f[p] for q in phrases)
        best = []
        for p in phrases:
            if not inside(p):
                score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def made_up_rows():
    draw = random.Random(4)
    words = ["New", "york", "city", "the", "THE", "of", "é", "É", "x" * 500, "a\vb", "und", " "]
    rows = []
    for n in range(250):
        text = "".join(draw.choice(words) + draw.choice([" "] * 9 + [". ", ",", "\t ", "\n", "  "]) for _ in range(draw.randrange(30)))
        rows.append((n, text + " new york city hall" * (n % 3), draw.choice(["en", "de", "und", None]), "clash", 1))
    return [*rows, rows[0], rows[0], (300, None, "en", "clash", 1), (301, "", None, "clash", 1), (302, " .. ", "fr", None, None)]


@pytest.mark.parametrize("fewest, top", [(10, 2_000), (2, 15)])
def test_phrases_equal_plain_counts(spark, fewest, top):
    rows = made_up_rows()
    got = collocations.mine(spark.createDataFrame(rows, COLUMNS), fewest=fewest, top=top)
    assert sorted(map(tuple, got.collect())) == counted_plainly(rows, fewest, top)


def test_no_rows(spark):
    assert collocations.mine(spark.createDataFrame([], COLUMNS)).collect() == []
