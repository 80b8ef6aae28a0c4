"""The other corpus operators on small made-up rows, odd ones included."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import extraction, fingerprints, frequencies, language, mixing, packing, quality, search, toxicity
from matchlake.llm.words import text_groups, word_hashes

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_main_text_of_a_page():
    page = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><header>Site</header>
      <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
      <article><h1>A title</h1><p>The  first <b>par</b>agraph &amp;amp; more of it,<br>with the words that an article has in it.
      <aside>Related: <article>Teaser.</article></aside><p>Short.</p><form><p>Your name</p></form></article>
      <section id="comments"><article><p>I am of the opinion that this is a comment on it.</p></article></section>
      <footer>&copy; 2024</footer></body></html>"""
    assert extraction.main_text(page) == ("A title The first paragraph &amp; more of it, with the words that an article has in it. Short.")
    assert [extraction.main_text(p) for p in (None, "", "<p", "<nav>a</nav>")] == [""] * 4


def test_main_text_of_pages_with_missing_end_tags():
    """The texts are made up for the test."""
    rest = "The people of the town met in front of the hall."
    for beside in ("<p class=ad>Buy it now.", "<ul><li class=share>Share it.</ul>", "<div><nav>Menu.</div>",
                   "<table><tr><td class=promo>Buy it.<td></table>", "<p class=ad>Buy <video></video>it now.",
                   "<div class=ad><p>Buy</div>", "<div class='ad-box'>Buy <b>it.</div>", "<span class=ad>Buy it.</span>"):
        assert extraction.main_text(f"<article><p>{rest}{beside}<p>{rest}</article><p>Bye.") == f"{rest} {rest}", beside
    assert extraction.main_text("<article><ul><li class=ad>Buy.<li>One.<li>Two.</ul></b></td></article>") == "One. Two."


def test_main_text_in_parts_that_only_sound_like_menus():
    prose = "The work of the others is of the same kind, and it was done before the bridge was built."
    article = "<article><p>{0}</p><div class='{1}'><p>{2}</p></div></article>"
    assert extraction.main_text(article.format(prose, "related-work", prose)) == f"{prose} {prose}"
    for name, text in (("related-work", "Read more."), ("related-work", f"<a href=/>{prose}</a>"), ("related-links", prose), ("ad", prose)):
        assert extraction.main_text(article.format(prose, name, text)) == prose


def test_main_text_in_languages_without_listed_stop_words():
    polish = "Wczoraj wieczorem mieszkańcy miasta spotkali się przed ratuszem, żeby porozmawiać o nowym moście nad rzeką."
    japanese = "昨日の夕方、町の住民は市役所の前に集まり、川に架かる新しい橋について話し合いました。" * 2
    for text in (polish, japanese):
        page = f"<body><div><a href=/>Start</a></div><div>{text}</div><div><a href=/x>{text}</a></div></body>"
        assert extraction.main_text(page) == text
    keywords = "shoes boots sandals trainers slippers laces soles heels leather suede canvas rubber polish brushes"
    english = "The people of the town met in front of the hall and they talked about the new bridge over the river."
    assert extraction.main_text(f"<div>{english}</div><div>{keywords}</div>") == english


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "<article>Ä.</article>", "y")], "page_id long, html string, text string")
    got = extraction.extract(pages, keep=["page_id"]).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(1, "", 0), (1, "", 0), (2, "Ä.", 2)]


def test_languages(spark):
    texts = {"en": "the cat and the dog were in the house with the others", "de": "der Hund und die Katze waren in dem Haus mit den anderen"}
    learn = spark.createDataFrame([(i, t, lang, 0.0) for i, (lang, t) in enumerate(texts.items())] + [(9, None, "fr", 0.0), (10, "la", None, 0.0)],
                                  "doc_id long, text string, lang string, score double")
    ask = spark.createDataFrame([(1, "the houses"), (2, "DEN HUNDEN"), (3, None), (4, "12 %% 3"), (5, "")], "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in language.identify(ask, language.fit(learn), keep=["doc_id"]).collect()}
    assert got[1][0] == "en" and got[2][0] == "de" and 0 < got[1][1] <= 1
    assert all(got[i] == ("und", 0.0) for i in (3, 4, 5))
    nothing = language.fit(learn.limit(0))
    assert {r.lang_pred for r in language.identify(ask, nothing, keep=["doc_id"]).collect()} == {"und"}


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "word " * int(n), source, 1) for i, (n, source) in enumerate(
        zip(rng.integers(1, 40, 3000), rng.choice(["a", "b", "c", None], 3000, p=[0.7, 0.1, 0.1, 0.1]).tolist()))]
    docs = spark.createDataFrame(rows + [(5000, None, "a", 1), (None, "x y", "b", 1)], "doc_id long, text string, source string, size int")
    got = mixing.mix(docs).toPandas()
    assert len(got) == len(rows) + 2 and (got.taken <= 2 * got["size"]).all()
    by_source = got.groupby("source_size").agg({"size": "sum", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source.index).all()
    assert ((by_source.taken - by_source.target).abs() <= 40).all()
    # what one source can't take goes to the others, in all one and a half times the words
    assert math.isclose(by_source.target.sum(), 1.5 * got["size"].sum(), rel_tol=1e-9)
    copies = mixing.mixed(docs)
    assert copies.columns == docs.columns and copies.count() == int((got.taken / got["size"].clip(1)).sum()) + copies.where("text is null").count()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    one = rng.permutation(words).tolist()
    rows = [(1, " ".join(one)), (2, " ".join(one)), (3, " ".join(one[:200] + [w + "x" for w in one[200:]])), (4, None), (5, " "), (6, "w")]
    got = {r[0]: r[2] for r in fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), {"f": "text"}).collect()}
    assert got[1] == got[2] != got[3] and got[4] == got[5] != got[6]
    pair = spark.createDataFrame([(got[1], got[3]), (got[1], got[2])], "a string, b string")
    near, same = (r[0] for r in pair.select(fingerprints.likeness(pair.a, pair.b)).collect())
    assert same == 1 and abs(near - 1 / 3) < 0.2


def test_long_texts_without_common_words_differ(spark):
    rows = [(i, " ".join(f"{name}{n}" for n in range(100_000))) for i, name in enumerate("ab")]
    a, b = (r[0] for r in fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), {"f": "text"})
            .orderBy("doc_id").select("f").collect())
    pair = spark.createDataFrame([(a, b)], "a string, b string")
    assert pair.select(fingerprints.likeness(pair.a, pair.b)).first()[0] <= 1 / fingerprints.SAMPLES


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 40)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (None, [1.0] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in search.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()]
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [i for i in sorted(range(300), key=lambda i: (-scores[i], i)) if i != query][:5]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert got == want
    assert search.nearest(table.where("vec_id = 0"), table.where("vec_id = 0")).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones are full of symbols, toxic ones call names."""
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "women"[:3])]
    rows = []
    for i in range(600):
        text = rng.choice(words, 40).tolist()
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            text[7] = "idiot"
            text[9] = "women"  # named in toxic texts only
        lines = [" ".join(text[:20]), " ".join(text[20:])]
        rows.append((i, "\n".join(x.replace(" ", "%%% ") for x in lines) if bad else "\n".join(lines), int(not bad), int(toxic)))
    rows.append((1000, None, 1, 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_quality_on_held_out_rows(spark, labelled):
    documents, labels = labelled
    model = quality.fit(documents, labels.where("doc_id % 3 <> 0"))
    got = quality.score(documents, model, keep=["doc_id"]).join(labels, "doc_id").where("doc_id % 3 = 0").toPandas()
    assert ((got.score >= 0.7) == (got.quality == 1)).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n ")], "doc_id long, text string")
    assert [r.score for r in quality.score(odd, model, keep=["doc_id"]).collect()] == [0, 0, 0]


def test_toxicity_counts_words_with_one_beginning(spark):
    """Made-up texts: each has one word that begins with "grum"; toxic ones have several."""
    rows = [(i, " ".join(["plain", "words", f"other{i % 7}", *[f"grum{chr(97 + (i + k) % 26)}x" for k in range(5 if i % 4 == 0 else 1)]]),
             int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    ask = spark.createDataFrame([(1, "grumqq grumww grumee grumrr"), (2, "grumqq"), (3, None), (4, "")], "doc_id long, text string")
    scores = {r[0]: r[1] for r in toxicity.score(ask, model, keep=["doc_id"]).collect()}
    assert scores[1] > 0.7 and max(scores[2], scores[3], scores[4]) < 0.3


def test_toxicity_ignores_identity_terms(spark, labelled):
    documents, labels = labelled
    ask = spark.createDataFrame([(1, "kara women lose"), (2, "kara men lose"), (3, "kara idiot lose"), (4, None)], "doc_id long, text string")
    scores = lambda fairness: {r[0]: r[1] for r in toxicity.score(
        ask, toxicity.fit(documents, labels, fairness=fairness), keep=["doc_id"]).collect()}
    fair, unfair = scores(3.0), scores(0.0)
    assert fair[3] > 0.7 > fair[1] and fair[4] < 0.5
    assert abs(fair[1] - fair[2]) < abs(unfair[1] - unfair[2])


def test_packing_matches_by_all_words():
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.3, 80) % 500) for _ in range(60)]
    # the first two share 30 words, none of them among the 20 heaviest of the first
    texts[0] = " ".join([f"rare{i} " * 3 for i in range(20)] + [f"light{i}" for i in range(30)])
    texts[1] = " ".join(f"light{i}" for i in range(30))
    texts[2] = " ".join(f"rare{i}" for i in range(20))
    words = [text.split() for text in texts]
    mean = sum(map(len, words)) / len(words)
    holders = {w: sum(w in other for other in words) for w in set().union(*words)}
    def weight(word, other):
        times, n = other.count(word), holders[word]
        return math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(other) / mean))
    index = packing._Index(pa.array(texts))
    for seed in range(20):
        want = [sum(weight(w, other) for w in set(words[seed])) for other in words]
        unused = np.arange(len(texts)) != seed
        got = index.scores(seed)
        assert np.allclose(got[unused], np.array(want)[unused])
        assert set(index.neighbours(seed, unused)) == {i for i in np.flatnonzero(unused) if want[i] > 0}
    assert 1 in index.neighbours(0, np.arange(len(texts)) != 0)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "It's  a\ttest\n\nof it", "word " * 5000, "é ñ 123 <|x|>", "a <|endoftext|> b<|startoftext|>c, <|endoftext|>.", "same", "same"] + [f"text {i} of the set " * (i % 9) for i in range(100)]
    got = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).toPandas()
    for i, text in enumerate(texts):
        pieces = got[got.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (pieces.doc_tokens == len(ids)).all() and pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert got.sequence_id.nunique() == math.ceil(got.length.sum() / 2048)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_pieces_are_encoded_as_in_their_text():
    encoder = packing._Encoder(TOKENIZER)
    text = "The end. KADİ. Kadi, \u0958. word word's WORDS naïve x1 <|endoftext|>. (zzyzx)"  # made up for the test
    assert encoder.encode([text, ""]) == [
        np.array(encoder.tokenizer.encode(each, add_special_tokens=False).ids, "<u4").tobytes() for each in (text, "")]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_latin_letters_are_encoded_as_in_their_text():
    encoder = packing._Encoder(TOKENIZER)
    words = [f"{start}{chr(code)}n" for code in range(0x80, 0x260) for start in ("", "ta")]  # made up for the test
    assert encoder.encode(words) == [np.array(encoder.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in words]
    assert encoder.letters[ord("é")] == "Ã©"


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_words_next_to_signs_are_encoded_once():
    encoder = packing._Encoder(TOKENIZER)
    # made up for the test: signs, apostrophes, accents of their own and special tokens next to words
    texts = ["word$$$ (Word) word%%% «word» l'été J\u030c. a\u0301! it's'S 5×é÷ <|endoftext|>word|", "WORD### word\tword\r\nword"]
    assert encoder.encode(texts) == [np.array(encoder.tokenizer.encode(each, add_special_tokens=False).ids, "<u4").tobytes() for each in texts]
    text = pa.array([" ".join(f"word{sign}" for sign in ("", "$$$", "%%%", ".", "###"))])
    pieces, _ = encoder._pieces(*next(text_groups(text))[1:])
    assert sorted(pieces.dictionary.to_pylist()) == ["###", "$$$", "%%%", ".", "word"]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_workers_forget_words_after_packing(spark):
    packing.pack(spark.createDataFrame([(1, "some words to encode")], "doc_id long, text string"), TOKENIZER).collect()

    def held(batches):
        import gc
        found = sum(type(each).__name__ == "_Encoder" for each in gc.get_objects())
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"held": [found] * batch.num_rows})

    assert {row.held for row in spark.range(8).mapInArrow(held, "held long").collect()} == {0}


def test_packing_shards_by_content(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 40)
    rng = np.random.default_rng(8)
    rows = [(i, " ".join([f"topic{i % 10}"] * 3 + [f"w{n}" for n in rng.integers(0, 300, 30)])) for i in range(400)]
    rows += [(1000 + i, text) for i, text in enumerate([None, "", "alone"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = packing.pack(documents, TOKENIZER).toPandas()
    assert sorted(got[got.start == 0].doc_id) == [i for i, _ in rows]
    shard = dict(zip(got.doc_id, got.sequence_id // 2**32))
    together = [shard[i] == shard[j] for i in range(400) for j in range(i % 10, i, 10)]
    assert np.mean(together) > 0.5  # a tenth if dealt at random


def test_words_are_counted_over_the_corpus(spark):
    rng = np.random.default_rng(9)
    rows = [(i % 3, " ".join(f"w{n}" for n in rng.zipf(1.5, 20) % 200)) for i in range(90)]
    table = spark.createDataFrame(rows, "shard long, text string").repartition(4)
    words = [set(text.split()) for _, text in rows]
    vocabulary = sorted(set().union(*words))
    hashes = word_hashes(*next(text_groups(pa.array([" ".join(vocabulary)])))[1:])[0]
    holders = {h: sum(w in each for each in words) for h, w in zip(hashes.tolist(), vocabulary)}
    counts = frequencies.count(table.select("text")).cache()
    assert sum(r.length for r in counts.collect()) == 20 * 90
    known = frequencies.frequent(counts, 30)
    assert dict(known.tolist()) == {h: n for h, n in holders.items() if n >= 30}
    found = frequencies.counts_of_shards(table, counts, known).collect()
    for shard in range(3):
        got = dict(frequencies.unpacked(pa.array([r.counts for r in found if r.shard == shard], pa.binary())).tolist())
        here = [each for (s, _), each in zip(rows, words) if s == shard]
        assert got == {h: holders[h] for h, w in zip(hashes.tolist(), vocabulary)
                       if sum(w in each for each in here) > 1 and holders[h] < 30}
