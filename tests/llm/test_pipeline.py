"""Each stage of the corpus pipeline over made-up documents, whose extra columns have the names that operators use."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, kept string, "
          "n_removed string, component_id string, document string, size string")
NAMES = [part.split()[0] for part in SCHEMA.split(", ")]


def made_up_rows():
    draw = random.Random(9)
    english = "the a of and to in is was that which with from house river stone letter morning people water under green".split()
    german = "der die das und zu in ist war dass mit von haus fluss stein brief morgen leute wasser unter grün nicht".split()
    texts = [(" ".join(draw.choices(words, k=60)), lang) for _ in range(20) for words, lang in ((english, "en"), (german, "de"))]
    texts += [(texts[0][0], "en"), (texts[0][0] + " more", None), (None, "en"), ("", None), ("½ ² 12 %", "en"), (texts[3][0], None)]
    rows = [(n, text, lang, "ab"[n % 2], len(text or ""), *["x"] * 7) for n, (text, lang) in enumerate(texts)]
    return [*rows, rows[5]]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def kept(stage, spark, docs):
    out = stage(spark, docs, "")
    assert out.columns == NAMES
    return sorted((tuple(row) for row in out.collect()), key=repr)


def test_language_drops_documents_without_letters(spark, docs):
    out = kept(corpus_pipeline.identify_language, spark, docs)
    assert sorted(row[0] for row in out) == sorted([*range(42), 45, 5])
    assert {row[0]: row[2] for row in out}[41] == "en" and {row[0]: row[2] for row in out}[45] == "de"


def test_near_duplicates_keep_one_of_a_group(spark, docs):
    out = kept(corpus_pipeline.drop_near_duplicates, spark, docs)
    assert sorted(row[0] for row in out) == [*range(40), 42, 43, 44]


def test_documents_without_duplicates_do_not_move(spark, docs, capsys):
    corpus_pipeline.drop_near_duplicates(spark, docs, "").explain()
    below = capsys.readouterr().out.split("Union\n", 1)[1].splitlines()
    staying = below[:next(at for at, line in enumerate(below) if line.startswith("   +- "))]
    assert staying and not any("Exchange" in line for line in staying)


def test_repeated_passages_are_cut_and_the_rest_stays(spark, docs):
    rows = {row[0]: row for row in kept(corpus_pipeline.cut_repeated_passages, spark, docs)}
    assert set(rows) == {*range(40), 41, 42, 43, 44}
    assert rows[41][1].strip() in ("more", "ore") and rows[41][4] == len(rows[41][1]) and rows[7][1] == made_up_rows()[7][1]


def test_mixing_takes_documents_whole(spark, docs):
    given = set(made_up_rows())
    out = kept(corpus_pipeline.mix_sources, spark, docs)
    assert out and set(out) <= given


def test_a_source_without_words_is_no_obstacle(spark):
    rows = [(1, None, "en", "empty", 0, *["x"] * 7), (2, "one two three", "en", "full", 13, *["x"] * 7)]
    out = kept(corpus_pipeline.mix_sources, spark, spark.createDataFrame(rows, SCHEMA))
    assert 2 in {row[0] for row in out}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packing_holds_every_document(spark, docs):
    out = corpus_pipeline.pack_windows(spark, docs, "")
    assert {row.doc_id for row in out.select("doc_id").collect()} == set(range(46))
