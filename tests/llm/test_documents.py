"""Corpus operators on small tables built here, against brute force, round trips and hand-worked cases."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import one_of_each
from tallyhouse.llm.components import components
from tallyhouse.llm.domain_scores import score_domain
from tallyhouse.llm.html import extract_text, page_text
from tallyhouse.llm.language import identify_language, sample_languages
from tallyhouse.llm.mixture import mix_sources, repeat_documents, source_targets, word_count
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.pieces import Vocabulary, decode_pieces, default_vocabulary, encode_pieces
from tallyhouse.llm.shards import assign_shards, even_tree, shard_slots
from tallyhouse.llm.shingle_join import join_similar
from tallyhouse.llm.spots import fingerprint, likeness, spot_signatures

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
#: Made-up texts with odd content.
ODD = [None, "", " \n\t", "a", "&&& 123", "▁ \x00 é 漢 👩‍👧  end ", "same same same same same same"]


def table(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "extra") for i, t in enumerate(texts)], DOCS)


def words(rnd, n, alphabet):
    return " ".join("".join(rnd.choices(alphabet, k=rnd.randint(2, 7))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    rnd = random.Random(1)
    rows = [(i, words(rnd, 40, a), lang, "s", 0, "x") for i in range(60) for lang, a in (("aa", "abcdeou"), ("bb", "rstuvwa"))]
    samples = sample_languages(spark.createDataFrame(rows, DOCS))
    fresh = [(i, words(rnd, 20, a), lang, "s", 0, "x") for i in range(50) for lang, a in (("aa", "abcdeou"), ("bb", "rstuvwa"))]
    got = identify_language(spark.createDataFrame(fresh, DOCS), samples).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in got)
    odd = identify_language(table(spark, ODD), samples).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in odd] == [True, True, True, False, True, False, False]


def test_copies_do_not_shrink_what_languages_are_learned_from(spark):
    rnd = random.Random(4)
    texts = [words(rnd, 10, "abcdeou") for _ in range(60)]
    (_, sample), = sample_languages(table(spark, texts + ["one page again and again"] * 5000))
    assert all(text.encode() in sample for text in texts)


def test_nothing_to_learn_languages_from(spark):
    assert sample_languages(table(spark, [None])) == ()
    assert {r["lang_pred"] for r in identify_language(table(spark, ["text", None]), ()).collect()} == {"und"}


def test_neighbours_find_nearly_all_true_ones(spark):
    vectors = np.random.default_rng(3).standard_normal((600, 16))
    vectors[7] = vectors[8]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(rows, rows.where("vec_id % 10 = 7"), block_rows=256).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    true = {q: set(np.argsort(-np.where(np.arange(600) == q, -2, unit @ unit[q]))[:5]) for q in range(7, 600, 10)}
    assert got.keys() == true.keys() and got[7][0] == 8
    assert np.mean([len(true[q] & set(got[q])) / 5 for q in true]) >= 0.9


def test_copies_do_not_crowd_out_true_neighbours(spark):
    rnd = np.random.default_rng(9)
    vectors = rnd.standard_normal((900, 24))
    vectors[::3] = vectors[0] + 0.0  # a third of the rows are one vector, near to all queries
    vectors[1::30] += 0.3 * vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries = rows.where("vec_id % 30 = 1 or vec_id = 3")
    got = defaultdict(list)
    for r in nearest_neighbours(rows.unionByName(rows.where("vec_id < 40")), queries.unionByName(queries), block_rows=512).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    assert got.pop(3) == [0, 6, 9, 12, 15]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(900)
    true = {q: np.lexsort((ids, np.where(ids == q, 2, -(unit @ unit[q]).round(12))))[:5] for q in range(1, 900, 30)}
    assert got.keys() == true.keys() and all(len(set(found)) == 5 for found in got.values())
    assert np.mean([len(set(true[q]) & set(got[q])) / 5 for q in true]) >= 0.9


def test_pieces_restore_every_text(spark):
    vocabulary = default_vocabulary()
    texts = ODD + ["def f(x):\n\treturn  x", "word " * 5000]
    got = decode_pieces(encode_pieces(table(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r["decoded"] for r in got] == [t or "" for t in texts]
    assert got[0]["pieces"] == [] == got[1]["pieces"]


def test_pieces_are_those_of_the_model():
    vocabulary = default_vocabulary()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rnd = random.Random(2)
    texts = ["the government", "unbelievable internationalisation xyzzy Straße", "aaaa" * 50, "\n\n \tx  é漢👩\x00", words(rnd, 2000, "etaoinshrdlu")]
    for text in texts + [" " * n + "x" for n in range(40)]:
        assert vocabulary.encode(text) == model.encode(text)


def test_marks_behind_a_word_do_not_have_it_cut_again(monkeypatch):
    vocabulary, cut = default_vocabulary(), []
    plain = Vocabulary.cut
    monkeypatch.setattr(Vocabulary, "cut", lambda self, word: cut.append(word) or plain(self, word))
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ["governmental", "governmental.", "governmental...", 'governmental."', "governmental?!", "x². .", " ... .\"x\"), 3.5", "it's ''."]:
        assert vocabulary.encode(text) == model.encode(text)
    assert [word for word in cut if "governmental" in word] == [" governmental"]


def test_words_are_cut_whole_where_pieces_join_letters_to_marks():
    pieces = tuple((piece, i, -float(i)) for i, piece in enumerate(["b.", "a", "b", ".", " "]))
    vocabulary = Vocabulary(pieces, tuple(range(100, 356)))
    assert vocabulary.encode("ab.") == [4, 1, 0]


def test_mixture_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 9), None, s, 0, "x") for i, s in enumerate(["a"] * 300 + ["b"] * 60 + ["c"] * 20 + [None] * 40)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, rows_per_range=16)
    per = {r["source"]: r for r in mixed.join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.max(F.col("taken") > 3 * F.col("size")).alias("over")).collect()}
    assert all(r["taken"] == round(r["target"]) and r["target"] <= 3 * r["size"] and not r["over"] for r in per.values())
    assert per["c"]["target"] == 3 * per["c"]["size"]  # weight 3 would give it more
    assert sum(r["target"] for r in per.values()) == pytest.approx(sum(r["size"] for r in per.values()))
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    assert repeated.agg(F.sum(F.size(F.split(F.trim("text"), " +")))).first()[0] == sum(r["taken"] for r in per.values())
    assert repeat_documents(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_reach_the_targets_too(spark):
    rows = [(key, "w " * n, None, s, 0, "x") for s in "ab" for key, n in [(1, 3)] * 20 + [(None, 5)] * 10 + [(2, 1), (2, 7), (3, 4)]]
    docs = spark.createDataFrame(rows, DOCS)
    target = {r["source"]: round(r["target"]) for r in source_targets(docs.withColumn("size", word_count("text"))).collect()}
    got = repeat_documents(docs).groupBy("source").agg(F.sum(word_count("text")).alias("words")).collect()
    assert {r["source"]: r["words"] for r in got} == target


def test_one_document_of_each_group_is_kept(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (1, "another text under the same id"),
            (None, "no id but a text"), (None, "no id and another text"), (None, "a b c d e f")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x") for i, t in rows], DOCS)
    got = one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got.collect()) == [
        (0, "no id and another text"), (0, "no id but a text"), (1, "a b c d e f"), (1, "another text under the same id")]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    dealt = shard_slots(assign_shards(assign_shards(rows, "doc_id", even_tree(40)), "doc_id", even_tree(41), "grown"), "doc_id", 64)
    got = dealt.collect()
    assert {r["grown"] for r in got if r["grown"] != r["shard"]} == {40}
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints(spark):
    text = "the cat sat on a mat and the dog ran to the old red barn"
    docs = table(spark, ODD + [text, text.upper(), text + " with the blue bird today"]).withColumn("s", spot_signatures(F.col("text")))
    pairs = docs.alias("a").join(docs.alias("b"), F.col("b.doc_id") == F.col("a.doc_id") + 1).select(
        "a.doc_id", likeness(F.col("a.s"), F.col("b.s")).alias("near"), fingerprint(F.col("a.s")).alias("print"))
    near = {r["doc_id"]: r["near"] for r in pairs.collect()}
    assert near[0] == 1.0 and near[6] == 0.0 and near[7] == 1.0 and 0.5 < near[8] < 1


def test_every_word_counts_in_the_fingerprint(spark):
    rnd = random.Random(6)
    plain = [f"w{rnd.randrange(10 ** 6)}" for _ in range(60)]  # no word of it is an anchor
    mixed = [rnd.choice(["the", "of", "and", w]) for w in plain]
    texts = [" ".join(["edited" if i == at else w for i, w in enumerate(words)]) for words in (plain, mixed)
             for at in (None, *[i for i, w in enumerate(words) if w not in ("the", "of", "and")])]
    docs = table(spark, texts).select("doc_id", spot_signatures(F.col("text")).alias("s"))
    first = docs.where("doc_id = 0").select(F.col("s").alias("whole"))
    assert docs.select(fingerprint(F.col("s"))).distinct().count() == len(texts)
    near = docs.where("doc_id between 1 and 60").join(first).select(likeness(F.col("s"), F.col("whole"))).toPandas().iloc[:, 0]
    assert near.max() < 1 and near.min() > 0.5


def test_stray_quotes_in_tags_hide_no_text():
    assert page_text("<p title=it's>Hello, this text isn't lost</p><p>end") == "Hello, this text isn't lost\n\nend"
    assert page_text('<div class="a"">first paragraph</div><p>he said "yes" and left</p>') == 'first paragraph\n\nhe said "yes" and left'
    assert page_text('<p lang=en">visible one</p><a href="x">two</a>') == "visible one\n\ntwo"
    assert page_text('<p title = "a > b">one</p><p title=\'"\'>two</p><p a=b"c="d>three') == "one\n\ntwo\n\nthree"


def test_page_text():
    page = """<title>no</title><h1>A &amp; b</h1><p>one<p hidden>no<p>two<br>three<ol><li>x<li>y</ol>
    <table><tr><th>Name<th>N<tr><td>long name<td>3</table><script>if (a</p>b) {}</script>end<div style="display: none">no"""
    assert page_text(page) == "A & b\n\none\n\ntwo\nthree\n\n1. x\n2. y\n\nName       N\nlong name  3\n\nend"
    wide = page_text("<table><tr><td>" + "x" * 100_000 + "<td>y" + "<tr><td>a<td>b" * 2000 + "</table>")
    assert len(wide) < 300_000 and wide.startswith("x" * 100_000 + "  y\n") and wide.count("a" + " " * 61 + "b") == 2000
    assert page_text(None) == page_text("") == "" and page_text("<div>" * 5000 + "deep") == "deep" and page_text("a < b") == "a < b"


def test_only_hiding_attributes_hide():
    for shown in ('title="Ten hidden gems"', "aria-label='Show hidden items'", 'data-css="display:none"', "class=hidden/x", 'style="backface-visibility: hidden"'):
        assert page_text(f"<div {shown}>text</div>") == "text"
    for hiding in ("hidden", "HIDDEN=''", 'title="a"hidden', "class=x hidden/", "style='color:red;DISPLAY : none'", "style=visibility:hidden"):
        assert page_text(f"<div {hiding}>text</div>end") == "end"


def test_pages_keep_their_columns(spark):
    assert [r["text"] for r in extract_text(spark.createDataFrame([(1, "<p>x", "old"), (2, None, "old")], "id int, html string, text string")).orderBy("id").collect()] == ["x", ""]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (4, 85)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    rnd = random.Random(width)
    shared = words(rnd, 30, "abcdefgh")
    texts = list(ODD)
    for _ in range(25):
        base = words(rnd, rnd.choice([6, 40, 150, 600]), "abcdefgh").split() + (shared.split() if rnd.random() < 0.5 else [])
        for _ in range(rnd.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(copy) // 60))):
                copy[rnd.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in split]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = join_similar(table(spark, texts), width=width, percent=percent).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == group and [r["n_shingles"] for r in got] == [len(s) for s in sets]


def test_components_of_a_long_path(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(300)}


def test_domain_scores_tell_the_target_apart(spark):
    rnd = random.Random(5)
    texts = [words(rnd, 50, "abcd" if i % 2 else "wxyz") for i in range(60)] + [None, ""]
    docs = table(spark, texts)
    marked = docs.where("doc_id % 2 = 1").select("doc_id").unionByName(spark.createDataFrame([(1,), (999,), (None,)], "doc_id long"))
    got = {r["doc_id"]: r["domain_score"] for r in score_domain(docs, marked, block_bytes=2000).collect()}
    assert len(got) == 62 and all((got[i] > 0) == (i % 2 == 1) for i in range(60)) and got[60] == got[61] == 0
    # The same from plain counts.
    split = [(t or "").split() for t in texts]
    models = []
    for kind in (lambda w: w, lambda w: list(zip([""] + w, w))):
        target, background = (Counter(g for i, w in enumerate(split) if i % 2 or everyone for g in kind(w)) for everyone in (False, True))
        models.append((kind, target, background, target.total() + len(background) + 1, background.total() + len(background) + 1))
    for i in range(60):
        want = np.mean([math.log((t[g] + 1) / t_all) - math.log((b[g] + 1) / b_all) for kind, t, b, t_all, b_all in models for g in kind(split[i])])
        assert got[i] == pytest.approx(want, abs=1e-9)
    assert score_domain(docs.limit(0), marked).collect() == []
