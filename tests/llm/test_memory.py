"""Workers hold one model at a time and parse texts in parts of bounded number."""

from tallyhouse.llm import language, memory, pieces


def test_a_worker_keeps_one_model():
    samples = (("en", b"the cat sat on the mat"),)
    counters = language._counters(samples)
    assert language._counters((("en", b"the cat sat on the mat"),)) is counters
    vocabulary = pieces._shared(((" a", 0, 0.0),), tuple(range(1, 257)))
    assert list(memory._model.values()) == [vocabulary]
    assert list(memory.released(lambda batches: batches)(iter([1, 2]))) == [1, 2]
    assert not memory._model  # that task did without


def test_long_batches_are_parsed_in_parts(spark):
    texts = ["the cat sat on the mat", None, "1 2 3", "le chat dort sur le tapis"] * 700
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").coalesce(1)
    samples = (("en", b"the cat sat on the mat and the dog"), ("fr", b"le chat dort sur le tapis et le chien"))
    got = language.identify_language(docs, samples).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en", "und", "und", "fr"] * 700
    assert [r["text"] for r in got] == texts
    assert all((r["score"] == 0) == (r["lang_pred"] == "und") for r in got)
