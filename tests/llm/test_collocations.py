"""Collocations against counts of all word runs in a plain loop."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.collocations import count_phrases, mine_collocations

DOCS = "doc_id long, text string, lang string, word string, n long"


def by_hand(rows, least, most, covered=100):
    total, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            for size in range(1, 6):
                f[lang].update(words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        frequent = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        inner = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i:i + size]] = max(inner[p[i:i + size]], n)
        scored = []
        for p, a in frequent.items():
            if 100 * inner[p] >= covered * a:
                continue
            score, _, l, r = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return out


def made_up_texts(n, seed):
    rnd = random.Random(seed)
    vocabulary = ["the", "The", "of", "été", "a", "b", "x-ray", "漢字", "new", "york", "'s", "\x1c", " ", " "]
    fixed = ["new york city hall", "once upon a time", "a a a a a a a"]
    gaps = [" "] * 12 + ["\t", "  ", ", ", "\n", ".", "\v", "\r\n", " ! "]
    return ["".join(w + rnd.choice(gaps) for w in (rnd.choice(vocabulary + fixed) for _ in range(rnd.randrange(30)))) for _ in range(n)]


@pytest.mark.parametrize(("least", "most", "bits"), [(8, 2000, 20), (3, 15, 20), (300, 50, 16), (5, 40, 4)])
def test_collocations_of_each_language(spark, least, most, bits):
    texts = [*made_up_texts(400, least), None, "", " \n\t", "long " * 20000]
    rows = [(t, ["en", "de", None, "und"][i % 4]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], DOCS)
    got = [tuple(r) for r in mine_collocations(docs.repartition(5), least=least, most=most, filter_bits=bits).collect()]
    want = by_hand(rows, least, most)
    assert sorted(got) == sorted(want) and want


def test_covered_phrases(spark):
    rows = [(t, "en") for t in made_up_texts(200, 9)]
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], DOCS)
    got = [tuple(r) for r in mine_collocations(docs, least=5, covered=60, filter_bits=20).collect()]
    assert sorted(got) == sorted(by_hand(rows, 5, 2000, covered=60))


def test_no_words_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS), filter_bits=16).count() == 0
    assert mine_collocations(spark.createDataFrame([(1, None, "en", "x", 1), (2, "word", None, "x", 1)], DOCS), filter_bits=16).count() == 0


def test_quicksort_counts_every_prefix():
    rnd = np.random.default_rng(2)
    runs = rnd.integers(1, 4, (5, 400))
    runs[3:, :50] = 0
    weights = rnd.integers(1, 9, 400)
    want = Counter()
    for run, n in zip(runs.T.tolist(), weights.tolist()):
        for size in range(1, 6):
            if run[size - 1]:
                want[tuple(run[:size])] += n
    got = {tuple(runs[:size, i].tolist()): n for i, size, n in count_phrases(runs, weights, 30, shortest=1)}
    assert got == {p: n for p, n in want.items() if n >= 30}
