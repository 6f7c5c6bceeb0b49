import math
import re
from collections import Counter

from tickerpulse.operators.keywords import fit_keywords, keyword_column, vocabulary, weighted_terms
from pyspark.sql import functions as F

STOP = ["the", "a", "of", "and", "is"]
# made-up corpus for the test, with repeats, accents and a stop-word-only document
CORPUS = ["The price of oil and gas", "Oil price rises, oil falls", "Électra oil deal",
          "the a of", "gas gas gas price", "Oil price rises again"]


def _brute(corpus, stop, max_features=50):
    docs = []
    for text in corpus:
        toks = [t for t in re.findall(r"[^\W]{2,}", text.lower()) if t not in stop]
        docs.append(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
    total = Counter(t for d in docs for t in d)
    dfreq = Counter(t for d in docs for t in set(d))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:max_features]
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + dfreq[t])) + 1 for t in vocab}
    weights = []
    for d in docs:
        tf = Counter(t for t in d if t in idf)
        raw = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        weights.append({t: v / norm for t, v in raw.items()})
    return vocab, total, dfreq, weights


def test_vocabulary_and_weights_match_brute_force(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CORPUS)], "id int, text string")
    vocab, total, dfreq, weights = _brute(CORPUS, STOP, max_features=6)
    got = vocabulary(df, "text", STOP, max_features=6).orderBy("rank").collect()
    assert [r.term for r in got] == vocab
    assert all(r.total_count == total[r.term] and r.doc_freq == dfreq[r.term] for r in got)
    model = fit_keywords(df, "text", STOP, max_features=6)
    assert model.n_docs == len(CORPUS)
    rows = df.select("id", weighted_terms(F.col("text"), model).alias("w")).collect()
    for r in rows:
        got_w = {x.term: x.weight for x in r.w}
        assert got_w.keys() == weights[r.id].keys()
        assert all(abs(got_w[t] - weights[r.id][t]) < 1e-12 for t in got_w)
    kws = {r.id: r.k for r in df.select("id", keyword_column(F.col("text"), model).alias("k"))
           .collect()}
    for i, w in enumerate(weights):
        assert kws[i] == sorted(w, key=lambda t: (-w[t], t))[:10]


def test_one_document_uses_fallback(spark):
    df = spark.createDataFrame([("Shares of Valtrix surge, valtrix shares!",)], "text string")
    model = fit_keywords(df, "text", STOP)
    got = df.select(keyword_column(F.col("text"), model)).first()[0]
    assert got == sorted({"shares", "valtrix", "surge,", "shares!"})


def test_stop_words_only_corpus_has_no_vocabulary(spark):
    df = spark.createDataFrame([("the a of",), ("and is the",)], "text string")
    assert vocabulary(df, "text", STOP).count() == 0
    model = fit_keywords(df, "text", STOP)
    assert df.select(keyword_column(F.col("text"), model)).collect()[0][0] == []
