"""The quality and toxicity models: gradients, learned tables, windows and held-out accuracy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import quality_model, toxicity
from quarry.llm.labels import held_out, labelled_sample
from quarry.llm.recurrent import WindowNetwork
from tests.llm.rows import documents, odd_texts, prose


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network, x, labels = WindowNetwork(3, 4, seed=1), rng.normal(size=(6, 5, 3)), np.array([0, 1, 1, 0, 1, 0.0])
    grads, _ = network.backward(x, labels)
    for name, weight in network.weights.items():
        for i in rng.choice(weight.size, min(6, weight.size), replace=False):
            old, losses = weight.flat[i], []
            for step in (1e-5, -1e-5):
                weight.flat[i] = old + step
                losses.append(network.backward(x, labels)[1])
            weight.flat[i] = old
            assert grads[name].flat[i] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6), name


def test_windows_are_all_scored():
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(rng.normal(size=(1 << toxicity.BUCKET_BITS, toxicity.SIZE)), WindowNetwork(toxicity.SIZE, seed=3), 0.0)
    texts = [" ".join(rng.choice(["Bad!", "good", "fïne", "--", "a"], n)) for n in (0, 1, 31, 32, 33, 48, 49, 200, 1000)]
    vectors = {word: toxicity.WordForms(pa.array([word])).vectors(model.table)[0] for word in ("Bad!", "good", "fïne", "--", "a")}
    assert not vectors["--"].any() and all(vectors[word].any() for word in ("Bad!", "good", "fïne", "a"))
    for text, score in zip(texts, model.score(pa.array(texts)), strict=True):
        words, worst, start = text.split(), 0.0, 0
        while True:
            x, inside = np.zeros((1, 32, toxicity.SIZE)), words[start : start + 32]
            for word in set(inside):
                x[0, inside.index(word)] = vectors[word]
            worst = max(worst, float(model.network.forward(x)[0]))
            if start + 32 >= len(words):
                break
            start += 16
        assert score == pytest.approx(worst, abs=1e-5)


def test_scoring_long_texts_needs_little_memory_beside_the_windows():
    model = toxicity.ToxicityModel(np.zeros((1 << toxicity.BUCKET_BITS, toxicity.SIZE), np.float32), WindowNetwork(toxicity.SIZE).copy(np.float32), 0.0)
    texts = pa.array([" ".join(f"word{i * 7919 % 300007}" for i in range(1_000_000))])
    tracemalloc.start()
    model.score(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # 62,500 windows of 32 numbers take 8 MB, the vectors of 300,007 words 10 MB and their parts 25 MB.
    assert peak < 150e6


def test_word_vectors_follow_their_gradients():
    forms = toxicity.WordForms(pa.array(["idea", "Ideas,", "!", "x"]))
    table = np.random.default_rng(2).normal(size=(1 << toxicity.BUCKET_BITS, 2))
    pull = np.array([[1.0, 0.0], [0.0, 2.0], [5.0, 5.0], [0.0, 0.0]])
    before = forms.vectors(table)
    forms.learn(table, pull, 1e-3)
    # Down along the gradient, for words that share n-grams too.
    assert ((forms.vectors(table) - before) * pull)[:2].sum(1).max() < 0
    assert not forms.vectors(table)[2].any()


def test_excerpts_are_bounded_and_short_texts_whole():
    text = " ".join(str(i) for i in range(1000))
    assert toxicity.excerpt(text, 1000, 1) == text
    part = toxicity.excerpt(text, 320, 1).split()
    assert len(set(part)) == 320 and part == sorted(part, key=int)
    assert toxicity.excerpt("a" * 500, 64, 1) == "a" * 100


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(4000, 3))
    labels = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], labels[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


@pytest.mark.parametrize(("module", "label", "least"), [(quality_model, "quality", 0.98), (toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_root, module, label, least):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = module.train(docs, labels)
    scored = module.score(docs, model).filter(held_out()).join(labels.select("doc_id", label), "doc_id").select("score", label).toPandas()
    right = (scored["score"] >= 0.5) == scored[label]
    assert right.mean() > least
    assert right[scored[label] == 0].mean() > 0.9 and right[scored[label] == 1].mean() > 0.9


@pytest.mark.parametrize(("module", "label"), [(quality_model, "quality"), (toxicity, "toxic")])
def test_odd_texts_and_empty_tables(spark, module, label):
    texts = [*odd_texts(60), prose(40_000, 1)]
    docs = documents(spark, texts).withColumn("score", F.lit("clash"))
    schema = "doc_id bigint, quality int, toxic int"
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)] + [(1, None, None), (None, 1, 1), (2, 1, 1)], schema)
    for known in (labels, labels.filter(f"{label} = 1"), labels.limit(0)):
        scores = [r["score"] for r in module.score(docs, module.train(docs, known)).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    empty = documents(spark, [])
    assert module.score(empty, module.train(empty, labels)).count() == 0


def test_toxicity_is_learned_outside_the_calling_process(spark, monkeypatch):
    docs = documents(spark, [f"{'mean' if i % 2 else 'kind'} words {i}" for i in range(40)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    # Learning needs the windows; without them here it can only take place in a worker.
    monkeypatch.setattr(toxicity, "windows", None)
    model = toxicity.train(docs, labels)
    assert model.network is not None and model.table.shape == (1 << toxicity.BUCKET_BITS, toxicity.SIZE)


def test_sample_leaves_out_documents_kept_for_evaluation(spark):
    docs = documents(spark, [str(i) for i in range(500)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    rows = labelled_sample(docs, labels, "toxic", 50).join(docs.select("doc_id", held_out().alias("out")), "doc_id").collect()
    assert not any(r["out"] for r in rows)
    assert [sum(r["label"] == v for r in rows) for v in (0, 1)] == [50, 50]


def test_sample_has_one_row_for_each_id(spark):
    docs = documents(spark, [f"text {i}" for i in range(300)], [i % 30 for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id bigint, toxic int")
    first, again = (sorted(labelled_sample(d, labels, "toxic", 5).collect()) for d in (docs, docs.orderBy(F.desc("text"))))
    assert len(first) == len({r["doc_id"] for r in first}) == 10
    assert first == again
