"""The whole pipeline on documents built for the test."""

import random

import corpus_pipeline
from quarry.sources.workspace import fresh_dir
from tests.llm.rows import documents


def text(words, seed):
    """Made-up prose with real function words, in lines of twelve words."""
    rng = random.Random(seed)
    drawn = [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else "".join(rng.choices(["ka", "lo", "mi", "ter", "an"], k=3)) for _ in range(words)]
    return "\n".join(" ".join(drawn[i : i + 12]) for i in range(0, words, 12))


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    clean = [text(200, i) for i in range(40)]
    # "zurgbad" stands for an insult, made up for the test.
    toxic = [text(100, 100 + i) + " zurgbad you " + text(100, 200 + i) for i in range(40)]
    passage = text(240, 999)
    sharing = [f"{text(120, 300 + i)}\n{passage}\n{text(120, 400 + i)}" for i in range(3)]
    near = clean[0].replace("the", "thee", 1)
    texts = [*clean, *toxic, *sharing, clean[0], near, "short", "", None, "## $$ " * 100, text(200, 500), text(200, 500)]
    ids = [*range(len(texts) - 2), None, None]
    folder = fresh_dir(spark, "pipeline-input")
    docs = documents(spark, texts, ids)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(40 <= i < 80)) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    left, stages = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, folder)
        path = fresh_dir(spark, name)
        left.write.parquet(path)
        left = spark.read.parquet(path)
        stages[name] = left.collect()
        if name != "packing":
            assert left.columns == docs.columns
    kept = {name: [r["doc_id"] for r in rows] for name, rows in stages.items()}
    assert not set(kept["toxicity"]) & set(range(40, 80))
    assert set(range(40)) | {80, 81, 82} <= set(kept["toxicity"])
    assert sorted(kept["quality_rules"], key=str) == sorted([*range(40), 80, 81, 82, 83, 84, None, None], key=str)
    assert sorted(kept["line_dedup"], key=str) == sorted(kept["quality_rules"], key=str)
    cut = {r["doc_id"]: r for r in stages["line_dedup"]}
    assert cut[80]["text"] == sharing[0]
    assert all(len(cut[i]["text"]) < len(sharing[0]) * 0.7 and cut[i]["n_chars"] == len(cut[i]["text"]) for i in (81, 82))
    assert kept["near_dedup"].count(None) == 1 and set(range(40)) | {80} <= set(kept["near_dedup"])
    assert set(kept["packing"]) == set(kept["near_dedup"])
    assert corpus_pipeline.run(spark, folder).count() == len(stages["packing"])
