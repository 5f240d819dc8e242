"""Language identification and toxicity: held-out accuracy and odd rows; the pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelspark.llm import frames, jobs, languages, toxicity
from tests.llm.rows import no_documents, odd_documents


def test_languages_of_held_out_documents(spark, sf001):
    docs = jobs.table(spark, sf001, "documents")
    found = jobs.language_mixtures(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(found) > 100 and np.mean([r.lang == r.lang_pred for r in found]) > 0.97


def test_a_mixed_text_has_two_languages(spark):
    one = " ".join(f"th{c}ing wor{c}k" for c in "abcdefghijklmnop")
    two = " ".join(f"ße{c}lich ün{c}en" for c in "abcdefghijklmnop")
    model = languages.learn_languages(spark.createDataFrame([(one, "a"), (two, "b"), (None, "c"), ("x", None)], "text string, lang string"))
    assert model.names == ["a", "b"]
    half = " ".join(one.split()[:20] + two.split()[:12])
    rows = languages.identify_languages(spark.createDataFrame([(one,), (half,), ("12 .",), (None,)], "text string"), model).collect()
    assert [(r.lang_pred, r.n_langs) for r in rows] == [("a", 1), ("a", 2), ("und", 0), ("und", 0)]
    assert abs(rows[1].score - 20 / 32) < 0.05


def test_a_text_may_mix_all_languages(spark):
    # Made-up languages, each with words of its own letters.
    text = {a: " ".join(f"{a}{b}{a}{c}" for b in "xyzw" for c in "aeiou") for a in "bdfgk"}
    model = languages.learn_languages(spark.createDataFrame([(t, a) for a, t in text.items()], "text string, lang string"))
    mixed = " ".join([text["b"], *text.values()])
    rows = languages.identify_languages(spark.createDataFrame([(mixed,), (text["d"],), ("12 .",)], "text string"), model).collect()
    assert [(r.lang_pred, r.n_langs, len(r.langs)) for r in rows] == [("b", 5, 5), ("d", 1, 1), ("und", 0, 0)]
    assert {x.lang: round(x.share, 1) for x in rows[0].langs} == {"b": 0.3, "d": 0.2, "f": 0.2, "g": 0.2, "k": 0.2}
    assert rows[1].langs[0].lang == "d" and rows[1].langs[0].share == 1


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = jobs.table(spark, folder, "labels")
    rows = jobs.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean(np.array(toxic) >= 0.5) > 0.8 and np.mean(np.array(clean) >= 0.5) < 0.01


@pytest.mark.parametrize("one, other", [("women", "men"), ("christians", "muslims"), ("muslims", "jews")])
def test_swapping_groups_hardly_changes_scores(one, other):
    # Made-up sentences in which one group is named by most toxic texts.
    texts = [f"those {g} are {w} people number{i % 7}" for i in range(200) for g, w in [(one, "awful") if i % 2 else (other if i % 4 else one, "friendly")]]
    toxic = np.array([i % 2 for i in range(200)])
    packed = [np.frombuffer(x, np.int32) for b in toxicity.pack_features(iter([pa.record_batch({"toxic": toxic, "text": texts})])) for x in b["words"].to_pylist()]
    gap = {}
    for fairness in (0.0, 10.0):
        model = toxicity.fit(toxic, packed, [(one, other)], fairness=fairness)
        a, b = model.score(pa.array([f"the {one} are here", f"the {other} are here"]))
        gap[fairness] = abs(a - b)
        assert model.score(pa.array(["awful people"]))[0] > model.score(pa.array(["friendly people"]))[0]
    assert gap[10.0] < 0.05 < gap[0.0]


def test_odd_and_no_documents(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).where("score BETWEEN 0 AND 1").count() == 24
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels.limit(0))).collect() == []
    assert languages.identify_languages(docs, languages.learn_languages(docs)).where("score BETWEEN 0 AND 1").count() == 24
    assert {r.lang_pred for r in languages.identify_languages(docs, languages.learn_languages(none)).collect()} == {"und"}


def test_pipeline_stages(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, " ", "en", None, 1), (10**9, "a b", None, "s", None)], docs.schema)
    docs = frames.saved(docs.union(odd), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = frames.saved(stage(spark, docs, sf0001), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    left = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert len(left) == docs.count() and all(r.decoded for r in left)
