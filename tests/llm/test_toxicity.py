import random

import numpy as np

from shaftwatch.llm.toxicity import fit, learn_toxicity, with_toxicity


def made_up_rows(rng, n):
    """Toxic only where the made-up insult meets the made-up group; one alone is harmless."""
    rows = []
    for i in range(n):
        words = rng.choices([f"w{chr(97 + k)}" for k in range(26)], k=30)
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["Grumpf!"] * insult + ["éblets"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


def test_learns_that_two_terms_are_toxic_only_together(spark):
    rng = random.Random(1)
    rows = made_up_rows(rng, 1500)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(99999, 1), (None, 1), (3, None)],
                                   "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    new = [(*r, 5) for r in made_up_rows(rng, 300)]
    got = with_toxicity(spark.createDataFrame(new, "doc_id long, text string, truth int, score int"), model)
    assert got.where("predicted = truth").count() >= 297


def test_products_of_vectors_fit_what_weights_cannot():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 50, np.float32)
    same = (x[:, 0] == x[:, 1]).astype(np.float32)
    pairs = np.nonzero(x)
    model = fit(*pairs, same, np.arange(2), steps=800, weight_penalty=0, vector_penalty=0)
    assert ((model.logits(*pairs, len(x)) > 0) == same).all()


def test_odd_texts_and_no_labels(spark):
    rows = [(1, None), (2, ""), (3, "!!! 123"), (None, "word " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    got = [r.score for r in with_toxicity(docs, model).collect()]
    assert len(set(got)) == 1 and 0 <= got[0] <= 1
    assert with_toxicity(docs.where("doc_id > 5"), model).count() == 0


def test_every_term_with_evidence_is_kept(spark):
    """600 made-up markers, each in about half of the toxic texts."""
    rng = random.Random(4)
    markers = [f"m{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(600)]
    rows = [(i, " ".join(rng.sample(markers, 300) if i % 2 else ["plain", "x" + markers[i]]), i % 2)
            for i in range(400)]
    model = learn_toxicity(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
                           spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    assert len(model.terms) > 590
