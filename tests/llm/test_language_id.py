from collections import Counter

import numpy as np

from touchline.llm.language_id import TEXTS_PER_LANGUAGE, ByteTagger, identify_languages, keep_identified, train_tagger


def test_gradients_match_differences():
    tagger = ByteTagger(["a", "b"], hidden=3)
    codes = np.random.default_rng(1).integers(0, 256, (5, 4))
    valid = np.ones((5, 4), np.float32)
    valid[3:, 1] = 0
    targets = np.array([0, 1, 1, 0])
    _, slopes = tagger.gradients(codes, valid, targets)
    for weights, slope in zip([tagger.inputs, tagger.loops, tagger.outputs, tagger.bias], slopes):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, losses = weights[place], []
        for step in (0.01, -0.01):
            weights[place] = before + step
            losses.append(tagger.gradients(codes, valid, targets)[0])
        weights[place] = before
        assert abs((losses[0] - losses[1]) / 0.02 - slope[place]) < 1e-3


def test_held_out_accuracy(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_texts_without_letters(documents):
    texts = [("the cat sat on the mat", "en"), ("der hund und die katze", "de")] * 20
    rows = identify_languages(documents([*texts, None, "", "12 !? 3", "中"], "1 AS found")).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in rows[40:43]] == ["und"] * 3 and rows[43]["lang_pred"] in ("en", "de")
    assert rows[41]["score"] == 0


def test_filter_and_tables_without_labels(documents, empty):
    table = documents([*[("the cat sat", "en")] * 9, "123", None], "1 AS row")
    kept = keep_identified(table)
    assert sorted(row["doc_id"] for row in kept.collect()) == list(range(9)) and kept.columns == table.columns
    assert identify_languages(documents([("text", None)])).first()["lang_pred"] == "und"
    assert identify_languages(empty).count() == 0


def test_copies_count_once_in_training(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(ByteTagger, "train", lambda self, texts, targets: taken.extend(zip(texts, targets)))
    copies = ["concat('copy ', id % 5) AS text", "concat('l', id % 5) AS lang"]
    varied = ["concat('text ', greatest(id, 20000)) AS text", "'varied' AS lang"]
    train_tagger(spark.range(30000).selectExpr(*copies).union(spark.range(30000).selectExpr(*varied)))
    assert Counter(target for _, target in taken) == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: TEXTS_PER_LANGUAGE}
    assert len(set(taken)) == len(taken)
