"""Language identification: proper probabilities, held-out accuracy, odd texts."""

import numpy as np
import pytest

from clickstream.llm import language_id as lid


def codes(text):
    return np.array([ord(c) for c in text], dtype=np.uint32)


def test_probabilities_sum_to_one_after_any_context():
    texts = {"a": ["the cat sat on the mat", "a hat"], "b": ["der hut und die katze", "zehn katzen"]}
    counts = {}
    for number, lang in enumerate(texts):
        for text in texts[lang]:
            windows = np.lib.stride_tricks.sliding_window_view(lid.letter_codes(text), lid.ORDER)
            for row in windows.tolist():
                counts.setdefault(tuple(row), [0, 0])[number] += 1
    models = lid.kneser_ney(list(texts), np.array(list(counts), np.uint32), np.array(list(counts.values())))
    alphabet = sorted({c for gram in counts for c in gram})
    for context in ("the", " ka", "xyz", "e h", "   "):
        total = sum(np.exp(models._log_probabilities(np.append(codes(context), np.uint32(c)))) for c in alphabet + [9999])
        assert total == pytest.approx([1.0, 1.0], abs=1e-9)


def test_letters_are_lowered_and_all_else_becomes_single_spaces():
    assert "".join(map(chr, lid.letter_codes("Ä1--b\n\nC!"))) == "   ä b c "
    assert len(lid.letter_codes("12 + 3\n")) == len(lid.letter_codes(None)) == 0


def test_pieces_add_up_to_the_whole_text(monkeypatch):
    windows = np.lib.stride_tricks.sliding_window_view(lid.letter_codes("some words to learn from"), lid.ORDER)
    models = lid.kneser_ney(["x"], np.unique(windows, axis=0), np.ones((len(np.unique(windows, axis=0)), 1)))
    text = lid.letter_codes("other words to score, learnt or not " * 50)
    whole = models.surprise(text)
    monkeypatch.setattr(lid, "PIECE", 7)
    assert models.surprise(text) == pytest.approx(whole)


def test_held_out_documents_get_their_language(spark, root):
    found = lid.document_languages(spark, f"{root}/sf0.01").toPandas()
    truth = spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "lang").toPandas()
    held = found.merge(truth, on="doc_id").query("held_out")
    assert len(found) == len(truth) and len(held) > 100
    assert (held["lang"] == held["lang_pred"]).mean() > 0.98
    assert found["score"].between(0, 1).all() and not found["lang_rejected"].any()


def test_odd_rows_and_empty_tables(spark):
    english = ["the men with the hats were there then", "this is what they think of the weather"] * 30
    german = ["die leute sind nicht immer auf der strasse", "und dann ging er durch das haus"] * 30
    rows = [(f"{t} {i}", lang) for lang, ts in (("en", english), ("de", german)) for i, t in enumerate(ts)]
    models = lid.train(spark.createDataFrame(rows + [(None, "en"), ("no language", None)], "text string, lang string"))
    assert models.languages == ["de", "en"]
    odd = [None, "", "123 !?", "they were there", "und dann ging er durch das haus " * 40_000, "ξένη γλώσσα που δεν ξέρει κανείς εδώ πέρα " * 20]
    docs = spark.createDataFrame([(i, t, "keep") for i, t in enumerate(odd)], "doc_id int, text string, lang_pred string")
    out = {r.doc_id: r for r in lid.identify_languages(docs, models).collect()}
    assert [out[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"]
    assert [out[i].lang_rejected for i in range(6)] == [True, True, True, False, False, True]
    nothing = lid.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in lid.identify_languages(docs, nothing).collect()} == {"und"}


def test_a_column_named_like_an_inner_one_is_kept(spark):
    docs = spark.createDataFrame([("some words", "own")], "text string, _language string")
    out = lid.identify_languages(docs, lid.train(docs.selectExpr("text", "'en' AS lang")))
    assert out.columns[:2] == docs.columns and out.first()["_language"] == "own"


def test_texts_are_not_gathered_in_large_batches(spark):
    docs = spark.createDataFrame([(1, "they were there")], "doc_id int, text string")
    plan = lid.identify_languages(docs, lid.LanguageModels([], [], np.empty(0)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
