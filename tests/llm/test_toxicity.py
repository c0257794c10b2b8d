"""The toxicity grammar on hand-made clauses, and held-out accuracy.  The insults are made up."""

import numpy as np

from clickstream.llm import toxicity as tox


def weights(text):
    model = tox.ToxicityModel({"zonk": 4.0, "fribb-": 2.0})
    return model.clause_weights(text, tox._Lexicon(model.insults))


def test_clauses_weigh_by_target_negation_and_report():
    assert weights("a zonk here") == [4.0]
    assert weights("You are a zonk!") == weights("zonk, all of you") == [8.0]
    assert weights("this is not a zonk") == [4.0]  # a target, but denied
    assert weights("not this time round, a zonk") == [4.0]  # too far from the negation
    assert np.isclose(weights("he wrote zonk"), [8 * 0.7])
    assert weights("You. Zonk\nfribbling zonks, fine") == [4.0, 2.0]
    assert weights("zonk zonk zonk") == [8.0]  # one insult, made stronger
    assert weights("zonk and zonk") == [8.0]
    assert weights("nothing at all") == weights("") == weights(None) == []


def test_threats_announce_violence_against_a_person():
    for threat in ("I will kill you", "ich werde dich töten", "je vais te tuer", "te voy a matar"):
        assert weights(threat) == [2 * tox.THREAT_WEIGHT], threat
    assert weights("I will not kill you") == [tox.THREAT_WEIGHT]
    assert np.isclose(weights("she said we will kill him"), [2 * 0.7 * tox.THREAT_WEIGHT])
    for harmless in ("kill the process", "it will kill the process", "stress killed him", "I will. Kill you",
                     "you will find that long running jobs kill time"):
        assert weights(harmless) == [], harmless


def test_composed_grammar_runs_its_parts_side_by_side():
    rng = np.random.default_rng(0)
    parts = (tox.INSULTS, tox.THREATS, tox.AIMED, tox.DENIED, tox.REPORTED)
    states, state = [0] * len(parts), 0
    for word_class in rng.integers(0, tox.INSULT + 1, 2000).tolist():
        factor = tox.DENIED.factors[states[3]] * tox.REPORTED.factors[states[4]]
        assert np.isclose(tox.GRAMMAR.insults[state], factor * tox.INSULTS.insults[states[0]])
        assert np.isclose(tox.GRAMMAR.threats[state, word_class], factor * tox.THREATS.threats.get((states[1], word_class), 0))
        assert tox.GRAMMAR.final[state] == tox.AIMED.final[states[2]]
        states = [m.move(s, word_class) for m, s in zip(parts, states)]
        state = tox.GRAMMAR.moves[state, word_class]


def test_threats_equal_a_search_of_recent_words():
    rng = np.random.default_rng(2)
    wanted = {tox.INTENT, tox.VIOLENCE, tox.PERSON}
    for _ in range(300):
        classes, state, found, last = rng.integers(0, tox.INSULT + 1, 25).tolist(), 0, set(), 0
        for i, word_class in enumerate(classes):
            matched = bool(tox.THREATS.threats.get((state, word_class)))
            state = tox.THREATS.move(state, word_class)
            if i - last > 3:
                found = set()
            if word_class in wanted:
                found, last = found | {word_class}, i
            assert matched == (found == wanted and last == i)
            found = set() if found == wanted else found


def test_learning_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(600):
        text = " ".join(rng.choice(words, 60))
        rows.append((text + (" you zonk" if i % 5 == 0 else ""), int(i % 5 == 0)))
    model = tox.learn(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    docs = [(0, None, 1.0), (1, "", 1.0), (2, "you zonk", 1.0), (3, "wa " * 200_000, 1.0)]
    scored = {r.doc_id: r.toxicity for r in tox.score_toxicity(
        spark.createDataFrame(docs, "doc_id int, text string, evidence double"), model).collect()}
    assert scored[2] > 0.7 > 0.3 > scored[0] == scored[1] == scored[3]
    nothing = tox.learn(spark.createDataFrame([], "text string, toxic int"))
    assert tox.score_toxicity(spark.createDataFrame(docs, "doc_id int, text string, x double"), nothing).count() == 4


def test_held_out_documents(spark, root):
    found = tox.document_toxicity(spark, f"{root}/sf0.1").toPandas().merge(
        spark.read.parquet(f"{root}/sf0.1/labels.parquet").toPandas(), on="doc_id").query("held_out")
    flagged, toxic = found["predicted"] == 1, found["toxic"] == 1
    assert (flagged & toxic).sum() / flagged.sum() > 0.9 and (flagged & toxic).sum() / toxic.sum() > 0.75
