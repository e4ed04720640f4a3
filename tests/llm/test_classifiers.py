"""Toxicity, quality and language models: held-out accuracy and odd rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from gaffer.llm import languages, quality, queries, toxicity
from gaffer.llm.common import labelled_sample

LEXICON = toxicity.Lexicon({" idiot ": 4.0, " moro": 3.0}, ("idiot savant",), 6.0, -4.0)


def hits(text: str) -> int:
    return LEXICON.density(text)[1]


def test_disguised_words_are_found_and_exceptions_are_not():
    assert [hits(t) for t in ("you IDIOT!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "morons")] == [1] * 5
    assert [hits(t) for t in ("", "idiotic", "an idiot savant", "oxymoron", "10 110")] == [0] * 5
    assert hits("an idiot savant and an idiot") == 1


def test_length_dilutes_a_hit():
    short, long = LEXICON.density("such an idiot")[0], LEXICON.density("such an idiot " + "word " * 5000)[0]
    assert LEXICON.score(short) > 0.7 > LEXICON.score(long)


def test_lexicon_is_learned_from_labels(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("sol", "ren", "tam", "vik", "pol") for b in ("ara", "eno", "isu", "oda", "ume")]
    rows = []
    for k in range(400):
        text = [rng.choice(words) for _ in range(60)]
        if k % 4 == 0:
            for bad in rng.sample(["gruk", "zlatch", "mekfa"], 2):
                text.insert(rng.randrange(60), bad)
        rows.append((" ".join(text), int(k % 4 == 0)))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows[:300], "text string, label int"))
    docs = spark.createDataFrame([(k, t, None) for k, (t, _) in enumerate(rows)], "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert all((scores[k] >= 0.7) == bool(rows[k][1]) for k in range(300, 400))
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "gruk")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, lexicon).collect())


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, label int")
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, " ")], "doc_id long, text string")
    assert {r.score < 0.7 for r in toxicity.score_toxicity(docs, toxicity.learn_lexicon(none)).collect()} == {True}
    assert quality.learn_quality(none, docs) is None
    assert [r.score for r in quality.score_quality(docs, None).orderBy("doc_id").collect()] == [1.0, 0.0, 0.0]
    assert languages.learn_languages(spark.createDataFrame([], "text string, label string")) is None
    assert {r.lang_pred for r in languages.identify_languages(docs, None).collect()} == {"und"}


def test_positive_unlabelled_risk_separates_the_mixture():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(0, 1, (3000, 4)), rng.normal(3, 1, (300, 4))
    model = quality.fit_quality(good[:1000], np.vstack([good[1000:2000], bad[:150]]), 1000 / 1150)
    assert (model.scores(good[2000:]) >= 0.7).mean() > 0.97
    assert (model.scores(bad[150:]) < 0.7).mean() > 0.9


def test_mixture_shares():
    rng = random.Random(0)
    table = np.full((languages.SLOTS, 3), -12.0, np.float32)
    parts = (["the", "and", "with"], ["der", "und", "mit"], ["que", "para", "los"])
    for k, words in enumerate(parts):
        slots, _ = languages._slots(languages._folded(" ".join(words * 3).encode()))
        table[slots, k] = -3.0
    model = languages.LanguageModel(("en", "de", "es"), table)
    mixed = [rng.choice(parts[0]) for _ in range(70)] + [rng.choice(parts[1]) for _ in range(30)]
    shares = model.proportions([" ".join(mixed).encode(), b"", b"que para los"])
    assert abs(shares[0][0] - 0.7) < 0.03 and abs(shares[0][1] - 0.3) < 0.03 and shares[0][2] == 0
    assert shares[1].sum() == 0 and shares[2][2] > 0.99


def test_a_mixture_may_hold_every_language():
    parts = (["the", "and", "with"], ["der", "und", "mit"], ["que", "para", "los"], ["och", "som", "jag"])
    table = np.full((languages.SLOTS, len(parts)), -12.0, np.float32)
    for k, words in enumerate(parts):
        slots, _ = languages._slots(languages._folded(" ".join(words).encode()))
        table[slots, k] = -3.0
    model = languages.LanguageModel(("en", "de", "es", "sv"), table)
    text = " ".join(word for words, n in zip(parts, (40, 30, 20, 10)) for word in words * n)
    assert np.abs(model.proportions([text.encode()])[0] - [0.4, 0.3, 0.2, 0.1]).max() < 0.03


def test_disguised_letters_are_folded():
    """The disguises are made up for the test."""
    for text in ("ídíót", "i\u0308di\u0301ot", "𝐢𝐝𝐢𝐨𝐭", "𝓲𝓭𝓲𝓸𝓽", "ｉｄｉｏｔ", "ID\u00adIOT", "1d10t", "іdіоt"):
        assert toxicity.folded(text) == " idiot ", text
        assert LEXICON.density(f"what an {text}!")[1] == 1
    latin = "".join(chr(c) for c in range(256) if c not in (0xBC, 0xBD, 0xBE))
    assert toxicity.folded(latin + " 中")[:-3] == toxicity.folded(latin)[:-1]


def test_exceptions_cover_hits_in_one_pass():
    text = "idiot savant idiot moron " * 40_000
    started = time.process_time()
    assert LEXICON.density(text)[1:] == (80_000, 160_000)
    assert time.process_time() - started < 10
    rng = np.random.default_rng(3)
    for _ in range(300):
        found = {int(k): 1.0 for k in rng.integers(0, 60, 12)}
        spans = [(int(a), int(a + n)) for a, n in zip(rng.integers(0, 60, 6), rng.integers(0, 12, 6))]
        want = {k for k in found if not any(a <= k < b for a, b in spans)}
        assert set(toxicity._outside(found, spans)) == want


@pytest.mark.parametrize("share", [0.15, 0.5, 0.85])
def test_prior_needs_no_bad_labels(share):
    rng = np.random.default_rng(5)
    good, bad = rng.normal(0, 1, (6000, 9)), rng.normal(1.5, 1, (4000, 9))
    size = int(4000 * share)
    mixed = np.vstack([good[:size], bad[size:]])
    assert abs(quality.estimate_prior(good[4000:], rng.permutation(mixed)) - share) < 0.06


@pytest.mark.parametrize("query,label", [("toxicity_scores", "toxic"), ("quality_scores", "quality")])
def test_held_out_accuracy(spark, test_data_dir, query, label):
    folder = f"{test_data_dir}/sf0.1"
    scored = getattr(queries, query)(spark, folder).where("held_out")
    rows = scored.join(queries.table(spark, folder, "labels"), "doc_id").select("predicted", label).collect()
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.97


def test_held_out_languages_and_undetermined_texts(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs = queries.table(spark, folder, "documents")
    found = queries.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert np.mean([r.lang_pred == r.lang for r in found.collect()]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 ?!"), (3, ""), (4, "é")], "doc_id long, text string")
    names = {r.doc_id: r.lang_pred for r in languages.identify_languages(odd, queries.language_model(docs)).collect()}
    assert [names[k] for k in (1, 2, 3)] == ["und"] * 3 and names[4] != "und"


def test_a_document_labelled_twice_counts_once(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    assert [tuple(r) for r in labelled_sample(docs, labels, "toxic", 10).collect()] == [("a", 1)]


def test_a_text_has_the_same_languages_alone_and_among_others():
    rng = np.random.default_rng(3)
    model = languages.LanguageModel(("de", "en", "es"), rng.normal(-9, 2, (languages.SLOTS, 3)).astype(np.float32))
    texts = ["".join(rng.choice(list("abcdé "), rng.integers(0, 12))).encode() for _ in range(400)]
    together = model.proportions(texts)
    alone = np.array([model.proportions([text])[0] for text in texts])
    assert np.abs(alone - together).max() < 1e-9 and (alone.argmax(axis=1) == together.argmax(axis=1)).all()
