"""Toxicity: disguised words are found, exceptions aren't, and a model learned from labels holds on unseen texts."""

import math
import random
import re

import pytest

from ledgerlens.llm.toxicity import ToxicityModel, fit_toxicity, fold, lexicon_density, score_toxicity

from tests.llm.rows import documents, odd_texts

# mild insults, used as the toxic words of the tests
INSULTS = ["nitwit", "dunderhead", "numbskull"]
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("nor", "lit", "mas", "ver")]


def _text(draw, toxic):
    words = draw.choices(WORDS, k=draw.randint(20, 60))
    for _ in range(3 if toxic else 0):
        words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
    return " ".join(words)


def test_folding():
    assert fold("N1TWIT n!twit nіtwіt ni​twit") == "nitwit nitwit nitwit nitwit"
    assert fold("ｎｉｔｗｉｔ 𝐍𝐢𝐭𝐰𝐢𝐭 n00b élan") == "nitwit nitwit noob élan"
    assert fold("pay $$$ 100 now$$$") == "pay $$$ 100 now$$$" and fold(None) == ""


def test_terms_and_exceptions():
    model = ToxicityModel((("nitwit", 2.0),), ("nitwit cartoon",))
    assert lexicon_density("what a n1twit", model) > lexicon_density("what a nitwit " + "word " * 500, model) > 0
    assert lexicon_density("nitwits", model) > 0 == lexicon_density("the nitwit cartoon", model) == lexicon_density("unnitwit", model)


def test_short_terms_are_whole_words():
    model = ToxicityModel((("oaf", 2.0), ("nitwit", 1.0)))
    assert lexicon_density("An OAF!", model) > 0 == lexicon_density("oafish loaf", model)


def test_lexicon_matching_equals_a_plain_search():
    draw = random.Random(4)
    model = ToxicityModel((("ab", 1.0), ("abca", 2.0), ("cabb", 4.0), ("c", 8.0)), ("abca b", "cabb abca"))
    for _ in range(500):
        text = "".join(draw.choices("abc ", k=draw.randint(1, 40)))
        harmless = [m.span(1) for p in model.exceptions for m in re.finditer(rf"(?=\b({p})\b)", text)]
        found = [(m.span(1), w) for t, w in model.weights for m in re.finditer(rf"(?=\b({t}){r'\b' if len(t) < 4 else ''})", text)]
        total = sum(w for (a, b), w in found if not any(c <= a and b <= d for c, d in harmless))
        assert lexicon_density(text, model) == pytest.approx(math.log1p(100 * total / (20 + len(text.split()))))


def test_short_words_are_learned(spark):
    draw = random.Random(5)
    labels = [k % 4 == 0 for k in range(240)]
    docs = documents(spark, [_text(draw, False) + " you oaf" * t for t in labels])
    toxic = spark.createDataFrame([(k, int(t)) for k, t in enumerate(labels)], "doc_id bigint, toxic int")
    assert "oaf" in dict(fit_toxicity(docs.join(toxic, "doc_id")).weights)


def test_learned_model_on_unseen_texts(spark):
    draw = random.Random(2)
    labels = [k % 5 == 0 for k in range(400)]
    docs = documents(spark, [_text(draw, t) for t in labels])
    toxic = spark.createDataFrame([(k, int(t) if k % 50 else None) for k, t in enumerate(labels)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs.join(toxic, "doc_id"))
    assert {t for t, _ in model.weights} == {i[:8] for i in INSULTS}
    unseen = [k % 3 == 0 for k in range(90)]
    texts = [_text(draw, t) for t in unseen] + odd_texts()
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), model).collect()}
    assert all((scores[k] >= 0.5) == t for k, t in enumerate(unseen)) and len(scores) == len(texts)
    assert all(0 <= scores[k] < 0.5 for k in range(len(unseen), len(texts)))


@pytest.mark.parametrize("toxic", [0, 1, None])
def test_labels_of_one_kind_teach_nothing(spark, toxic):
    docs = documents(spark, ["some text", None]).selectExpr("*", f"int({'null' if toxic is None else toxic}) AS toxic")
    model = fit_toxicity(docs)
    assert model.weights == () and score_toxicity(docs, model).filter("score < 0.5").count() == 2
    assert score_toxicity(docs.limit(0), model).count() == 0
