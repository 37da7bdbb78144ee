"""Tests for the quality, toxicity and language classifiers on held-out texts and edge cases."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import struct

from starloom.llm import ngrams
from starloom.llm.language import (
    fit_temperature,
    identify_language,
    filter_by_language_score,
    softmax,
    train_language_model,
)
from starloom.llm.quality import score_quality, train_quality, with_statistics
from starloom.llm.rule_ensemble import fit_rule_ensemble
from starloom.llm.toxicity import log_count_ratios, score_toxicity, train_toxicity
from starloom.llm.training import balanced_sample, fit_logistic, labelled_texts, sigmoid
from tests.llm.texts import (
    SYLLABLES,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, create_df, get_physical_plan, collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, label int"


def junk(random: Random) -> str:
    words = generate_text(random, random.randint(30, 200)).split()
    return random.choice(
        [
            " ".join(words[:3] * 30),
            "!! ".join(words).upper(),
            " | ".join(words),
            "### ".join(words),
        ]
    )


def abuse(random: Random) -> str:
    # The insults are made up for the test.
    insult = random.choice(["blorx", "Snagwit", "QUUZZ"]) + random.choice(
        ["", "s", "ish", "ed"]
    )
    return f"{generate_text(random, random.randint(5, 150))} {insult} {generate_text(random, random.randint(5, 50))}"


@pytest.mark.parametrize(
    ("train", "score", "unusual", "label"),
    [
        (train_quality, score_quality, junk, 0),
        (train_toxicity, score_toxicity, abuse, 1),
    ],
)
def test_classifies_held_out_texts_and_scores_edge_cases(
    spark, train, score, unusual, label
):
    random = Random(9)
    rows = [
        (
            (n, unusual(random), label)
            if n % 5 == 0
            else (n, generate_text(random, random.randint(10, 200)), 1 - label)
        )
        for n in range(900)
    ]
    docs = create_df(
        spark, [*rows, *((*row, None) for row in edge_case_rows())], LABELLED_SCHEMA
    ).coalesce(3)
    model = train(
        docs, docs.filter("doc_id IS NULL OR doc_id BETWEEN 10 AND 599"), "label"
    )
    held_out = score(docs.filter("doc_id >= 600"), model)
    assert held_out.filter("int(score >= 0.5) = label").count() >= 294
    assert "Exchange" not in get_physical_plan(held_out)

    scored = collect_tuples(
        score(
            with_clashing_columns(create_documents_df(spark, edge_case_rows())), model
        ).select("text", "score", "key")
    )
    score_by_text = {text: value for text, value, _ in scored}
    assert (
        len(scored) == len(edge_case_rows())
        and score_by_text[None] == score_by_text[""]
    )
    assert all(
        0 <= value <= 1 and value == score_by_text[text] and key == "own key"
        for text, value, key in scored
    )
    assert collect_tuples(score(create_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality, score_quality), (train_toxicity, score_toxicity)],
)
def test_scores_are_constant_for_empty_or_single_class_training_data(
    spark, train, score
):
    docs = create_df(
        spark,
        [(n, generate_text(Random(n), 20), 1) for n in range(20)],
        LABELLED_SCHEMA,
    ).coalesce(1)
    assert set(
        collect_tuples(
            score(docs, train(docs.limit(0), docs.limit(0), "label")).select("score")
        )
    ) == {(0.5,)}
    ((constant_score,),) = set(
        collect_tuples(score(docs, train(docs, docs, "label")).select("score"))
    )
    assert constant_score > 0.9


def test_toxicity_distinguishes_repeated_stem_from_single_occurrence(spark):
    def generate_with_stem(random: Random, count: int) -> str:
        # The insult is made up for the test.
        return " ".join(
            [generate_text(random, 30), *["blorx"] * count, generate_text(random, 30)]
        )

    stem_counts = {n: (3, 1, 0, 0, 0, 0)[n % 6] for n in range(600)}
    docs = create_df(
        spark,
        [
            (n, generate_with_stem(Random(n), count), int(count > 1))
            for n, count in stem_counts.items()
        ],
        LABELLED_SCHEMA,
    )
    model = train_toxicity(docs.coalesce(2), docs.filter("doc_id < 480"), "label")
    assert (
        score_toxicity(docs.filter("doc_id >= 480"), model)
        .filter("int(score >= 0.5) != label")
        .count()
        == 0
    )
    assert model.probability("blorx " * 4) == model.probability("blorx " * 4000)


def test_max_entries_limit_preserves_discriminative_ngrams(spark):
    random = Random(5)
    rows = [
        (n, abuse(random), 1) if n % 5 == 0 else (n, generate_text(random, 60), 0)
        for n in range(300)
    ]
    docs = create_df(spark, rows, LABELLED_SCHEMA).coalesce(2)
    baseline = train_toxicity(docs, docs, "label")
    capped = train_toxicity(docs, docs, "label", max_entries=200)
    assert np.allclose(capped.weights, baseline.weights, atol=1e-4) and np.isclose(
        capped.intercept, baseline.intercept
    )
    assert all(capped.probability(text) > 0.5 for _, text, label in rows if label)


def test_computes_statistics_for_short_text(spark):
    ((actual,),) = collect_tuples(
        with_statistics(create_documents_df(spark, [(1, "Ab ab ab 1.\n\n#É")])).select(
            "statistics"
        )
    )
    ratios = {
        "letter_share": 7 / 15,
        "capital_share": 2 / 15,
        "symbol_share": 1 / 15,
        "ended_line_share": 1 / 2,
    }
    expected = {
        "chars": 15,
        "words": 5,
        "distinct_word_share": 4 / 5,
        "echoed_word_share": 1 / 5,
        **ratios,
    }
    assert {name: actual[name] for name in expected} == expected


def test_sparse_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    statistics = dict(
        zip("abcd", np.random.default_rng(0).random((4, 2000)), strict=True)
    )
    labels = ((statistics["a"] > 0.5) & (statistics["b"] <= 0.4)).astype(int)
    model = fit_rule_ensemble(statistics, labels, trees=30, depth=3, l1=2.0)
    rule_masks = {
        rule: np.all([condition.holds(statistics) for condition in rule], axis=0)
        for rule in model.weights
    }
    expected = sigmoid(
        model.intercept
        + sum(weight * rule_masks[rule] for rule, weight in model.weights.items())
    )
    assert (
        len(model.weights) <= 15
        and ((expected >= 0.5) == labels).all()
        and " if " in str(model)
    )

    df = create_df(
        spark,
        list(zip(*statistics.values(), strict=True)),
        "a double, b double, c double, d double",
    )
    assert np.allclose(
        np.ravel(collect_tuples(df.select(model.probability(struct(*"abcd"))))),
        expected,
    )


def test_fit_logistic_satisfies_optimality_conditions():
    random = np.random.default_rng(1)
    present = random.random((400, 12)) < 0.3
    scales = random.normal(size=12)
    labels = (
        random.random(400) < sigmoid(3.0 * present[:, 0] - 2.0 * present[:, 1])
    ).astype(int)
    weights, intercept = fit_logistic(
        *present.nonzero(), scales, labels, l1=3.0, l2=0.5
    )
    gradient = (sigmoid(present * scales @ weights + intercept) - labels) @ (
        present * scales
    ) + 0.5 * weights
    assert 0 < np.count_nonzero(weights) < 12 and (np.abs(gradient) <= 3.001).all()
    assert np.allclose(
        gradient[weights != 0], -3.0 * np.sign(weights[weights != 0]), atol=1e-3
    )


def test_fit_logistic_weights_features_by_count():
    random = np.random.default_rng(3)
    counts = random.poisson(0.8, (400, 6))
    scales = random.normal(size=6)
    labels = (random.random(400) < sigmoid(2.0 * counts[:, 0] - 2.0)).astype(int)
    weights, intercept = fit_logistic(
        *counts.nonzero(), scales, labels, l1=0.0, l2=0.5, counts=counts[counts > 0]
    )
    gradient = (sigmoid(counts * scales @ weights + intercept) - labels) @ (
        counts * scales
    ) + 0.5 * weights
    assert np.allclose(gradient, 0, atol=1e-3)


def test_log_count_ratios_selects_only_discriminative_ngrams():
    counts = np.array([0, 39, 49, 9]), 100, np.array([0, 0, 49, 48]), 100
    features, ratios = log_count_ratios(*counts)
    assert features.tolist() == [1, 3] and np.allclose(ratios, np.log([40, 10 / 49]))


def test_chunked_ngram_counts_match_unchunked_counts(monkeypatch):
    text = generate_text(Random(10), 300, "bb")
    vectorizer = ngrams.CharNgrams(2, 4, 16)
    unchunked = vectorizer.count(text)
    monkeypatch.setattr(ngrams, "_CHARS_AT_ONCE", 97)
    assert np.array_equal(vectorizer.count(text), unchunked) and unchunked[
        1
    ].sum() == 3 * len(text)


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n:05}", int(n % 100 == 0)) for n in range(2000)] + [
        (1, "text 00001", 0)
    ] * 1000
    docs = create_df(spark, rows, LABELLED_SCHEMA)
    assert (
        labelled_texts(docs.distinct(), docs, "label", 50, "doc_id", "text").count()
        == 50
    )
    examples = docs.select("text", "label")
    sample = collect_multiset(
        balanced_sample(examples, 100, 10**6).select("text", "label")
    )
    assert (
        40 < len(sample) == sample.total() <= 100
        and sum(label for _, label in sample) == 20
    )
    smaller_sample = collect_multiset(
        balanced_sample(examples.repartition(5), 100, 300).select("text", "label")
    )
    assert len(smaller_sample) == 30 and smaller_sample <= sample


def test_identifies_language_of_held_out_texts_and_edge_cases(spark):
    random = Random(11)
    languages = random.choices(list(SYLLABLES), [8, 3, 1], k=600)
    rows = [
        (n, generate_text(random, random.randint(3, 80), language), language)
        for n, language in enumerate(languages)
    ]
    rows += [(0, None, "dd"), (0, "123", "dd"), (0, "text", None)]
    docs = create_df(spark, rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 400").coalesce(3))
    assert model.languages == ("aa", "bb", "cc")
    assert np.count_nonzero(model.row_of) < np.count_nonzero(
        model.idf < model.idf.max()
    )
    held_out = identify_language(docs.filter("doc_id >= 400"), model)
    assert held_out.filter("lang_pred = lang AND score > 0.5").count() >= 198
    mixed_language_docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(random, 200)} {generate_text(random, 40, 'cc')}")
            for n in range(10)
        ],
    )
    assert set(
        collect_tuples(
            identify_language(mixed_language_docs, model).select("lang_pred")
        )
    ) == {("aa",)}

    edge_case_docs = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    actual = collect_multiset(
        identify_language(edge_case_docs, model)
        .filter("doc_id != 5")
        .selectExpr("doc_id", "lang_pred", "round(score)")
    )
    assert actual == Counter(
        [
            *((n, "und", 0) for n in (1, 2, 3, 4)),
            *((n, "aa", 1) for n in (6, 7, 7, 8, 8)),
        ]
    )
    filtered_docs = filter_by_language_score(edge_case_docs, model, 0.9)
    assert collect_multiset(filtered_docs.select("doc_id", "score")) == Counter(
        (n, "own score") for n in (6, 7, 7, 8, 8, None)
    )


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    model = train_language_model(create_df(spark, [], "text string, lang string"))
    docs = create_documents_df(spark, [(1, "word"), (2, "?")])
    assert set(
        collect_tuples(identify_language(docs, model).select("lang_pred", "score"))
    ) == {("und", 0)}
    assert collect_tuples(filter_by_language_score(docs, model)) == [(1, "word")]


def test_temperature_scaling_corrects_overconfidence():
    random = np.random.default_rng(2)
    logits = random.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < random.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
