import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries
from reelrank.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    collect_sorted,
    create_documents_df,
    read_stored_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# Ten synthetic languages, so the language bitmask needs more than one byte. Each has its own five-letter alphabet.
ALPHABETS = {f"l{i}": string.ascii_lowercase[2 * i : 2 * i + 5] for i in range(10)}


def generate_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def reference_ngrams(text):
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    return [
        f" {word} "[start : start + n]
        for word in words
        for n in (2, 3, 4)
        for start in range(len(word) + 3 - n)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_language_text(language, 3_000), language) for language in ALPHABETS
    ]
    rows += [
        (1, generate_language_text("l9", 30), "l0"),
        (2, None, "none"),
        (3, "123", "digits"),
        (None, "zzz", None),
    ]
    return train_language_model(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "gram", "n")
    )


def test_classifies_unseen_texts_despite_mislabeled_training_row(spark, model):
    assert sorted(model.languages) == list(ALPHABETS)
    texts = [
        generate_language_text(language, 20, seed=1).upper() for language in ALPHABETS
    ]
    rows = collect_sorted(
        identify_languages(
            with_conflicting_columns(
                create_documents_df(spark, texts), "score", "lang_pred"
            ),
            model,
        )
    )
    assert [row.lang_pred for row in rows] == list(ALPHABETS)
    assert min(row.score for row in rows) > 0.9


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        f"{generate_language_text('l0', 40_000)} {generate_language_text('l7', 50_000)}"
    )
    assert (
        identify_languages(create_documents_df(spark, [text]), model).first().lang_pred
        == "l7"
    )


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    rows = collect_sorted(
        identify_languages(
            create_documents_df(spark, [None, "", "12 ?! … 😀", "日本語", "日本語"]),
            model,
        )
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 3 + [
        (model.languages[0], 0)
    ] * 2


def test_scores_match_exact_set_membership(spark):
    samples = {"en": "The quick-witted fox, a dog", "el": "Καλημέρα κόσμε…όλε"}
    model = train_language_model(
        spark.createDataFrame(
            [(0, text, language) for language, text in samples.items()], SCHEMA
        )
    )
    texts = ["the FOX quit", "ΚΑΛΗ—μέρα a", "a", "İ x2y"]
    for text, row in zip(
        texts,
        collect_sorted(identify_languages(create_documents_df(spark, texts), model)),
    ):
        hit_rates = [
            np.isin(reference_ngrams(text), reference_ngrams(sample)).mean()
            for sample in samples.values()
        ]
        assert (row.n_grams, row.score) == (
            len(reference_ngrams(text)),
            pytest.approx(max(hit_rates)),
        )


def test_scores_are_corrected_for_false_positive_rate(spark, model):
    noise = (np.random.default_rng(0).random(model.planes.shape[1]) < 0.9).astype(
        np.uint8
    )
    planes = model.planes.copy()
    rates = model.false_positive_rates.copy()
    planes[0] |= noise
    rates[0] = (planes[0] & 1).mean() ** 3
    disjoint_language = "l0" if model.languages[0] > "l4" else "l9"
    unknown_script_text = " ".join(
        "".join(random.Random(seed).choices("αβγδεζηθικλμνξοπ", k=5))
        for seed in range(300)
    )
    noisy_model = model._replace(planes=planes, false_positive_rates=rates)
    assert (
        identify_languages(
            create_documents_df(
                spark,
                [
                    f"{generate_language_text(disjoint_language, 300)} {unknown_script_text}"
                ],
            ),
            noisy_model,
        )
        .first()
        .lang_pred
        == disjoint_language
    )


def test_empty_training_set(spark):
    empty_df = create_documents_df(spark, []).withColumn("lang", F.lit("en"))
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert identify_languages(create_documents_df(spark, ["words"]), model).first()[
        2:4
    ] == ("und", 0)


def test_query_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    pairs = zip(
        collect_sorted(queries.document_languages(spark, larger_sample_dir)),
        read_stored_rows(larger_sample_dir, "documents"),
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.97
