import math
import random
from collections import Counter
from functools import cache
from statistics import fmean, median

import numpy as np
import pytest
import regex

from starlex.llm import language_id
from starlex.llm.language_id import (
    LanguageIdentifier,
    build_codebook,
    fit_language_identifier,
    predict_language,
)
from starlex.runtime import create_small_df
from tests.llm.corpus import (
    GOLDEN_GAMMA,
    assert_passed_through,
    documents,
    edge_case_rows,
)


def generate_language_text(language, seed, num_words):
    """Generate text in a synthetic language, defined by twelve syllables built from a shared alphabet."""
    syllables = random.Random(language).sample(
        [a + b for a in "bdgklmnprstж" for b in "aeiouüé"], 12
    )
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def fit_test_identifier(spark, languages):
    rows = [
        (generate_language_text(lang, seed, 40), lang)
        for lang in languages
        for seed in range(30)
    ]
    edge_cases = [(None, "never"), ("123", "digits"), ("no language", None)]
    return fit_language_identifier(
        create_small_df(spark, rows + edge_cases, "text string, lang string")
    )


def ngram_buckets(text):
    """Yield the hash bucket of each byte n-gram in each word of the text."""
    for word in (text or "").encode().split():
        if letters := regex.sub(r"[^\p{L}\p{M}]+", " ", word.decode().lower()).strip():
            data = f" {letters} ".encode()
            for size in range(2, 6):
                for start in range(len(data) - size + 1):
                    yield int.from_bytes(
                        data[start : start + size], "little"
                    ) * GOLDEN_GAMMA % 2**64 >> 46


def reference_language_predictions(examples, texts):
    """Fit one binary classifier per code bit and yield the predicted language and its score for each text."""
    languages = sorted({language for _, language in examples})
    codebook = dict(
        zip(languages, build_codebook(len(languages)).tolist(), strict=True)
    )
    counts = {
        lang: Counter(
            ngram
            for text, label in examples
            if label == lang
            for ngram in ngram_buckets(text)
        )
        for lang in codebook
    }
    totals = {lang: counts[lang].total() for lang in languages}
    bits = range(len(codebook[languages[0]]))
    smoothing = 0.1 / median(totals.values())

    @cache
    def log_ratio(ngram, bit):
        positive, negative = (
            fmean(
                counts[lang][ngram] / totals[lang]
                for lang in codebook
                if codebook[lang][bit] == sign
            )
            for sign in (1, -1)
        )
        return math.log((positive + smoothing) / (negative + smoothing))

    @cache
    def nearest_mean(bit, sign):
        means = (
            fmean(log_ratio(ngram, bit) for ngram in counts[lang].elements())
            for lang in codebook
            if codebook[lang][bit] == sign
        )
        return sign * min(sign * mean for mean in means)

    def margin(text, bit):
        ngrams = list(ngram_buckets(text))
        positive = nearest_mean(bit, 1)
        negative = nearest_mean(bit, -1)
        scaled = (
            fmean(log_ratio(ngram, bit) for ngram in ngrams) - (positive + negative) / 2
        ) / max((positive - negative) / 2, 0.1)
        return scaled * min(math.sqrt(len(ngrams)) / 2, 6)

    @cache
    def reliability(lang, bit):
        return fmean(
            [
                0,
                1,
                *(
                    margin(text, bit) * codebook[lang][bit] > 0
                    for text, label in examples
                    if label == lang
                ),
            ]
        )

    for text in texts:
        likelihoods = {}
        for lang in languages:
            losses = [
                math.log1p(math.exp(-margin(text, bit) * codebook[lang][bit]))
                for bit in bits
            ]
            likelihoods[lang] = math.exp(
                -len(bits)
                * np.average(losses, weights=[reliability(lang, bit) for bit in bits])
            )
        yield max(likelihoods, key=likelihoods.get), pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), abs=1e-3
        )


@pytest.mark.parametrize("piece_bytes, stretch_bytes", [(1 << 20, 1 << 15), (40, 7)])
def test_predictions_match_reference_for_any_chunk_size(
    spark, monkeypatch, piece_bytes, stretch_bytes
):
    monkeypatch.setattr(language_id, "_PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", stretch_bytes)
    examples = [
        (generate_language_text(lang, seed, 1 + seed), lang)
        for lang in ("east", "north", "west")
        for seed in range(12)
    ]
    texts = [
        f"{generate_language_text('east', seed, 2)}, {generate_language_text('west', seed, seed % 4)}!"
        for seed in range(20, 40)
    ]
    texts += [
        generate_language_text("north", 50, 60).replace(" ", ""),
        *(text for _, text in edge_case_rows()[3:7]),
    ]
    model = fit_language_identifier(
        create_small_df(spark, examples, "text string, lang string")
    )
    predictions_df = (
        predict_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
    )
    assert list(map(tuple, predictions_df.collect())) == list(
        reference_language_predictions(examples, texts)
    )


def test_breaks_ties_alphabetically(spark):
    model = fit_language_identifier(
        create_small_df(
            spark,
            [("same words", "b"), ("same words", "a")],
            "text string, lang string",
        )
    )
    predictions_df = predict_language(documents(spark, [(1, "same")]), model)
    assert predictions_df.select(
        "lang_pred", "score", "runner_up", "ambiguous"
    ).first() == ("a", 0.5, "b", True)


@pytest.mark.parametrize("count", [2, 4, 9, 300])
def test_identifies_language_of_unseen_texts(spark, count):
    languages = [f"lang{i}" for i in range(count)]
    rows = [
        (
            doc_id,
            generate_language_text(languages[doc_id % count], -doc_id - 1, 12).upper(),
        )
        for doc_id in range(200)
    ]
    predictions = predict_language(
        documents(spark, rows), fit_test_identifier(spark, languages)
    ).collect()
    assert (
        np.mean([row.lang_pred == languages[row.doc_id % count] for row in predictions])
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in predictions]) < 0.1


def test_edge_case_and_mixed_language_texts(spark):
    mixed_text = (
        generate_language_text("north", 99, 200)
        + " "
        + generate_language_text("south", 99, 200)
    )
    predictions_df = predict_language(
        documents(spark, [(1, mixed_text), (2, "12 + 3 😀"), *edge_case_rows()]),
        fit_test_identifier(spark, ["north", "south"]),
    )
    rows = predictions_df.collect()
    assert len(rows) == len(edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in rows
    )
    mixed_row = next(row for row in rows if row.doc_id == 1)
    assert mixed_row.ambiguous and {mixed_row.lang_pred, mixed_row.runner_up} == {
        "north",
        "south",
    }
    assert_passed_through(predictions_df, ("score",))


@pytest.mark.parametrize(
    "languages, expected", [([], ("und", 0.0)), (["only"], ("only", 1.0))]
)
def test_fewer_than_two_languages(spark, languages, expected):
    model = fit_test_identifier(spark, languages)
    assert (
        tuple(
            predict_language(documents(spark, [(1, "word")]), model)
            .select("lang_pred", "score")
            .first()
        )
        == expected
    )
    assert predict_language(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("count", [4, 5, 12, 60])
def test_decoding_corrects_single_bit_errors(count):
    codebook = build_codebook(count)
    model = LanguageIdentifier(
        list(map(str, range(count))), codebook, np.zeros(0), np.ones(codebook.shape)
    )
    for flip_mask in 1 - 2 * np.eye(codebook.shape[1]):
        assert model.decode(codebook * flip_mask).argmax(axis=1).tolist() == list(
            range(count)
        )
