"""Test language identification on held-out data and against a per-word reference scorer. The languages are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, lit, when

from halfstar.llm import queries
from halfstar.llm.documents import is_held_out
from halfstar.llm.language import fit_language_model
from tests.helpers import load, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
SYLLABLES = {
    "ka": "ka lo mi ne ru sa te vo",
    "ün": "ün zw ei dr çö dé ka",
    "ja": "日 本 語 lo",
}
EXAMPLES = [
    (10 * n + len(syllables), generate_text(n, 150, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(3)
]
EXAMPLES += [(99, "kalo" * 20, "ka")]


def extract_words(text):
    return [
        word
        for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
        if regex.search(r"\p{L}", word)
    ]


def extract_features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_language_prediction(text, log_ratios):
    langs = sorted(SYLLABLES)
    words = extract_words(text)
    scores = dict.fromkeys(langs, 0.0)
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if (order, feature) in log_ratios
            ]:
                for lang in langs:
                    scores[lang] += sum(
                        log_ratios[order, feature].get(lang, 0)
                        for feature in known_features
                    ) / len(known_features)
                break
    best_lang = max(langs, key=scores.get)
    normalizer = sum(
        math.exp((score - scores[best_lang]) / math.sqrt(len(words) or 1))
        for score in scores.values()
    )
    return best_lang if words else "und", pytest.approx(
        bool(scores[best_lang]) / normalizer
    )


@pytest.fixture(scope="module")
def model(table):
    invalid_examples = [(1, None, "ka"), (2, "qq xx", None), (3, "12", "none")]
    return fit_language_model(table(LABELLED_SCHEMA, EXAMPLES + invalid_examples))


def test_scoring_backs_off_from_words_to_shorter_ngrams(model, docs, table):
    log_ratios = {}
    for order in range(6):
        counts = {lang: Counter() for lang in SYLLABLES}
        for _, text, lang in EXAMPLES:
            counts[lang].update(
                feature
                for word in extract_words(text)
                for feature in extract_features(word, order)
            )
        unseen_prob = 0.1 / max(map(Counter.total, counts.values()))
        for lang, lang_counts in counts.items():
            for feature, count in lang_counts.items():
                log_ratios.setdefault((order, feature), {})[lang] = math.log(
                    count / lang_counts.total() / unseen_prob
                )
    assert len(model.features) == sum(map(len, log_ratios.values()))

    short_docs = table(
        DOCUMENTS_SCHEMA,
        enumerate(["ka", "KA—lo", "xkax", "qzq", "qq xx", "́ ½", "本lo本ka"]),
    )
    for input_df in (docs, short_docs):
        for row in model.identify(input_df).collect():
            assert (row.lang_pred, row.score) == reference_language_prediction(
                row.text, log_ratios
            )


def test_filter_drops_only_texts_without_a_language(model, docs):
    identified_df = model.keep_identified(docs.withColumn("score", lit("mine")))
    expected = [
        (*row, *CONFLICTING_COLUMNS, "mine")
        for row in edge_case_documents()
        if extract_words(row[1])
    ]
    assert Counter(rows(identified_df)) == Counter(expected)


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    docs = queries.read_corpus_table(spark, sample, "documents")
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out(), "wrong").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.languages(spark, str(tmp_path))
        .toPandas()
        .merge(load(sample, "documents"), how="outer")
    )
    assert 0.25 < predictions.held_out.mean() < 0.42
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.97
    assert predictions.score.between(0, 1).all()


def test_filter_drops_unseen_languages_in_known_script_and_keeps_sample_documents(
    spark, sample, table
):
    docs = queries.read_corpus_table(spark, sample, "documents")
    rng = random.Random(0)
    unseen_texts = [
        "".join(rng.choices(string.ascii_lowercase + " " * 5, k=300))
        for _ in range(100)
    ]
    unseen_texts += [
        "Tänään on kaunis päivä ja menemme yhdessä järvelle uimaan, koska aurinko paistaa lämpimästi."
    ]
    unseen_texts += [
        "Dzisiaj jest piękny dzień, więc pójdziemy razem nad jezioro, ponieważ słońce mocno grzeje."
    ]
    input_df = docs.select("doc_id", "text").union(
        table(DOCUMENTS_SCHEMA, [(None, text) for text in unseen_texts])
    )
    identified_df = fit_language_model(docs.where(~is_held_out())).keep_identified(
        input_df
    )
    assert rows(identified_df.select("doc_id")) == rows(docs.select("doc_id"))


def test_model_exceeding_size_limit_raises(table):
    with pytest.raises(ValueError, match="The language model takes"):
        fit_language_model(table(LABELLED_SCHEMA, EXAMPLES), max_model_bytes=10_000)


def test_example_limit_applies_per_language(table):
    records = [(n, "abcdefghij"[n], "common") for n in range(10)] + [
        (None, "z", "rare")
    ]
    features = fit_language_model(
        table(LABELLED_SCHEMA, records), examples_per_language=3
    ).features.to_pandas()
    assert features[features.order == 0].lang.value_counts().to_dict() == {
        "common": 3,
        "rare": 1,
    }


def test_empty_tables(model, table, no_docs, caplog):
    assert rows(model.identify(no_docs)) == []
    empty_model = fit_language_model(table(LABELLED_SCHEMA, []))
    assert rows(empty_model.identify(table(DOCUMENTS_SCHEMA, [(1, "ka")]))) == [
        (1, "ka", "und", 0.0, 0.0)
    ]
    assert "No labelled text" in caplog.text
