"""Language identification using word frequencies, with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known character n-grams, at the highest order that has a match. Features missing from a language are
smoothed with a fixed, low frequency (Jauhiainen, Lindén and Jauhiainen, 2016).

These scores only rank the languages in the model. To check whether a text is in the predicted language at all, its
vocabulary coverage is compared with the coverage expected for new text in that language, which is estimated from
singleton counts (Good, 1953).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from halfstar.llm import arrays
from halfstar.llm.documents import whole_text
from halfstar.llm.tasks import Columns, with_text_columns, map_batches, cache_per_worker
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.ranking import top_per_group
from halfstar.operators.sizing import require_max_size, repartition_to_cores
from halfstar.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_NGRAM = 5
EXAMPLES_PER_LANGUAGE = 1_000
MAX_MODEL_BYTES = 512 << 20
MIN_SCORE = 0.5
MIN_FIT = 0.5

# The `order` value for whole-word features. For n-grams, `order` is the n-gram length.
_WORD_ORDER = 0
# Smoothing factor: an unseen feature is assumed to be this many times rarer than the rarest the model could contain.
_UNSEEN_DISCOUNT = 10
# Pseudocount of known words added to every text, so that a few rare words don't get a short text rejected.
_CREDITED_WORDS = 2
_COUNTS_SCHEMA = "lang string, order int, feature string, count bigint"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `features` holds `order`, `feature`, `lang` and `count` for every training word and n-gram."""

    features: pa.Table

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the predicted language of the full text, and `score` and `fit`, both between 0 and 1.

        `score` is the confidence relative to other languages: the softmax of the summed word scores divided by the
        square root of the word count, or 0 if the text has no known features. `fit` is near 1 if the predicted language
        covers the text as well as expected. A known word counts fully, and any other by its fraction of known 5-grams.

        Only `text` is read. A text that is null or has no letters gets `und` with score and fit 0, as does every text
        if the model is empty. Ties are broken by language name. Duplicate rows are preserved, and empty input gives
        empty output. Existing columns with the output names are overwritten. Texts are never truncated, and each needs
        about 15 times its size in memory.
        """
        get_scorer = cache_per_worker(
            docs.sparkSession, _LanguageScorer, *_build_model_arrays(self.features)
        )
        output_schema = "lang_pred string, score double, fit double"
        return with_text_columns(
            repartition_to_cores(docs),
            lambda texts: get_scorer().rate(texts),
            output_schema,
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE, min_fit: float = MIN_FIT
    ) -> DataFrame:
        """Return the rows whose language is identified with at least `min_score` and `min_fit`, unchanged."""
        scored_df = self.identify(docs.select("text", struct("*").alias("row")))
        is_confident = (col("score") >= min_score) & (col("fit") >= min_fit)
        return scored_df.filter(
            (col("lang_pred") != UNDETERMINED) & is_confident
        ).select("row.*")


@scratch_scope()
def fit_language_model(
    docs: DataFrame,
    examples_per_language: int | None = EXAMPLES_PER_LANGUAGE,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train a model on the rows that have both `text` and `lang`. Logs a warning if there are none.

    For each language, uses the full texts of the `examples_per_language` ids with the smallest hashes, or all texts if
    None. No words or n-grams are pruned. The model is broadcast, so this raises if it exceeds `max_model_bytes`.
    """
    train_df = docs.filter("lang IS NOT NULL").select(
        "doc_id", "lang", whole_text().alias("text")
    )
    if examples_per_language is not None:
        train_df = _sample_examples(train_df, examples_per_language)

    words = _sum_counts(
        map_batches(
            repartition_to_cores(train_df.select("lang", "text")),
            _count_words,
            _COUNTS_SCHEMA,
        )
    )
    counts = union_by_name(
        words,
        _sum_counts(
            map_batches(repartition_to_cores(words), _count_ngrams, _COUNTS_SCHEMA)
        ),
    )
    features = require_max_size(counts, max_model_bytes, "The language model").toArrow()
    if not len(features):
        log.warning(
            "No labelled text has a word to learn from, so no language will be identified"
        )
    return LanguageModel(features)


def _sample_examples(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the rows with the `sample_size` smallest id hashes per language, shuffling only ids to find them.

    Hashes are prefiltered by a cutoff based on each language's row count, so only about twice that many are ranked.
    """
    hashed_df = labelled_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    )
    counts = materialize(hashed_df.groupBy("lang").count())
    candidates = lookup_join(hashed_df.select("lang", "draw"), counts, "lang").filter(
        f"draw * count <= {2 * sample_size + 100}"
    )
    sampled_df = top_per_group(candidates, ["lang"], ["draw"], sample_size)
    thresholds = materialize(
        sampled_df.groupBy("lang").agg(F.max("draw").alias("last_draw"))
    )
    return lookup_join(hashed_df, thresholds, "lang", "inner").filter(
        "draw <= last_draw"
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return materialize(
        counts.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in arrays.text_chunk_slices(batch["text"]):
            words, text_idx = _words(batch["text"][chunk])
            ones = np.ones(len(words), np.int64)
            yield _aggregate_features(
                batch["lang"][chunk].take(text_idx),
                _WORD_ORDER,
                words.dictionary_decode(),
                ones,
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in arrays.text_chunk_slices(batch["feature"]):
            for order in range(1, MAX_NGRAM + 1):
                ngrams, word_idx = _extract_ngrams(batch["feature"][chunk], order)
                yield _aggregate_features(
                    batch["lang"][chunk].take(word_idx),
                    order,
                    ngrams,
                    batch["count"][chunk].take(word_idx),
                )


def _aggregate_features(
    langs: pa.Array, order: int, features: pa.Array, counts: pa.Array | np.ndarray
) -> Columns:
    occurrences = pa.table({"lang": langs, "feature": features, "count": counts})
    sums = occurrences.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    sums = sums.rename_columns({"count_sum": "count"})
    return {name: sums[name].combine_chunks() for name in sums.column_names} | {
        "order": np.full(len(sums), order)
    }


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase runs of letters and combining marks. Return the words and each word's text index.

    ASCII is normalized at the byte level, so the expensive Unicode rules only need to run on distinct tokens.
    """
    data, offsets = arrays.to_bytes(texts)
    tokens, text_idx = arrays.split_words(
        arrays.from_bytes(arrays.translate(data, _NORMALIZATION_TABLE), offsets)
    )
    tokens = pc.dictionary_encode(tokens)
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\p{L}\p{M}]+")
    token_idx = tokens.indices.to_numpy()
    n_runs = arrays.list_sizes(runs)
    run_idx = arrays.concat_ranges(
        arrays.sizes_to_offsets(n_runs)[token_idx], n_runs[token_idx]
    )
    is_word = pc.match_substring_regex(runs.flatten(), r"\p{L}").to_numpy(
        zero_copy_only=False
    )[run_idx]
    words = pa.DictionaryArray.from_arrays(run_idx[is_word], runs.flatten())
    return words, np.repeat(text_idx, n_runs[token_idx])[is_word]


def _extract_ngrams(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """All n-grams, and the word that each is from. From two characters on, they include a space at either end."""
    padded = arrays.pad_with_spaces(words) if order > 1 else words
    data, _ = arrays.to_bytes(padded)
    char_offsets = np.append(np.flatnonzero(arrays.is_char_start(data)), len(data))
    char_to_word = arrays.parent_indices(pc.utf8_length(padded).to_numpy())
    ngrams, word_idx = [], []
    # N-grams taken with a stride of `order` are contiguous, so they can be read from the buffer without copying.
    for start in range(min(order, len(char_offsets))):
        end_word_idx = char_to_word[start + order - 1 :: order]
        in_same_word = char_to_word[start::order][: len(end_word_idx)] == end_word_idx
        ngrams.append(
            arrays.from_bytes(data, char_offsets[start::order]).filter(in_same_word)
        )
        word_idx.append(end_word_idx[in_same_word])
    return pa.concat_arrays(ngrams), np.concatenate(word_idx)


class _LogRatioTable(NamedTuple):
    """Per-language log ratios of feature frequency to the unseen-feature frequency, for the features of one order.

    Uses a CSR layout: `bounds` holds each `known` feature's offsets into `langs` and `gains` (the log ratios).
    """

    known: pa.Array
    bounds: np.ndarray
    langs: np.ndarray
    gains: np.ndarray
    usually_known: np.ndarray

    @classmethod
    def of(cls, features: pa.Table, languages: pa.Array) -> _LogRatioTable:
        encoded = pc.dictionary_encode(
            features["feature"].combine_chunks().cast(pa.large_string())
        )
        sort_idx = np.argsort(encoded.indices.to_numpy())
        offsets = arrays.sizes_to_offsets(np.bincount(encoded.indices))
        langs = pc.index_in(features["lang"], languages).to_numpy()[sort_idx]
        counts = features["count"].to_numpy()[sort_idx]
        totals = np.maximum(np.bincount(langs, counts, len(languages)), 1)
        log_ratios = np.log(
            counts / totals[langs] * totals.max(initial=1) * _UNSEEN_DISCOUNT
        )
        return cls(
            encoded.dictionary,
            offsets,
            langs,
            log_ratios,
            1 - np.bincount(langs, counts == 1, len(languages)) / totals,
        )

    def average(
        self, features: pa.Array, word_idx: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean log ratio of known features and the feature coverage, per word and language."""
        n_features = np.bincount(word_idx, minlength=n_words)
        n_langs = len(self.usually_known)
        feature_idx = pc.index_in(features, self.known).fill_null(-1).to_numpy()
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        sizes = self.bounds[feature_idx + 1] - self.bounds[feature_idx]
        entries = arrays.concat_ranges(self.bounds[feature_idx], sizes)
        flat_idx = np.repeat(word_idx * n_langs, sizes) + self.langs[entries]

        def mean(weights: np.ndarray | None, counts: np.ndarray) -> np.ndarray:
            sums = np.bincount(flat_idx, weights, n_words * n_langs).reshape(
                n_words, n_langs
            )
            return sums / np.maximum(counts, 1)[:, None]

        return mean(
            self.gains[entries], np.bincount(word_idx, minlength=n_words)
        ), mean(None, n_features)


def _build_model_arrays(features: pa.Table) -> tuple[pa.Array, list[tuple]]:
    """Precompute the languages and each order's log ratios as plain arrays, to save memory on the workers."""
    languages = pc.unique(features["lang"]).sort()
    by_order = (
        features.filter(pc.equal(features["order"], order))
        for order in range(MAX_NGRAM + 1)
    )
    return languages, [
        tuple(_LogRatioTable.of(order_features, languages))
        for order_features in by_order
    ]


class _LanguageScorer:
    def __init__(self, languages: pa.Array, log_ratio_tables: list[tuple]) -> None:
        self._languages = languages
        self._gains = list(map(_LogRatioTable._make, log_ratio_tables))

    def rate(self, texts: pa.Array) -> Columns:
        if not len(self._languages):
            return {"lang_pred": [UNDETERMINED] * len(texts)} | dict.fromkeys(
                ("score", "fit"), np.zeros(len(texts))
            )
        words, text_idx = _words(texts)
        word_idx = words.indices.to_numpy()
        n_words = np.bincount(text_idx, minlength=len(texts))
        log_ratios, coverage = self._rate_words(words.dictionary)
        sums = np.array(
            [
                np.bincount(text_idx, lang_ratios[word_idx], len(texts))
                for lang_ratios in log_ratios.T
            ]
        )
        best_lang = sums.argmax(axis=0)
        odds = np.exp((sums - sums.max(axis=0)) / np.sqrt(np.maximum(n_words, 1)))
        n_known = np.bincount(
            text_idx, coverage[word_idx, best_lang[text_idx]], len(texts)
        )
        n_expected = n_words * self._gains[MAX_NGRAM].usually_known[best_lang]
        return {
            "lang_pred": pc.if_else(
                n_words > 0, self._languages.take(best_lang), UNDETERMINED
            ),
            "score": sums.any(axis=0) / odds.sum(axis=0),
            "fit": np.minimum(
                (n_known + _CREDITED_WORDS) / (n_expected + _CREDITED_WORDS),
                n_words > 0,
            ),
        }

    def _rate_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log ratio and coverage per language, backing off to n-grams for unseen words."""
        log_ratios, coverage = self._gains[_WORD_ORDER].average(
            words, np.arange(len(words)), len(words)
        )
        unseen = np.flatnonzero(~coverage.any(axis=1))
        for order in range(MAX_NGRAM, 0, -1):
            log_ratios[unseen], ngram_coverage = self._gains[order].average(
                *_extract_ngrams(words.take(unseen), order), len(unseen)
            )
            if order == MAX_NGRAM:
                coverage[unseen] = ngram_coverage
            unseen = unseen[~ngram_coverage.any(axis=1)]
        return log_ratios, coverage
