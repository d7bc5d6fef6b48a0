"""Language identification using character n-gram models, with calibrated rejection.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character).
It is rejected if that cross-entropy is higher than for nearly all held-out documents in the
language. Text is lowercased, and each run of non-letter characters is collapsed to one space.
"""

import sys
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, make_valid_utf8, pmod

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from starmart.llm.corpus import bounded_sample, doc_id, text_or_empty
from starmart.llm.kneser_ney import CharacterModel, suffix_hashes
from starmart.llm.storage import materialize
from starmart.llm.tasks import Columns, map_batches, make_text_udf

UNDETERMINED = "und"
TRAINING_CHARACTERS = 24_000_000
# One fold of the training texts is held out for calibration, then included in the final fit.
_NUM_FOLDS = 4
# Text length at which the cross-entropy variance is twice that of very long texts.
_SHORT_TEXT_CHARS = 400
# Minimum rejection margin in bits per character, even if the calibration texts barely vary.
_MIN_MARGIN = 1.0
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, cross_entropy double"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their median cross-entropy (``usual``) and rejection ``margin``."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    margin: np.ndarray

    def classify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``rejected`` and ``cross_entropy`` per text.

        ``lang_pred`` is the best-matching language even if the text is rejected; ties are broken by
        name. ``score`` ranges from 0 to 1: the confidence in that language among the trained ones,
        multiplied by a factor that drops below 0.5 past the rejection threshold.

        Null text and text without letters are labelled ``und``, scored 0 and rejected. An
        identifier with no languages returns ``und`` for all texts, but rejects only those two cases.
        """
        return make_text_udf(_classify, self, _PREDICTION_SCHEMA)(make_valid_utf8(text))


def fit_identifier(
    labelled_docs: DataFrame,
    order: int = 4,
    training_characters: int = TRAINING_CHARACTERS,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit an identifier on ``text`` and ``lang``, skipping rows with no language or no letters.

    Training uses a deterministic sample of distinct, untruncated texts totalling at most
    ``training_characters``, split equally across languages. This also bounds the size of the
    models, which are broadcast. ``false_rejection_rate`` is the fraction of in-language documents
    that may be rejected.
    """
    if order < 1:
        raise ValueError("order must be positive")
    text = make_valid_utf8(text_or_empty()).alias("text")
    docs = labelled_docs.select(col("lang").cast("string"), text).where(
        "lang IS NOT NULL"
    )
    docs = docs.where(col("text").rlike(r"\p{L}"))
    sample = bounded_sample(docs, "lang", "text", length("text"), training_characters)
    sample = materialize(
        sample.withColumn("calibrates", pmod(F.hash("text"), _NUM_FOLDS) == 0)
    )

    schema = "lang string, calibrates boolean, gram binary, count long"
    batch_counts = map_batches(sample, partial(_count_ngrams, order=order), schema)
    train_count = F.sum(col("count") * (~col("calibrates")).cast("long"))
    counts = batch_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("all"), train_count.alias("early")
    )
    counts = counts.toArrow().to_pandas()
    languages = sorted(counts["lang"].unique())

    def fit_models(count_col: str) -> list[CharacterModel]:
        groups = (
            counts[(counts["lang"] == lang) & (counts[count_col] > 0)]
            for lang in languages
        )
        return [
            _fit_character_model(group["gram"], group[count_col], order)
            for group in groups
        ]

    baseline = np.zeros(len(languages))
    margin = np.full(len(languages), np.inf)
    uncalibrated = LanguageIdentifier(
        order, languages, fit_models("early"), baseline, margin
    )
    calibrated = _calibrate_margins(
        uncalibrated, sample.where("calibrates"), false_rejection_rate
    )
    return replace(calibrated, models=fit_models("all"))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the prediction for each input row, with ``doc_id`` passed through as a label only."""
    prediction = identifier.classify(text_or_empty()).alias("decision")
    return docs.select(doc_id(), prediction).select("doc_id", "decision.*")


def _fit_character_model(
    ngrams: pd.Series, counts: pd.Series, order: int
) -> CharacterModel:
    code_points = np.frombuffer(b"".join(ngrams), "<u4").reshape(-1, order)
    return CharacterModel.fit(code_points, counts.to_numpy())


def _calibrate_margins(
    identifier: LanguageIdentifier, held_out: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate each language's margin to accept in-language texts and reject the rest.

    The margin is the larger of the ``1 - false_rejection_rate`` quantile of in-language excess
    cross-entropy and half the median excess for other languages, and is at least ``_MIN_MARGIN``.
    """
    entropy_udf = make_text_udf(_measure, identifier, "bits array<double>, length long")
    scored = held_out.select("lang", entropy_udf(col("text")).alias("m")).select(
        "lang", "m.*"
    )
    scored = scored.toArrow().to_pandas()
    baseline = identifier.usual.copy()
    margin = identifier.margin.copy()
    for i, lang in enumerate(identifier.languages):
        in_language = (scored["lang"] == lang).to_numpy()
        if in_language.any():
            entropies = np.array([row[i] for row in scored["bits"]])
            baseline[i] = np.median(entropies[in_language])
            excess = _excess_entropy(
                entropies, baseline[i], scored["length"].to_numpy()
            )
            other_language_median = (
                0 if in_language.all() else np.median(excess[~in_language])
            )
            in_language_quantile = np.quantile(
                excess[in_language], 1 - false_rejection_rate, method="higher"
            )
            margin[i] = max(
                in_language_quantile, other_language_median / 2, _MIN_MARGIN
            )
    return replace(identifier, usual=baseline, margin=margin)


def _excess_entropy(
    entropies: np.ndarray, baseline: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - baseline) / np.sqrt(
        1 + _SHORT_TEXT_CHARS / np.maximum(lengths, 1)
    )


@lru_cache(maxsize=1)
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to lowercase and all other code points to a space."""
    chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.full_like(chars, " ")
    is_letter = np.strings.isalpha(chars)
    table[is_letter] = np.strings.lower(chars[is_letter])
    return table.view("<u4")


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and text offsets."""
    strings = texts.to_pylist()
    padding = " " * order
    space = ord(" ")
    encoded = "".join(f"{padding}{string} " for string in strings).encode("utf-32-le")
    chars = _lowercase_letter_table().take(np.frombuffer(encoded, "<u4"))
    offsets = lengths_to_offsets([order + len(string) + 1 for string in strings])
    keep_mask = chars != space
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[concat_ranges(offsets[:-1], np.full(len(strings), order))] = True
    chars = chars[keep_mask]
    offsets = lengths_to_offsets(segment_sums(keep_mask, offsets, np.int64))

    hashes = chars.astype(np.uint64)
    for lag in range(1, order):
        hashes *= GOLDEN_GAMMA
        hashes[lag:] += chars[:-lag]
    target_positions = concat_ranges(offsets[:-1] + order, np.diff(offsets) - order)
    ngram_ids, unique_hashes = pd.factorize(hashes[target_positions], size_hint=2**16)
    end_positions = np.empty(len(unique_hashes), np.int64)
    end_positions[ngram_ids] = target_positions
    ngrams = chars[end_positions[:, None] + np.arange(1 - order, 1)]
    return ngrams, ngram_ids, offsets - order * np.arange(len(offsets))


def _count_ngrams(batch: pa.RecordBatch, order: int) -> Columns:
    frames = []
    keys = batch.select(["lang", "calibrates"]).to_pandas()
    for (lang, is_held_out), indices in keys.groupby(
        ["lang", "calibrates"]
    ).indices.items():
        ngrams, ngram_ids, _ = _extract_ngrams(batch["text"].take(indices), order)
        counts = {
            "gram": [ngram.tobytes() for ngram in ngrams],
            "count": np.bincount(ngram_ids),
        }
        frames.append(pd.DataFrame({"lang": lang, "calibrates": is_held_out, **counts}))
    return pd.concat(frames)


def _cross_entropies(
    texts: pa.Array, identifier: LanguageIdentifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-language matrix of bits per character, and each text's character count."""
    ngrams, ngram_ids, offsets = _extract_ngrams(texts, identifier.order)
    hashes = suffix_hashes(ngrams)
    lengths = np.diff(offsets)
    total_bits = np.zeros((len(texts), len(identifier.models)))
    for i, model in enumerate(identifier.models):
        total_bits[:, i] = segment_sums(
            (-np.log2(model.probabilities(hashes))).take(ngram_ids), offsets
        )
    return total_bits / np.maximum(lengths, 1)[:, None], lengths


def _measure(texts: pa.Array, identifier: LanguageIdentifier) -> Columns:
    entropies, lengths = _cross_entropies(texts, identifier)
    return {"bits": list(entropies), "length": lengths}


def _classify(texts: pa.Array, identifier: LanguageIdentifier) -> Columns:
    entropies, lengths = _cross_entropies(texts, identifier)
    is_blank = lengths == 0
    if not identifier.languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
        return pd.DataFrame({**defaults, "rejected": is_blank})
    best_index = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    slack = identifier.margin[best_index] - _excess_entropy(
        min_entropy, identifier.usual[best_index], lengths
    )
    # Characters are strongly correlated, so scale the evidence by the square root of the length.
    confidence = 1 / np.exp2(
        (min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None]
    ).sum(axis=1)
    return {
        "lang_pred": np.where(
            is_blank, UNDETERMINED, np.array(identifier.languages, object)[best_index]
        ),
        "score": confidence * (1 + np.tanh(2 * slack)) / 2 * ~is_blank,
        "rejected": is_blank | (slack < 0),
        "cross_entropy": pa.array(min_entropy, mask=is_blank),
    }
