"""Score document quality with heuristic rules and a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from tripmart.llm.arrays import (
    window_coverage_mask,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    struct_array,
    valid_window_mask,
)
from tripmart.llm.hashing import combine, window_hashes
from tripmart.llm.logistic import fit_logistic, sigmoid
from tripmart.llm.sparse import SparseRows
from tripmart.llm.tasks import select_id_and_text, apply_text_udf
from tripmart.llm.texts import WHITE_SPACE, Spans, Texts, slices
from tripmart.operators.frames import literal_frame

# Rule settings: symbol characters, minimum word count, and the limit on words in repeated windows.
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Each n-gram length is hashed into a separate space of 2 ** FEATURE_BITS features.
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (3,)
FEATURE_BITS = 16

# One labelled row in this many is held out to calibrate the probabilities.
CALIBRATION_FOLDS = 5

# Minimum predicted probabilities for keeping a document and for assigning it to the high tier.
KEEP_THRESHOLD = 0.5
HIGH_THRESHOLD = 0.9

QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double, tier string"
)


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier whose calibrated log-odds are intercept plus mean n-gram weights."""

    weights: np.ndarray
    intercept: float

    def margins(
        self, texts: Texts, words: Spans, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds that each text is of good quality."""
        margins = np.full(len(texts), self.intercept)
        for weights, (features, offsets) in zip(
            self.weights, _n_grams(texts, words, word_hashes)
        ):
            sums = segment_sums(weights[features], offsets, np.float64)
            margins += sums / np.maximum(np.diff(offsets), 1)
        return margins


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5000,
    sample_bytes: int = 16 << 20,
    penalty: float = 1e-3,
) -> QualityModel | None:
    """Fit a logistic regression to ``labels`` (``doc_id``, ``quality`` 0 or 1) and calibrate it.

    Training uses a hash-based sample of at most ``sample_rows`` labelled documents and
    ``sample_bytes`` of text, excluding documents that fail the rules. The weights are fitted on 80%
    of the sample; Platt scaling on the held-out 20% calibrates the margins into probabilities.

    Null, unmatched and conflicting labels are ignored, as are ids with multiple distinct texts.
    Returns None unless there are at least two positive and two negative examples.
    """
    texts, is_good = _sample_labelled_texts(
        documents, labels, sample_rows, sample_bytes
    )
    scored_batches = [
        _score_batch(texts[rows], None, KEEP_THRESHOLD) for rows in slices(texts)
    ]
    passes_rules = np.array(
        [kept for batch in scored_batches for kept in batch.field("kept").to_pylist()],
        bool,
    )
    texts, is_good = texts.filter(passes_rules), is_good[passes_rules]
    if min(is_good.sum(), (~is_good).sum()) < 2:
        return None

    held_out = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % CALIBRATION_FOLDS
        == 2
    )
    weights, intercept = fit_logistic(
        _extract_features(texts.filter(~held_out)), is_good[~held_out], penalty
    )
    margins = _extract_features(texts.filter(held_out)).dot(weights) + intercept
    slope, bias = _platt_scaling(margins, is_good[held_out])
    calibrated_weights = (
        (slope * weights).astype(np.float32).reshape(-1, 1 << FEATURE_BITS)
    )
    return QualityModel(calibrated_weights, slope * intercept + bias)


def score_quality(
    documents: DataFrame, model: QualityModel | None, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and filter decision, without a shuffle.

    The metrics count words (``n_words``), code points in words (``word_chars``), symbols
    (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``), and words in
    8-word windows repeated within the text (``n_repeat_words``). ``base_failed`` is set if a text
    has fewer than 20 words, or over 30% of them in repeated windows. Any other text is ``kept`` if
    its ``probability`` of good quality meets ``threshold``. ``tier`` is high, medium or rejected.
    Without a model, the probability is null and only the rules apply.

    Each row's full text is scored independently, including duplicate rows and rows with a null
    id. Null text is treated as empty and fails the rules. Other columns are ignored, and empty
    input returns no rows.
    """
    quality = _quality_column(documents.sparkSession, model, threshold)
    return documents.select("doc_id", quality.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel | None, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all columns unchanged."""
    return documents.where(
        _quality_column(documents.sparkSession, model, threshold)["kept"]
    )


def _quality_column(
    spark: SparkSession, model: QualityModel | None, threshold: float
) -> Column:
    return apply_text_udf(
        spark, partial(_score_batch, model=model, threshold=threshold), QUALITY_SCHEMA
    )


def _score_batch(
    column: pa.Array, model: QualityModel | None, threshold: float
) -> pa.StructArray:
    texts = Texts.of(column)
    words = texts.words()
    word_hashes = texts.hashes(words)
    n_repeat_words = _count_repeated_words(words, word_hashes)
    fails_rules = (words.counts < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts
    )
    probability = np.full(len(texts), np.nan)
    if model is not None:
        probability = sigmoid(model.margins(texts, words, word_hashes))
    rejected = fails_rules | (probability < threshold)
    is_word_char = ~texts.among(WHITE_SPACE) & (texts.data & 0xC0 != 0x80)
    return struct_array(
        n_words=words.counts,
        word_chars=segment_sums(is_word_char, texts.offsets),
        n_symbols=segment_sums(texts.among(SYMBOLS), texts.offsets),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=n_repeat_words,
        base_failed=fails_rules,
        kept=~rejected,
        probability=pa.array(probability, from_pandas=True),
        tier=np.select(
            [rejected, probability >= HIGH_THRESHOLD], ["rejected", "high"], "medium"
        ),
    )


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = Spans.of_runs(texts.data != ord("\n"), texts.offsets)
    word_start_idx, word_end_idx = np.searchsorted(
        words.starts, [lines.starts, lines.ends]
    )
    is_duplicate = word_start_idx < word_end_idx
    _, first_idx = np.unique(
        combine(segment_ids(lines.offsets), texts.hashes(lines)), return_index=True
    )
    is_duplicate[first_idx] = False
    return segment_sums(is_duplicate, lines.offsets)


def _count_repeated_words(words: Spans, word_hashes: np.ndarray) -> np.ndarray:
    start_mask = valid_window_mask(words.offsets, REPEAT_WINDOW)
    window_keys = combine(
        segment_ids(words.offsets), window_hashes(word_hashes, REPEAT_WINDOW)
    )[start_mask]
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)
    start_mask[np.flatnonzero(start_mask)] = counts[inverse] > 1
    return segment_sums(window_coverage_mask(start_mask, REPEAT_WINDOW), words.offsets)


def _n_grams(
    texts: Texts, words: Spans, word_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed feature indices and per-text offsets for each n-gram type and length."""
    ngram_specs = [
        (word_hashes, words.offsets, WORD_GRAMS),
        (*texts.characters(), CHARACTER_GRAMS),
    ]
    for values, offsets, lengths in ngram_specs:
        for length in lengths:
            hashes = window_hashes(values, length)[valid_window_mask(offsets, length)]
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            yield (hashes >> 64 - FEATURE_BITS).view(np.int64), lengths_to_offsets(
                counts
            )


def _extract_features(column: pa.Array) -> SparseRows:
    """Return one sparse row of n-gram frequencies per text, normalized per type and length."""
    return SparseRows.stacked(
        [_n_gram_frequencies(Texts.of(column[rows])) for rows in slices(column)]
    )


def _n_gram_frequencies(texts: Texts) -> SparseRows:
    words = texts.words()
    feature_blocks = []
    for features, offsets in _n_grams(texts, words, texts.hashes(words)):
        counts = SparseRows.counting(features, offsets, FEATURE_BITS)
        totals = np.diff(offsets).astype(np.float32)[segment_ids(counts.offsets)]
        feature_blocks.append(
            replace(counts, values=counts.values / totals).transposed()
        )
    return SparseRows.stacked(feature_blocks).transposed()


def _platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map held-out margins to calibrated log-odds.

    Targets are smoothed to avoid overconfidence on small samples.
    """
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    features = SparseRows(
        np.arange(len(is_good) + 1), np.zeros(len(is_good), np.int32), margins, 1
    )
    slopes, bias = fit_logistic(features, targets, 1e-6)
    return float(slopes[0]), bias


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a deterministic sample of texts and their labels (True for good quality)."""
    texts = select_id_and_text(documents)
    size = octet_length("text")
    digest = xxhash64("text")
    quality = col("quality").cast("int")
    doc_stats = texts.groupBy("doc_id").agg(
        F.max(size).alias("size"), (F.min(digest) == F.max(digest)).alias("one_text")
    )
    mean_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("good"))
    )
    candidates = doc_stats.join(mean_labels, "doc_id").where(
        col("one_text") & col("good").isin(0, 1)
    )

    selected_rows, remaining_bytes = [], sample_bytes
    for row in candidates.orderBy(xxhash64("doc_id")).limit(sample_rows).collect():
        if row.size <= remaining_bytes:
            selected_rows.append((row.doc_id, row.good == 1))
            remaining_bytes -= row.size
    sample_labels = literal_frame(
        documents.sparkSession, selected_rows, "doc_id long, good boolean"
    )
    sample = (
        texts.join(broadcast(sample_labels), "doc_id")
        .distinct()
        .toArrow()
        .sort_by("doc_id")
    )
    return sample["text"].combine_chunks(), sample["good"].to_numpy()
