"""Detect toxic passages as maximal scoring segments and use them to score documents.

1. Each word is scored by its log-odds of coming from toxic rather than clean text, smoothed by
   Dirichlet priors. Rare words fall back to their stem, and neutral words share one negative score.
2. A linear-time scan finds every maximal scoring segment (Ruzzo and Tompa, 1999).
3. In clean text, segments above a score S are rare events with rate K exp(-lambda S) per word, so
   the top score follows a Gumbel distribution. That gives each passage a p-value for its document's
   length, and the sum statistic of Karlin and Altschul (1993) combines several passages.
4. Logistic regression converts that evidence into a probability.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    expr,
    log,
    size,
    when,
    xxhash64,
)

from bandwatch.llm.batches import (
    Columns,
    rows_to_columns,
    flat_map_batches,
    map_batches,
    with_computed_columns,
)
from bandwatch.llm.dart_minhash import compute_band_keys, build_shingle_sets
from bandwatch.llm.grouping import temp_column_name
from bandwatch.llm.words import normalize_unicode, split_words
from bandwatch.workspace import materialize

STEM_LENGTHS = (3, 4, 5, 6)
DEDUP_BANDS = 12

# A term is selected only if both its toxic log-odds and its G statistic reach these thresholds.
# A G of 20 occurs by chance about once in 250,000 terms.
MIN_LOG_ODDS = 2.0
MIN_G_STATISTIC = 20.0
# The forms of a stem tend to co-occur, so a term must also appear in this many toxic texts.
MIN_TEXTS = 3


class Calibration(NamedTuple):
    """Parameters of the segment score distribution.

    `drift` is the score of a neutral word; `log_k` and `decay` are ln K and lambda.
    """

    drift: float
    log_k: float = 0.0
    decay: float = 1.0

    def segments(
        self, positions: np.ndarray, scores: np.ndarray
    ) -> list[tuple[int, int, float]]:
        return find_maximal_segments(positions.tolist(), scores.tolist(), self.drift)

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log E-value of `score` in a clean text of `n_words` words."""
        return self.decay * score - self.log_k - math.log(n_words)

    def p_value(self, score: float, n_words: int) -> float:
        """Return the probability that any segment reaches `score` in clean text of this length."""
        return -math.expm1(-math.exp(-self.surprise(score, n_words)))

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Return ln(1 - ln p), at least 0, where p is the combined p-value of the top segments."""
        normalized_scores = sorted(
            (self.surprise(score, n_words) for *_, score in segments), reverse=True
        )
        max_neg_log_p = 0.0
        for r, total in enumerate(accumulate(x for x in normalized_scores if x > 0), 1):
            if total >= r - 1:
                log_factorials = math.lgamma(r + 1) + math.lgamma(r)
                max_neg_log_p = max(
                    max_neg_log_p, total - (r - 1) * math.log(total) + log_factorials
                )
        return math.log1p(max_neg_log_p)


class ToxicityModel(NamedTuple):
    """Fitted toxicity model. `log_odds` is keyed by term: a word, or a stem followed by `*`."""

    log_odds: dict[str, float]
    calibration: Calibration
    intercept: float
    slope: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the `docs` that have a row in `labels` (`doc_id`, `toxic` 0 or 1).

    At most `max_examples` labelled ids are sampled by hash, and the `max_terms` most significant
    terms are kept. Null labels are ignored. An id with conflicting labels is treated as toxic, and
    an id with several texts uses the lexicographic maximum. Exact and near duplicates count once.
    `prior` is the pseudo-count per term, split between the classes in proportion to their size.
    With no training examples, every text gets the same low score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample by hash first so the final selection stays small regardless of the label count.
    sample_fraction = (
        2
        * max_examples
        / (valid_labels.agg(approx_count_distinct("doc_id")).first()[0] or 1)
    )
    sampled_labels = (
        valid_labels.filter(sample_key <= sample_fraction)
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    examples = _drop_near_duplicates(examples)
    log_odds = _compute_term_log_odds(examples, max_terms, prior)

    def find_hits(piece: pa.RecordBatch) -> Columns:
        return piece["toxic"], *rows_to_columns(
            _match_terms(piece["text"], log_odds), 3
        )

    schema = "toxic BOOLEAN, n_words BIGINT, places ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
    hits = materialize(map_batches(examples, find_hits, schema), "hits")
    calibration = _calibrate(hits)
    bins = (
        _summarize_segments(hits, calibration)
        .groupBy(F.round("evidence", 2), "toxic")
        .count()
        .collect()
    )
    return ToxicityModel(log_odds, calibration, *_fit_logistic_regression(sorted(bins)))


def score(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add `score`, the probability of being toxic, and `toxic_passages` to `docs`.

    Each passage has word offsets `start` and `stop`, its `log_odds`, and a `p_value` of at most
    `significance`. When overlapping segments tie on score, the shortest is used.

    Scoring uses the full text and no other column, so duplicate rows and rows without an id are
    scored normally. A null or empty text gets the lowest score. Empty input gives empty output,
    and existing columns with the same names as the result columns are overwritten.
    """
    schema = """score DOUBLE, toxic_passages
                ARRAY<STRUCT<start: BIGINT, stop: BIGINT, log_odds: DOUBLE, p_value: DOUBLE>>"""
    return with_computed_columns(
        docs, ["text"], lambda texts: _score_texts(texts, model, significance), schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with their columns unchanged."""
    score_column = temp_column_name()
    scored = with_computed_columns(
        docs,
        ["text"],
        lambda texts: _score_texts(texts, model, 0)[:1],
        f"{score_column} DOUBLE",
    )
    return scored.filter(col(score_column) < threshold).drop(score_column)


def find_maximal_segments(
    positions: list[int], scores: list[float], drift: float
) -> list[tuple[int, int, float]]:
    """Return (start, stop, score) for each maximal scoring segment of a sequence, in linear time.

    The sequence has the positive `scores` at `positions` and the negative `drift` everywhere else.
    """
    # (cumulative score before, cumulative score after, start, stop, index of the last segment
    # that starts at a lower cumulative score)
    segments: list[tuple[float, float, int, int, int]] = []
    total, stop = 0.0, 0
    for position, word_score in zip(positions, scores):
        low = total + (position - stop) * drift
        total, start, stop = low + word_score, position, position + 1
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index][0] >= low:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][1] >= total:
                break
            merge_index = prev_index
            low, _, start, _, prev_index = segments[merge_index]
            del segments[merge_index:]
        segments.append((low, total, start, stop, prev_index))
    return [(start, stop, high - low) for low, high, start, stop, _ in segments]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop examples that share a short MinHash band with a lower-id example of the same class.

    Many variants of one toxic text would otherwise make all its ordinary words look toxic.
    """

    def compute_lsh_keys(texts: pa.Array) -> Columns:
        return [compute_band_keys(build_shingle_sets(texts, 5), DEDUP_BANDS, rows=2)]

    keyed_examples = with_computed_columns(
        examples, ["text"], compute_lsh_keys, "keys ARRAY<BIGINT>"
    )
    keyed_examples = materialize(keyed_examples, "examples")
    canonical_ids = (
        keyed_examples.select("doc_id", "toxic", explode("keys").alias("key"))
        .groupBy("toxic", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == DEDUP_BANDS)
    )
    canonical_ids = broadcast(materialize(canonical_ids, "originals"))
    return keyed_examples.drop("keys").join(canonical_ids, "doc_id", "semi")


def _extract_terms(vocabulary: pa.StringArray) -> list[pa.StringArray]:
    """Return each word's stems, shortest first, then the word. Stems longer than it are null."""
    word_lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(word_lengths, n),
            pc.utf8_slice_codeunits(vocabulary, 0, n),
            None,
        )
        for n in STEM_LENGTHS
    ]
    return [*(pc.binary_join_element_wise(stem, "*", "") for stem in stems), vocabulary]


def _match_terms(
    texts: pa.StringArray, log_odds: dict[str, float]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each text's word count and the positions and scores of words matching a model term."""
    words = split_words(normalize_unicode(texts))
    model_terms = pa.array(log_odds, pa.string())
    term_scores = pa.array(log_odds.values(), pa.float64())
    longest_matches = pc.coalesce(
        *(
            pc.index_in(term, model_terms)
            for term in _extract_terms(words.vocabulary)[::-1]
        )
    )
    scores = term_scores.take(longest_matches).fill_null(0.0).to_numpy()[words.codes]
    positions = np.flatnonzero(scores)
    hit_ranges = pairwise(np.searchsorted(positions, words.bounds))
    for offset, n_words, (start, stop) in zip(words.bounds, words.counts, hit_ranges):
        yield n_words, positions[start:stop] - offset, scores[positions[start:stop]]


def _score_texts(
    texts: pa.StringArray, model: ToxicityModel, significance: float
) -> Columns:
    """Return the score and the significant passages of each text."""
    log_odds, calibration, intercept, slope = model
    results = []
    for n_words, positions, scores in _match_terms(texts, log_odds):
        segments = calibration.segments(positions, scores)
        logit = intercept + slope * calibration.evidence(segments, n_words)
        passages = [
            (*segment, calibration.p_value(segment[-1], n_words))
            for segment in segments
        ]
        significant = [passage for passage in passages if passage[-1] <= significance]
        results.append(((1 + math.tanh(logit / 2)) / 2, significant))
    return rows_to_columns(results, 2)


def _count_terms(piece: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each term's toxic and clean word counts and its document frequency in toxic texts.

    A word counts once per text, so a stem counts once for each of its forms in that text. This
    lets a stem whose forms are all rare be learned from few examples. The empty term holds the
    totals over all words.
    """
    words = split_words(normalize_unicode(piece["text"]))
    n_texts = piece.num_rows
    toxic = piece["toxic"].to_numpy(zero_copy_only=False)

    def deduplicate_per_text(
        codes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(
            pc.unique(codes.astype(np.int64) * n_texts + text_indices).to_numpy(),
            n_texts,
        )

    codes, text_indices = deduplicate_per_text(words.codes, words.owners())
    toxic_mask = toxic[text_indices]
    yield [""], [toxic_mask.sum()], [(~toxic_mask).sum()], [toxic.sum()]
    for terms in _extract_terms(words.vocabulary):
        terms = terms.dictionary_encode(null_encoding="encode")
        term_ids, n_terms = terms.indices.to_numpy()[codes], len(terms.dictionary)
        deduped_term_ids, _ = deduplicate_per_text(
            term_ids[toxic_mask], text_indices[toxic_mask]
        )
        term_id_groups = term_ids[toxic_mask], term_ids[~toxic_mask], deduped_term_ids
        yield terms.dictionary, *(
            np.bincount(ids, minlength=n_terms) for ids in term_id_groups
        )


def _compute_term_log_odds(
    examples: DataFrame, max_terms: int, prior: float
) -> dict[str, float]:
    schema = "term STRING, toxic BIGINT, clean BIGINT, texts BIGINT"
    counts = (
        flat_map_batches(examples, _count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "texts")))
        .filter("toxic > 0 AND term IS NOT NULL")
    )
    counts = materialize(counts, "term-counts")
    totals = counts.filter("term = ''").first()
    if not totals or not totals.clean:
        return {}
    toxic_fraction = totals.toxic / (totals.toxic + totals.clean)
    toxic, clean = col("toxic"), col("clean")

    def compute_g_contribution(count: Column, expected_fraction: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / expected_fraction)
        ).otherwise(0)

    g_statistic = 2 * (
        compute_g_contribution(toxic, toxic_fraction)
        + compute_g_contribution(clean, 1 - toxic_fraction)
    )
    log_odds = log(toxic / toxic_fraction + prior) - log(
        clean / (1 - toxic_fraction) + prior
    )
    is_significant = (
        (log_odds >= MIN_LOG_ODDS)
        & (g_statistic >= MIN_G_STATISTIC)
        & (col("texts") >= MIN_TEXTS)
    )
    top_terms = (
        counts.filter(is_significant)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    rows = top_terms.withColumn("log_odds", log_odds).collect()
    broad_stems = _find_overly_broad_stems(rows, toxic_fraction)
    return {row.term: row.log_odds for row in rows if row.term not in broad_stems}


def _find_overly_broad_stems(terms: list[Row], toxic_fraction: float) -> set[str]:
    """Find stems that look toxic only due to one longer term and otherwise prefix clean words."""
    rows_by_term = {row.term: row for row in terms}
    broad_stems = set()
    min_ratio = math.exp(MIN_LOG_ODDS) * toxic_fraction / (1 - toxic_fraction)
    for longer in terms:
        for stem in filter(
            None, (rows_by_term.get(f"{longer.term[:n]}*") for n in STEM_LENGTHS)
        ):
            if stem.toxic - longer.toxic < min_ratio * (stem.clean - longer.clean):
                broad_stems.add(stem.term)
    return broad_stems


def _summarize_segments(hits: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the segment count, total segment score and evidence for each example."""

    def summarize_example(
        n_words: int, positions: np.ndarray, scores: np.ndarray
    ) -> tuple:
        segments = calibration.segments(positions, scores)
        total = sum(segment[-1] for segment in segments)
        return len(segments), total, calibration.evidence(segments, n_words)

    def summarize_batch(piece: pa.RecordBatch) -> Columns:
        input_arrays = (
            column.to_numpy(zero_copy_only=False) for column in piece.columns[1:]
        )
        return piece["toxic"], *rows_to_columns(
            map(summarize_example, *input_arrays), 3
        )

    schema = "toxic BOOLEAN, segments BIGINT, total DOUBLE, evidence DOUBLE"
    return map_batches(hits, summarize_batch, schema)


def _calibrate(hits: DataFrame) -> Calibration:
    """Estimate the drift from both classes, then fit the segment score tail on the clean class."""
    class_totals = (
        hits.groupBy("toxic").agg(F.sum("n_words"), F.sum(size("places"))).collect()
    )
    neutral_rates = {
        toxic: (n_words - n_hits + 1) / (n_words + 1)
        for toxic, n_words, n_hits in class_totals
    }
    # Without a negative drift, all hits in a text would merge into one passage at any distance.
    drift = min(
        math.log(neutral_rates.get(True, 1) / neutral_rates.get(False, 1)), -0.001
    )
    clean_stats = _summarize_segments(hits.filter("NOT toxic"), Calibration(drift))
    n_segments, total_score = (
        value or 0
        for value in clean_stats.agg(F.sum("segments"), F.sum("total")).first()
    )
    n_clean_words = sum(n_words for toxic, n_words, _ in class_totals if not toxic)
    # One pseudo-segment shrinks lambda towards 1, its value for true log-odds.
    decay = (n_segments + 1) / (total_score - n_segments * MIN_LOG_ODDS + 1)
    log_k = math.log((n_segments + 1) / (n_clean_words + 1)) + decay * MIN_LOG_ODDS
    return Calibration(drift, log_k, decay)


def _fit_logistic_regression(
    bins: list[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit intercept and slope to (evidence, toxic, count) bins, with a weak prior towards clean."""
    evidence, toxic, count = np.array(bins, float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(evidence), evidence])
    prior_mean = np.array([-2.0, 1.0])
    l2_penalty = 0.1
    weights = np.zeros(2)
    for _ in range(50):
        fitted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (count * (toxic - fitted)) - l2_penalty * (
            weights - prior_mean
        )
        hessian = (
            features.T * count * fitted * (1 - fitted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
