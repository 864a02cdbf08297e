"""Document quality scoring from text features and empirical Bayes site priors.

A logistic regression on text statistics gives each document a log-likelihood ratio. Its predictions
are aggregated into a posterior rate of good documents per host, shrunk towards the corpus mean, and
per path, shrunk towards the host. Shrinkage strength is estimated from the between-site variance.
Each document's prior is the leave-one-out rate of its path.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from quaybook.llm.batches import make_text_udf
from quaybook.llm.corpus import bounded_sample, drop_documents, drop_null_doc_ids
from quaybook.llm.words import (
    WHITESPACE_TABLE,
    PhraseHashes,
    TokenizedTexts,
    distinct_per_segment,
    prefix_sums,
)
from quaybook.operators.joins import join_stored
from quaybook.sinks.scratch import staged, staged_result

EXAMPLES_PER_LABEL = 50_000
MIN_QUALITY = 0.5

# Byte classes whose proportions in a text are used as features. All other bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
# Give a prior a pseudo-count of at least one document, and clip site priors away from 0 and 1.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e9)
_LOGIT_EPSILON = 1e-3


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (without ``www.``) and top-level directory, or nulls if malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]+)/", 1
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = MIN_QUALITY,
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_quality``, ``host_prior``, ``path_prior``, ``quality``
    (the posterior probability that it is good) and ``kept`` (``quality >= min_quality``).

    ``labels`` maps some ``doc_id`` values to a ``quality`` of 1 (good) or 0. The classifier is
    fitted on at most ``examples_per_label`` documents per label; site statistics use all documents.

    A text without words has quality 0 and does not affect site statistics. A null host or path is
    treated as its own site. Null labels are ignored, and conflicting labels resolve to 0. Unless
    both classes are present, the score depends only on the prior, which is 0.5 without any labels.
    """
    df = drop_null_doc_ids(documents).select(
        "doc_id",
        xxhash64(host).alias("host"),
        xxhash64(path).alias("path"),
        inline(array(_compute_text_stats(col("text")))),
    )
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    df = staged(
        df.join(labels_by_doc.agg(F.min("quality").alias("label")), "doc_id", "left")
    )
    has_words = col("words") > 0

    log_likelihood_ratio, base_log_odds = _fit_log_likelihood_ratio(
        df.filter(has_words), examples_per_label
    )
    df = df.withColumns(
        {
            "evidence": log_likelihood_ratio,
            "verdict": _sigmoid(log_likelihood_ratio + base_log_odds),
        }
    )
    df = df.withColumns(
        {
            "n": has_words.cast("double"),
            "good": when(has_words, coalesce("label", "verdict")).otherwise(0.0),
        }
    )
    posterior = _sigmoid(col("evidence") + _logit(col("path_prior")))
    return (
        _with_site_priors(df)
        .select(
            "doc_id",
            when(has_words, col("verdict")).otherwise(0.0).alias("text_quality"),
            "host_prior",
            "path_prior",
            when(has_words, posterior).otherwise(0.0).alias("quality"),
        )
        .withColumn("kept", col("quality") >= min_quality)
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, unchanged."""
    scores = score_quality(documents, labels, host, path, min_quality)
    return drop_documents(documents, scores.filter(~col("kept")))


def _compute_text_stats(text: Column) -> Column:
    """Compute a text's word count (``words``) and language-independent ``features``."""

    def extract_features(texts: pa.Array) -> list:
        words = TokenizedTexts(texts, WHITESPACE_TABLE)
        word_counts = np.maximum(words.counts, 1)

        def average_over_words(values: np.ndarray) -> np.ndarray:
            return np.diff(prefix_sums(values)[words.bounds]) / word_counts

        byte_classes = np.frombuffer(
            words.data.translate(_BYTE_CLASS_LOOKUP), np.uint8
        )[: words.offsets[-1]]
        byte_ratios = [
            np.add.reduceat(
                byte_classes == class_id, words.offsets[:-1], dtype=np.int32
            )
            / np.diff(words.offsets)
            for class_id in range(1, len(_BYTE_CLASSES) + 1)
        ]
        hashes = words.hashes()
        lengths = words.ends - words.starts
        bigram_starts = words.windows(2)
        is_repeated = np.zeros(len(hashes), bool)
        is_repeated[bigram_starts] = hashes[bigram_starts] == hashes[bigram_starts + 1]
        trigram_bounds = prefix_sums(np.maximum(words.counts - 2, 0))
        _, distinct_bounds = distinct_per_segment(
            PhraseHashes(hashes).at(words.windows(3), 3), trigram_bounds
        )
        features = np.column_stack(
            [
                *byte_ratios,
                np.log(word_counts),
                np.log1p(average_over_words(lengths)),
                average_over_words(lengths <= 3),
                average_over_words(byte_classes[words.ends - 1] == len(_BYTE_CLASSES)),
                average_over_words(is_repeated),
                np.diff(trigram_bounds - distinct_bounds) / word_counts,
            ]
        )
        return [words.counts, list(features)]

    return make_text_udf(extract_features, "words bigint, features array<double>")(text)


def _fit_log_likelihood_ratio(
    df: DataFrame, examples_per_label: int
) -> tuple[Column, float]:
    """Return the fitted log-likelihood ratio of ``features`` and the log odds of a good label."""
    examples = df.filter(col("label").isNotNull()).select("doc_id", "label", "features")
    n_good, n_bad = examples.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    base_log_odds = math.log((n_good + 1) / (n_bad + 1))
    if not n_good or not n_bad:
        return lit(0.0), base_log_odds

    def sample_examples() -> DataFrame:
        sampled = bounded_sample(
            examples, examples_per_label, xxhash64("doc_id"), ["label"]
        )
        return sampled.repartition(1).sortWithinPartitions("doc_id")

    training = staged_result(df.sparkSession, sample_examples)
    model = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4).fit(
        training.withColumn("features", array_to_vector("features"))
    )
    sample_log_odds = math.log(
        min(n_good, examples_per_label) / min(n_bad, examples_per_label)
    )
    terms = [col("features")[i] * weight for i, weight in enumerate(model.coefficients)]
    return sum(terms, lit(model.intercept - sample_log_odds)), base_log_odds


class _VarianceStats(NamedTuple):
    """ANOVA statistics for the variation of groups around their parent means."""

    squares: float
    freedom: float
    weight: float

    def prior_strength(self, mean: float) -> float:
        """Estimate the parent mean's pseudo-count, in documents, by the method of moments."""
        variance = mean * (1 - mean)
        excess = self.squares - self.freedom * variance
        if self.freedom < 1 or excess <= 0:
            return _PRIOR_STRENGTH_BOUNDS[1]
        return float(
            np.clip(variance * self.weight / excess - 1, *_PRIOR_STRENGTH_BOUNDS)
        )


def _with_site_priors(df: DataFrame) -> DataFrame:
    """Add leave-one-out ``host_prior`` and ``path_prior``, computed from ``n`` and ``good``."""
    path_n, path_good, host_n, host_good = map(
        col, ("path_n", "path_good", "host_n", "host_good")
    )
    path_stats = df.groupBy("host", "path").agg(F.sum("n"), F.sum("good"))
    path_stats = staged(path_stats.toDF("host", "path", "path_n", "path_good"))
    host_stats = staged(
        path_stats.groupBy("host").agg(
            F.sum(path_n).alias("host_n"),
            F.sum(path_good).alias("host_good"),
            count_if(path_n > 0).alias("paths"),
            F.sum(try_divide(path_good**2, path_n)).alias("path_squares"),
            F.sum(path_n**2).alias("path_sizes"),
        )
    )
    sum_exprs = {
        "n": host_n,
        "good": host_good,
        "hosts": lit(1),
        "host_squares": host_good**2 / host_n,
        "host_sizes": host_n**2,
        "paths": col("paths"),
        "path_squares": col("path_squares"),
        "path_sizes": col("path_sizes") / host_n,
    }
    totals = (
        host_stats.filter(host_n > 0)
        .agg(*(F.sum(v).alias(k) for k, v in sum_exprs.items()))
        .first()
    )
    if not totals.n:
        return df.withColumns({"host_prior": lit(0.5), "path_prior": lit(0.5)})

    mean = totals.good / totals.n
    host_anova = _VarianceStats(
        totals.host_squares - totals.good * mean,
        totals.hosts - 1,
        totals.n - totals.host_sizes / totals.n,
    )
    path_anova = _VarianceStats(
        totals.path_squares - totals.host_squares,
        totals.paths - totals.hosts,
        totals.n - totals.path_sizes,
    )

    def shrink_mean(
        good: Column, n: Column, parent_mean: Column | float, anova: _VarianceStats
    ) -> Column:
        strength = anova.prior_strength(mean)
        return (good - col("good") + strength * parent_mean) / (n - col("n") + strength)

    site_stats = join_stored(
        path_stats, host_stats.select("host", "host_n", "host_good"), ["host"]
    )
    return (
        join_stored(df, staged(site_stats), ["host", "path"])
        .withColumn("host_prior", shrink_mean(host_good, host_n, mean, host_anova))
        .withColumn(
            "path_prior", shrink_mean(path_good, path_n, col("host_prior"), path_anova)
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = lit(_LOGIT_EPSILON)
    return log(greatest(probability, epsilon) / greatest(1 - probability, epsilon))
