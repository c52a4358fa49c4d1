"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression on surface statistics gives each document's likelihood ratio. Its prior comes from documents on
the same site: the corpus sets the prior for each host, and the host's posterior sets the prior for each of its paths.
The shrinkage of each level towards its parent is estimated from the between-group variance in the corpus. A site with
few documents therefore stays close to the global rate, while one with many approaches its own observed rate.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from tabflow.llm.arrays import segment_ids
from tabflow.llm.joins import join_counted
from tabflow.llm.tasks import map_texts, materialize, text_bytes
from tabflow.llm.texts import TextBatch

PROSE_PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "punctuation": PROSE_PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(PROSE_PUNCTUATION))),
}
WORD_STATISTICS = (
    "log_words",
    "log_word_size",
    "short_words",
    "echoed_words",
    "distinct_words",
    "distinct_triples",
)
FEATURES = (*BYTE_CLASSES, *WORD_STATISTICS)

# Bounds on prior strength, as a pseudo-count of documents. The maximum applies when between-group variance is zero.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e9


def parse_url_site(url: Column | str) -> tuple[Column, Column]:
    """Extract `host` (without "www.") and `path` (the first directory) from a URL for `score_documents`."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    reg_param: float = 1e-3,
) -> DataFrame:
    """Score each row of `docs` with its probability of being high quality, trained on `labels` (`doc_id`, `quality`).

    The output columns are `doc_id`, `text_hash` (the `xxhash64` of the text), `host`, `path`, `text_probability` (the
    classifier score alone), `host_rate` and `path_rate` (leave-one-out posterior rates of high-quality documents),
    `probability` (text and path combined) and `kept` (whether `probability` is at least `threshold`).

    Texts that are null or have no words get probability 0 and are excluded from the rates. Long texts are not
    truncated. A null host or path forms its own group. Duplicate rows are each counted and get the same score, and rows
    with a null id are scored but unlabelled. Labels other than 0 and 1 are ignored, and the lowest is used if an id has
    several. Unless both classes are present, text features are ignored and documents get the smoothed positive rate of
    the labels, or 0.5 if there are no labels. Empty input returns no rows; other columns are ignored.
    """
    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    rows = docs.select(
        "doc_id", "text", xxhash64(text_bytes()).alias("text_hash"), site.alias("site")
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features = materialize(
        map_texts(
            rows, surface_statistics, schema, keep=["doc_id", "text_hash", "site"]
        )
    )
    has_words = col("log_words") > 0
    classifier = TextClassifier.fit(features.filter(has_words), labels, reg_param)
    text_prob = when(has_words, _logistic(classifier.log_odds))
    scored = features.select(
        "doc_id",
        "text_hash",
        "site",
        classifier.evidence.alias("evidence"),
        text_prob.alias("own"),
    )

    site_rates = SiteQualityRates.fit(scored)
    host_rate, path_rate = site_rates.rates_without("own")
    probability = when(col("own").isNull(), 0.0).otherwise(
        _logistic(col("evidence") + _logit("path_rate"))
    )
    with_rates = join_counted(
        scored, site_rates.table, "site", col("rows"), site_rates.rows
    ).select("*", host_rate.alias("host_rate"), path_rate.alias("path_rate"))
    return with_rates.select(
        "doc_id",
        "text_hash",
        "site.*",
        zeroifnull("own").alias("text_probability"),
        "host_rate",
        "path_rate",
        F.round(probability, 12).alias("probability"),
    ).withColumn("kept", col("probability") >= threshold)


def surface_statistics(texts: TextBatch) -> list[np.ndarray]:
    """Compute `FEATURES` for each text. Byte-class fractions are square-root transformed to spread out small values."""
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for index, chars in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = index
    counts = np.bincount(
        segment_ids(texts.sizes) * n_classes + byte_to_class[texts.data],
        minlength=len(texts) * n_classes,
    )
    byte_features = np.sqrt(
        counts.reshape(-1, n_classes).T[:-1] / np.maximum(texts.sizes, 1)
    )

    lowered = texts.lowered()
    _, word_lengths, word_counts = lowered.words
    doc_idx = segment_ids(word_counts)
    hashes = lowered.word_hashes
    per_word = 1 / np.maximum(word_counts, 1)
    repeat_doc_idx = doc_idx[1:][
        (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ]
    return [
        *byte_features,
        np.log1p(word_counts),
        np.log1p(np.bincount(doc_idx, word_lengths, len(texts)) * per_word),
        np.bincount(doc_idx, word_lengths <= 3, len(texts)) * per_word,
        np.bincount(repeat_doc_idx, minlength=len(texts)) * per_word,
        lowered.shingles(1)[1] * per_word,
        lowered.shingles(3)[1] / np.maximum(word_counts - 2, 1),
    ]


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression over `FEATURES`, with the log-odds of the positive class in the training set."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(
        cls, features: DataFrame, labels: DataFrame, reg_param: float
    ) -> TextClassifier:
        """Fit on all labelled documents."""
        valid_labels = labels.selectExpr("doc_id", "double(quality) as label").filter(
            "label in (0, 1)"
        )
        examples = features.join(
            valid_labels.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id"
        )
        examples = materialize(examples.select("label", *FEATURES))
        n_positive, n_negative = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        base_log_odds = math.log((n_positive + 1) / (n_negative + 1))
        if not (n_positive and n_negative):
            return cls((0.0,) * len(FEATURES), base_log_odds, base_log_odds)
        n_partitions = examples.sparkSession.sparkContext.defaultParallelism
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples.coalesce(n_partitions))
        model = LogisticRegression(regParam=reg_param).fit(vectors)
        return cls(
            tuple(model.coefficients.toArray().tolist()), model.intercept, base_log_odds
        )

    @property
    def log_odds(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in zip(FEATURES, self.weights)),
            lit(self.intercept),
        )

    @property
    def evidence(self) -> Column:
        """The log-likelihood ratio of a text, to which the log-odds of any prior can be added."""
        return self.log_odds - self.base_log_odds


@dataclass(frozen=True)
class SiteQualityRates:
    """Empirical Bayes quality rates for hosts and paths.

    `table` holds each `site`'s row count (`rows`) and the document and expected positive counts of its path and host.
    """

    table: DataFrame
    rows: int
    global_rate: float
    host_prior: float
    path_prior: float

    @classmethod
    def fit(cls, scored: DataFrame) -> SiteQualityRates:
        """Estimate the priors by the method of moments (nested ANOVA) from `site` and the text probability `own`."""
        path_aggs = count("own").alias("path_size"), zeroifnull(F.sum("own")).alias(
            "path_good"
        )
        sum_squares = F.sum(col("own") ** 2).alias("squares")
        paths = materialize(
            scored.groupBy("site").agg(
                count("*").alias("rows"), *path_aggs, sum_squares
            )
        )
        paths = paths.withColumn("host", struct("site.host"))
        host_aggs = {
            "host_paths": "count(*)",
            "host_rows": "sum(rows)",
            "host_size": "sum(path_size)",
            "host_good": "sum(path_good)",
            "by_document": "sum(squares)",
            "by_path": "sum(try_divide(path_good * path_good, path_size))",
            "rated_paths": "count_if(path_size > 0)",
            "path_squares": "sum(pow(path_size, 2))",
        }
        hosts = materialize(
            paths.groupBy("host").agg(
                *(expr(sql).alias(name) for name, sql in host_aggs.items())
            )
        )
        terms = {name: name for name in host_aggs} | {
            "by_host": "try_divide(host_good * host_good, host_size)",
            "rated_hosts": "sign(host_size)",
            "host_squares": "pow(host_size, 2)",
            "paths_in_hosts": "try_divide(path_squares, host_size)",
        }
        total = hosts.selectExpr(
            *(f"zeroifnull(sum({sql})) as {name}" for name, sql in terms.items())
        ).first()

        n = max(total.host_size, 1)
        rate = min(max(total.host_good / n, 1e-6), 1 - 1e-6)
        within_var = _ratio_or_default(
            total.by_document - total.by_path, n - total.rated_paths, rate * (1 - rate)
        )
        path_excess = (
            total.by_path
            - total.by_host
            - within_var * (total.rated_paths - total.rated_hosts)
        )
        path_var = _ratio_or_default(path_excess, n - total.paths_in_hosts, 0)
        host_excess = (
            total.by_host
            - total.host_good**2 / n
            - within_var * (total.rated_hosts - 1)
        )
        host_excess -= path_var * (total.paths_in_hosts - total.path_squares / n)
        host_var = _ratio_or_default(host_excess, n - total.host_squares / n, 0)

        per_host = hosts.select("host", "host_paths", "host_size", "host_good")
        table = materialize(
            join_counted(
                paths, per_host, "host", col("host_paths"), total.host_paths
            ).drop("host")
        )
        bernoulli_var = rate * (1 - rate)
        priors = _prior_strength(bernoulli_var, host_var), _prior_strength(
            bernoulli_var - host_var, path_var
        )
        return cls(table, total.host_rows, rate, *priors)

    def rates_without(self, prob_col: str) -> tuple[Column, Column]:
        """Return leave-one-out posterior means for a document's host and path, so that it is not counted twice."""
        doc_prob = zeroifnull(prob_col)
        doc_count = col(prob_col).isNotNull().cast("int")

        def posterior_mean(
            level: str, prior_mean: Column | float, strength: float
        ) -> Column:
            return (col(f"{level}_good") - doc_prob + strength * prior_mean) / (
                col(f"{level}_size") - doc_count + strength
            )

        host_rate = posterior_mean("host", self.global_rate, self.host_prior)
        return host_rate, posterior_mean("path", host_rate, self.path_prior)


def _prior_strength(bernoulli_var: float, variance: float) -> float:
    """Return the pseudo-count of a beta prior, given `mean * (1 - mean)` and the prior's variance."""
    return (
        min(max(bernoulli_var / variance - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if variance > 0
        else STRONGEST_PRIOR
    )


def _ratio_or_default(numerator: float, denominator: float, default: float) -> float:
    return max(numerator, 0) / denominator if denominator > 1e-9 else default


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(col_name: str) -> Column:
    return log(
        greatest(col(col_name), lit(1e-12)) / greatest(1 - col(col_name), lit(1e-12))
    )
