"""Allow or block URLs by rule, falling back to a character-level classifier when no rule matches.

URLs labelled by the rules train two character models, one on accepted and one on rejected URLs. The
difference in their per-character log-likelihoods is calibrated into an acceptance probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    lit,
    regexp_extract,
    struct,
    when,
)

from tallyworks.llm.character_model import (
    CharacterModel,
    MarkovSettings,
    fit_class_models,
    encode_texts,
)
from tallyworks.llm.columns import lower_ascii, deterministic_uniform
from tallyworks.llm.tasks import iter_text_chunks, sanitize_text
from tallyworks.llm.url_lists import with_longest_rule

ALLOW, BLOCK = "allow", "block"
# Fraction of labelled URLs held out from training for calibration.
CALIBRATION_FRACTION = 0.2

# Histogram bins per unit of score. Scores are on a log scale, so there are at most a few thousand bins.
_SCORE_STEPS = 256
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class UrlRule:
    """A rule applying ``verdict`` to ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or any(
            "A" <= char <= "Z" for char in self.host
        ):
            raise ValueError(
                f"a rule must {ALLOW} or {BLOCK} a host that is written in lower case"
            )


class UrlModel(NamedTuple):
    """Two character models and the linear calibration from their log-likelihood ratio to log odds of acceptance."""

    accepted: CharacterModel
    rejected: CharacterModel
    max_order: int
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, text: Column) -> Column:
        """Return the per-character log-likelihood ratio of accepted to rejected, or 0 if either model is empty."""

        def score_texts(texts: pa.Array) -> np.ndarray:
            encoded = encode_texts(texts, self.max_order)
            return self.accepted.mean_log_likelihood(
                encoded
            ) - self.rejected.mean_log_likelihood(encoded)

        @arrow_udf("double")
        def log_ratio(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([score_texts(chunk["text"]) for chunk in chunks])
            )

        return (
            lit(0.0)
            if self.accepted.is_empty or self.rejected.is_empty
            else log_ratio(text)
        )

    def chance(self, log_ratio: Column) -> Column:
        """Convert a log-likelihood ratio to an acceptance probability, assuming equal class priors."""
        return 1 / (1 + exp(-self.slope * log_ratio - self.intercept))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    model: UrlModel | None = None,
    min_probability: float = 0.5,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each ``url``, returning the ``keep`` columns and ``host, path, rule, verdict, log_ratio, chance``.

    The longest matching rule applies; ties go to the longer host, then to the first rule. If none matches,
    ``rule`` is null and the URL is allowed when its probability (``chance``) is at least ``min_probability``.
    By default, ``model`` is fitted on the URLs in ``pages`` that match a rule. Unless those include both
    classes, every probability is 0.5.

    A sequence of rules is evaluated against each URL without a shuffle. Pass a large list as a DataFrame of
    ``verdict, host, path`` instead, which is joined (see ``url_lists``); its conflicting rules resolve to block.

    A URL that is null or has no ``://`` gets an empty host and path, and null is scored as an empty string.
    URLs are never truncated for scoring. Duplicate rows are each counted and returned. Other columns are
    ignored, and empty input returns an empty result.
    """
    urls = pages.select(struct(*keep).alias("kept"), "url", *_parse_host_and_path())
    if isinstance(rules, DataFrame):
        urls = with_longest_rule(urls, rules, (ALLOW, BLOCK))
    else:
        urls = urls.withColumn("fitting", _match_longest_rule(rules))
    if model is None:
        model = fit_url_model(
            urls.select("url", (col("fitting.verdict") == ALLOW).alias("accepted"))
        )
    probability = model.chance(col("log_ratio"))
    verdict = coalesce(
        "fitting.verdict", when(probability >= min_probability, ALLOW).otherwise(BLOCK)
    )
    return urls.withColumn("log_ratio", model.log_ratio(_normalize_url())).select(
        "kept.*",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("chance"),
    )


def fit_url_model(
    labelled_urls: DataFrame, settings: MarkovSettings = MarkovSettings()
) -> UrlModel:
    """Fit and calibrate the models on every ``url`` whose ``accepted`` label is not null.

    Duplicates of a URL always fall in the same split, training or calibration. The default calibration is kept
    if the calibration split is missing a class, or if accepted URLs score no higher than rejected ones.
    """
    examples = labelled_urls.filter("accepted IS NOT NULL").select(
        col("accepted").alias("label"), _normalize_url()
    )
    is_held_out = deterministic_uniform("calibration", 0, "text") < CALIBRATION_FRACTION
    models = fit_class_models(examples.filter(~is_held_out), settings)
    model = UrlModel(models[True], models[False], settings.max_order)
    score_bin = F.round(model.log_ratio(col("text")) * _SCORE_STEPS) / _SCORE_STEPS
    scored = examples.filter(is_held_out).select("label", score_bin.alias("step"))
    histogram = (
        scored.groupBy("step").agg(count_if("label"), count_if(~col("label"))).collect()
    )
    slope, intercept = _fit_platt_scaling(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return model._replace(slope=slope, intercept=intercept) if slope > 0 else model


def _normalize_url() -> Column:
    return lower_ascii(sanitize_text("url")).alias("text")


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching a row's ``host`` and ``path`` with its ``verdict``, or null."""
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _fit_platt_scaling(
    scores: np.ndarray, accepted: np.ndarray, rejected: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to a histogram of scores and return its slope and intercept (Platt, 1999).

    Both classes are weighted equally. Targets are smoothed away from 0 and 1, so the slope stays finite even
    if the classes are perfectly separable.
    """
    if not (accepted.any() and rejected.any()) or len(scores) < 2:
        return 0.0, 0.0
    smoothing = 1 / (min(accepted.sum(), rejected.sum()) + 2)
    accepted = accepted / accepted.sum()
    rejected = rejected / rejected.sum()
    weights = accepted + rejected
    targets = accepted * (1 - smoothing) + rejected * smoothing
    features = np.stack([scores, np.ones_like(scores)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = (
            features * weights * probabilities * (1 - probabilities)
        ) @ features.T
        coefficients += np.linalg.lstsq(
            hessian, features @ (targets - weights * probabilities)
        )[0]
    return float(coefficients[0]), float(coefficients[1])
