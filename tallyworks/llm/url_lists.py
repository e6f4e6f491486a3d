"""Find each URL's longest matching rule in a list of any size, such as a public blocklist, using equi-joins.

The first join looks up the rule path lengths for a URL's host and each parent domain. The second looks up
the URL's path truncated to each of those lengths. The work per URL is therefore bounded by its length,
regardless of how many rules or other URLs share its host.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    struct,
)

from tallyworks.llm.columns import lower_ascii
from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize, materialize_with_metrics

_URL_KEYS = ["host", "path"]
_RULE_KEYS = ["domain", "prefix"]


def with_longest_rule(
    urls: DataFrame, rules: DataFrame, valid_verdicts: Collection[str]
) -> DataFrame:
    """Add ``fitting``: the longest matching ``rule`` and ``verdict`` for each non-null ``host`` and ``path``, or null.

    ``rules`` has the columns ``verdict, host, path``. Its hosts are case-insensitive, a null path defaults to ``/``,
    and a rule without a host never matches. For duplicate rules, the verdict that sorts last takes precedence.
    Raises ``ValueError`` if any verdict is not in ``valid_verdicts``.
    """
    grouped_rules = rules.groupBy(
        lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("/")).alias("prefix"),
    )
    is_valid = col("verdict").isin(*valid_verdicts).eqNullSafe(True)
    distinct_rules, metrics = materialize_with_metrics(
        grouped_rules.agg(
            F.max("verdict").alias("verdict"), bool_and(is_valid).alias("is_valid")
        ),
        invalid=count_if(~col("is_valid")),
        labels=F.max(_labels("domain")),
    )
    if metrics["invalid"]:
        raise ValueError(
            f"{metrics['invalid']} rules have a verdict other than {' or '.join(valid_verdicts)}"
        )

    depths = sequence(lit(1), least(_labels("host"), lit(metrics["labels"] or 1)))
    candidate_domains = (
        urls.select(*_URL_KEYS).distinct().withColumn("depth", explode(depths))
    )
    candidate_domains = candidate_domains.selectExpr(
        *_URL_KEYS, "substring_index(host, '.', -depth) AS domain"
    )
    prefix_lengths = distinct_rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    candidate_prefixes = (
        lookup_join(candidate_domains, prefix_lengths, ["domain"])
        .selectExpr(
            *_URL_KEYS,
            "domain",
            "explode(filter(lengths, n -> n <= length(path))) AS length",
        )
        .selectExpr(*_URL_KEYS, "domain", "left(path, length) AS prefix")
    )
    rule = concat(*_RULE_KEYS)
    longest_match = max_by(
        struct(rule.alias("rule"), "verdict"), struct(length(rule), length("domain"))
    )
    matches = materialize(
        lookup_join(candidate_prefixes, distinct_rules, _RULE_KEYS)
        .groupBy(*_URL_KEYS)
        .agg(longest_match.alias("fitting"))
    )
    return lookup_join(urls, matches, _URL_KEYS, "left")


def _labels(host_column: str) -> Column:
    return regexp_count(host_column, lit(r"\.")) + 1
