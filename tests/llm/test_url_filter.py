"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter, defaultdict
from dataclasses import astuple
from random import Random
from unittest.mock import ANY

import pyarrow as pa
import pytest

from tallyworks.llm.character_model import (
    NUM_SYMBOLS,
    MarkovSettings,
    fit_class_models,
    encode_texts,
)
from tallyworks.llm.definitions import URL_RULES_SQL
from tallyworks.llm.queries import URL_RULES, url_verdicts
from tallyworks.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

GOOD_WORDS = "library science garden history".split()
BAD_WORDS = "c4sino pills-4u xxx777 fr33-win".split()


def make_pages_df(spark, urls):
    df = with_conflicting_columns(
        make_df(spark, "page_id long, url string", list(enumerate(urls)))
    )
    return df.selectExpr(
        "*", "1 host", "1 rule", "1 verdict", "1 text", "1 label", "1 fitting"
    ).repartition(3)


def random_url(rng, words, tld="org"):
    return f"https://{rng.choice(words)}.example.{tld}/{rng.choice(words)}/{rng.randrange(10**6)}"


def reference_log_likelihood(text, examples, settings):
    def iter_transitions(example):
        symbols = ["start"] * settings.max_order + [*example, "end"]
        for position in range(settings.max_order, len(symbols)):
            yield [
                tuple(symbols[position - order : position])
                for order in range(settings.max_order + 1)
            ], symbols[position]

    transition_counts = defaultdict(Counter)
    for contexts, symbol in (
        transition for example in examples for transition in iter_transitions(example)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1
    min_count = settings.min_share * transition_counts[()].total()
    log_likelihood = 0
    for contexts, symbol in iter_transitions(text):
        probability = 1 / NUM_SYMBOLS
        for counts in map(transition_counts.__getitem__, contexts):
            weights = {
                next_symbol: n / (counts.total() + len(counts))
                for next_symbol, n in counts.items()
                if n >= min_count
            }
            probability = (
                weights.get(symbol, 0) + (1 - sum(weights.values())) * probability
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(text) + 1)


@pytest.mark.parametrize(
    "settings", [MarkovSettings(), MarkovSettings(max_order=2, min_share=0.01)]
)
def test_log_likelihoods_match_reference(spark, settings):
    rng = Random(0)
    examples = {
        True: [random_url(rng, GOOD_WORDS) for _ in range(40)] * 2,
        False: ["", "é😀", random_url(rng, BAD_WORDS)],
    }
    rows = [(label, text) for label, texts in examples.items() for text in texts] + [
        (None, "unlabelled")
    ]
    models = fit_class_models(
        make_df(spark, "label boolean, text string", rows).repartition(3), settings
    )
    texts = ["", "😀é", examples[True][0], random_url(rng, BAD_WORDS), "\0"]
    for label, model in models.items():
        expected = [
            reference_log_likelihood(text, examples[label], settings) for text in texts
        ]
        assert model.mean_log_likelihood(
            encode_texts(pa.array(texts), settings.max_order)
        ) == pytest.approx(expected)


def test_urls_without_matching_rule_are_classified_by_model(spark):
    rng = Random(1)
    rules = [UrlRule(ALLOW, "com"), UrlRule(BLOCK, "net")]
    url_specs = (
        [(GOOD_WORDS, "org")] * 50
        + [(BAD_WORDS, "org")] * 50
        + [(GOOD_WORDS, "com"), (BAD_WORDS, "net")] * 200
    )
    unmatched = classify_urls(
        make_pages_df(spark, [random_url(rng, *spec) for spec in url_specs]), rules
    ).filter("rule IS NULL")
    assert collect_sorted_rows(unmatched, "page_id", "verdict") == list(
        enumerate([ALLOW] * 50 + [BLOCK] * 50)
    )


def test_probabilities_are_calibrated_on_held_out_urls(spark):
    rng = Random(2)

    def make_noisy_example(accepted):
        return (
            random_url(
                rng, GOOD_WORDS if accepted == (rng.random() < 0.8) else BAD_WORDS
            ),
            accepted,
        )

    rows = [make_noisy_example(i % 2 == 0) for i in range(16_000)]
    model = fit_url_model(
        make_df(spark, "url string, accepted boolean", rows[:14_000]), MarkovSettings(2)
    )
    classified = classify_urls(
        make_df(spark, "url string, accepted boolean", rows[14_000:]),
        [],
        model,
        keep=["accepted"],
    )
    means_by_verdict = (
        classified.selectExpr("verdict", "chance", "int(accepted)")
        .groupBy("verdict")
        .avg()
    )
    assert collect_sorted_rows(means_by_verdict) == [
        (ALLOW, pytest.approx(0.8, abs=0.05), pytest.approx(0.8, abs=0.05)),
        (BLOCK, pytest.approx(0.2, abs=0.05), pytest.approx(0.2, abs=0.05)),
    ]


def test_parses_host_and_path_and_selects_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 2_000_000
    expected = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.com/en/1", "", "", None),
        ("http://example.com", "example.com", "", None),
        ("http://com/", "com", "/", "com/"),
        (
            "HTTP://WWW.Example.COM/en/Ä?q=/x#y",
            "www.example.com",
            "/en/Ä",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://m.example.com/EN/", "m.example.com", "/EN/", "com/"),
        ("http://Änexample.com/en/\n", "Änexample.com", "/en/\n", "com/"),
        ("http://example.net#/es/", "example.net", "", None),
        (
            "http://example.net:80/fr/?to=ftp://example.com/",
            "example.net:80",
            "/fr/",
            None,
        ),
        (f"://example.net{long_path}", "example.net", long_path, "net/es/"),
    ]
    rows = sorted(
        classify_urls(
            make_pages_df(spark, [url for url, *_ in expected]), URL_RULES
        ).collect()
    )
    assert [(row.host, row.path, row.rule) for row in rows] == [
        tuple(parts) for _, *parts in expected
    ]
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, ALLOW if row.chance >= 0.5 else BLOCK)
        for row in rows
    )
    assert rows[0].log_ratio == rows[1].log_ratio


def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark):
    urls = [
        "http://example.net/es/1",
        "http://example.net/fr/2",
        "http://example.org/es/3",
    ]
    classified = classify_urls(make_pages_df(spark, urls), URL_RULES)
    assert collect_sorted_rows(classified, "page_id", "verdict", "chance") == [
        (0, BLOCK, 0.5),
        (1, BLOCK, 0.5),
        (2, ALLOW, 0.5),
    ]
    assert collect_sorted_rows(classify_urls(make_pages_df(spark, []), URL_RULES)) == []


def make_rules_df(spark, rules):
    return make_df(spark, "verdict string, host string, path string", rules).selectExpr(
        "*", "1 domain", "1 prefix"
    )


def test_rules_dataframe_and_rules_list_give_same_results(scattered):
    rng = Random(3)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_labels))
        )

    def random_path(max_length):
        return "/" + "".join(rng.choices("x/😀", k=rng.randrange(max_length)))

    rule_keys = sorted(
        {(random_host(3), random_path(4)) for _ in range(40)} | {("b", "")}
    )
    rules = [UrlRule(rng.choice([ALLOW, BLOCK]), *rule_key) for rule_key in rule_keys]
    urls = [f"http://{random_host(5)}{random_path(6)}" for _ in range(400)]
    urls += [None, "", "http://B", *urls[:9], f"http://{'a.' * 50_000}b{'/x' * 50_000}"]
    joined = classify_urls(
        make_pages_df(scattered, urls), make_rules_df(scattered, map(astuple, rules))
    ).collect()
    assert_same_rows(
        joined, classify_urls(make_pages_df(scattered, urls), rules).collect()
    )
    assert len({row.rule for row in joined}) > 10


def test_skewed_host_with_many_rules_does_not_cause_join_explosion(scattered):
    hosts = scattered.range(150_000).selectExpr(
        "id AS page_id", "if(id % 3 = 0, 'hub', 's' || id) || '.example' AS host"
    )
    rules = hosts.selectExpr(
        "if(page_id % 2 = 0, 'allow', 'block') AS verdict",
        "host",
        "'/' || page_id || '/' AS path",
    )
    urls = hosts.selectExpr(
        "page_id", "'https://www.' || host || '/' || page_id || '/index' AS url"
    )
    matches_expected = "verdict = if(page_id % 2 = 0, 'allow', 'block') AND endswith(rule, '.example/' || page_id || '/')"
    assert classify_urls(urls, rules).filter(matches_expected).count() == 150_000


def test_handles_rules_dataframe_edge_cases(spark):
    rules = [
        (ALLOW, "Example.ORG", None),
        (BLOCK, "example.org", "/"),
        (BLOCK, None, "/"),
        *[(ALLOW, "net", "")] * 2,
    ]
    urls = make_pages_df(
        spark, ["http://example.org/a", "http://example.net", "http:///"]
    )
    classified = classify_urls(urls, make_rules_df(spark, rules))
    assert collect_sorted_rows(classified, "rule", "verdict") == [
        ("example.org/", BLOCK),
        ("net", ALLOW),
        (None, ANY),
    ]
    assert (
        collect_sorted_rows(
            classify_urls(urls, make_rules_df(spark, [])), "rule", "verdict"
        )
        == [(None, ALLOW)] * 3
    )
    assert (
        collect_sorted_rows(
            classify_urls(make_pages_df(spark, []), make_rules_df(spark, rules))
        )
        == []
    )
    with pytest.raises(ValueError, match="2 rules"):
        classify_urls(
            urls,
            make_rules_df(
                spark, [("deny", "org", "/"), (None, "net", "/"), (ALLOW, "net", "/")]
            ),
        )


def test_rule_verdicts_on_sample_pages_match_reference_sql(spark, medium_tables):
    classified = url_verdicts(spark, medium_tables)
    rule_verdicts = classified.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        rule_verdicts.collect(), run_corpus_sql(URL_RULES_SQL, medium_tables)
    )
    assert collect_sorted_rows(
        classified.filter("rule IS NULL").select("verdict").distinct()
    ) == [(ALLOW,), (BLOCK,)]
