import random

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.url_filter import filter_urls
from tests.compare import assert_rows, rows
from tests.llm.corpus import get_executed_plan


@pytest.mark.parametrize("max_trie_bytes", [1 << 20, 1_500])
def test_longest_rule_match_agrees_with_brute_force_search(frame, max_trie_bytes):
    rng = random.Random(0)

    def random_host_and_path(max_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, rng.choice(
            [
                "",
                *[
                    "/" + "".join(rng.choices("xy/", k=k))
                    for k in range(2 * max_labels)
                ],
            ]
        )

    rules = [(*random_host_and_path(2), rng.random() < 0.5) for _ in range(90)]
    pages = [random_host_and_path(3) for _ in range(2_000)]

    def build_expected_row(host, path):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), is_block, h + p)
            for h, p, is_block in host_rules
            if path.startswith(p)
        ]
        _, is_block, rule = max(matches, default=(0, True, None))
        return f"x://{host}{path}", host, path, rule, "block" if is_block else "allow"

    allowlist, blocklist = (
        [h + p for h, p, is_block in rules if is_block == flag]
        for flag in (False, True)
    )
    urls_df = frame("url string", [f"x://{host}{path}" for host, path in pages])
    verdicts_df = filter_urls(
        urls_df,
        allow=allowlist,
        block=blocklist,
        default="block",
        max_trie_bytes=max_trie_bytes,
    )
    assert_rows(verdicts_df, [build_expected_row(*page) for page in pages])
    assert get_executed_plan(verdicts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(verdicts_df)


def test_filter_urls_handles_edge_cases(frame):
    long_path = "/en/" + "x/" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        (
            "HTTP://É.Example.NET/en/\n#/a?b",
            "É.example.net",
            "/en/\n",
            "Example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        (
            "http://myexample.net/en/?u=http://x/",
            "myexample.net",
            "/en/",
            "net/",
            "block",
        ),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            f"://example.net{long_path}",
            "example.net",
            long_path,
            "Example.net/en/",
            "allow",
        ),
    ]
    urls_df = frame("url string", [case[0] for case in cases]).withColumn(
        "host", F.lit(1)
    )
    assert (
        rows(filter_urls(urls_df, allow=["Example.net/en/"], block=["net/"])) == cases
    )


def test_filter_urls_handles_empty_inputs_and_rejects_rule_without_host(frame):
    assert rows(filter_urls(frame("url string", []), block=["net/"])) == []
    assert rows(
        filter_urls(frame("url string", ["a://b/"])).select("rule", "verdict")
    ) == [(None, "allow")]
    with pytest.raises(ValueError):
        filter_urls(frame("url string", []), block=["/only/a/path"])
