"""Vector search, url verdicts and surrogates for personal data."""

from __future__ import annotations

import re

import numpy as np

from tarmac.llm import pii
from tarmac.llm.url_filter import Rule, judge_urls
from tarmac.llm.vector_search import nearest_neighbours


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 16)).round(3)
    points[1000:1200] = points[0]  # one vector many times over
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5100, []), (5200, [0.0] * 16), (5300, [1.0] * 15 + [None]), (5400, [float("nan")] * 16), (5500, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"), ranked_codes=300).collect()
    assert {r.query_id for r in found} == set(range(0, 1500, 100)) and len(found) == 150
    right = 0
    for query in range(0, 1500, 100):
        score = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort([np.arange(1500), score]) if i != query][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(s == score[i] for _, i, s in own)
        right += len(set(best) & {i for _, i, _ in own})
        if query in (0, 1000, 1100):
            assert [i for _, i, _ in own] == best
    assert right >= 135


def test_neighbours_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (100, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()}
    assert found == {(0, 1, 100), (0, 2, 1), (100, 1, 0), (100, 2, 1)}
    assert nearest_neighbours(table.limit(0), table).collect() == []
    assert nearest_neighbours(table, table.limit(0)).collect() == []


def test_url_rules_and_templates(spark):
    rules = [Rule("net/", "block"), Rule("good.net/en/", "allow"), Rule("shop.com/sale/", "block"), Rule("org/fr/", "allow")]
    urls = {1: "http://A.Good.net/en/1?x=/de/", 2: "http://good.net/de/1", 3: "https://x.org/fr/a#b", 4: None, 5: "no scheme",
            6: "http://net", 7: "http://evilgood.net/en/1", 8: "http://x.org?u=http://a.net/"}
    urls |= {100 + i: f"http://www.shop.com/sale/{i}" for i in range(40)}
    urls |= {200 + i: f"http://www.shop.com/new/{i}" for i in range(40)}
    table = spark.createDataFrame([*urls.items()], "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(table, rules).collect()}
    assert len(rows) == len(urls)
    assert [tuple(rows[i])[1:5] for i in range(1, 8)] == [
        ("a.good.net", "/en/1", "good.net/en/", "allow"), ("good.net", "/de/1", "net/", "block"),
        ("x.org", "/fr/a", "org/fr/", "allow"), ("", "", None, rows[4].verdict), ("", "", None, rows[5].verdict),
        ("net", "", None, rows[6].verdict), ("evilgood.net", "/en/1", "net/", "block")]
    assert (rows[8].host, rows[8].path, rows[8].rule) == ("x.org", "", None)
    assert {(rows[i].rule, rows[i].verdict, rows[i].template) for i in range(200, 240)} == {(None, "block", "/new/*")}
    assert judge_urls(table.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(table, []).collect()} == {"allow"}


def test_templates_without_labels_are_not_blamed_for_their_siblings(spark):
    rules = [Rule("shop.com/sale/", "block"), Rule("org/", "allow")]
    urls = [f"http://www.shop.com/{part}/{i}" for part in ("sale", "new") for i in range(40)]
    urls += [f"http://x.org/a/{i}" for i in range(60)]
    table = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    rows = {(r.template, r.verdict, r.blocked_share) for r in judge_urls(table, rules).collect() if r.rule is None}
    assert rows == {("/new/*", "allow", 0.4)}


def test_judged_examples_decide_where_no_rule_fits(spark):
    urls = [f"http://www.shop.com/{part}/{i}" for part in ("cards", "spam") for i in range(60)]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    examples = [(f"http://www.shop.com/{part}/{i}", verdict) for part, verdict in (("cards", "allow"), ("spam", "block"))
                for i in range(1000, 1030)] + [("http://www.shop.com/spam/0", None), (None, "block")]
    judged = judge_urls(pages, [], labelled=spark.createDataFrame(examples, "url string, verdict string")).collect()
    assert len(judged) == len(urls)
    assert {(r.template, r.rule, r.verdict) for r in judged} == {("/cards/*", None, "allow"), ("/spam/*", None, "block")}


# All persons, numbers and secrets below are made up for the test.
PRIVATE = {
    1: "Call +1 (017) 555-7713 or write to ann.lee@mail7.example.com, card 9807915762804490.",
    2: "From 97.51.17.173: 9807 9157 6280 4490 again, version 3. 4.0, 12345 items.",
    3: 'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"', 4: None, 5: "",
    6: "Mrs. Anna Smith met Mr. Smith. Госпожа Иванова called.", 7: "Nothing private here, 2024-01-02."}


def test_surrogates(spark):
    table = spark.createDataFrame([(i, t, "x") for i, t in PRIVATE.items()], "doc_id long, text string, entities string")
    replaced = pii.replace_private(table, "it's a key")
    assert replaced.schema == table.schema
    new = {r.doc_id: r.text for r in replaced.collect()}
    assert (new[4], new[5], new[7]) == (None, "", PRIVATE[7])
    for found in ("555-7713", "ann.lee", "9807915762804490", "97.51.17.173", "4490 again", "b44e15e0", "Smith", "Иванова"):
        assert not any(found in (t or "") for t in new.values())
    card = re.search(r"card (\d{16})\.", new[1])[1]
    assert re.fullmatch(r"Call \+\d \(\d{3}\) \d{3}-\d{4} or write to \S+@example\.net, card \d{16}\.", new[1])
    assert card in new[2].replace(" ", "") and new[2].endswith("again, version 3. 4.0, 12345 items.")
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[3])
    first = re.match(r"Mrs\. (\w+) \w+ met Mr\. \w+\. Госпожа [А-Я][а-я]+ called\.", new[6])[1]
    assert first in pii.FEMALE_NAMES["latin"]
    assert pii.replace_private(table, "other").where("doc_id = 1").first().text != new[1]


def test_numbers_never_meet(spark):
    numbers = spark.range(3000).selectExpr("concat('+1 (555) 010-', lpad(cast(id as string), 4, '0')) text", "id doc_id")
    new = pii.replace_private(numbers, "k")
    assert new.select("text").distinct().count() == 3000
    assert pii.surrogate_collisions(numbers, "k").count() == 0
    addresses = spark.range(3000).selectExpr("concat('10.0.', id div 250, '.', id % 250) text", "id doc_id")
    assert pii.replace_private(addresses, "k").select("text").distinct().count() == 3000


def test_long_runs_without_private_data(spark):
    """Runs that a careless pattern would match recursively or over and over."""
    runs = ["a." * 100_000, "x" * 1_000_000, "a1-" * 100_000, "a@" * 100_000, "Mr. A" + "a" * 500_000 + "!"]
    table = spark.createDataFrame([(i, f"{run} ann@site.example.") for i, run in enumerate(runs)], "doc_id long, text string")
    new = {r.doc_id: r.text for r in pii.replace_private(table, "k").collect()}
    assert all(new[i].startswith(runs[i][:200_000]) for i in range(4))
    assert all(t.endswith("@example.net.") and "ann@" not in t for t in new.values())
    dots = spark.createDataFrame([(1, "see ..ann@site.example, x.ann@site.example")], table.schema)
    assert re.fullmatch(r"see \.\.user\.\w+@example\.net, user\.\w+@example\.net", pii.replace_private(dots, "k").first().text)
