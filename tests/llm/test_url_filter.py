"""URL rules against a plain version, and the models on URLs that no rule decides."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from parcelmark.llm.url_filter import CHARACTERS, ORDER, RULES, START, judged_urls, run_scores


def _plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule, verdict in RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules(spark, small_dir):
    urls = [None, "", "no host", "://", "http://", "http://ORG/", "http://org", "https://a.Example.org/en/12?x#y", "http://example.org/es/", "http://myexample.org/es/a",
            "http://a.com/fr/b", "http://com/de/", "http://a.com?/fr/", "http://b.org#/", "x\ny://É.com/fr/\nb", "http://a.org/://b.com/de/", "http://a.net/", "http://a.net/"]
    urls += [r["url"] for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("url").collect()]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, row string")
    rows = {r["page_id"]: r for r in judged_urls(pages.repartition(3)).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = _plain(url)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict if verdict else rows[i]["verdict"] in ("allow", "block")
        assert (rows[i]["score"] is None) == (host + path == "")


def test_models_learn_from_rules_what_other_urls_look_like(spark):
    rng = random.Random(2)  # made-up hosts of two kinds
    def url(kind, top):
        words = ("casino", "bonus", "pills", "win") if kind else ("museum", "garden", "school", "river")
        return f"http://{rng.choice(words)}-{rng.choice(words)}{rng.randint(1, 99)}.{top}/{rng.choice(words)}"
    rows = [(i, url(i % 2, "bad" if i % 2 else "good") if i < 600 else url(i % 2, "net")) for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string").repartition(4)
    judged = judged_urls(pages, [("good/", "allow"), ("bad/", "block")]).where("rule is null").collect()
    assert len(judged) == 300
    assert sum((r["verdict"] == "block") == bool(r["page_id"] % 2) for r in judged) >= 290


def test_run_scores_equal_a_plain_model(spark):
    texts = {"accepted": ["abab", "abc", "b"], "rejected": ["bbb", "ac"], None: ["cab"]}
    runs = {m: Counter((START * ORDER + t)[i:i + ORDER + 1] for t in ts for i in range(len(t))) for m, ts in texts.items()}
    every = set().union(*runs.values())

    def chance(model, run):
        if not run:
            return 1 / CHARACTERS
        ending = Counter()
        for r, n in runs[model].items():
            if r[-len(run):-1] == run[:-1]:
                ending[r[-1]] += n
        lower = chance(model, run[1:])
        return (ending[run[-1]] + len(ending) * lower) / (ending.total() + len(ending)) if ending else lower

    counts = spark.createDataFrame([(r, runs["accepted"][r], runs["rejected"][r]) for r in every], "run string, accepted long, rejected long")
    for r in run_scores(counts).collect():
        assert math.isclose(r["bits"], math.log2(chance("accepted", r["run"]) / chance("rejected", r["run"])), abs_tol=1e-9)


def test_empty_table_and_repeated_or_null_ids(spark):
    pages = spark.createDataFrame([(None, "http://a.org/"), (1, "http://a.net/"), (1, "http://a.net/")], "page_id long, url string")
    assert sorted(str(r["page_id"]) for r in judged_urls(pages).collect()) == ["1", "1", "None"]
    assert judged_urls(pages.where(F.lit(False))).collect() == []
