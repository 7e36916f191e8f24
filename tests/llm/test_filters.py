import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from formline.llm.boilerplate import remove_shared_lines
from formline.llm.mixing import keyed, mix, mix_plan, source_targets, with_times
from formline.llm.quality import judge
from formline.llm.shards import assign_shards, write_shards
from formline.llm.url_rules import judge_urls, listing
from tests.llm.rows import documents, odd_documents

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    text = text or ""
    words = re.findall(WORD, text)
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_a_plain_count(spark):
    texts = ["a b c a b c a b", "x x x x x", "a b\n\na b\n a b", "|a| <b> #1 é ü", "\x0bvertical\ttab", "one\u00a0word"]
    for docs in (documents(spark, enumerate(texts)), odd_documents(spark)):
        rows = judge(docs).collect()
        for r in rows:
            assert measured(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert len(rows) == docs.count()


def test_quality_thresholds_decide(spark):
    clean = "the river runs to the sea and a boat " + " ".join(f"drifts{i} slowly" for i in range(30))
    junk = " ".join(f"{w}###$$$" for w in clean.split())
    rows = {r.doc_id: r.kept for r in judge(documents(spark, [(1, clean), (2, junk), (3, "too short")])).collect()}
    assert rows == {1: True, 2: False, 3: False}


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "https://News.Example.com/en/1?q=/es/": ("news.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://www.example.com": ("www.example.com", "", None, "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/x://y": ("a.net", "/es/x://y", "net/es/", "block"),
        "http://a.net/de/": ("a.net", "/de/", None, "allow"),
        "no scheme.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate(urls)] * 2 + [(None, None)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), listing(spark)).collect()
    expected = Counter((i, *want) for i, want in enumerate(urls.values()) for _ in range(2)) + Counter([(None, "", "", None, "allow")])
    assert Counter(map(tuple, found)) == expected


def test_urls_with_a_list_larger_than_the_filter(spark):
    rules = spark.range(200_000).select(F.concat(F.lit("h"), "id", F.lit(".example/")).alias("rule"), F.lit("block").alias("verdict"))
    pages = spark.range(0, 400_000, 1000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".example/x")).alias("url"))
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert verdicts == {i: "block" if i < 200_000 else "allow" for i in range(0, 400_000, 1000)}


def test_source_targets_reshare_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 900)], "source string, source_size long")
    target = {r.source: r.target for r in source_targets(sizes).collect()}
    assert target["a"] == 200
    # 4500 words in all: after a's 200, b, c and the null source share 4300 by 2, 1 and 5, and the last stops at 1800.
    assert target[None] == pytest.approx(1800)
    assert target["b"] == pytest.approx(2500 * 2 / 3)
    assert target["c"] == pytest.approx(2500 / 3)


def test_mix_takes_about_the_target_of_each_source(spark):
    rows = [(i, "word " * (1 + i * 7 % 40), "big" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = documents(spark, rows)
    sized = keyed(docs)
    got = with_times(sized, mix_plan(sized)).select("source", "mix.size", "times", "plan.target", "plan.source_size").collect()
    taken, size = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.times <= 2
        taken[r.source] += r.size * r.times
        size[r.source] += r.size
    for r in got:
        assert size[r.source] == r.source_size
        assert abs(taken[r.source] - r.target) <= 20
    first, again = (Counter(r.doc_id for r in mix(d).collect()) for d in (docs, docs.repartition(5)))
    assert first == again
    assert sum(first.values()) == sum(r.times for r in got)


def test_mix_takes_a_part_of_repeated_rows(spark):
    rows = [(1, "one two three", "a")] * 1000 + [(2, "four five", "b")] * 10
    docs = documents(spark, rows).repartition(4)
    taken = Counter(r.source for r in mix(docs, weights=(1,), share=1.5).collect())
    assert taken["b"] == 20  # twice its size at most
    assert abs(3 * taken["a"] - (1.5 * 3020 - 40)) < 150


def test_mix_takes_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).withColumn("mix", F.lit("kept")).withColumn("times", F.lit(7))
    assert mix(docs).columns == docs.columns
    assert {r.times for r in mix(docs).collect()} == {7}
    assert mix(docs.limit(0)).count() == 0


def test_shards_stay_under_their_limit(spark, tmp_path):
    rows = [(i, "x" * (i % 200)) for i in range(1500)] + [(7, "same row" * 10)] * 500 + [(9999, "y" * 5000), (None, None)]
    docs = documents(spark, rows)
    got = assign_shards(docs, 4000).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in got) == Counter((i, len(t or "")) for i, t in rows)
    held = defaultdict(list)
    for r in got:
        held[r.shard].append(r)
    for shard, members in held.items():
        assert members[0].shard_bytes == sum(r.n_bytes for r in members)
        assert members[0].shard_bytes <= 4000 or len(members) == 1
        assert not any(other != shard and other.startswith(shard) for other in held)
    write_shards(docs, str(tmp_path / "shards"), 4000)
    folder = F.regexp_extract("_metadata.file_path", "shard=([01]+)", 1)
    written = spark.read.parquet(str(tmp_path / "shards")).groupBy(folder).agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).collect()
    assert sum(r.n for r in written) == len(rows)
    assert all(r.size is None or r.size <= 4000 or r.n == 1 for r in written)
    assert assign_shards(docs.limit(0), 4000).count() == 0


def test_lines_shared_by_many_sites_go(spark):
    rows = [(i, f"Own line {i}, which is longer than the rest.\nAccept all cookies\n\nseen {i % 2}", f"site{i % 12}") for i in range(60)]
    rows += [(100 + i, "Accept all cookies", "one.example") for i in range(30)]
    got = {r.doc_id: r for r in remove_shared_lines(documents(spark, rows), min_sites=12).select("row.*", "n_lines", "n_removed").collect()}
    assert got[3].text == "Own line 3, which is longer than the rest.\n\nseen 1"
    assert (got[3].n_lines, got[3].n_removed) == (4, 1)
    assert got[100].text == "Accept all cookies"  # nothing else in it: left as it is
    few = remove_shared_lines(documents(spark, rows), min_sites=14).agg(F.sum("n_removed")).first()[0]
    assert few == 0


def test_boilerplate_goes_from_short_pages_and_copied_texts(spark):
    banner = "Accept all cookies to go on reading"
    rows = [(i, f"Own line {i}, which is a good deal longer than what all sites share.\n{banner}", f"site{i}") for i in range(12)]
    rows += [(100 + i, f"Copied first line\n{banner}\nCopied last line", f"site{i}") for i in range(12)]
    rows += [(200, f"Hello.\n{banner}", "site1"), (201, f"{banner}\n \n{banner}", "site1")]
    rows += [(300 + i, f"Another line {i}, also longer than what sites share.\nShare this page", f"site{i}") for i in range(11)]
    rows += [(311, "Bye.\nShare this page", "site11")]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_shared_lines(documents(spark, rows), min_sites=12).select("row.*", "n_removed").collect()}
    assert got[3] == ("Own line 3, which is a good deal longer than what all sites share.", 1)
    assert got[200] == ("Hello.", 1)
    assert {got[100 + i] for i in range(12)} == {("Copied first line\nCopied last line", 1)}
    assert got[311] == ("Bye.", 1) and got[300][1] == 1  # the twelfth site has only a short page
    assert got[201] == (f"{banner}\n \n{banner}", 0)  # nothing else in it


def test_line_dedup_takes_odd_rows(spark):
    docs = odd_documents(spark).withColumn("line", F.lit(1))
    got = remove_shared_lines(docs, min_sites=1, max_share=1.0).select("row.*", "n_removed").collect()
    assert len(got) == docs.count()
    texts = {(r.doc_id, r.source): r.text for r in got}
    assert texts[(2, None)] is None
    assert texts[(1, "b.example")] == ""
    assert texts[(None, None)] == "a text without an id"
    assert remove_shared_lines(docs.limit(0)).count() == 0
