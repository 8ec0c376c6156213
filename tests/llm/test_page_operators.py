"""URL rules and main text on small pages made up for the tests."""

from __future__ import annotations

import random
import time
from urllib.parse import urljoin

from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.main_text import main_text, page_lines, page_main_texts, shared_lines, template_lines
from salesmart.llm.url_rules import RULES, judge_urls, link_target, page_verdicts


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(200, 200), (None, 3)]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "x int, y int"), "x", "y")
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_rules_and_aliases(spark):
    pages = [
        (1, "http://A.example.net/en/x?q", None), (2, "https://b.net/de/", ""), (3, "http://x.example.com/de/1", "<p>"),
        (4, "http://w.org/fr/", "<p>"), (5, "no url", None), (6, None, None), (7, "http://fine.example.com/en/", "<p>"),
        (8, "http://copy.example.com/en/1", '<link rel="canonical" href="http://b.net/de">'),
        (9, "http://both.example.com/en/1", '<link href="http://w.org/fr/" rel=canonical>'),
        (10, "http://copy.example.com/en/1", '<meta http-equiv="refresh" content="0; url=/old">'),
        (11, "http://copy.example.com/old", None),
    ]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(pages)
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("b.net", "/de/", "net/", "block")
    assert got[3][2:] == ("example.com/de/", "block") and got[4][2:] == ("org/fr/", "allow")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7][2:] == (None, "allow")
    assert got[8][2:] == got[10][2:] == got[11][2:] == (None, "block") and got[9][3] == "allow"


def test_longest_common_lines():
    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        for cells in (1 << 28, 4):
            left, right = shared_lines(a, b, cells)
            assert len(left) == best[-1][-1] and [a[i] for i in left] == [b[j] for j in right]
            assert left == sorted(set(left)) and right == sorted(set(right))


def test_main_text_without_the_frame_of_a_site(spark):
    frame = "<div>Our shop</div><div>{}</div><div>All rights reserved</div>"
    pages = [(i, f"http://s.example/{i:02d}", frame.format(f"Story&nbsp;{i}  &amp; <b>more</b>")) for i in range(12)]
    article = "<nav>Menu</nav><div class='ad'>Buy</div><article><h1>Title</h1><p>One<p>Two\n lines</article><p>After"
    pages += [(20, "http://t.example/a", article), (21, "http://t.example/b", article), (22, None, None), (23, "x", "")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string").repartition(5)
    got = {r.page_id: r.text for r in main_text(table).collect()}
    assert all(got[i] == f"Story {i} & more" for i in range(12))
    assert got[20] == got[21] == "Title\nOne\nTwo lines" and got[22] == got[23] == ""
    assert main_text(table.where("false")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    frame = "<div>Our shop</div><div>{}</div><div>All rights reserved</div>"
    pages = [(1, "http://s.example/a?x=1", "One"), (2, "http://s.example/a?x=2", "One"), (3, "http://s.example/b", "One")]
    pages += [(3, "http://s.example/b", "One"), (4, "http://s.example/c", "Two"), (5, "http://mirror.example/", "Two"), (6, "http://mirror.example/", "Two")]
    table = spark.createDataFrame([(i, u, frame.format(t)) for i, u, t in pages], "page_id int, url string, html string")
    got = sorted((r.page_id, r.text) for r in main_text(table).collect())
    alone = "Our shop\nTwo\nAll rights reserved"
    assert got == [(1, "One"), (2, "One"), (3, "One"), (3, "One"), (4, "Two"), (5, alone), (6, alone)]


def test_only_neighbours_are_compared(spark):
    pages = [(1, "http://s.example/a", "<p>Same<p>One"), (2, "http://s.example/b", "<p>Two"), (3, "http://s.example/c", "<p>Same<p>Three")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in main_text(table).collect()} == {1: "Same\nOne", 2: "Two", 3: "Same\nThree"}
    assert [r.text for r in main_text(table.where("page_id = 1")).collect()] == ["Same\nOne"]


def test_neighbours_in_different_tasks_are_compared(spark):
    lines = spark.createDataFrame([("h", f"/{i:02d}", f"p{i}", [7, i + 100]) for i in range(12)], "host string, path string, page string, hashes array<bigint>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        assert {r.page: r.shared for r in template_lines(lines).collect()} == {f"p{i}": [0] for i in range(12)}
    finally:
        spark.conf.unset(coalesce)


def test_targets_are_resolved_as_browsers_do(spark):
    bases = ["http://h.example/a/b/c.html?q", "http://h.example/a/", "http://h.example/a", "http://h.example"]
    targets = ["old.html", "../x", "../../../x", "./y/../z", "/r/./s", "//o.example/t", "https://o.example/u", "?p=1"]
    rows = [(b, t) for b in bases for t in targets]
    got = spark.createDataFrame(rows, "b string, t string").select(link_target(F.col("b"), F.col("t"))).collect()
    bare = lambda u: u.split("?")[0].split("://")[1].rstrip("/")
    assert [bare(r[0]) for r in got] == [bare(urljoin(b, t)) for b, t in rows]


def test_blocks_reach_aliases_named_from_a_folder(spark):
    pages = [
        (1, "http://fine.example.com/a/new.html", '<link rel=canonical href="old.html">'),
        (2, "http://fine.example.com/a/old.html", '<link rel=canonical href="../../de/x">'),
        (3, "http://fine.example.com/de/x", None), (4, "http://fine.example.com/a/other.html", None),
    ]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_names_inside_an_article_drop_no_paragraphs():
    html = (
        "<div>Beside</div><article><header><h1 class=banner-title>Title</h1></header><p class='menu-item'>Soup<p class='share-price'>Up"
        "<div class='share-price'>Chart</div><div class='comment-list'>First!</div><p class='ad'>Buy</p><article class=comment>Second!</article>"
        "<form>Name</form><p>a &lt; b, it's 1<2</article>"
    )
    assert page_lines(html) == [("Title", True), ("Soup", True), ("Up", True), ("Chart", False), ("a < b, it's 1<2", True)]


def test_named_groups_inside_an_article_go_where_a_neighbour_has_them(spark):
    html = "<article><p>{0}<div class='share-links'>Send to a friend</div><div class='share-price'>{0} rose</div><p>Same</article>"
    pages = [(i, f"http://s.example/{i}", html.format(f"Story {i}")) for i in range(5)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nStory {i} rose\nSame" for i in range(5)}


def test_broken_pages_are_read_in_time():
    start = time.monotonic()
    for part in ("<b>x</i>", "<div>x</p>", "<!--", "<a b='", '<a b="', "</", "<!", "<script>", "&#", "<p>a", "<"):
        for end in ("", ">", "</p>"):
            page_lines(part * (1_000_000 // len(part)) + end)
    assert page_lines("&#" + "9" * 5000 + ";&#0065; <p>1 <!-- 2 --> 3 <!-- 4") == [("\ufffdA", False), ("1 3 <!-- 4", False)]
    assert time.monotonic() - start < 120


def test_registered_page_queries_on_odd_rows(spark, tmp_path):
    """Whole results over a stored table with nulls, repeated rows, a clashing column and no rows."""
    page = "<nav>Menu</nav><article><p>{}</article><footer>End</footer>"
    rows = [
        (1, "http://A.net/x/y?z#f", page.format("One&nbsp;  two"), "a"), (1, "http://A.net/x/y?z#f", page.format("One&nbsp;  two"), "a"),
        (None, None, None, None), (3, "no address", "", "b"), (4, "ftp://w.org/fr/q", page.format("\U0001f600"), "c"),
    ]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    table.write.parquet(f"{tmp_path}/some/pages.parquet")
    table.where("false").write.parquet(f"{tmp_path}/none/pages.parquet")
    texts = sorted(map(tuple, page_main_texts(spark, f"{tmp_path}/some").collect()), key=str)
    address = "http://A.net/x/y?z#f"
    assert texts == sorted(
        [(1, address, "One two", 7), (1, address, "One two", 7), (None, None, "", 0), (3, "no address", "", 0), (4, "ftp://w.org/fr/q", "\U0001f600", 1)],
        key=str,
    )
    verdicts = sorted(map(tuple, page_verdicts(spark, f"{tmp_path}/some").collect()), key=str)
    blocked = (1, "a.net", "/x/y", "net/", "block")
    assert verdicts == sorted(
        [blocked, blocked, (None, "", "", None, "allow"), (3, "", "", None, "allow"), (4, "w.org", "/fr/q", "org/fr/", "allow")], key=str
    )
    assert page_main_texts(spark, f"{tmp_path}/none").count() == page_verdicts(spark, f"{tmp_path}/none").count() == 0
