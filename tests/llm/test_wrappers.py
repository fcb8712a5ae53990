"""Main text of small pages of two hosts, with and without an <article>."""

from spark_dwh.llm.wrappers import extract

PLAIN = ("<html><body><div class=top><ul class=menu><li>Home<li>News</ul></div><div class=story><h1>{0} title</h1>"
         "<p>First &amp; {0}<b>bold</b>\n  part</p><p>Second {0}</p></div><div>All rights kept</div>"
         "<div id=comments><p>reader {0}</p></div><script>var x = '<p>no</p>'</script></body></html>")
MARKED = "<nav>menu</nav><article><p>Text {0}</p><aside>advert</aside><p>End &#233;</p></article><footer>foot</footer>"


def test_main_text(spark):
    rows = [(i, f"https://plain.example/{i}", PLAIN.format(f"story{i}"), "x") for i in range(20)]
    rows += [(100 + i, f"https://marked.example/{i}", MARKED.format(i), "x") for i in range(3)]
    rows += [(200, None, None, None), (201, "no address", "", None), (202, "https://plain.example/x", "<div", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in extract(pages).collect()}
    assert len(got) == len(rows)
    for i in range(20):
        assert got[i] == f"story{i} title\nFirst & story{i}bold part\nSecond story{i}"
    assert got[101] == "Text 1\nEnd é"
    assert got[200] == got[201] == got[202] == ""
    assert extract(pages.limit(0)).count() == 0


def test_template_decides_inside_and_outside_of_an_article(spark):
    page = ("<body><div class=lead>Lead {0}</div><article><h1>Title {0}</h1><div class=box>Follow our magazine</div>"
            "<p>Story {0} told</p></article><footer>foot {0}</footer></body>")
    rows = [(i, f"https://a.example/{i}", page.format(f"of{i}" * 9)) for i in range(12)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Lead {0}\nTitle {0}\nStory {0} told".format(f"of{i}" * 9) for i in range(12)}


def test_text_beside_the_largest_container_and_rare_layouts_are_whole(spark):
    usual = "<body><h1>Title {0}</h1><div class=story><p>{1}</p></div><table><tr><td>Cell {0}</table><div class=ad>buy {0}</div></body>"
    rare = "<body><div class=review><p>Review {0}</p></div><section><p>{1}</p></section><nav>menu</nav></body>"
    rows = [(i, f"https://a.example/{i}", (usual if i else rare).format(i, f"word{i} " * 90)) for i in range(60)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Review 0\n" + " ".join(["word0"] * 90)
    assert all(got[i] == f"Title {i}\n" + " ".join([f"word{i}"] * 90) + f"\nCell {i}" for i in range(1, 60))


def test_frames_and_article_headers_keep_their_text(spark):
    page = ('<body class="single has-sidebar"><form id=aspnet action="/"><header class=site><a>Our site</a></header><nav>menu</nav>'
            '<div class="layout sidebar-left"><article><header class="entry-header"><h1>Title {0}</h1></header><p>{1}</p></article></div>'
            '<form class=search>Find</form><aside>Most read {0}</aside></form></body>')
    rows = [(i, f"https://a.example/{i}", page.format(i, f"word{i} " * 90)) for i in range(12)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n" + " ".join([f"word{i}"] * 90) for i in range(12)}
