"""Main texts of made-up pages, and how wrappers grow from pages."""

from hazardgrid.llm.wrappers import align, article_text, extract_text, fold, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="with-sidebar">
<header><a href="/">Home</a></header><nav><ul><li>One</li><li>Two</li></ul></nav><!-- <p>no</p> -->
<div class="cookieBanner">We use cookies</div><div id='ad'>Buy</div>
<article><header><h1>Big &amp; <em>small</em></h1></header><p>First
   line&nbsp;here<br>next</p><script>var t="</p><p>x";</script><ul><li>a<li>b</ul><table><tr><td>c</td><td>d</td></tr></table>
<form><input value="x">Your mail</form><p>caf&eacute; &lt;b&gt; &#128512;</p>%s<section class="comments"><p>Nice!</p></section></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""
TEXT = "Big & small\nFirst line here next\na\nb\nc d\ncafé <b> \U0001f600"


def test_pages(spark):
    rows = [(1, "https://A.example/1", PAGE % ""), (2, "https://a.example/2", PAGE % "<p>More</p>" * 1), (3, "https://a.example/3", None), (4, None, ""),
            (5, "https://b.example", "<div>Plain page</div><p>of two blocks<div class=footer>end</div>"), (5, "https://b.example", "<div>Plain page</div><p>of two blocks"),
            (6, "x", "no markup < at all"), (7, "https://a.example/4", "<article><p>" + "long " * 100_000 + "</article>"), (None, "https://c.example", "<p unclosed")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, text string, wrapper string")
    found = extract_text(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and {r.url for r in found} == {r[1] for r in rows}
    assert texts == {1: TEXT, 2: TEXT + "\nMore", 3: "", 4: "", 5: "Plain page\nof two blocks", 6: "no markup < at all", 7: ("long " * 100_000).strip(), None: ""}
    assert extract_text(pages.limit(0)).count() == 0


def test_wrapper_grows():
    one, two = fold(["h1", "p", "p", "p", "foot"]), fold(["h1", "note", "p", "foot"])
    assert one == [[["h1"], False, False], [["p"], False, True], [["foot"], False, False]]
    both = align(one, two)
    assert both == [[["h1"], False, False], [["note"], True, False], [["p"], False, True], [["foot"], False, False]]
    assert align(both, one) == both
    assert fold(["a", "b", "a", "b"]) == [[["a", "b"], False, True]]


def test_blocks_end_with_their_element():
    assert page_blocks("<div>a<p>b</div>c") == [("div", "a"), ("div/p", "b"), ("", "c")]


def test_each_page_has_its_own_layout(spark):
    rows = [(1, "https://a.example/new", "<article><p>New</article><div>Outside</div>"), (2, "https://a.example/old", "<div><p>Old</div><footer>end</footer>"),
            (3, None, "<main>One site</main>"), (4, "", "<div>Another site</div>")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "New", 2: "Old", 3: "One site", 4: "Another site"}


def test_texts_of_the_template_are_no_article(spark):
    page = "<div><div>All prices include tax</div><h1>Title %d</h1><p>Story %d</p><p>Call us</p></div>"
    rows = [(k, f"https://a.example/{k}", page % (k, k)) for k in range(4)] + [(4, "https://a.example/4", "<p>Call us</p>"), (5, "https://a.example/5", "<h1>Other</h1>")]
    # Copies of one page are no template.
    rows += [(k, f"https://b.example/{k}", "<h1>Copied</h1><p>Story</p>") for k in range(6, 10)] + [(10, "https://b.example/10", "<p>Own</p>")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {k}\nStory {k}" for k in range(4)} | {4: "Call us", 5: "Other"} | dict.fromkeys(range(6, 10), "Copied\nStory") | {10: "Own"}


def test_ids_of_headings_and_forms_around_pages():
    text = lambda page: article_text(page_blocks(page), set())
    body = '<h2 id="related-work">Related work</h2><section id="discussion"><p>We discuss</p></section><h2 id="search-methods">Search</h2>'
    assert text(f"<article>{body}<div class='comments-area'>Nice</div><div class=share>Share</div></article>") == "Related work\nWe discuss\nSearch"
    assert text(f"<div>{body}</div><div id=sidebar>More</div>") == "Related work\nWe discuss\nSearch"
    assert text("<form id=form1><div id=menu>Home</div><div>The whole page</div><div class=footer>end</div></form>") == "The whole page"
    assert text("<a>Skip</a><form><article><p>Short text</p><form>Mail</form></article><p>A longer text beside it</p></form>") == "Short text"
    assert text("<p>A text and</p><form>a search</form>") == "A text and"


def test_what_articles_repeat_stays_in_them(spark):
    page = "<nav>Home</nav><p>Open daily</p><%s><h1>Dish %d</h1><h2>Method</h2><p>Mix well.</p></%s>"
    rows = [(k, f"https://{tag}.example/{k}", page % (tag, k, tag)) for tag in ("article", "div") for k in range(4)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.url.split("/")[2], r.text) for r in found} == {
        *[("article.example", f"Dish {k}\nMethod\nMix well.") for k in range(4)], *[("div.example", f"Dish {k}") for k in range(4)]}


def test_icons_hide_nothing():
    assert [text for _, text in page_blocks("<p>one</p><svg class='i'/><p>two</p><svg><text>drawn</text></svg><p>three</p>")] == ["one", "two", "three"]
