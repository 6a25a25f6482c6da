from almanac.llm.html_text import extract_text

#: Made-up pages.
PAGE = """<html><head><title>{n}</title><style>p{{}}</style></head><body><nav><a>Menu</a></nav>
<div class="cookie-notice"><p>We use cookies</p></div>
<div><p>Read our other
 papers</p></div><h1>Story&nbsp;{n}</h1><p>Tom &amp; Ann<br>went  home {n}</p><p></p>
<div id="comments"><p>First!</p></div><script>var a = "<p>no</p>";</script><footer>(c)</footer></body></html>"""


def texts(df):
    return {r.page_id: r.text for r in df.collect()}


def test_repeated_subtrees_of_a_host_go(spark):
    rows = [(n, "http://a.example/%d" % n, PAGE.format(n=n)) for n in range(12)] + [(99, "http://b.example/", PAGE.format(n=99))]
    found = texts(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found[3] == "Story 3\nTom & Ann went home 3"
    # Seen on one page of this host only, the paragraph is not known to be part of a template.
    assert found[99] == "Read our other papers\nStory 99\nTom & Ann went home 99"


def test_copies_of_one_article_are_no_template(spark):
    html = "<title>Same</title><article><div><p>Copied text</p></div></article><p>Outside</p>"
    rows = [(n, "http://a.example/%d" % n, html) for n in range(50)]
    assert set(texts(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))).values()) == {"Copied text"}


def test_names_never_take_the_article(spark):
    # Made-up pages with names that only look like page furniture, or whose elements lack an end tag.
    story = "<p>First</p><p>Second</p>"
    comments = '<div id="comments"><article class="comment-body"><p>Me too</p></article></div>'
    pages = [
        (f'<article class="post has-sidebar">{story}</article>', "First\nSecond"),
        (f'<main class="widget">{story}</main>', "First\nSecond"),
        (f'<div class="layout-with-sidebar">{story}</div>', "First\nSecond"),
        (f'<div class="sidebar widget"><p>Before</p><article>{story}</article></div>', "First\nSecond"),
        (f'<div class="comments-open related"><main><article>{story}</article>{comments}</main></div>', "First\nSecond"),
        (f'<article><section id="related-work"><h2 id="search">Search</h2>{story}</section></article>', "Search\nFirst\nSecond"),
        ('<section id="binary-search"><p>Halve</p></section><section id="related-posts"><p>More</p></section>', "Halve"),
        ('<article><p class="share">Share this<p>First<p class="promo">Buy<h2>Part</h2><p>Second</article>', "First\nPart\nSecond"),
        ('<ul><li class="share">Share this<li>First</ul><table><tr class="banner"><td>Buy<tr><td>Second</table>', "First\nSecond"),
    ]
    df = spark.createDataFrame([(n, "http://a.example/", html) for n, (html, _) in enumerate(pages)], "page_id long, url string, html string")
    assert texts(extract_text(df)) == {n: text for n, (_, text) in enumerate(pages)}


def test_wrappers_of_the_whole_page_keep_its_text(spark):
    # Made-up pages that are wrapped in a form or in an element named for a feature.
    story = "<p>First, and long enough to be a story</p><p>Second</p>"
    search = '<form action="/find"><label>Find it here</label><button>Go</button></form>'
    pages = [
        f"<form><article>{story}</article></form>",
        f"<form method=post><nav>Menu</nav>{story}<input><select><option>A</select></form>",
        f'<div class="banner-layout">{story}</div>',
        f'<div id="page" class="promo-enabled">{search}{story}<div class="sidebar">More</div></div>',
        f"<html><head><title>Never closed<meta name=a></head><body>{story}</body></html>",
        f"{search}<article>{story}{search}</article>",
    ]
    df = spark.createDataFrame([(n, "http://a.example/", html) for n, html in enumerate(pages)], "page_id long, url string, html string")
    assert texts(extract_text(df)) == dict.fromkeys(range(len(pages)), "First, and long enough to be a story\nSecond")


def test_odd_pages(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "not a url", "plain text"),
        (4, "http://x", "<article><p>open <b>bold<p>next</article>"),
        (5, "http://x", "<div>" * 3000 + "deep"),
        (6, "http://x", "<p>a</p></div></article><p>b <!-- c --> &lt;d&gt; &#233;"),
        (6, "http://x", "<p>a</p></div></article><p>b <!-- c --> &lt;d&gt; &#233;"),
        (None, "http://x", "<p>e"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    result = extract_text(pages)
    assert result.count() == len(rows)
    assert texts(result) == {1: "", 2: "", 3: "plain text", 4: "open bold\nnext", 5: "deep", 6: "a\nb <d> é", None: "e"}
    assert extract_text(pages.limit(0)).count() == 0
