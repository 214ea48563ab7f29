import time

from somnolake.llm.html_main import Page, main_texts

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- x <p>no</p> --><div class="ad">Buy</div>
<article><h1>Title &amp; more</h1><p><b>First&nbsp; block<br>goes
 on.<p title="a > b">Second <i>bl</i>ock &lt;tag&gt;.</p><div class="share-box">Share</div><ul><li>one<li>two</ul>
<form>Your mail<input></form><section id="comments"><p>Reader says</p></section></article>
<aside>Side</aside><footer>&copy; site</footer></body>"""


def test_article_blocks():
    assert Page(ARTICLE).main_text(set()) == "Title & more\nFirst block goes on.\nSecond block <tag>.\none\ntwo"


def test_wrappers_named_like_other_parts_keep_the_article():
    story = "<p>The first half of a story.</p><p>The second half of it.</p>"
    text, side = "The first half of a story.\nThe second half of it.", '<div class="sidebar"><p>Side</p></div>'
    for wrapped in (story, f"<article>{story}</article>", f"<main>{story}</main>", "<article>%s</article>" % f'<div class="widget">{story}</div>'):
        for page in ('<div class="has-sidebar">%s</div>', "<form>%s</form>", '<form id="nav"><div class="ad widget">%s</div></form>'):
            assert Page(page % (wrapped + side)).main_text(set()) == text
    blocks = "".join(f'<div class="elementor-widget"><p>Part {n} of it.</p></div>' for n in range(4))
    assert Page(f"<nav>Menu</nav>{blocks}").main_text(set()) == "\n".join(f"Part {n} of it." for n in range(4))
    comments = '<div id="comments">' + f"<article>{story}</article>" * 9 + "</div>"
    assert Page(f"<main><article><p>Short.</p></article>{comments}</main>").main_text(set()) == "Short."
    assert Page("<form><table><tr><td>Plain cell</table></form>").main_text(set()) == "Plain cell"


def test_ids_made_from_headings_keep_their_text():
    parts = '<h2 id="social-impact">Social impact</h2><p>One.</p><section id="search-methods"><h2 id="related-work">Related work</h2><p>Two.</p></section>'
    box = '<div id="share-box">Share</div><div id="comments"><p>Reader</p></div><div class="post-comments"><p>Reader</p></div>'
    text = "Social impact\nOne.\nRelated work\nTwo."
    assert Page(f"<article>{parts}<p>And the rest of the story.</p>{box}</article>").main_text(set()) == text + "\nAnd the rest of the story."


def test_the_part_with_most_text_is_the_story():
    story = "<p>The first half of a long story.</p><p>The second half of it.</p>"
    text = "The first half of a long story.\nThe second half of it."
    assert Page(f"<main><div>{story}</div><article><p>A teaser.</p></article></main>").main_text(set()) == text + "\nA teaser."
    assert Page(f"<body><p>Hello.</p><main><h1>Title</h1><article>{story}</article></main>").main_text(set()) == "Title\n" + text


def test_broken_pages_take_linear_time():
    began = time.process_time()
    for piece in ("<a ", "<a '>'", "<header>", "<main>", "<i></b>", "<!-- <a", "<p class='x", '<a ">'):
        Page(piece * (200_000 // len(piece))).main_text(set())
    assert time.process_time() - began < 20


def test_subtree_counts_equal_a_plain_count(spark):
    menu, pages = "<ul><li>Menu<li>Shop</ul>", []
    for n in range(24):
        often = "".join(f"<div>Part {k}</div>" for k in range(2, 6) if n % k == 0)
        pages.append((n, f"http://a.org/{n}", f"<div>{menu}</div>{often}<div>Story {n}</div>"))
    kept = {n: [f"Part {k}" for k in range(2, 6) if n % k == 0 and 2 * len(range(0, 24, k)) < 24] for n in range(24)}
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {n: "\n".join([*k, f"Story {n}"]) for n, k in kept.items()}


def test_odd_markup():
    assert Page("").main_text(set()) == ""
    assert Page("just text &eacute; < 3").main_text(set()) == "just text é < 3"
    assert Page("<p>cut <b").main_text(set()) == "cut <b"
    assert Page("<div>" * 3000 + "deep" + "</div>" * 3000).main_text(set()) == "deep"
    assert Page('<p class="x>a</p><p>b</p>').main_text(set()).endswith("b")


def test_template_of_a_host_goes_and_repeated_prose_stays(spark):
    page = "<div><p>Welcome to our site</p></div><div><p>Story {n}</p></div>"
    copy = "<article><p>Same story</p><div>Follow us</div><p>{n}</p></article>"
    rows = [(n, f"http://a.org/{n}", page.format(n=n)) for n in range(8)]
    rows += [(20 + n, f"https://b.org:80/{n}", copy.format(n=n)) for n in range(8)]
    rows += [(40, "http://c.org/", page.format(n=1)), (41, None, page.format(n=2)), (42, "http://a.org/x", None), (43, "no url", "")]
    df = spark.createDataFrame([(*r, "h", 1) for r in rows], "page_id long, url string, html string, host string, part int")
    got = {r.page_id: r for r in main_texts(df).collect()}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got.values())
    assert all(got[n].text == f"Story {n}" for n in range(8))
    assert all(got[20 + n].text == f"Same story\n{n}" for n in range(8))
    assert got[40].text == "Welcome to our site\nStory 1" and got[41].text == "Welcome to our site\nStory 2"
    assert got[42].text == got[43].text == ""
    assert main_texts(df.limit(0)).count() == 0


def test_template_of_a_section_goes(spark):
    page = "<div><p>All about {s}</p></div><div><p>Story {n}</p></div>"
    rows = [(n, f"http://a.org/{s}/{n}", page.format(s=s, n=n)) for n, s in enumerate(["sport", "art", "food"] * 6)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_texts(df).collect()} == {n: f"Story {n}" for n in range(18)}
