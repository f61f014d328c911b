"""Main text of pages with all kinds of things around the article."""

from folio.llm.main_text import extract, main_text

PROSE = "It was a long day, and the rain did not stop; nobody minded. The river rose."


def test_article_among_other_things():
    page = f"""<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body>
    <header><h1>Site name</h1></header><nav><ul><li><a href="/a">A</a></li><li><a>B, c.</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies, and you agree.</p></div>
    <article><h1>Rain &amp; river</h1><p><b>{PROSE}<br><p>Short.</p><p>Two
    lines&#33;</p><ul><li>One<li>Two</ul><script>var t = "</p>";</script><form><p>Sign up, now.</p></form>
    <div class='comments'><p>{PROSE} I agree, says a reader.</p></div></article>
    <aside><p>{PROSE}</p></aside><footer>&copy; us &middot; all of it.</footer></body></html>"""
    assert extract(page) == f"Rain & river\n\n{PROSE}\n\nShort.\n\nTwo lines!\n\nOne\n\nTwo"


def test_page_without_an_article_element():
    page = f"<body><div id=menu>Home</div><div><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p><p>End.</p></div><div class=footer>x</div></body>"
    assert extract(page) == f"Title\n\n{PROSE}\n\n{PROSE}\n\nEnd."


def test_names_hide_only_what_holds_little_text():
    text = "".join(f"<p>{PROSE}</p>" for _ in range(4))
    expected = "\n\n".join([PROSE] * 4)
    side = "<div class='sidebar'><p>Buy this, now.</p></div>"
    for name in ("content-sidebar-wrap", "site has-sidebar", "elementor-widget", "social", "comments-open"):
        assert extract(f"<body><div class='{name}'><div>{text}</div>{side}</div><div class='footer'>x</div></body>") == expected
    widgets = "".join(f"<section><div class='elementor-widget w{i}'><p>{PROSE}</p></div></section>" for i in range(4))
    assert extract(f"<body>{widgets}</body>") == expected
    comments = f"<div class='comments'>{text}{text}</div>"
    assert extract(f"<body><article><div class='entry-header'><h1>Title</h1></div>{text}{comments}</article></body>") == f"Title\n\n{expected}"


def test_most_text_decides_and_headings_before_it_stay():
    text = "".join(f"<p>{PROSE}</p>" for _ in range(6))
    expected = "\n\n".join([PROSE] * 6)
    teasers = f"<section><article><h3>More</h3><p>{PROSE}</p></article><article><p>{PROSE}</p></article></section>"
    assert extract(f"<body><div>{text}</div>{teasers}</body>") == expected
    assert extract(f"<body>{teasers}<div>{text}</div></body>") == expected
    assert extract(f"<body><main><h1>Title</h1><h2>Subtitle</h2><div>{text}</div></main></body>") == f"Title\n\nSubtitle\n\n{expected}"


def test_odd_pages(spark):
    pages = [None, "", "<", "plain text, no markup.", "<script>never closed", "<p>" * 3000 + "deep", "<div title='a > b'>ok, fine.</div>", "<!-- open", "a < b, it says."]
    found = {r.page_id: r.main_text for r in main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()}
    assert found == {0: "", 1: "", 2: "<", 3: "plain text, no markup.", 4: "", 5: "deep", 6: "ok, fine.", 7: "", 8: "a < b, it says."}


def test_a_page_inside_one_form():
    text = "".join(f"<p>{PROSE}</p>" for _ in range(3))
    search = "<form><p>Search, or sign up.</p></form>"
    expected = "\n\n".join([PROSE] * 3)
    assert extract(f"<body><form id='page'><nav>Home</nav><div>{text}</div><button>Send</button></form></body>") == expected
    assert extract(f"<body>{search}<div>{text}</div></body>") == expected


def test_a_head_may_have_no_end():
    for body in ("<body>", "", "<div>"):
        assert extract(f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{body}<p>{PROSE}</p>") == PROSE
    assert extract("<head><title>T</title>Hello, you.") == "Hello, you."
    assert extract("<head><title>T</title>\n</head>\n<b>Hello</b>, you.") == "Hello, you."
