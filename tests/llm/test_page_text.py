"""Main texts of made-up web pages."""

from __future__ import annotations

from sweeplab.llm.page_text import Page, Tags, with_main_text

PROSE = "The river rose in the night, and by morning the lower road was gone. "


def text_of(html: str | None) -> str:
    return Page(html, Tags()).text([])


def test_article_without_what_surrounds_it():
    html = f"""<!DOCTYPE html><html><head><meta charset=utf-8><title>T &amp; t</title><style>p {{}}</style>
        <script>var t = "</p><p>no</p>";</script></head><body class="with-sidebar"><header><h1>Site</h1></header>
        <nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="cookie-notice">We use cookies</div>
        <div id="wrapper"><article><header><h1>High  water</h1><span>by N.</span></header>
        <p>{PROSE}<b>All &amp; <i>every</i></b>&nbsp;one<br>left.<p>Second&#33;</p><div class="ad">Buy</div>
        <ul><li>one</li><li>two <a href=x>link</a></li></ul><form>Mail <input></form><aside>See also</aside>
        <table><tr><td>a</td><td>b</td></tr></table><blockquote>Said &lt;so&gt;</blockquote></article>
        <section id="comments"><p>{PROSE * 9}</p></section></div><footer>&copy; site</footer></body></html>"""
    assert text_of(html).split("\n\n") == [
        "High water", f"{PROSE}All & every one left.", "Second!", "one", "two link", "a b", "Said <so>"]


def test_broken_and_empty_pages():
    assert text_of(None) == text_of("") == text_of("<html><body><div></div>") == text_of("<!-- never closed <p>a</p>") == ""
    assert text_of("just text") == "just text"
    assert text_of(f"<p>{PROSE}<p title='>'>a < b<p>cut off <a hr") == f"{PROSE.strip()}\n\na < b\n\ncut off"
    assert text_of("<p>one</p><script>p()") == "one"
    assert text_of("<div>" * 20_000 + PROSE) == PROSE.strip()


def test_hosts_outvote_odd_pages(spark):
    page = "<body><div class=story-{n}><h1>Title {n}</h1><p>{story}</p></div><div class=thread><p>{talk}</p></div></body>"
    rows = [(n, f"https://news.example/{n}", page.format(n=n, story=PROSE * 5, talk="Nice."), "x") for n in range(8)]
    rows += [(8, "https://NEWS.example:80/8", page.format(n=8, story=PROSE, talk=PROSE * 30), "x"),
             (9, "https://news.example/9", "<body><main><p>Another template.</p></main></body>", "x"),
             (10, None, page.format(n=1, story=PROSE * 5, talk="Nice."), "x"), (11, "https://news.example/11", None, "x"),
             (11, "https://news.example/11", None, "x")]
    found = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"), out="path")
    assert found.columns == ["page_id", "url", "html", "host", "path"]
    texts = sorted((r["page_id"], r["path"]) for r in found.collect())
    story = lambda n, times: f"Title {n}\n\n{(PROSE * times).strip()}"
    assert texts == [*((n, story(n, 5)) for n in range(8)), (8, story(8, 1)), (9, "Another template."), (10, story(1, 5)),
                     (11, ""), (11, "")]


def test_no_pages(spark):
    assert with_main_text(spark.createDataFrame([], "url string, html string")).collect() == []
