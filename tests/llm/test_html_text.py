"""Main text of pages: furniture, site templates, references and broken markup."""

import random

import pytest

from stockpulse.llm.html_text import main_text, parse_page


def texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "clash", 1) for i, (u, h) in enumerate(rows)],
                                  "page_id long, url string, html string, host string, text int")
    found = main_text(pages).collect()
    assert len(found) == len(rows)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.fixture(scope="module")
def extracted(spark):
    """Every case by name, on hosts of their own, extracted in one go."""
    article = "<article><h1>A &amp;amp; B</h1><p><b>One\n\t two.<br><p>Three<i>four</i></article>"
    cases = {
        "article": ("<html><head><title>No</title><style>p{}</style><script>var t='</p>';</script></head><body>"
                    "<nav><ul><li><a href=x>Menu</a></li></ul></nav><!-- ad --><div class='ad'>Buy</div>" + article
                    + "<footer>&copy; x</footer>"),
        "inner": "<main><p>Text</p><form>Mail <input></form><section id='comments'><article>Me too</article></section>"
                 "<aside>More</aside><div class='cookie-notice'>Ok?</div><header><h2>Head</h2></header></main>",
        "plain": "Just &lt;text&gt; &eacute; &#233; &am &a",
        "divs": "<div><div>First</div><div class='adventure'>Second</div></div><div role=navigation>Third</div>",
        "null": None, "empty": "", "markup": "<p></p><br><img src=x>", "cut": "<article><p>Begun <b>and",
        "deep": "<div>" * 3000 + "deep" + "</div>" * 3000, "long": "<article>" + "<p>word</p>" * 30_000 + "</article>",
        "list": "<article><ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table></article>",
    }
    found = texts(spark, [(f"http://{name}.example.com/", html) for name, html in cases.items()] + [(None, "<p>x")] * 4)
    assert found[len(cases):] == ["x"] * 4
    return dict(zip(cases, found))


@pytest.mark.parametrize(("name", "text"), [
    ("article", "A &amp; B One two. Threefour"), ("inner", "Text Head"), ("plain", "Just <text> é é &am &a"),
    ("divs", "First Second"), ("null", ""), ("empty", ""), ("markup", ""), ("cut", "Begun and"), ("deep", "deep"),
    ("long", " ".join(["word"] * 30_000)), ("list", "a b c d 1 2 3")])
def test_case(extracted, name, text):
    assert extracted[name] == text


def test_site_template_goes_and_copied_articles_stay(spark):
    shell = "<div><p>Unmarked box</p><p>of this site</p></div><div>{}</div>"
    rows = [(f"http://a.org/{i}", shell.format(f"Own text {i}")) for i in range(4)]
    rows += [("http://b.org/1", shell.format("Alone"))]
    rows += [(f"http://A.org/copy{i}", "<p>Whole page is a copy</p>") for i in range(4)]
    rows += [(f"http://a.org/article{i}", "<div>Site motto</div><article><p>Copied article</p></article>") for i in range(4)]
    assert texts(spark, rows) == [f"Own text {i}" for i in range(4)] + ["Unmarked box of this site Alone"] + [
        "Whole page is a copy"] * 4 + ["Copied article"] * 4


def test_copies_at_several_urls_and_quotes_stay(spark):
    body = "<p>The first paragraph of the page</p><p>and a second one that ends it</p>"
    copies = [(f"http://c.org/?page={i}", f"<div>{body}</div><p>Visit {i}</p>") for i in range(4)]
    quote = "<p>A quoted paragraph</p>"
    large = [(f"http://d.org/{i}", f"<p>Site motto</p>{quote * (i < 3)}<p>Page {i} has text of its own</p>")
             for i in range(20)]
    assert texts(spark, copies + large) == [
        f"The first paragraph of the page and a second one that ends it Visit {i}" for i in range(4)] + [
        "A quoted paragraph " * (i < 3) + f"Page {i} has text of its own" for i in range(20)]


def test_repeated_boxes_in_articles_go_and_copied_articles_stay(spark):
    box = "<div><p>Get our letter</p><p>every week</p></div>"
    page = "<article><p>Story {0} begins</p>{1}<p>A quoted line</p><div>Part {0}</div></article>"
    rows = [(f"http://e.org/{i}", page.format(i, box)) for i in range(4)]
    rows += [(f"http://f.org/{i}", page.format("of old", box)) for i in range(4)]  # one article at four addresses
    rows += [(f"http://g.org/{i}", page.format(i, box)) for i in range(2)]
    letter = " Get our letter every week"
    assert texts(spark, rows) == [f"Story {i} begins A quoted line Part {i}" for i in range(4)] + [
        f"Story of old begins{letter} A quoted line Part of old"] * 4 + [
        f"Story {i} begins{letter} A quoted line Part {i}" for i in range(2)]


def main_of(html):
    return [text for text, inner in parse_page(html).blocks if inner.main and not inner.named]


def test_broken_and_deep_markup_is_read():
    assert main_of("<article>One<![ x]><![foo bar]><![CDATA[ y ]]><!x><!-->two</article><![if") == ["Onetwo"]
    deep = "<div>" * 60_000
    assert main_of(f"{deep}<nav>Menu</nav><script>var x</script><article><p>Text</article>") == ["Text"]
    assert main_of("<article>" + "<b>word " * 60_000 + "</i>" * 60_000) == [" ".join(["word"] * 60_000)]


def test_adverts_within_a_line_go():
    assert main_of("<main><p>Text <span class='ad'>Buy <b>now</b></span> more</p><p><a class=share>Share</a></p></main>") == [
        "Text more"]


def test_random_markup_never_fails():
    rng = random.Random(6)
    bits = ["<![", "<!", "]>", "<!--", "-->", "<a ", "='", ">", "</", "<p>", "</div>", "<?", "&#", "&#x110000;", "x", '"', "<article>",
            "<script>", "</script", "<![CDATA[", "]]>", "<!doctype", "\0", " ", "<main", "[", "<![if !IE]>", "<textarea>", "<plaintext>"]
    for _ in range(5000):
        parse_page("".join(rng.choice(bits) for _ in range(rng.randint(1, 25))))


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize(("html", "text"), [
    ("<div class='layout has-sidebar'><div class=sidebar>Links</div><article><p>Text</article></div>", "Text"),
    ("<div class='search page'><div><main><p>Text</main></div><div class=ad>Buy</div></div>", "Text"),
    ("<form action=x><nav>Menu</nav><article>Text</article></form>", "Text"),
    ("<article class='post tag-search'>One</article><article class='post tag-share'>Second</article>", "One Second"),
    ("<article class=search>The text</article><div class=related><article>Teaser</article></div>", "The text"),
    ("<main><div class='login page'><p>A longer text</p><div class=share>Share</div></div></main>", "A longer text"),
    ("<form><div class='no-sidebar menu'><p>A longer text</p><div class=menu>Menu</div></div></form>", "A longer text"),
    ("<article>Text<section class=comments>Much longer than the text</section></article>", "Text")])
def test_names_of_wrappers_do_not_delete_what_they_hold(html, text):
    page = parse_page(html)
    assert " ".join(block for block, inner in page.blocks if not inner.named) == text
