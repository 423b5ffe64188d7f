"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
from collections import Counter

import pytest

from govlake.llm.web.markup import Page
from govlake.llm.web.templates import extract_main_text, extract_page_text
from tests.llm.support import collect_checked, make_df, random_text, tally

SCHEMA = "url string, html string, text string"


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("bare &amp; plain", "bare & plain"),
        ("<p> a\n\t b&nbsp;c </p><p></p><P>d<b>e</b> <i>f</i><br>g", "a b c\nde f g"),
        ("<p>&lt;b&gt; &#233;&#xE9; &amp;amp; 1 < 2", "<b> éé &amp; 1 < 2"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            "a",
        ),
        ("<p title=\"a > b\" data-x='<nav>'>text", "text"),
        (
            "<nav>m</nav>x<article><h1>T</h1><p><b>a<br><p>b</article><footer>f</footer>",
            "T\na\nb",
        ),
        (
            "<header>site</header><div id=content>a<div class='ad wide'>buy</div>b</div>",
            "a\nb",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<aside>s</aside><form>f</form>",
            "T\na",
        ),
        ("<main>a</main><section id=comments><article>reply</article></section>", "a"),
        (
            "<div class=cookie-notice>ok?</div><div class='has-sidebar'>a<p hidden>b</div>",
            "a",
        ),
        (
            "<ul><li><a href=/>Home</a> | <a href=/b>B</a></ul><p>See <a href=/>this</a>.",
            "See this.",
        ),
        (
            "<ul><li class=ad>x<li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<p>a <svg><title>icon</title><path/></svg><svg/>b <button>go</button>c",
            "a b c",
        ),
        ("<head><meta charset=x><body>a</div></span> b<p>c<a href='cut", "a b\nc"),
        ("a<script>never closed <p>b", "a"),
    ],
)
def test_extracts_text_from_markup(markup, text):
    assert extract_page_text(Page(markup), set(), set())[0] == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "<a x=", "<!--", "</i>", '<p a="', "<li><ul>"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    assert extract_page_text(Page("start" + piece * 50_000), set(), set())[0] == "start"


def test_templates_are_learned_per_host(spark):
    rng = random.Random(7)
    slogan = "All the news."
    quote = "A saying that some authors like."
    story = random_text(rng, 60)
    cases = []
    for page_id in range(30):
        paragraphs = [random_text(rng, 20), *[quote] * (page_id % 5 == 0)]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        plain_html = f"<div class=c{page_id}><div>{slogan}</div><p>Home</div>{body}<div>© us</div>"
        semantic_html = f"<article>{body}<p>{slogan}</p></article>"
        near_duplicate_html = f"<article><p>{story}</p><p>Copy {page_id}</p></article>"
        cases += [
            (f"http://Plain.example/{page_id}", plain_html, "\n".join(paragraphs), 3),
            (
                f"http://marked.example/{page_id}",
                semantic_html,
                "\n".join(paragraphs),
                1,
            ),
            (
                f"http://copies.example/{page_id}",
                near_duplicate_html,
                f"{story}\nCopy {page_id}",
                0,
            ),
            ("http://same.example/", f"<p>{slogan}<p>Once.", f"{slogan}\nOnce.", 0),
            (None, f"<p>{slogan}<p>{page_id}", f"{slogan}\n{page_id}", 0),
        ]
    long_text = random_text(rng, 100_000)
    cases += [
        (
            "http://other.example/",
            f"<div>{slogan}</div><p>{long_text}",
            f"{slogan}\n{long_text}",
            0,
        ),
        ("http://plain.example/null", None, "", 0),
        ("", "", "", 0),
    ]
    pages_df = make_df(spark, [(url, html, "stale") for url, html, *_ in cases], SCHEMA)
    rows = collect_checked(extract_main_text(pages_df))
    assert tally(rows, "url", "html", "text", "n_template") == Counter(cases)


def test_empty_input_returns_no_rows(spark):
    assert collect_checked(extract_main_text(make_df(spark, [], SCHEMA))) == []
