"""Tests for template detection and article extraction. All pages and URLs are synthetic."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlane.llm.html_extraction import hash_class_orders, extract_main_text
from sensorlane.llm.html_tokens import tokenize_page
from tests.llm.corpus import generate_prose, table
from tests.support import assert_rows

PAGES = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<nav>menu</nav><article></article><div>elsewhere</div>": "",
    "<article><h1>A &amp; B</h1><p><b>bo</b>ld\n te<br>xt<p>&lt;p&gt; &#233;&#x20ac; &amp;lt;</article>": (
        "A & B\n\nbold te xt\n\n<p> é€ &lt;"
    ),
    '<title>t</title><style>p{}</style><ARTICLE><script>"</article>"</script><P title="a>b">1 < 2<!-- <p>no --></P>': (
        "1 < 2"
    ),
    "<header>site</header><article><header><h1>head</h1></header><p>a<span class='ad'>b<span>c</span>d</span>e</p>"
    "<form>sign up</form><aside>more</aside><div id=comments><article>mine!</article></div><p hidden>x</p>"
    "<ul><li>one<li>two</ul><footer>tags</footer></article>": "head\n\nae\n\none\n\ntwo",
    "<form><div class='page has-sidebar'><article><p>wrapped</p></article></div></form>": "wrapped",
    "<div><a href=/a>a very long link to somewhere else</a></div><h1>Title</h1><div class=b><p>The story.</p></div>": (
        "Title\n\nThe story."
    ),
    "</div></p><article><p>same</p><p>same</p><p>cut <a href='": "same\n\nsame\n\ncut",
    f"<p>&#{'9' * 5000};&#{'0' * 20}65;": "�A",
    "<article class='post comments-open'><p>an <svg><path d='M0'/><text>icon</text></svg>inline image": (
        "an inline image"
    ),
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>long text</p>" * 30_000: "\n\n".join(["long text"] * 30_000),
}


def test_extraction_falls_back_to_markup_without_template(spark):
    urls = [None, "no address", "https://{}.example/"]
    pages = [
        (n or None, urls[n % 3] and urls[n % 3].format(n), html)
        for n, html in enumerate(SINGLE_PAGE_CASES)
    ] * 2
    expected = [
        (page_id, url, SINGLE_PAGE_CASES[html], False) for page_id, url, html in pages
    ]
    assert_rows(extract_main_text(table(spark, pages, PAGES)), expected)


def test_template_removes_boilerplate_without_semantic_markup(spark):
    rng = random.Random(13)
    legal_text = generate_prose(rng, 400)
    shared_paragraph = generate_prose(rng, 12)
    pages = []
    expected = []
    for page_id in range(30):
        # One article is much shorter than its page's teaser, and a third of the articles share a paragraph.
        paragraphs = (
            [generate_prose(rng, 50) for _ in range(rng.randint(1, 4))]
            if page_id != 7
            else ["Short."]
        )
        paragraphs += [shared_paragraph] * (page_id % 3 == 0)
        title = generate_prose(rng, 3)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = (
            f"<div class=a><h1>The Daily Site</h1></div><div class=b>{generate_prose(rng, 20)}</div>"
            f"<div class=c id=post-{page_id}><h2>{title}</h2>{body}<p>Tell your friends about us!</p></div>"
            f"<div class=d><p>{legal_text}</p></div>"
        )
        pages.append(
            (
                page_id,
                f"{rng.choice(['http://Site', 'https://me@site'])}.example:80/{page_id}",
                html,
            )
        )
        expected.append((page_id, "\n\n".join([title, *paragraphs]), True))
    pages.append(
        (
            30,
            "https://other.example/",
            "<div class=c><p>Tell your friends about us!</p></div>",
        )
    )
    expected.append((30, "Tell your friends about us!", False))
    assert_rows(extract_main_text(table(spark, pages, PAGES)).drop("url"), expected)


def test_article_is_preserved_when_duplicated_on_every_page_of_host(spark):
    html = "<div class=x>teaser {}</div><article><h1>Title</h1><p>The only story here.</p></article>"
    pages = [(n, f"https://copies.example/{n}", html.format(n)) for n in range(6)]
    assert_rows(
        extract_main_text(table(spark, pages, PAGES)).select("text"),
        [("Title\n\nThe only story here.",)] * 6,
    )


def test_classes_must_be_ordered_and_nested():
    class_by_token = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20}

    def find_invalid_classes(*tokens: int) -> list[int]:
        return [
            class_id
            for class_id, order in hash_class_orders(
                list(tokens), class_by_token
            ).items()
            if order is None
        ]

    assert find_invalid_classes(1, 4, 9, 5, 4, 5, 2, 9, 3) == []
    assert find_invalid_classes(1, 4, 2, 5, 3) == [20]
    assert find_invalid_classes(1, 2, 3, 4, 5, 5, 4) == [20]
    assert hash_class_orders([1, 2, 3], class_by_token) != hash_class_orders(
        [1, 3, 2], class_by_token
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / p div li a svg script article !-- -- = \" ' id=ad &# 1 x".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_produces_balanced_tokens(fragments):
    page = tokenize_page("".join(fragments))
    assert len(page.tokens) == len(page.blocks) + 2 * (len(page.elements) - 1)
    assert all(
        element.start <= element.end <= len(page.blocks) for element in page.elements
    )
