import re
import time
from collections import Counter
from html import unescape

import pytest

from musterbook.llm import queries
from musterbook.llm.page_pruning import Page
from musterbook.llm.style_tree import extract_main_text
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BODY = generate_text("body", 60)
ASIDE = generate_text("aside", 200)


def extract_single_page_text(html):
    return Page("", html).main_text({}, 0.4)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>a &amp; b&nbsp;&#233;&lt;p&gt;\n\t<b>c</b>d<br>e<p>1 < 2",
            "a & b é<p> cd e\n1 < 2",
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>c --><p title="a>b">x<style>p{}</style>y',
            "xy",
        ),
        (
            "<ul><li>one<li>two</ul>after<table><tr><td>a<td>b</table><hr>end",
            "one\ntwo\nafter\na\nb\nend",
        ),
        (
            "<p>shown<div hidden>a</div><p style='display: none'>b</p><select><option>c</select>",
            "shown",
        ),
        ("<p>an <svg><text>icon</text></svg>inline picture</p>", "an inline picture"),
        ("<p>one<span hidden>a<span>b</span>c</span> two", "one two"),
        (
            "<p>one<b hidden>a</b><a href=/ style='display:none'>b</a> <img hidden>two",
            "one two",
        ),
        (
            "<p>one <span class='ad'>Buy</span><ins id=topAdvert><a href=/>now</a></ins> two",
            "one two",
        ),
        (
            "<pre>x = 1 <span class='comment'># stays</span> <i class='loaded'>too</i></pre>",
            "x = 1 # stays too",
        ),
        ("<p>one <a class='sponsored' href=/>never closed</p><p>two", "one\ntwo"),
        (
            "<p>one <svg/>two <i class='ad'/>three <b hidden />four",
            "one two three four",
        ),
        ("<p>one</p><label>Your name <input value=x></label><p>two", "one\ntwo"),
        (
            f"<article><h1>Title</h1><p>Short.</article><div><p>{ASIDE}</div>",
            "Title\nShort.",
        ),
        (
            f"<div><h1>Title</h1><p>{ASIDE}</div><div>{f'<p>{ASIDE}' * 5}</div>",
            f"Title\n{ASIDE}",
        ),
        (
            "<header><h1>Site</h1></header><nav>Home</nav><footer>Small print</footer>",
            "",
        ),
        (
            f"<div class='has-sidebar'><h1>Title</h1><p>{BODY}<div id='sideBar_ads'>Buy</div></div>",
            f"Title\n{BODY}",
        ),
        (f"<form><div class='menu'>Home</div><p>{BODY}</p></form>", BODY),
        (
            f"<div>Welcome</div><main><article><header><h1><a href='/'>Title</a></h1></header><p>{BODY}</p>"
            "<div><a href='/a'>Next</a> | <a href='/b'>Previous</a></div><form>Sign up</form><p>End.</p></article>"
            f"<section id='comments'><article><p>{ASIDE}</p></article></section></main><aside>{ASIDE}</aside>",
            f"Title\n{BODY}\nEnd.",
        ),
        (
            f"<div><h1>Title</h1><p>{BODY}</p></div><div class='comments'><article><p>{ASIDE}</p></article></div>",
            f"Title\n{BODY}",
        ),
        (
            f"<article class='post tag-social has-comments'><p>{BODY}</p></article><aside>{ASIDE}</aside>",
            BODY,
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


def test_character_references_of_any_length_are_decoded():
    zeros, nines = "0" * 5000, "9" * 5000
    assert (
        extract_single_page_text(
            f"<p>&#{zeros}65; &#{nines}; &#x{zeros}42; &#{zeros}; &#{zeros}67"
        )
        == "A \ufffd B \ufffd C"
    )


@pytest.mark.parametrize(
    "part",
    [
        "<div>",
        "</div>",
        "<a b='",
        "<!--",
        "<script ",
        "<",
        "&#",
        "<p x",
        "<h1>",
        "<p a=\"'",
    ],
)
def test_parses_malformed_html_in_linear_time(part):
    start = time.process_time()
    assert extract_single_page_text("text " + part * 30_000).startswith("text")
    assert time.process_time() - start < 5


@pytest.mark.parametrize("max_broadcast_nodes", [1000, 0])
def test_learns_host_template_without_markup_hints(spark, max_broadcast_nodes):
    notice = generate_text("notice", 80)
    offer = generate_text("offer", 20)
    licence = "Free to copy."

    def make_article_blocks(seed):
        return [*(generate_text((seed, i), 25) for i in range(1 + seed % 3)), licence]

    def make_page_html(seed):
        paragraphs = "".join(f"<p>{block}</p>" for block in make_article_blocks(seed))
        content_html = (
            f"<div id='x{seed}'><h1>{seed}</h1>{paragraphs}<div>{offer}</div></div>"
        )
        return f"<div><p>{notice}</div>{content_html}<div>2025</div>"

    rows = [
        (seed, f"https://Big.example:80/{seed}", make_page_html(seed))
        for seed in range(30)
    ]
    cases = [
        (row, "\n".join([str(row[0]), *make_article_blocks(row[0])])) for row in rows
    ]
    fallback_text = "\n".join(["1", *make_article_blocks(1), offer])
    cases += [
        ((30, "https://other.example/", make_page_html(1)), fallback_text),
        ((None, None, make_page_html(1)), fallback_text),
    ] * 20
    cases += [((31, "https://big.example/", None), ""), ((32, "::", ""), "")]
    cases += [((33, "x", f"<p>{'y' * 10**6}"), "y" * 10**6)]
    pages_df = spark.createDataFrame([row for row, _ in cases], PAGES_SCHEMA).coalesce(
        2
    )
    input_df = with_conflicting_columns(pages_df.selectExpr("*", "1 AS text"))
    actual = extract_main_text(
        input_df, max_broadcast_nodes=max_broadcast_nodes
    ).collect()
    assert Counter((row[:3], row.text) for row in actual) == Counter(cases)
    assert {(row.host, row.page, row.row) for row in actual} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    actual = {
        row.page_id: row.text
        for row in queries.extract_page_texts(spark, sample_dir).collect()
    }
    assert actual == {
        page_id: extract_article_text(html)
        for page_id, html in read_table_rows(sample_dir, "pages", "page_id", "html")
    }
