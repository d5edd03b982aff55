import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_replace

from hammerlot.llm import queries
from hammerlot.llm.extraction import find_max_subarray, extract_main_text, fit_weights
from hammerlot.llm.markup import parse_html
from tests.llm.support import table
from tests.support import collect_sorted_rows

SENTENCE = (
    "The harbour was quiet when the first boats came back from the night out at sea."
)
MENU_HTML = "<ul>" + '<li><a href="/?a>b">Some section</a></li>' * 6 + "</ul>"
BODY_HTML = f"<p>{SENTENCE} {SENTENCE}</p><p><a href=x>Fish</a> &amp; <b>ch</b>ips,\n caf&eacute;.</p>"
EXPECTED_TEXT = f"Home again {SENTENCE} {SENTENCE} Fish & chips, café. End."
ARTICLE_HTML = f"<h1>Home again</h1>{BODY_HTML}<p>End.</p>"
COMMENTS_HTML = f"<div><span>Kim</span><p>{SENTENCE * 2}</p></div>" * 3

LAYOUTS = {
    "landmarks": f"""<head><title>Site</title><script>x = "</p><article>";</script></head>
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main><footer>Bye</footer>""",
    "interrupted": f"""<article><header><h1>Home again</h1></header>{BODY_HTML}<!-- <p>old</p> -->
        <div class="ad-slot"><p>{SENTENCE}</p></div><form><label>Mail</label><input></form>
        <p hidden>Secret</p><style>p {{}}</style><p>End.</p><aside>{SENTENCE}</aside></article>""",
    "classes": f"""<div class="cookieNotice"><p>{SENTENCE}</p></div><div id=menu>{MENU_HTML}</div>
        <div class="post has-comments">{ARTICLE_HTML}</div><div class=comment-list>{COMMENTS_HTML}</div>""",
    "nameless": f"""<div>{MENU_HTML}</div><div><div><h1>Home again</h1><div>{BODY_HTML}<p>End.</p></div></div>
        <div>{COMMENTS_HTML}</div></div><div><p>All rights reserved.</p></div>""",
    "table": f"<TABLE><TR><TD>{MENU_HTML}<TD>{ARTICLE_HTML}<TR><TD><A HREF=/>Top</A> | 2024</TABLE>",
    "framed": f'<form><div class="left-sidebar"><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>',
    "teasers": f"<div>{ARTICLE_HTML}</div><div><article><h3>Next</h3><p>More soon</p></article></div>",
    "truncated": f"""<nav>{MENU_HTML}</nav></div><article><h1>Home again</h1>{BODY_HTML}
        <p><i>End.<br><a href='""",
}


def pages(spark, html_pages):
    return table(
        spark,
        "page_id long, html string, text long",
        [(*p, 0) for p in enumerate(html_pages)],
    )


def extract_texts(pages_df, weights):
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, weights), "page_id", "text"
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9)))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = (sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1))
    assert sum(scores[start:end]) == max(sums)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> </li> <b> </b> <div> </div> <br> </br> w".split()
        )
    )
)
def test_parse_html_preserves_text_for_any_tag_order(tokens):
    assert "".join(
        text or "" for _, text in parse_html("".join(tokens))[1]
    ) == "w" * tokens.count("w")


@pytest.mark.parametrize(
    "labelled", [[], list(LAYOUTS.values()) * 20], ids=["assumed", "learned"]
)
def test_extracts_same_article_from_every_layout(spark, labelled):
    actual = extract_texts(
        pages(spark, LAYOUTS.values()), fit_weights(pages(spark, labelled))
    )
    assert dict(zip(LAYOUTS, actual, strict=True)) == dict.fromkeys(
        LAYOUTS, EXPECTED_TEXT
    )


def test_extracts_sample_articles_with_or_without_semantic_tags(spark, sample_dir):
    sample_df = queries.read_corpus_table(spark, sample_dir, "pages")
    articles = (
        re.search("<article>.*</article>", p[2], re.S)[0]
        for p in collect_sorted_rows(sample_df)
    )
    expected = [" ".join(unescape(re.sub("<[^>]*>", " ", a)).split()) for a in articles]
    actual = collect_sorted_rows(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert [row[1:] for row in actual] == [(text, len(text)) for text in expected]

    non_semantic_html = regexp_replace(
        "html", r'(?<=<|</)(article|nav|footer|div class="ad")', "div"
    )
    actual = extract_texts(
        sample_df.withColumn("html", non_semantic_html),
        fit_weights(sample_df.filter("page_id < 50")),
    )
    assert (
        sum(a == b for a, b in zip(actual[50:], expected[50:], strict=True))
        >= 0.98 * 200
    )


def test_training_labels_determine_whether_second_section_is_extracted(spark):
    html = f"<div><h1>Title</h1><p>{SENTENCE * 3}</p></div><div><div><p>{SENTENCE}</p></div></div>"
    pages_df = pages(spark, [html] * 50)
    first_section = f"Title {SENTENCE * 3}"
    for label in (first_section, f"{first_section} {SENTENCE}"):
        assert set(extract_texts(pages_df, fit_weights(pages_df, lit(label)))) == {
            label
        }


def test_extraction_handles_edge_case_html(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><article></article>": "",
        "plain 1 < 2 &amp;lt; text": "plain 1 < 2 &lt; text",
        "<script>never closed": "",
        "<div>" * 30_000 + "deep": "deep",
        "<b>" * 30_000 + "<p>x" + "</b>" * 30_000: "x",
        '<a href="' * 30_000: "",
        "<article>" + "<p>word" * 50_000: " ".join(["word"] * 50_000),
    }
    pages_df = pages(spark, cases)
    assert extract_texts(pages_df, fit_weights(pages_df)) == list(cases.values())
