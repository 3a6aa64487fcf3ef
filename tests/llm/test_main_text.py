import html
import random
import re
import time
from collections import Counter

import pytest

from lakelayers.llm.main_text import extract_main_text, extract_page_text
from lakelayers.llm.queries import page_main_texts
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import to_multiset

# All pages in this file, including their notices and comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose slowly, then all at once, and by evening the lower town stood in a foot of brown water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although two bridges, a school and the old mill remain closed."
THIRD_PARAGRAPH = "Repairs, which may take until spring, are to begin as soon as the ground has dried out."
COMMENT_TEXT = "Well, I, for one, think that this is, frankly, overblown, and, besides, it rains every year, does it not?"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, with commas, number {n} of many</a></li>'
    for n in range(12)
)
ARTICLE = ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH]

PAGES = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Flood</h1>{BODY}</article>"
    f"<aside><p>{COMMENT_TEXT}</p></aside></main><footer><p>{COMMENT_TEXT}</p></footer>",
    "class names": f'<div id="topMenu">Home</div><div class="cookie-notice"><p>{COMMENT_TEXT}</p></div><div class="post">'
    f'<h1>Flood</h1>{BODY}</div><div class="sidebar"><p>{COMMENT_TEXT}</p></div>',
    "no hints at all": f"<div><ul>{LINKS}</ul></div><div><h1>Flood</h1>{BODY}</div><div>Imprint</div>",
    "longer comments": f'<div><h1>Flood</h1>{BODY}</div><div id="comments">{f"<article><p>{COMMENT_TEXT}" * 9}</div>',
    "comments inside": f'<article><h1>Flood</h1>{BODY}<div class="comment-list"><p>{COMMENT_TEXT}</p></div></article>',
    "clutter inside": f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class="ad">Buy!</span></p><div class="ad-slot">Buy, now.'
    f"</div><script>w('<p>no</p>')</script><p>{SECOND_PARAGRAPH}</p><form><label>Your mail, please.</label><input></form>"
    f'<p hidden>Unseen.</p><p style="display: none">Unseen.</p><!-- <p>no</p> --><p>{THIRD_PARAGRAPH}</p><ul>{LINKS}</ul>',
    "split over siblings": f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div><ul>{LINKS}</ul></div>"
    f"<div><p>{THIRD_PARAGRAPH}</p></div></div>",
    "sections": f"<article><header><h1>Flood</h1><p>By us</p></header><section><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></section>"
    f"<section><div><p>{THIRD_PARAGRAPH}</p></div></section></article>",
    "table layout": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Flood</h1>{BODY}<tr><td>Imprint</table>",
    "line breaks": f"<div><h1>Flood</h1>{FIRST_PARAGRAPH.replace(' then ', '<br>then ')}<br> <br>{SECOND_PARAGRAPH}<br/><br/>{THIRD_PARAGRAPH}</div>",
    "one big form": f'<body class="has-sidebar"><form><nav>{LINKS}</nav><div><h1>Flood</h1>{BODY}</div></form></body>',
    "misleading names": f'<h1>Flood</h1><div class="with-sidebar"><div class="story social">{BODY}</div>'
    f'<div class="post-comments">{f"<p>{COMMENT_TEXT}" * 2}</div></div>',
    "header by name": f'<article><div class="entry-header"><h1>Flood</h1>By us</div><div>{BODY}</div></article>'
    f'<article class="comment">{f"<p>{COMMENT_TEXT}" * 5}</article>',
    "deep in its post": f'<div class="post"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div><div><p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</div></div>'
    '<p><a href="/1">Back</a> | <a href="/2">Home</a> | <a href="/3">Next</a></p></div>',
    "unclosed tags": f"<title>Site</title></b></div><div><h1>Flood<p><b>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p><i>{THIRD_PARAGRAPH}",
    "wrapped paragraphs": "<div><h1>Flood</h1>"
    + "".join(f"<div><p>{text}</p></div>" for text in ARTICLE[1:]),
    "headline far above": f"<div><h1>Flood</h1><div><div>{BODY}</div><div><ul>{LINKS}</ul></div></div></div>",
    "unclosed header": f"<header><ul>{LINKS}</ul><article><h1>Flood</h1>{BODY}</article><footer>Imprint</footer>",
    "unclosed menu": f"<nav><ul>{LINKS}</ul><article><h2>Flood</h2>{BODY}</article><footer>Imprint</footer>",
    "teaser in a menu": f"<nav><article>{f'<p>{COMMENT_TEXT}' * 5}</article></nav><div><h1>Flood</h1>{BODY}</div>",
    "one big form without a headline": f"<form><ul>{LINKS}</ul><div><h2>Flood</h2>{BODY}</div></form>",
    "frame named after its sidebar": f'<div class="layout sidebar-right"><div><h2>Flood</h2>{BODY}</div>'
    f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div></div>',
    "in a widget, with longer comments": f'<div class="widget"><article><h1>Flood</h1>{BODY}</article></div>'
    f'<div id="comments">{f"<p>{COMMENT_TEXT}" * 9}</div>',
    "comments as inner articles": f"<article><h1>Flood</h1>{BODY}<section><h2>Comments (2)</h2>"
    f"<article><p>{COMMENT_TEXT}</article><article>{f'<p>{COMMENT_TEXT}' * 5}</article></section></article>",
    "comments as further articles": f"<main><article><h1>Flood</h1>{BODY}</article>"
    f"<section><article>{f'<p>{COMMENT_TEXT}' * 5}</article></section></main>",
    "comments under their heading": f"<div><h1>Flood</h1>{BODY}</div>"
    f"<div><h3>3 Comments</h3>{f'<div><p>{COMMENT_TEXT}</div>' * 3}</div>",
    "teasers": f"<main><article><h1>Flood</h1>{BODY}</article>{f'<article><h2>Rain</h2><p>{COMMENT_TEXT}</article>' * 3}",
    "column of prose": f"<table><tr><td><h1>Flood</h1>{BODY}<td>{THIRD_PARAGRAPH}</table>",
    "split over rows": f'<h1>Flood</h1><div><div class="text"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>Photo</div></div>'
    f'<div><div class="text"><p>{THIRD_PARAGRAPH}</div><div>Photo</div></div>',
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(PAGES[layout]).split("\n") == ARTICLE


def test_keeps_short_blocks_within_article():
    page = (
        f"<div><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>No.</p><ul><li>one<li>two <a href='/'>link</a> here</ul>"
        f"<blockquote><p>Said</p></blockquote><table><tr><td>3<td>4</table><pre>a\n  b</pre><p>{SECOND_PARAGRAPH}</p></div>"
    )
    assert (
        extract_page_text(page)
        == f"{FIRST_PARAGRAPH}\nNext\nNo.\none\ntwo link here\nSaid\n3\n4\na b\n{SECOND_PARAGRAPH}"
    )


def test_keeps_short_trailing_container_with_same_class():
    page = f'<div class="part">{BODY * 3}</div><div class="advert">{COMMENT_TEXT}</div><div class="part">The end.</div>'
    assert extract_page_text(page).split("\n") == [*ARTICLE[1:] * 3, "The end."]


def test_keeps_short_sentence_when_paragraphs_are_plain_divs():
    assert (
        extract_page_text(
            f"<div>{FIRST_PARAGRAPH * 5}</div><div>The end.</div><div>Imprint</div>"
        )
        == f"{FIRST_PARAGRAPH * 5}\nThe end."
    )


def test_removes_only_ads_from_within_a_sentence():
    page = (
        '<p>Read <a class="related" href="/">this</a> and<span class="ad">Buy!</span> <i class="side-note">that</i>, '
        'please. <a class="share" href="/">Share</a></p>'
    )
    assert extract_page_text(page) == "Read this and that, please."


def test_ignores_section_id_derived_from_heading():
    headings = ["Side effects", "Related work", "Related stories", "Newsletter"]
    sections = "".join(
        f"<section id={h.lower().replace(' ', '-')}><h2>{h}</h2><p>{THIRD_PARAGRAPH}</section>"
        for h in headings
    )
    actual = extract_page_text(f"<article><h1>Flood</h1>{BODY}{sections}</article>")
    assert actual.split("\n") == [
        *ARTICLE,
        "Side effects",
        THIRD_PARAGRAPH,
        "Related work",
        THIRD_PARAGRAPH,
    ]


def test_keeps_content_split_across_nested_articles():
    entries = "".join(f"<article><p>{text}</p></article>" for text in ARTICLE[1:])
    assert (
        extract_page_text(f"<article><h1>Flood</h1>{entries}</article>").split("\n")
        == ARTICLE
    )
    nested_body = f'<article class="story-body"><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></article>'
    assert (
        extract_page_text(
            f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{nested_body}</article>"
        ).split("\n")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1><p>{COMMENT_TEXT}</p></header><nav>{LINKS}</nav><footer>{BODY}</footer>",
        f'<div class="cookie-notice"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div>',
        f'<nav>{LINKS}</nav><div id="comments"><article>{BODY}</article></div>',
        f"<form><p>{COMMENT_TEXT}</p><input></form>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_page_text(page) == ""


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p>\n Fish &amp; chips&#44; caf&eacute;&#x21;\t &amp;lt; un<b>bro</b>ken  1 < 2 </p>"
    assert extract_page_text(page) == "Fish & chips, café! &lt; unbroken 1 < 2"


def test_fuzzed_markup_does_not_raise():
    fragments = "<p> </p> <div> </div> <a href=x> </a> <li> <td> <h1> </h2> <header> <article> <svg> <br> <body>".split(
        " "
    )
    fragments += [
        "<",
        ">",
        "<!",
        "<![",
        "<![x[",
        "<!--",
        "<?",
        "&#",
        "&#99999999999;",
        "&#xD800;",
        "word, ",
        "<x-y>",
        "\0",
    ]
    rng = random.Random(0)
    for _ in range(3_000):
        extract_page_text("".join(rng.choices(fragments, k=25))).encode()
    assert extract_page_text(f"<p>a &#{'9' * 5_000}; b</p>") == "a � b"


@pytest.mark.parametrize(
    "unfinished",
    ["<a ", "<!--x", "</p ", "<?", "<![", "<p a='b' ", "<script>", "<title>"],
)
def test_drops_unterminated_markup_within_time_limit(unfinished):
    start_time = time.process_time()
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH}</p>{unfinished * 100_000}")
        == FIRST_PARAGRAPH
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "markup",
    [
        "<title>a <b c</title>",
        "<textarea><!-- </textarea>",
        "<SCRIPT>if (a<b) w('</scripts>')</Script >",
        "<img alt='a > b' src=/x/y.png>",
        '<img alt="never closed>',
        "<!--><!-- a > b --!>",
        "<svg/>",
        "<span CLASS = ad class=story>Buy</span>",
    ],
)
def test_detects_end_of_edge_case_markup(markup):
    assert extract_page_text(f"{markup}<p>{FIRST_PARAGRAPH}</p>") == FIRST_PARAGRAPH


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, "plain"),
        (None, "plain"),
    ]
    pages += [
        (5, "<div>" * 30_000 + FIRST_PARAGRAPH),
        (6, f"<p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    expected = [(1, ""), (2, ""), (3, ""), (None, "plain"), (None, "plain")]
    expected += [(5, FIRST_PARAGRAPH), (6, "\n".join([FIRST_PARAGRAPH] * 20_000))]
    assert to_multiset(
        extract_main_text(make_documents_df(spark, pages, "id int, html string")),
        "id",
        "text",
    ) == Counter(expected)


def test_handles_empty_input_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        make_documents_df(spark, [("old", BODY)], "text string, html string")
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
    assert_input_columns_preserved(extract_main_text(pages_df))
    assert extract_main_text(pages_df).first().text.startswith(FIRST_PARAGRAPH)


def test_query_returns_article_element_text_for_sample_pages(spark, sample):
    expected = Counter()
    for page in read_sample_table(sample, "pages"):
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(page_main_texts(spark, sample)) == expected
