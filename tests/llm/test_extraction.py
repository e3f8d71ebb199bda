import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedstats.llm.extraction import extract_main_text
from feedstats.llm.jobs import page_texts
from feedstats.llm.outline import parse_outline
from feedstats.llm.wrapper import extract_articles
from tests.checks import assert_rows_equal
from tests.llm.corpus import (
    pages,
    generate_text,
    collect_results,
    read_sample_rows,
    sort_by_repr,
)

# Synthetic layouts. Only the last has semantic tag and class names; the others rely on cross-page comparison.
LAYOUTS = {
    "bare divs": (
        "<div>{menu}</div>{sometimes}<div><h1>{title}</h1><div>{notice}</div>{paragraphs}<div>{advert}</div></div>"
        "<div><p>{legal}</p></div>"
    ),
    "table": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td><p>{advert}<p>{legal}</table>"
        "<center>{notice}</center>"
    ),
    "coded names": (
        '<div class="q7"><h1>{notice}</h1></div><div class="zx"><h1>{title}</h1><div class="k-{n}">{paragraphs}'
        '<p class="w">{notice}</p><ul>{teasers}</ul></div></div><div class="yy"><p>{legal}</p></div>'
    ),
    "long threads": (
        '<div class="a"><h1>{title}</h1>{paragraphs}<p>{notice}</p></div><ol class="b">{posts}</ol>'
        '<div class="c"><p>{remark}</p></div><div class="d"><p>{remark}</p><p>{remark}</p></div>'
    ),
    "thread within": "<div><h1>{title}</h1>{paragraphs}<div><h2>{notice}</h2>{boxes}</div></div><p>{legal}</p>",
    "semantic": (
        '<header><h1>{notice}</h1><nav>{menu}</nav></header><div class="with-sidebar"><main><article><header>'
        "<h1>{title}</h1></header>{paragraphs}<aside>{remark}</aside><form><label>{remark}</label></form></article>"
        '<section id="comments"><article><p>{rant}</p></article></section></main><div class="sideBar widget">{remark}'
        '</div></div><div class="cookie-notice">{remark}</div><footer>{legal}</footer>'
    ),
}


def make_page_and_article(
    layout: str, n: int, extra_paragraphs: int = 0, extra_comments: int = 0
) -> tuple[str, str]:
    blocks = [
        generate_text((layout, n, i), 30 if i else 6)
        for i in range(2 + n % 5 + extra_paragraphs)
    ]
    page = LAYOUTS[layout].format(
        n=n,
        title=blocks[0],
        paragraphs="".join(f"<p>{block}</p>" for block in blocks[1:]),
        menu="".join(
            f'<a href="/{n}">{word}</a> '
            for word in generate_text(("menu", n), 8).split()
        ),
        teasers=f'<li><a href="/">{generate_text(("teaser", n), 9)}</a>',
        posts="".join(
            f"<li><p>{generate_text(('post', n, i), 40)}</p>" for i in range(5)
        ),
        boxes="".join(
            f"<div><p>{generate_text(('box', n, i), 25)}</p></div>"
            for i in range(n % 4 + extra_comments)
        ),
        sometimes=f"<div>{generate_text('offer', 9)}</div>" * (n % 3 == 0),
        notice=generate_text("notice", 12),
        advert=generate_text(("advert", n % 3), 15),
        legal=generate_text("legal", 200),
        remark=generate_text(("remark", n), 10),
        rant=generate_text(("rant", n), 300),
    )
    return (
        f"<html><head><title>{blocks[0]}</title></head><body>{page}</body></html>",
        "\n".join(blocks),
    )


def extract_from_html(*markup: str) -> list[str]:
    return extract_articles([parse_outline(page) for page in markup])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_pages_of_same_host(layout):
    markup, expected = zip(*(make_page_and_article(layout, n) for n in range(12)))
    assert extract_from_html(*markup) == list(expected)


@pytest.mark.parametrize(("paragraphs", "boxes"), [(60, 0), (70, 0), (0, 70), (70, 70)])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_distinguishes_long_articles_and_comment_threads_from_template(
    layout, paragraphs, boxes
):
    markup, expected = zip(
        *(make_page_and_article(layout, n, paragraphs, boxes) for n in range(12))
    )
    assert extract_from_html(*markup) == list(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_handles_one_long_page_among_short_pages(layout):
    cases = [make_page_and_article(layout, n) for n in range(12)] + [
        make_page_and_article(layout, 12, 70, 70)
    ]
    markup, expected = zip(*cases)
    assert extract_from_html(*markup) == list(expected)


@pytest.mark.parametrize("depth", [100, 1_500])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_unclosed_outer_divs_do_not_affect_extraction(layout, depth):
    markup, expected = zip(*(make_page_and_article(layout, n) for n in range(12)))
    assert extract_from_html(*("<div>" * depth + page for page in markup)) == list(
        expected
    )


def test_excludes_hidden_and_non_content_elements_at_any_depth():
    nested_svg = "<svg>" * 150 + "</svg>" * 149 + "drawn</svg>"
    assert extract_from_html(
        "<div>" * 150 + f"<p>a</p><p hidden>b</p><nav>c</nav><p>d{nested_svg}</p>"
    ) == ["a\nd"]


def test_single_page_requires_semantic_markup_or_isolated_article():
    cases = {layout: make_page_and_article(layout, 1) for layout in LAYOUTS}
    extracted_layouts = [
        layout
        for layout, (page, article) in cases.items()
        if extract_from_html(page) == [article]
    ]
    assert extracted_layouts == ["table", "semantic"]


def test_handles_multiple_layouts_per_host():
    markup, expected = zip(
        *(make_page_and_article(layout, n) for n in range(8) for layout in LAYOUTS)
    )
    assert extract_from_html(*markup) == list(expected)


def test_keeps_repeated_headings_within_article_and_drops_boilerplate():
    layout = '<div class="has-comments"><h1>{}</h1><p>{}<h2>Results</h2><div><p>Buy now</div><p>{}<h2>End</h2></div>'
    texts = [[generate_text((n, i), 20) for i in range(3)] for n in range(9)]
    markup = [
        layout.format(*blocks) + f"<footer>{generate_text('legal', 300)}</footer>"
        for blocks in texts
    ]
    assert extract_from_html(*markup) == [
        "{}\n{}\nResults\n{}".format(*blocks) for blocks in texts
    ]


def test_extracts_article_duplicated_on_every_page():
    markup = [
        f"<div>{generate_text(n, 5)}</div><article><h1>Title</h1><p>{generate_text('body', 50)}</p></article>"
        for n in range(9)
    ]
    assert set(extract_from_html(*markup)) == {f"Title\n{generate_text('body', 50)}"}


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just  text", "just text"),
        (
            "<p> a\n\tb&amp;c &lt;i&gt; &#233;&#x1F600;&nbsp;&copy </p>",
            "a b&c <i> é\U0001f600 ©",
        ),
        (
            "<p>in<b>line</b> <a href=x>link</a><p><i>open<br>line",
            "inline link\nopen\nline",
        ),
        (
            '<script>var t="</p>x";</script><style>p{}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        (
            "<article>a<p>b</p>c<ul><li>d<li>e</ul><table><tr><td>f<td>g</table></article>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<article><p>a</div></span><p hidden>b<p>c<button>d</button><svg><g/><text>e</text></svg>f",
            "a\ncf",
        ),
        ("<nav><a href=x>menu</a></nav><footer>end</footer>", ""),
        (
            '<![if x]><p title="a>b" hidden-x>1 < 2<svg/> <?pi?>&#'
            + "9" * 5_000
            + ";<p cla",
            "1 < 2 \ufffd",
        ),
        ("<p>a" + "<a <!--" * 50_000, "a"),
        ("<form><div><h1>a</h1><p>b</p></div></form>", "a\nb"),
        ("<div>" * 5_000 + "deep" + "</div>" * 5_000, "deep"),
        ("<div>a</div><p>b</p>" * 5_000, "\n".join("ab" * 5_000)),
    ],
    ids=lambda value: value[:20],
)
def test_handles_block_elements_entities_and_malformed_html(markup, text):
    assert extract_from_html(markup) == [text]


_TAGS = "p div article header h1 li td tr table a svg nav".split()
_HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")),
    "a",
    "b ",
    "<",
    "<!",
    "<![",
    "&#",
    "&#xD800;",
]


@given(st.lists(st.lists(st.sampled_from(_HTML_FRAGMENTS)).map("".join), max_size=4))
@settings(deadline=None, max_examples=300)
def test_returns_one_result_per_page_for_arbitrary_markup(markup):
    assert len(extract_from_html(*markup)) == len(markup)


def test_splits_large_host_and_handles_edge_case_rows(spark):
    cases = [
        (n, f"http://Big.example/{n}", *make_page_and_article("bare divs", n))
        for n in range(300)
    ]
    cases += [
        (n, f"http://small.example/{n}", *make_page_and_article("table", n))
        for n in range(300, 309)
    ]
    cases += [cases[-1]] * 5 + [
        (None, None, None, ""),
        (400, "", "", ""),
        (None, "no url", "<p>text", "text"),
    ]
    cases += [
        (
            401,
            "http://long.example/",
            f"<p>{generate_text('long', 100_000)}",
            generate_text("long", 100_000),
        )
    ]
    rows = collect_results(
        extract_main_text(pages(spark, [case[:3] for case in cases]), cohort_size=32)
    )
    actual = [(row["page_id"], row["url"], row["text"], row["n_chars"]) for row in rows]
    assert sort_by_repr(actual) == sort_by_repr(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_empty_input(spark):
    assert collect_results(extract_main_text(pages(spark, []))) == []


def test_job_extracts_article_element_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir), expected)
