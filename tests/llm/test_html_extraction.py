"""Tests for wrapper inference and article extraction. All test pages are synthetic."""

import html
import re
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st

from certfleet.llm import queries
from certfleet.llm.corpus import read_table
from certfleet.llm.html_extraction import extract_main_text, infer_wrappers
from certfleet.llm.html_tokens import CLOSE, TEXT, Tokenizer
from certfleet.llm.wrappers import Pattern, from_json, pattern_of, to_json
from tests.llm.support import (
    collect_by_id,
    random_words,
    text,
    with_conflicting_columns,
)

MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
LAYOUTS = {
    "semantic": """
        <header><h1>Site</h1></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1><p>By {word}</p></header>{body}
        <div class=share>{noise}</div></article>
        <section id=comments><article><p>{long_noise}</p></article></section></main>
        <aside><p>{noise}</aside>
    """,
    "named": """
        <form><div class='page has-sidebar'><div id=cookieBanner>{noise}</div>
        <div class=post-{page}><h1 class=title>{title}</h1>
        <div class=entry-content>{body}<div class=ad>{noise}</div></div></div>
        <div class=sidebar><p>{long_noise}</div></div></form>
    """,
    "nameless": """
        <div class=x1>{menu}</div><div class=x2><p>{notice}</div>
        <div class=x3><h1>{title}</h1>{body}<p>Sign up for more.</p>
        <div class=x4>{comments}</div></div><div class=x7>{noise}</div>
    """,
    "tables": """
        <table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>All rights reserved</table>
    """,
    "anonymous": """
        <div><div>{menu}</div><div><p>{notice}</div><div><h1>{title}</h1>{body}</div>
        <div><p>{long_noise}</div><div>{noise}</div></div>
    """,
    "boxes": """
        <form><div class=w><h2 class=box-header>{title}</h2>{boxes}</div>
        <div class=v>{menu}{noise}</div></form>
    """,
    "breaks": "<div>{menu}</div><div id=t><h1>{title}</h1>{lines}</div><div id=z>{noise}</div>",
    "sections": "<div>{menu}</div><div class=b><h1>{title}</h1>{sections}</div><div>{noise}</div>",
}
FRAGMENTS = "x <p>x <h2>x</h2> <pre>x</pre> <div> </div> <ul> <li>x </ul> <br>".split()


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def induce_wrapper(*sources: str) -> Pattern:
    return reduce(
        Pattern.absorb,
        (pattern_of(Tokenizer().read(source).tokens) for source in sources),
    )


def render_page(layout: str, page_id: int) -> tuple[str, str]:
    """Render a page in the given layout and return its HTML and expected article text."""
    title, *paragraphs = [
        text(random_words(100 * page_id + i, 30 if i else 4))
        for i in range(2 + page_id % 4)
    ]
    comment_template = "<div class=x5><div class=x6>{}</div><p>{}</p></div>"
    source = layout.format(
        page=page_id,
        menu=MENU,
        title=title,
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>",
        lines="<br><br>".join(paragraphs),
        sections="".join(
            f"<section><p>{paragraph}</section>" for paragraph in paragraphs
        ),
        boxes="".join(
            f"<div><p>{paragraph}</div><div>{MENU}</div>" for paragraph in paragraphs
        ),
        word=random_words(page_id, 1)[0],
        noise=text(random_words(-page_id - 9000, 12)),
        long_noise=text(random_words(-page_id - 8000, 300)),
        notice=text(random_words(7777, 200)),
        comments="".join(
            comment_template.format(i, text(random_words(page_id * 31 + i + 5000, 25)))
            for i in range(6)
        ),
    )
    return source, "\n".join([title, *paragraphs])


def test_mismatches_become_optional_parts_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>a</h1><ul><li>b</ul><dl><dt>c<dd>d</dl>",
        "<h1>a</h1><p>e</p><ul><li>f<li>g</ul><dl><dt>c<dd>d<dt>h<dd>i</dl>",
    )
    assert from_json(to_json(wrapper)).expression() == (
        "<body><h1>#text</>(<p>#text</>)?<ul>(<li>#text</>)+</>"
        "<dl>((<dt>#text</>)?(<dd>#text</>)?)+</></>"
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14), min_size=1, max_size=4)
)
def test_wrapper_matches_all_training_pages(fragment_lists):
    sources = ["".join(fragments) for fragments in fragment_lists]
    expression = induce_wrapper(*sources).expression()
    for source in sources:
        tokens = Tokenizer().read(source).tokens
        serialized_tokens = (
            {TEXT: TEXT, CLOSE: "</>"}.get(token, f"<{token}>") for token in tokens
        )
        assert re.fullmatch(expression, f"<body>{''.join(serialized_tokens)}</>")


def test_extracts_articles_from_all_layouts(cramped_spark):
    rows, expected = [], {}
    for host, layout in LAYOUTS.items():
        for _ in range(6):
            source, expected[len(rows)] = render_page(layout, len(rows))
            rows.append((len(rows), f"https://{host}.test/{len(rows)}", source))
    extracted = collect_by_id(extract_main_text(pages(cramped_spark, rows)), "page_id")
    assert {key: row.text for key, row in extracted.items()} == expected


def test_wrappers_are_partition_independent_and_apply_to_new_pages(spark):
    rows = [
        (page_id, "http://a.test/", render_page(LAYOUTS["nameless"], page_id)[0])
        for page_id in range(12)
    ]
    wrappers = infer_wrappers(pages(spark, rows))
    assert (
        infer_wrappers(pages(spark, rows[::-1]).coalesce(1)).collect()
        == wrappers.collect()
    )
    known_host_html, known_host_text = render_page(LAYOUTS["nameless"], 50)
    new_host_html, new_host_text = render_page(LAYOUTS["named"], 51)
    new_pages = pages(
        spark,
        [(1, "http://A.test/x", known_host_html), (2, "http://b.test/", new_host_html)],
    )
    actual = [
        row.text for row in sorted(extract_main_text(new_pages, wrappers).collect())
    ]
    assert actual == [known_host_text, new_host_text]


def test_text_shared_by_few_pages_of_large_host_is_not_boilerplate(spark):
    rows, expected = [], {}
    for page_id in range(200):
        article_id = page_id // 4 if page_id < 8 else page_id
        title, body, extra = (
            text(random_words(3 * article_id + i, 20)) for i in range(3)
        )
        layout = "<article><h1>{}</h1><p>{}</p>{}<p class=plea>Sign up for more.</p></article>"
        if article_id == 0:
            source = layout.format(title, body, f"<blockquote>{extra}</blockquote>")
        elif article_id == 1:
            source = f"<h1>{title}</h1><div class=essay><p>{body}<p>{extra}</div>"
        elif page_id < 12:
            extra = "Installation"
            source = layout.format(title, body, f"<h2 id=installation>{extra}</h2>")
        elif page_id < 100:
            source = layout.format(title, body, f"<p>{extra}</p>")
        else:
            source = f"<h1>{title}</h1><div class=report><p>{body}<p>{extra}</div>"
        rows.append((page_id, f"http://a.test/{page_id}", source))
        expected[page_id] = "\n".join([title, body, extra])
    extracted = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert {key: row.text for key, row in extracted.items()} == expected


def test_retains_template_for_each_host_theme(cramped_spark):
    def render_themed_page(page_id: int, theme: int) -> tuple[str, str]:
        layout = LAYOUTS["nameless" if theme % 2 else "anonymous"]
        return render_page(f"<div class=theme{theme}>{layout}</div>", page_id)

    cases = [
        ("http://a.test/", *render_themed_page(page_id, page_id // 4))
        for page_id in range(4 * 130)
    ]
    cases += [
        ("http://b.test/", *render_page(LAYOUTS["nameless"], page_id))
        for page_id in range(6)
    ]
    num_training_pages = len(cases)
    cases += [
        ("http://a.test/", *render_themed_page(1000 + theme, theme))
        for theme in range(130)
    ]
    cases += [
        (f"http://{host}.test/", *render_page(LAYOUTS["named"], 7)) for host in "ac"
    ]
    rows = [(page_id, url, source) for page_id, (url, source, _) in enumerate(cases)]
    wrappers = infer_wrappers(pages(cramped_spark, rows[:num_training_pages]))
    extracted = sorted(
        extract_main_text(pages(cramped_spark, rows), wrappers).collect()
    )
    assert [row.text for row in extracted] == [article for *_, article in cases]


def test_finds_matching_pattern_at_any_distance():
    headings = "".join(f"<h2 id=step{step}>x</h2>" for step in range(150))
    wrapper = induce_wrapper(f"<p>x{headings}<p>x")
    assert [part.label for part in wrapper.parts].count("p") == 1
    assert wrapper.find(Pattern("h2.step149"), 0) == 150


def test_extracts_articles_from_sample_pages(spark, data_root):
    def extract_article_text(source: str) -> str:
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    for scale_factor in ("sf0.001", "sf0.1"):
        data_dir = str(data_root / scale_factor)
        expected = {
            row.page_id: extract_article_text(row.html)
            for row in read_table(spark, data_dir, "pages").collect()
        }
        extracted = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
        assert {key: row.text for key, row in extracted.items()} == expected
        assert all(row.n_chars == len(row.text) for row in extracted.values())


def test_handles_edge_cases(spark):
    paragraphs = [text(random_words(i, 20)) for i in range(10_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (f"<nav>{MENU}</nav><footer>bye</footer>", ""),
        (
            "<P title='a>b'>caf&eacute;  &lt;b&gt;\n&#x1F600;<B>bo</B>ld<script>'</p>'</script>!",
            "café <b> 😀bold!",
        ),
        (
            "<p>a<!-- <p>b --><span hidden>c<span>d</span>e</span> <a href=x>link</a> text<svg/>!",
            "a link text!",
        ),
        (f"<p>big &#{'9' * 5000}; <b class='cut off", "big \ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [(i, f"http://{i}.test/", source) for i, (source, _) in enumerate(cases)]
    duplicates = [(None, None, "<nav>menu</nav><p>The same page</p>")] * 5
    df = with_conflicting_columns(
        pages(spark, rows + duplicates), "host", "wrapper", "text", "pages"
    )
    extracted = sorted(
        extract_main_text(df).collect(), key=lambda row: (row.url is None, row.page_id)
    )
    assert [row.text for row in extracted] == [body for _, body in cases] + [
        "The same page"
    ] * 5
    assert extract_main_text(pages(spark, [])).count() == 0
