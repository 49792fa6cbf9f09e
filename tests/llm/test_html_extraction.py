"""Tests for HTML text extraction. All pages and hosts are synthetic, and some markup is deliberately malformed."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.llm import host_repeats, html_extraction, queries
from ledgerstar.llm.algorithms.html_blocks import parse_blocks
from ledgerstar.llm.algorithms.suffix_array import (
    count_repeat_owners,
    build_suffix_array,
)
from ledgerstar.llm.algorithms.words import TokenizedTexts, word_hashes
from ledgerstar.llm.html_extraction import (
    BoilerplateConfig,
    extract_main_text,
    extract_host_texts,
)
from tests.llm.corpus import LONG_TEXT, random_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, connect_duckdb, physical_plan, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_page_texts(*pages: str) -> list[str]:
    return extract_host_texts(
        [parse_blocks(page) for page in pages], BoilerplateConfig()
    )


def article(key) -> list[str]:
    return [random_text(f"{key} {i}", size) for i, size in enumerate([4, 50, 1, 30])]


def unmarked_page(key: int) -> str:
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    title, *paragraphs = article(key)
    return f"""<body><div class=a>{random_text("motto", 9)}</div><div class=b>{random_text(f"advert {key % 3}", 12)}</div>
        <h1>{title}</h1><div class=c><p>{"<p>".join(paragraphs)}</div><div class=d>Contact</div><div>Imprint</div>"""


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    assert build_suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 5))
def test_count_repeat_owners_counts_distinct_pages(pages, length):
    sequences = [page + str(page_id) for page_id, page in enumerate(pages)]
    page_ids = np.array(
        [page_id for page_id, sequence in enumerate(sequences) for _ in sequence]
    )
    expected = [
        max(
            sum(sequence[start : start + length] in other for other in sequences)
            for start in range(pos + 1)[-length:]
        )
        for sequence in sequences
        for pos in range(len(sequence))
    ]
    assert (
        count_repeat_owners(
            np.array(list("".join(sequences).encode())), page_ids, length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp; &#x1F600;\n\t<b>c</b>d<br>e <p> f",
            "a &lt; b \U0001f600 cd e\nf",
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>no -->text',
            "text",
        ),
        (
            "<header>h</header><nav>n</nav><div>body</div><aside>a</aside><form>f</form><footer>f",
            "body",
        ),
        (
            "<p>teaser<article><header><h1>Title</h1>by X</header><ul><li>a<li>b</ul>c</article>",
            "Title\na\nb\nc",
        ),
        (
            '<article>kept</article><div id="comments"><article><h1>no</h1>no</article></div>',
            "kept",
        ),
        (
            '<div class="has-sidebar"><p class="cookieNotice">no<p>yes <span class=ad>no</span>!</div>',
            "yes !",
        ),
        (
            '<form><main><h2 id="comments-on-x">a</h2><p hidden>no<p style="display: none">no</main></form>',
            "a",
        ),
        (
            '<p><a href="/">Home</a> <a href="/x">News</a><p>A <a href="/">link</a> in text',
            "A link in text",
        ),
        ("<b><div>a</b> b</div></div><![x[ y ]]>c <i", "a b\nc"),
        ("<div>" * 5000 + "deep" + "</b>" * 5000, "deep"),
        ("<td>a<br>b<br/> <br>c<td>d", "a b\nc\nd"),
        ("", ""),
    ],
    ids=range(12),
)
def test_extracts_text_from_single_page_markup(page, text):
    assert extract_page_texts(page) == [text]


ARTICLE_HTML = "<h1>Title</h1><p>The story itself.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article><div class="sidebar">no</div></div>',
        f'<form id="page"><nav>no</nav><div>{ARTICLE_HTML}</div></form>',
        f'<form><div class="ad-layout"><article>{ARTICLE_HTML}</article>',
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        f'<article class="sponsored">{ARTICLE_HTML}</article>',
        f"<article><article>{ARTICLE_HTML}</article></article>",
        f"<article>{ARTICLE_HTML}<section><article>{random_text('comment', 30)}</article></section></article>",
        f"<article>{ARTICLE_HTML}</article><article><h2><a href=/next>Next</a></h2>More</article>",
        f'<div>{ARTICLE_HTML}</div><div id="comments"><article>{random_text("comment", 30)}</article></div>',
        f'<div>{ARTICLE_HTML}</div><div class="sidebar"><article>no</article></div>',
        f'<div role="search">no</div>{ARTICLE_HTML}<div itemprop="comment">no</div><div id="disqus_thread" class>no</div>',
        "<article><header><h2>Title</h2>by X</header>The story itself.</article>",
        '<h1>Title</h1><pre>The <span class="code-comment">story</span> itself.</pre>',
    ],
    ids=range(13),
)
def test_extracts_exact_article_despite_misleading_markup(page):
    assert extract_page_texts(page) == ["Title\nThe story itself."]


def test_boilerplate_only_page_yields_empty_text():
    assert extract_page_texts(
        f'<header><h1>Site</h1></header><form>Log in</form><div class="notice">{random_text(1, 40)}'
    ) == [""]


def test_removes_only_boilerplate_inside_article_element():
    quotation = random_text("quotation", 30)
    appeal = random_text("appeal", 8)
    bodies = [article(key) + [quotation] * (key % 3 == 0) for key in range(20)]
    pages = [f"<article><p>{'<p>'.join(body)}<p>{appeal}</article>" for body in bodies]
    assert extract_page_texts(*pages) == ["\n".join(body) for body in bodies]


def test_removes_unmarked_comments_and_sidebars_with_unique_text():
    def make_page(key: int) -> str:
        title, *paragraphs = article(key)
        comments = "".join(
            f"<div><p>{random_text(f'comment {key} {n}', 20)}</div>"
            for n in range(9 if key == 5 else 2)
        )
        return f"""<div class=a><p>{random_text(f"teaser {key}", 10)}</div><div class=b><div class=c>
            <div class=d><h1>{title}</h1></div><p>{"<p>".join(paragraphs)}</div><div class=e>{comments}</div></div>"""

    assert extract_page_texts(make_page(0)) == ["\n".join(article(0))]
    assert extract_page_texts(*map(make_page, range(6))) == [
        "\n".join(article(key)) for key in range(6)
    ]


def test_keeps_article_text_outside_headline_container():
    long = random_text("long", 60)
    short = random_text("short", 5)
    assert extract_page_texts(
        f"<section><h1>T</h1><p>{long}</section><section><p>{short}</section>"
    ) == [f"T\n{long}\n{short}"]
    assert extract_page_texts(
        f"<section><h1>T</h1><p>{long}</section><section><h2>U</h2><p>{short}<ul><li>v</section>"
    ) == [f"T\n{long}\nU\n{short}\nv"]
    parts = [
        (
            f"T{key}",
            random_text(f"lead {key}", 20),
            random_text(f"body {key}", 80 if key else 5),
        )
        for key in range(3)
    ]
    pages = [
        f"<div class=a><h1>{title}</h1><p>{lead}</div><div class=b><p>{body}</div>"
        for title, lead, body in parts
    ]
    assert extract_page_texts(*pages) == list(map("\n".join, parts))


def test_keeps_text_of_duplicate_and_near_duplicate_pages():
    assert (
        extract_page_texts(*[f"<p>{random_text(1, 50)}"] * 9)
        == [random_text(1, 50)] * 9
    )
    near_duplicates = [f"{random_text(1, 50)} {key}" for key in range(9)]
    assert (
        extract_page_texts(*(f"<article>{text}" for text in near_duplicates))
        == near_duplicates
    )


def test_removes_boilerplate_when_large_host_is_split(spark, large_data_plans):
    hosts = [
        "https://user@Big.example:80/",
        "http://big.example/?q=",
        "http://small.example/",
    ]
    pages = [
        (key, f"{hosts[key % 2 if key >= 12 else 2]}{key}", unmarked_page(key))
        for key in range(300)
    ]
    expected = [(key, url, "\n".join(article(key))) for key, url, _ in pages]
    edge_cases = [
        ((None, None, None), ""),
        ((-1, "no url", "<p>plain"), "plain"),
        ((-1, "no url", "<p>plain"), "plain"),
        ((-2, "http://big.example/", ""), ""),
        ((-3, "http://long.example/", f"<p>{LONG_TEXT}"), LONG_TEXT),
        (
            (
                -4,
                "http://other.example/",
                f"<div class=a>{random_text('motto', 9)}</div>",
            ),
            random_text("motto", 9),
        ),
    ]
    pages_df = with_conflicting_columns(
        table(spark, pages + [page for page, _ in edge_cases], PAGES_SCHEMA),
        "text",
        "host",
        "group",
    )
    result_df = extract_main_text(pages_df, BoilerplateConfig(group_pages=50))
    assert_rows_equal(
        rows(result_df), expected + [(*page[:2], text) for page, text in edge_cases]
    )


def make_section_page(key: int, has_notice: bool) -> str:
    return (
        f"<article><p>{'<p>'.join(article(key))}</p>"
        + f"<div class=x>{random_text('notice', 12)}</div>" * has_notice
    )


@pytest.mark.parametrize("group_pages", [3, 1000])
def test_extracted_text_is_independent_of_group_size(
    spark, large_data_plans, group_pages
):
    def make_page_with_comment(key: int) -> str:
        comment = random_text(f"comment {key}", 200 if key % 5 == 0 else 10)
        return f"<div class=c><h1>T{key}</h1><p>{random_text(key, 60)}</div><div class=e><p>{comment}</div>"

    pages_by_host = {
        "section": [make_section_page(key, key % 12 == 0) for key in range(60)],
        "copies": [
            f"<nav>{key}</nav>{make_section_page(key % 7, key % 7 < 4)}"
            for key in range(35)
        ],
        "near": [f"<article>{random_text(1, 50)} {key}" for key in range(9)],
        "common": [
            f"{make_section_page(key, False)}<p>{random_text('appeal', 8) * (key < 7)}"
            for key in range(10)
        ],
        "rare": [
            f"{make_section_page(key, False)}<p>{random_text('appeal', 8) * (key < 6)}"
            for key in range(10)
        ],
        "comments": list(map(make_page_with_comment, range(20))),
        "unmarked": list(map(unmarked_page, range(12))),
        "empty": [""] * 12,
    }
    pages = [
        (key, f"http://{host}.example/", page)
        for host in pages_by_host
        for key, page in enumerate(pages_by_host[host])
    ]
    texts = [
        text
        for host_pages in pages_by_host.values()
        for text in extract_page_texts(*host_pages)
    ]
    assert (
        texts[:60] == ["\n".join(article(key)) for key in range(60)]
        and random_text("notice", 12) in texts[60]
    )
    result_df = extract_main_text(
        table(spark, pages, PAGES_SCHEMA), BoilerplateConfig(group_pages=group_pages)
    )
    assert_rows_equal(
        rows(result_df), [(*page[:2], text) for page, text in zip(pages, texts)]
    )


def test_removes_boilerplate_when_each_page_exceeds_suffix_array_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "_MOST_CHARS", 100)
    pages = [
        (key, "http://long.example/", make_section_page(key, True)) for key in range(6)
    ]
    result_df = extract_main_text(table(spark, pages, PAGES_SCHEMA))
    assert_rows_equal(
        rows(result_df, "page_id", "text"),
        [(key, "\n".join(article(key))) for key in range(6)],
    )


def test_removes_boilerplate_from_a_few_very_long_pages(spark):
    bodies = [
        " ".join(word * 1000 for word in random_text(key, 250).split())
        for key in range(5)
    ]
    notice = f"<div class=x>{random_text('notice', 12)}</div>"
    pages = [
        (key, "http://long.example/", f"<article><p>{body}</p>{notice}")
        for key, body in enumerate(bodies)
    ]
    result_df = extract_main_text(table(spark, pages, PAGES_SCHEMA))
    assert_rows_equal(
        rows(result_df, "page_id", "length(text) AS chars"),
        list(enumerate(map(len, bodies))),
    )


def test_counts_repeats_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr("ledgerstar.llm.host_repeats._BUCKET_SUBSTRINGS", 1000)
    pages = [
        (key, "http://big.example/", make_section_page(key, key % 4 == 0))
        for key in range(20)
    ]
    result_df = extract_main_text(
        table(spark, pages, PAGES_SCHEMA), BoilerplateConfig(group_pages=4)
    )
    assert_rows_equal(
        rows(result_df, "page_id", "text"),
        [(key, "\n".join(article(key))) for key in range(20)],
    )


def test_parsed_pages_of_large_host_are_not_shuffled(spark, large_data_plans):
    pages = [
        (key, "http://big.example/", make_section_page(key, True)) for key in range(12)
    ]
    nodes = physical_plan(
        extract_main_text(
            table(spark, pages, PAGES_SCHEMA), BoilerplateConfig(group_pages=4)
        )
    ).split("\n\n")
    shuffles = [node for node in nodes if re.match(r"\s*\(\d+\) Exchange", node)]
    assert shuffles and not any("page_ids" in node for node in shuffles)


def test_shuffle_payload_per_substring_is_smaller_than_its_hash():
    lines = [f"word{i}" for i in range(50_000)]
    words = TokenizedTexts.of(pa.array(lines))
    batch = host_repeats.build_batch_index(
        lines, words, np.array([len(lines)]), np.array([7]), np.array([-1]), 6
    )
    count_requests = host_repeats._build_count_requests(
        {**batch, "batch": 0, "scattered": None}, 6, share=0, passes=1, buckets=8
    )
    assert 5 * len(lines) < pa.table(count_requests).nbytes < 7 * len(lines)


def test_unique_substrings_are_not_shuffled_as_full_hashes(spark, monkeypatch):
    shuffled_dfs, map_runs = [], host_repeats.map_runs
    monkeypatch.setattr(
        host_repeats,
        "map_runs",
        lambda df, *args: shuffled_dfs.append(df) or map_runs(df, *args),
    )
    bodies = [" ".join(f"w{key}x{i}" for i in range(5000)) for key in range(20)]
    notice = f"<div class=x>{random_text('notice', 12)}</div>"
    html_pages = (
        f"<article><p>{body}</p>{notice * (key % 4 == 0)}"
        for key, body in enumerate(bodies)
    )
    pages = [(key, "http://big.example/", page) for key, page in enumerate(html_pages)]
    result_df = extract_main_text(
        table(spark, pages, PAGES_SCHEMA), BoilerplateConfig(group_pages=4)
    )
    assert_rows_equal(rows(result_df, "page_id", "text"), list(enumerate(bodies)))
    assert (
        sum(size for df in shuffled_dfs for (size,) in rows(df, "octet_length(text)"))
        < 3 * 20 * 5000
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["a", "b", "é", "\0", "abcdefgh", "hgfedcba", " ", "\n", "\t", "\x1c"]
        ),
        max_size=80,
    )
)
def test_word_hashes_match_only_for_equal_words(parts):
    text = "".join(parts)
    codes = TokenizedTexts.of(pa.array([text])).codes
    hashes = word_hashes(text.encode())
    assert (
        len(set(zip(codes, hashes, strict=True))) == len(set(codes)) == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(
                [
                    "<{}>",
                    "</{}>",
                    '<{} class="ad">',
                    '<{} hidden="">',
                    '<{} id="&#97;d">',
                ]
            ),
            st.sampled_from(
                [
                    "p",
                    "div",
                    "a",
                    "br",
                    "h1",
                    "article",
                    "script",
                    "style",
                    "title",
                    "textarea",
                ]
            ),
            st.sampled_from(["", "word", " a &amp; b\n"]),
        )
    )
)
def test_tag_parsing_is_case_insensitive(parts):
    def make_page(convert_case) -> str:
        return "<div>" + "".join(
            template.format(convert_case(tag)) + text for template, tag, text in parts
        )

    assert parse_blocks(make_page(str.lower)) == parse_blocks(make_page(str.upper))


def test_handles_empty_input(spark):
    assert rows(extract_main_text(table(spark, [], PAGES_SCHEMA))) == []


def test_page_texts_query_returns_article_of_each_sample_page(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = connect_duckdb(sample_dir).sql("SELECT * FROM pages").fetchall()
    expected = [
        (key, url, extract_article_text(page), len(extract_article_text(page)))
        for key, url, page in pages
    ]
    assert_rows_equal(rows(queries.page_texts(spark, str(sample_dir))), expected)
