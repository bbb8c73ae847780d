"""Tests for HTML main text extraction. All pages, ads and reader comments are synthetic."""

import html
import re
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from cartwarden.llm import html_text
from cartwarden.llm.arrays import lengths_to_offsets
from cartwarden.llm.html_text import (
    extract_host_texts,
    extract_main_text,
    count_pages_per_run,
)
from cartwarden.llm.queries import html_extraction
from tests.llm.corpora import (
    documents,
    sort_rows,
    prose,
    to_sorted_tuples,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_by_key, get_physical_plan

SCHEMA = "page_id long, url string, html string"
TAGS = "p /p div /div article /article h1 nav /nav a /a b li br script".split()
FRAGMENTS = [*(f"<{tag}>" for tag in TAGS), "<", ">", '"', "<!--", "x", "y"]


def article(seed):
    return [
        prose(seed, 7),
        prose(1000 + seed, 60),
        prose(2000 + seed, 2),
        prose(3000 + seed, 40),
    ]


def make_non_semantic_page(seed, blocks):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    header = f"<div>{prose(-1, 12)}</div><div>{prose(5000 + seed % 3, 15)}</div>"
    body = "".join(f"<p>{block}</p>" for block in blocks)
    return f"<body>{header}{body}<p>{prose(9000, 9)}</p><div>{prose(9001, 20)}</div>"


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=15), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_suffix_array_counts_pages_per_ngram(pages, width):
    ngrams = [
        [tuple(page[start : start + width]) for start in range(len(page))]
        for page in pages
    ]
    expected = [
        sum(ngram in other for other in ngrams) if len(ngram) == width else 1
        for page in ngrams
        for ngram in page
    ]
    tokens = np.array(sum(pages, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, pages)))
    assert (
        count_pages_per_run(tokens, offsets, np.arange(len(pages)), width).tolist()
        == expected
    )


def test_detects_template_from_repetition_alone():
    articles = [article(seed) for seed in range(2, 14)]
    pages = [
        make_non_semantic_page(seed, blocks) for seed, blocks in enumerate(articles)
    ]
    assert extract_host_texts(pages) == ["\n".join(blocks) for blocks in articles]
    assert prose(9001, 20) in extract_host_texts(pages[:1])[0]


def test_preserves_duplicate_articles_and_common_phrases():
    articles = [
        article(seed) + [prose(7000, 12)] * (seed % 3 == 0)
        for seed in [2, 2, 2, *range(3, 14)]
    ]
    pages = [
        make_non_semantic_page(seed, blocks) for seed, blocks in enumerate(articles)
    ]
    assert extract_host_texts(pages) == ["\n".join(blocks) for blocks in articles]


def test_removes_unmarked_comments_and_rotating_inline_ads():
    def make_page(seed):
        title, intro, subheading, body = article(seed)
        return (
            f"<div class=a><h1>{title}</h1><div class=b><p>{intro}<div class=c>{prose(5000 + seed % 4, 14)}</div>"
            f"<h2>{subheading}</h2><p>{body}</div></div><div class=d><div class=e>{prose(6000 + seed, 25)}</div></div>"
        )

    assert extract_host_texts(list(map(make_page, range(12)))) == [
        "\n".join(article(seed)) for seed in range(12)
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text,\n no tags", "plain text, no tags"),
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41; <B>bo</B>ld<br>next<p>1 < 2",
            "a &lt; b éA bold\nnext\n1 < 2",
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<header>site</header><nav>menu</nav><p>body</p><aside>side</aside><footer>end</footer>",
            "body",
        ),
        (
            "<article><header><h1>Title</h1></header><p>body<div class='reader-comments'>hi</div>",
            "Title\nbody",
        ),
        (
            "<article><p>one<span class=ad>buy</span></p><form>mail</form><ul><li>two<li>three</ul>",
            "one\ntwo\nthree",
        ),
        (
            "<form><nav>menu</nav><h1>All of it</h1><p>is inside one form</p></form>",
            "All of it\nis inside one form",
        ),
        (
            "<p hidden>no</p><p style='display: none'>no</p><p>yes <a href=x>link</a></p><p><a>menu</a>",
            "yes link",
        ),
        (
            "<div class='page has-sidebar'><div class=c1><p>the main part</div><div class=c2><p>side",
            "the main part",
        ),
        ("<form><main><p>body</main><p>sign up</form>", "body"),
        (f"<p class='\ta\nb' id='c d'>&#{'9' * 5000};", "\ufffd"),
        ("<p>cut off<a href='x", "cut off"),
        ("<script>never closed <p>text", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=count(),
)
def test_extracts_single_page_using_markup(page, text):
    assert extract_host_texts([page]) == [text]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(" ".join), max_size=4))
def test_malformed_html_yields_normalized_blocks(pages):
    for text in extract_host_texts(pages):
        assert all(
            block and block == " ".join(block.split()) for block in text.splitlines()
        )


def test_handles_edge_case_rows_and_multi_shard_host(scattered):
    articles = {n: article(n) for n in range(2, 200)}
    cases = [
        (
            n,
            f"https://big.example/{n}",
            make_non_semantic_page(n, blocks),
            "\n".join(blocks),
        )
        for n, blocks in articles.items()
    ]
    long_text = prose(1, 200_000)
    cases += [
        cases[0],
        (None, None, "<p>no url", "no url"),
        (201, "::", None, ""),
        (202, "http://b.example", "", ""),
    ]
    cases += [(203, "http://c.example", f"<p>{long_text}", long_text)] * 2
    pages = with_conflicting_columns(
        documents(scattered, [case[:3] for case in cases], SCHEMA),
        "host",
        "shard",
        "text",
    )
    actual = extract_main_text(pages, shard_bytes=50_000)
    assert to_sorted_tuples(actual, "*") == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_removes_ad_shared_by_two_pages_in_different_shards(scattered):
    def make_page(seed):
        return f"<div>{prose(5000 + seed // 2, 15)}</div><p>{prose(seed, 200)}</p>"

    pages = documents(
        scattered,
        [(n, f"https://big.example/{n}", make_page(n)) for n in range(100)],
        SCHEMA,
    )
    actual = collect_by_key(
        extract_main_text(pages, shard_bytes=10_000), "page_id", "text"
    )
    assert actual == {n: prose(n, 200) for n in range(100)}


@pytest.mark.parametrize("shard_bytes", [3_000, 10_000_000])
def test_extracted_text_is_independent_of_shard_size(scattered, shard_bytes):
    def reworded_advert(seed):
        return f"<div>{prose(5000 + seed // 2, 15)} offer{seed}</div><p>{prose(seed, 200)}</p>"

    def notice_in_article(seed):
        return f"<article><p>{prose(seed, 200)}<p>{prose(9000, 9)}</article>"

    def copied_article(seed):
        return make_non_semantic_page(seed % 12, article(seed % 12))

    builders = (reworded_advert, notice_in_article, copied_article)
    hosts = {
        f"https://{builder.__name__}.example/": list(map(builder, range(40)))
        for builder in builders
    }
    pages = documents(
        scattered,
        [
            (n, url, page)
            for url, host_pages in hosts.items()
            for n, page in enumerate(host_pages)
        ],
        SCHEMA,
    )
    actual = {
        (row.url, row.page_id): row.text
        for row in extract_main_text(pages, shard_bytes=shard_bytes).collect()
    }
    assert actual == {
        (url, n): text
        for url, host_pages in hosts.items()
        for n, text in enumerate(extract_host_texts(host_pages))
    }
    assert all(
        text == prose(n, 200)
        for (url, n), text in actual.items()
        if "copied" not in url
    )


def make_colliding_host_pages(spark, num_hosts):
    """Return twelve pages per host and their expected texts, using host names that fall into the same hash bucket."""
    hosts = (
        spark.range(100)
        .selectExpr("concat('h', id, '.example') AS host")
        .filter("pmod(xxhash64(host), 3) = 0")
    )
    urls = [f"https://{row.host}/" for row in hosts.head(num_hosts)]
    rows = [
        (n, urls[n % num_hosts], make_non_semantic_page(n // num_hosts, article(n)))
        for n in range(2, 2 + 12 * num_hosts)
    ]
    return documents(spark, rows, SCHEMA), {
        n: "\n".join(article(n)) for n, _, _ in rows
    }


def test_materializes_one_third_of_pages_at_a_time(scattered, monkeypatch):
    (pages, expected), batch_sizes, original_read = (
        make_colliding_host_pages(scattered, 6),
        [],
        html_text._read_outlines,
    )
    monkeypatch.setattr(
        html_text,
        "_read_outlines",
        lambda batch: batch_sizes.append(batch.count()) or original_read(batch),
    )
    assert collect_by_key(extract_main_text(pages), "page_id", "text") == expected
    assert batch_sizes == [24, 24, 24]


def test_large_host_tokens_are_shuffled_once(spark, monkeypatch):
    (pages, expected), exchange_reused, original_write = (
        make_colliding_host_pages(spark, 3),
        [],
        DataFrameWriter.parquet,
    )

    def spy_write(writer, path):
        if "add_up(" in get_physical_plan(writer._df):
            writer._df.collect()
            final_plan = get_physical_plan(writer._df).partition("== Initial Plan ==")[
                0
            ]
            exchange_reused.append(
                bool(re.search(r"ReusedExchange .*tokens", final_plan))
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert (
        collect_by_key(extract_main_text(pages, shard_bytes=3_000), "page_id", "text")
        == expected
    )
    assert exchange_reused == [True] * 3


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], SCHEMA)).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, large_sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br|b)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_rows(large_sample_dir, "pages")
    }
    actual = collect_by_key(
        html_extraction(spark, large_sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}
