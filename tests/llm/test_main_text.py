"""Test main text extraction on synthetic pages with varied layouts and known article text."""

import random
import re
from html import unescape
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightdock.llm import main_text
from freightdock.llm.main_text import (
    MainTextModel,
    best_region,
    fit_main_text,
    label_by_markup,
)
from freightdock.llm.markup import parse
from freightdock.llm.page_features import PRIORS, tokenize_page
from freightdock.llm.queries import page_texts, read
from tests.compare import collect_tuples
from tests.llm.helpers import generate_text, with_clashing_columns

HTML_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><div id=cookieBar>{noise}</div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{noise}</div>
        {rest}<footer>{noise}</footer></article><section class=comments><article><p>{noise}</p>
        </article></section></main><aside>{noise}</aside><form><label>{noise}</label></form>""",
    "classes": """<div class="page has-sidebar"><div class=header>{links}</div><div class=post>
        <header><h1>{title}</h1></header><div class=share>{links}</div>
        <div>{first}{rest}</div></div>
        <div id=comments><p>{noise}</p><p>{noise}</p></div>
        <div class=sidebar>{noise}</div></div>""",
    "no hints": """<div><div>{links}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div><div><p>{noise}</p></div><div>{links}</div></div><div>{noise}</div></div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{first}{rest}<td>{noise}</table>""",
    "in a form": """<form><div class=menu>{links}</div><h1>{title}</h1>{first}{rest}</form>""",
    "unmarked comments": """<article><h1>{title}</h1>{first}{rest}</article>
        <div><p>{noise} {noise} {noise} {noise}</p><p>{noise} {noise}</p></div>""",
    "topics as ids": """<article><h1>{title}</h1><section id="side-effects">{first}</section>
        <section id="social-impact">{rest}</section></article>""",
    "highlighted code": """<article><h1>{title}</h1><pre><span class="hljs-comment">{bare}</span>
        </pre>{rest}</article>""",
    "wrapper with a hint": """<div class="content-sidebar-wrap"><h2>{title}</h2>{first}{rest}</div>
        <footer>{noise}</footer>""",
    "page-wide form": """<form id="aspnetForm"><h2>{title}</h2>{first}{rest}</form>""",
    "state as a class": """<article class="post comments-open"><h2>{title}</h2>{first}{rest}
        </article><aside>{noise}</aside>""",
    "long comments": """<article class="post share-enabled"><h1>{title}</h1>{first}{rest}</article>
        <div id=comments><h3>{noise}</h3>{chatter}</div>""",
    "long comments, no article": """<div class="post share-enabled"><h2>{title}</h2>{first}{rest}
        </div><div class="comments-area">{chatter}</div>""",
}


def page(layout, seed):
    rng = random.Random(seed)
    title, first, *rest = [
        generate_text(rng, num_words) for num_words in (9, 60, 3, 45, 80, 1)
    ]
    parts = {
        "title": title,
        "first": f"<p>{first}</p>",
        "rest": "".join(f"\n<p>{paragraph}</p>" for paragraph in rest),
        "links": "<ul>"
        + f"<li><a href='/?a>b'>{generate_text(rng, 3)}</a>" * 6
        + "</ul>",
        "noise": generate_text(rng, 20),
        "bare": first,
        "chatter": f"<p>{generate_text(rng, 100)}</p>" * 9,
    }
    return HTML_TEMPLATES[layout].format(**parts), "\n\n".join([title, first, *rest])


def extract_texts(spark, model, htmls):
    pages_df = spark.createDataFrame(
        enumerate(htmls), "page_id int, html string"
    ).coalesce(1)
    extracted_df = model.extract(with_clashing_columns(pages_df))
    return [text for _, text in collect_tuples(extracted_df, "page_id", "text")]


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return fit_main_text(label_by_markup(read(spark, sample_dir, "pages")))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-9, 9), max_size=20))
def test_best_region_finds_maximum_sum_subarray(scores):
    sums = (
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    )
    assert sum(scores[best_region(scores)]) == max([0, *sums])


def test_words_score_positive_and_tags_negative(trained):
    assert trained.weights != PRIORS
    for layout in HTML_TEMPLATES:
        tokens = tokenize_page(parse(page(layout, 0)[0]))
        scores = main_text.score_tokens(
            tokens, [trained.chance(token.features) for token in tokens]
        )
        assert 0 not in scores and [score > 0 for score in scores] == [
            t.words > 0 for t in tokens
        ]


def test_region_selection_is_required_to_remove_sample_boilerplate(
    trained, sample, monkeypatch
):
    htmls = [html for (html,) in sample("pages", "html")]
    articles = [main_text._extract_main_text(html, trained.chance) for html in htmls]
    monkeypatch.setattr(main_text, "best_region", lambda scores: slice(None))
    for html, article in zip(htmls, articles):
        before, _, after = main_text._extract_main_text(html, trained.chance).partition(
            article
        )
        assert before and after


def test_labels_override_class_name_priors(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, 50) for _ in range(400)]
    htmls = [
        f"<div class=notice>{t}</div><div class=x>{generate_text(rng, 60)}</div>"
        for t in texts
    ]
    train_df = spark.createDataFrame(zip(htmls[20:], texts[20:]), ["html", "text"])
    assert not set(extract_texts(spark, MainTextModel(), htmls[:20])) & set(texts)
    assert extract_texts(spark, fit_main_text(train_df), htmls[:20]) == texts[:20]


def test_extract_keeps_duplicate_rows_and_overwrites_text_column(spark, trained):
    pages_df = spark.createDataFrame(
        [("old", "<p>new</p>")] * 2, "text string, html string"
    )
    assert collect_tuples(trained.extract(pages_df)) == [("new", "<p>new</p>")] * 2


def test_extracts_articles_from_all_layouts_regardless_of_training_data(spark, trained):
    htmls, texts = zip(
        *(page(layout, seed) for layout in HTML_TEMPLATES for seed in range(20))
    )
    train_df = label_by_markup(
        spark.createDataFrame([(html,) for html in htmls], "html string")
    )
    for model in (MainTextModel(), trained, fit_main_text(train_df)):
        assert extract_texts(spark, model, htmls) == list(texts)


def test_learns_content_boundary_not_covered_by_priors(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 50) for _ in range(400)]
    htmls = [f"<p>{text}</p><hr><p>{generate_text(rng, 5)}</p>" for text in texts]
    train_df = spark.createDataFrame(
        [*zip(htmls[20:], texts[20:]), (None, None)], ["html", "text"]
    )
    assert extract_texts(spark, MainTextModel(), htmls[:20]) != texts[:20]
    assert extract_texts(spark, fit_main_text(train_df), htmls[:20]) == texts[:20]


def test_handles_markup_edge_cases(spark, trained):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no  markup\n at all": "no markup at all",
        "<p>a &amp; b&nbsp;&#1071; &lt;p&gt; 1 < 2</p>": "a & b Я <p> 1 < 2",
        "<P>one<BR>two <b>th</B>ree<p>four five</i></div>": "one two three\n\nfour five",
        '<script>x="</p>"</script><!-- <p>no</p> --><p>yes<style>p{}': "yes",
        "<p>shown <span hidden>not</span></p><p title='never closed": "shown",
        "<p class=c3ad9f>kept<p class=top-ad2>no<p id=cookieBar>no": "kept",
        "<div>" * 20_000 + "deep": "deep",
        "<p>" + "word " * 200_000 + "end": "word " * 200_000 + "end",
    }
    assert extract_texts(spark, trained, cases) == list(cases.values())


def test_page_texts_extracts_sample_articles(spark, sample_dir, sample):
    expected = []
    for page_id, url, html in sample("pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(page_texts(spark, sample_dir)) == sorted(expected)
