"""Quality rules, page text, the language model of words and language identification."""

import random
from collections import Counter

import numpy as np
import pytest

from headway.llm import html, jobs, language, quality


def plain_features(text):
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines, seen, repeats = text.split("\n"), set(), 0
    for line in lines:
        if line.strip(" \t"):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(inside)


def test_features_follow_their_definition():
    rng = random.Random(4)
    texts = ["", "a", "a b c", "a b c a b c", "é # x\n\n \né # x\n"]
    texts += ["".join(rng.choice(["a", "b", "|", " ", "\n", "\t", "é"]) for _ in range(rng.randint(1, 80))) for _ in range(300)]
    for text in texts:
        assert quality.text_features(text)[:5] == plain_features(text)
    assert quality.text_features(None) == quality.text_features("")


def test_accuracies_are_recovered_from_agreement():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.8
    accuracy = np.array([0.95, 0.9, 0.85, 0.8, 0.7])
    right = rng.random((20_000, 5)) < accuracy
    votes = np.where(right == good[:, None], 1, -1) * (rng.random((20_000, 5)) < 0.8)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    share, on_good, on_bad = quality.estimate(patterns, counts.astype(float))
    assert abs(share - 0.8) < 0.03 and np.abs(on_good - accuracy).max() < 0.03
    judged = quality.posterior(patterns, share, on_good, on_bad)[which.ravel()] >= 0.5
    assert (judged == good).mean() > 0.95


def test_judge_handles_odd_rows(spark):
    rows = [(1, "A plain sentence stands here. " * 20, 3), (1, None, 3), (None, "", 3), (2, "### $$$ %%% " * 50, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    assert quality.judge(docs).count() == 4
    assert quality.judge(docs.limit(0)).count() == 0


PAGES = {
    None: "",
    "": "",
    "just text": "just text",
    "<nav><a href=x>Menu</a></nav><article><h1>T&amp;C</h1><p>One<br>two <b>th</b>ree<p>Four</article><footer>End</footer>": "T&C\nOne two three\nFour",
    "<header>Site</header><main><header><h1>T</h1></header><p>a</p><aside>x</aside><div class='ad box'>buy</div><p>b</p><form>q<input></form></main><section id=comments><article>mine</article></section>": "T\na\nb",
    "<title>x</title><div class=sidebar>Links</div><div class=post><h2>Head</h2><p>" + "word " * 40 + "</p><p>Short.</p></div><div class='cookie-notice'>We use cookies " + "a lot " * 40 + "</div>": "Head\n" + ("word " * 40).strip() + "\nShort.",
    "<p>a &lt;b&gt; c</p><script>var t='</p>'</script><!-- <p>no</p> --><style>p{}</style>": "a <b> c",
}


@pytest.mark.parametrize("page", list(PAGES))
def test_main_text(page):
    assert html.main_text(page) == PAGES[page]


LONG = ("word " * 60).strip()


@pytest.mark.parametrize("tag", ["div class='content has-sidebar'", "form id=page", "div class=no-sidebar"])
@pytest.mark.parametrize("body", [f"<article><h1>T</h1><p>{LONG}</p></article>", f"<div><h1>T</h1><p>{LONG}</p></div>"])
def test_wrappers_do_not_hide_the_article(tag, body):
    page = f"<body><{tag}>{body}<div class=sidebar>Links</div></{tag.split()[0]}><footer>End</footer></body>"
    assert html.main_text(page) == f"T\n{LONG}"


@pytest.mark.parametrize("name", ["side-effects", "related-work", "discussion"])
def test_names_alone_hide_no_section_of_an_article(name):
    page = f"<article><h1>T</h1><p>{LONG}</p><section id={name}><h2>S</h2><p>Rare.</p></section><div class=related><a href=x>{LONG}</a></div></article>"
    assert html.main_text(page) == f"T\n{LONG}\nS\nRare."


@pytest.mark.parametrize(
    "part",
    [
        f"<div class='comments'>{LONG}</div>",
        f"<div class='advert'>{LONG}</div>",
        f"<div class='cookie-notice box'>{LONG}</div>",
        f"<section id='comments'><h3>Comments</h3><p>{LONG}</p><p>{LONG}</p></section>",
        f"<div id='comment-list-2'><h3>3 replies</h3>{LONG}</div>",
    ],
)
def test_comments_adverts_and_notices_inside_an_article_go(part):
    assert html.main_text(f"<article><h1>T</h1><p>{LONG}</p>{part}<p>End.</p></article>") == f"T\n{LONG}\nEnd."


def test_short_blocks_in_nested_elements_and_formulas_stay():
    nested = "<div><div><p>The end.</p></div></div>"
    assert html.main_text(f"<body><div><div><h1>T</h1><p>{LONG}</p></div></div>{nested}</body>") == f"T\n{LONG}\nThe end."
    formula = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>"
    assert html.main_text(f"<article><p>{LONG}</p>{formula}</article>") == f"{LONG}\nSo x=2 holds."


def test_window_sums_find_a_body_outside_article_elements():
    teasers = "<article><h3>Next</h3><p>" + "tease " * 20 + "</p></article>"
    body = f"<div><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div>"
    assert html.main_text(f"<body>{body}<div>{teasers * 3}</div></body>") == f"T\n{LONG}\n{LONG}"
    assert html.main_text(f"<body><main>{body}{teasers * 3}</main></body>") == f"T\n{LONG}\n{LONG}"


def test_extract_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "u"), (1, "<p>a</p>", "u"), (None, None, None)], "page_id long, html string, text string")
    out = html.extract(pages)
    assert out.columns == ["page_id", "text", "main_text"]
    assert sorted(r["main_text"] for r in out.collect()) == ["", "a", "a"]


def prose(rng, words, count):
    return " ".join(rng.choice(words) for _ in range(count)) + "."


WORDS = {
    "en": "the and with from house river under stone light people which there about water".split(),
    "de": "der und mit haus fluss unter stein licht leute welche dort über wasser nicht".split(),
    "fr": "le et avec maison rivière sous pierre lumière gens quelle là eau pour une".split(),
}


def chained_texts(spark):
    """Texts in which each word has its fixed successor, and one (id 100) with the same words in another order.

    All words begin and end alike, so letters say nothing about what follows a word.
    """
    rng = random.Random(5)
    words = [f"to{a}{b}ta" for a in "bdfgk" for b in "aeiou"]
    rows = [(i, " ".join(words[(i * 7 + k) % len(words)] for k in range(100)), "en") for i in range(60)]
    rows.append((100, " ".join(rng.choice(words) for _ in range(100)), "en"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def plain_marginals(scores, starts, transitions, start):
    """Every chain's label probabilities by summing over all label sequences step by step, in logarithms."""
    out, k = [], scores.shape[1]
    edges = [*np.flatnonzero(starts), len(scores)]
    for a, b in zip(edges, edges[1:]):
        ahead = [start + scores[a]]
        for t in range(a + 1, b):
            ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + transitions, axis=0) + scores[t])
        behind = [np.zeros(k)]
        for t in range(b - 1, a, -1):
            behind.insert(0, np.logaddexp.reduce(transitions + scores[t] + behind[0], axis=1))
        both = np.array(ahead) + np.array(behind)
        out.append(np.exp(both - np.logaddexp.reduce(both, axis=1)[:, None]))
    return np.concatenate(out)


def test_forward_backward_matches_one_chain_at_a_time():
    rng = np.random.default_rng(8)
    for n in (1, 7, 500):
        scores, starts = rng.normal(size=(n, 3)), rng.random(n) < 0.1
        starts[0] = True
        transitions, start = rng.normal(size=(3, 3)), rng.normal(size=3)
        found, moves = language.forward_backward(scores.astype(np.float32), starts, transitions, start)
        assert np.abs(found - plain_marginals(scores, starts, transitions, start)).max() < 1e-3
        assert abs(moves.sum() - (n - starts.sum())) < 1e-2 * n


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, WORDS[lang], 40), lang) for i, lang in enumerate(list(WORDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = language.train(docs.where("doc_id < 120"))
    held = docs.where("doc_id >= 120")
    found = {r["doc_id"]: r for r in language.identify(held, field).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1 for i, _, lang in rows if i >= 120)
    mixed = prose(rng, WORDS["en"], 60) + " " + prose(rng, WORDS["fr"], 20)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? …"), (3, "12 !? …"), (None, mixed), (5, "the " * 400_000)], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, field).collect()}
    assert got == {1: "und", 2: "und", 3: "und", None: "en", 5: "en"}
    assert language.train(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify(held, None).collect()} == {"und"}


def test_languages_of_long_texts_are_learned(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, WORDS["en"], 40), "en") for i in range(40)]
    rows += [(i, prose(rng, WORDS["de"], 3000), "de") for i in range(40, 60)]
    rows += [(60, " " * 9000 + "über" + " " * 900, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for part in (docs, docs.where("doc_id >= 40")):
        found = jobs.keep_known_languages(spark, part, "")
        assert sorted((r["doc_id"], r["lang"]) for r in found.collect()) == sorted((r["doc_id"], r["lang"]) for r in part.collect())


def test_copies_of_one_text_neither_hide_a_language_nor_crowd_out_others(spark):
    rng = random.Random(6)
    rows = [(prose(rng, WORDS["en"], 40), "en") for _ in range(60)] + [(prose(rng, WORDS["de"], 40), "de")] * 3000
    copied = [(prose(rng, WORDS["fr"], 40), "fr")] * 3000 + [(prose(rng, WORDS["fr"], 40), "fr") for _ in range(30)]
    field = language.train(spark.createDataFrame(rows + copied, "text string, lang string"), per_language=50)
    tests = [(lang, prose(rng, WORDS[lang], 40)) for lang in ("en", "de", "fr") for _ in range(5)]
    found = language.identify(spark.createDataFrame(tests, "doc_id string, text string"), field)
    assert all(r["doc_id"] == r["lang_pred"] for r in found.collect())


def test_documents_stay_where_none_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in jobs.keep_known_languages(spark, docs, "").collect()] == [(1, "some text", "und")]
