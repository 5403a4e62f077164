"""Toxicity, language and page extraction: parts against brute force, models on texts they have not seen."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tabkit.llm import html_extract, language_id, toxicity
from tabkit.llm.dom import match_trees, measure, parse
from tabkit.llm.fuzzy_terms import TermAutomaton, code_points


def edits_between(a, b):
    """Edit distance in which swapping two neighbours counts as one edit."""
    d = {(i, -1): i + 1 for i in range(-1, len(a))} | {(-1, j): j + 1 for j in range(-1, len(b))}
    for i, j in itertools.product(range(len(a)), range(len(b))):
        d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i] != b[j]))
        if i and j and a[i] == b[j - 1] and a[i - 1] == b[j]:
            d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a) - 1, len(b) - 1]


def test_automaton_finds_terms_within_one_edit():
    terms = ["abcab", "bcdbcd", "ab", "caca*"]
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdx", k=rng.randint(1, 7))) for _ in range(4000)]
    for term in ("abcab", "bcdbcd"):
        for at in range(len(term)):
            words += [term[:at] + "x" + term[at:], term[:at] + term[at + 1 :], term[:at] + term[at : at + 2][::-1] + term[at + 2 :]]
    chars = code_points(" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    found, _, misspelled = TermAutomaton(terms).find(chars, np.concatenate(([0], ends[:-1] + 1)), ends)
    expected = {}
    for i, w in enumerate(words):
        if w == "ab" or w.startswith("caca"):
            expected[i] = False
        elif (least := min(edits_between(w, t) for t in ("abcab", "bcdbcd"))) <= 1:
            expected[i] = least > 0
    assert dict(zip(found.tolist(), misspelled.tolist())) == expected


def test_automaton_finds_stems_within_one_edit():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(3000)]
    for at in range(5):
        words += ["abcad"[:at] + change + "abcad"[at + 1 :] + ending for change in ("", "x", "x" + "abcad"[at]) for ending in ("", "b", "bcd")]
    chars = code_points(" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    found, _, misspelled = TermAutomaton(["abcad*"]).find(chars, np.concatenate(([0], ends[:-1] + 1)), ends)
    least = [min(edits_between(w[:n], "abcad") for n in range(len(w) + 1)) for w in words]
    assert dict(zip(found.tolist(), misspelled.tolist())) == {i: n > 0 for i, n in enumerate(least) if n <= 1}


def test_toxicity_of_a_misspelled_inflected_term(spark):
    # Made-up insults with many endings in otherwise harmless text.
    rng = random.Random(6)
    filler, endings = [f"word{chr(97 + i)}" for i in range(26)], ["a", "em", "ik", "os", "ur"]
    rows = []
    for i in range(800):
        text = rng.choices(filler, k=40)
        if i % 4 == 0:
            text.insert(rng.randrange(40), "grumblef" + rng.choice(endings))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    plain = "worda wordb wordc"
    assert model.automaton.terms == ["grumblef*"]
    assert model.score(f"{plain} grmublefos {plain}") > model.score(plain)


def test_toxicity_on_unseen_rows(spark):
    # Made-up insults in otherwise harmless text.
    rng = random.Random(2)
    filler, insults = [f"word{chr(97 + i)}" for i in range(26)], ["grumblefink", "snotwurzel"]
    rows = []
    for i in range(800):
        text = rng.choices(filler, k=40)
        toxic = int(i % 4 == 0)
        if toxic:
            text.insert(rng.randrange(40), rng.choice(insults))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows] + [(5000, None)], "doc_id long, toxic int"))
    plain = "worda wordb wordc"
    assert model.score(f"{plain} grumblefink {plain}") > 0.5 and model.score(f"{plain} grumblefnik {plain}") > model.score(plain)
    assert model.score(plain) < 0.5
    assert model.score(f'{plain} "grumblefink" {plain}') < model.score(f"{plain} grumblefink {plain}")
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "word " * 200_000, "x")], "doc_id long, text string, toxicity string")
    scores = [r.toxicity for r in toxicity.score(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s < 0.5 for s in scores)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [0 <= r.toxicity <= 1 for r in toxicity.score(docs, model).collect()] == [True]


def test_posteriors_match_all_labelings():
    rng = np.random.default_rng(3)
    lengths, transitions = np.array([4, 1, 3]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    found, steps = language_id.posteriors(scores, lengths, transitions)
    expected, expected_steps = np.zeros((8, 3)), np.zeros((3, 3))
    for first, n in zip((0, 4, 5), lengths):
        paths = list(itertools.product(range(3), repeat=int(n)))
        weight = np.exp([sum(scores[first + i, y] for i, y in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, y in enumerate(p):
                expected[first + i, y] += w
            for a, b in zip(p, p[1:]):
                expected_steps[a, b] += w
    np.testing.assert_allclose(found, expected, atol=1e-9)
    np.testing.assert_allclose(steps, expected_steps, atol=1e-9)


LANGUAGES = {
    "en": "the house that was there with some other people and their things".split(),
    "de": "das haus welches dort stand mit einigen anderen leuten und ihren dingen".split(),
}


def test_languages_of_unseen_and_mixed_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(LANGUAGES[lang], k=40)), lang) for i in range(200) for lang in ("en", "de")]
    model = language_id.fit(spark.createDataFrame(rows + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string"))
    mostly_german = " ".join(LANGUAGES["de"] * 3 + LANGUAGES["en"])
    texts = ["There was a HOUSE.", "Dort stand ein Haus.", mostly_german, None, "", "12 !?", "the " * 300_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = [r.language for r in language_id.identify(docs, model).orderBy("doc_id").collect()]
    assert [g.name for g in got] == ["en", "de", "de", "und", "und", "und", "en"]
    assert all(0 <= g.score <= 1 for g in got)


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [tuple(r.language) for r in language_id.identify(docs, language_id.fit(docs)).collect()] == [("und", 0.0)]


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a>menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>One <b>bold</b>&nbsp; word,
next line<p>Two<form>q</form><div class="comments"><p>nice</div></article><div id=sidebar>side</div><footer>f</footer><script>x("</p>")</script>"""


def test_main_text_of_a_page():
    assert html_extract.extract_text(PAGE) == "Title & more\n\nOne bold word, next line\n\nTwo"


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("plain", "plain"), ("<!-- open", ""), ("<div>" * 5000 + "deep", "deep"), ("a &lt;b&gt; c", "a <b> c")])
def test_main_text_of_odd_pages(html, text):
    assert html_extract.extract_text(html) == text


def test_trees_match_around_an_inserted_element():
    a, b = parse("<div><p>x</p><ul><li>1</ul></div>"), parse("<div><p>x</p><table></table><ul><li>2<li>3</ul></div>")
    assert len(list(match_trees(measure(a), measure(b)))) == 5


def most_matches(a, b):
    """Simple tree matching as it is defined."""
    if a.tag != b.tag:
        return 0
    x, y = a.elements, b.elements
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, j in itertools.product(range(len(x)), range(len(y))):
        best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + most_matches(x[i], y[j]))
    return 1 + best[-1][-1]


def test_tree_matching_equals_its_definition():
    rng = random.Random(8)

    def tree(depth):
        tag = rng.choice(["div", "ul", "section"])
        return f"<{tag}>{rng.choice('ab')}{''.join(tree(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0))}</{tag}>"

    for _ in range(150):
        a, b = (measure(parse(tree(3) + tree(3))) for _ in range(2))
        pairs = list(match_trees(a, b))
        assert len(pairs) == most_matches(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)
        assert all(x.tag == y.tag for x, y in pairs)


def test_articles_at_any_depth_lose_menus_and_comments():
    deep = "<div>" * 1000
    page = f"<body>{deep}<article><p>Text</p>{deep}<nav>menu</nav>{'</div>' * 1000}<div class='related-work'><p>Others</p></div>"
    page += "<div class='related-posts'>more</div><article class='comment'>nice<article class='comment'>no</article></article></article>"
    page += f"{'</div>' * 1000}<article class='comment'>late</article>"
    assert html_extract.extract_text(page) == "Text\n\nOthers"


def test_template_of_a_host_is_left_out(spark):
    def page(number, words):
        return f"<body><div><p>Powered by tea</p><p>{words}</p><p>page {number}</p></div>"

    rows = [(i, f"http://a.org/{i}", page(i, f"text {i}"), "x") for i in range(12)]
    rows += [(50, "http://b.org/", page(50, "only"), "x"), (51, None, page(51, "none"), "x"), (52, "http://a.org/x", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in html_extract.extract_pages(pages).collect()}
    assert got == {i: f"text {i}\n\npage {i}" for i in range(12)} | {
        50: "Powered by tea\n\nonly\n\npage 50", 51: "Powered by tea\n\nnone\n\npage 51", 52: "",
    }
    assert html_extract.extract_pages(pages.limit(0)).count() == 0


def test_template_without_any_mark_is_learned_from_all_pages(spark):
    rng = random.Random(6)

    def page(number, article):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(60)]
        own = [" ".join(words[i : i + 10]) for i in range(0, 10 * rng.randint(2, 6), 10)]
        text = article or own
        extra = "<p>Now with maps</p>" if number % 3 == 0 else ""
        return text, f"<body><article><p>All about rivers</p>{extra}{''.join(f'<p>{t}</p>' for t in text)}<div>Write to us</div></article>"

    copied = [f"a{i} b{i} c{i} d{i} e{i} f{i} g{i} h{i}" for i in range(5)]
    rows, expected = [], {}
    for number in range(120):
        host = "rivers.org" if number < 80 else "copies.org"  # the second host has one article in many versions
        text, html = page(number, [*copied[:4], f"{copied[4]} {number}"] if number >= 80 else None)
        rows.append((number, f"http://{host}/{number}", html))
        if number < 80:
            expected[number] = "\n\n".join(["Now with maps"] * (number % 3 == 0) + text)
        else:
            expected[number] = "\n\n".join(["All about rivers"] + ["Now with maps"] * (number % 3 == 0) + text + ["Write to us"])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    assert {r.page_id: r.text for r in html_extract.extract_pages(pages).collect()} == expected
