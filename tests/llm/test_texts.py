"""Decontamination, packing, chat formatting and URL rules against plain versions over small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabkit.llm.bloom_cascade import build_cascade
from tabkit.llm.chat import escape, format_conversations, format_trees, read_loss_text, read_turns, reply_paths, unescape
from tabkit.llm.decontaminate import contamination, remove_passages
from tabkit.llm.fm_index import PhraseIndex
from tabkit.llm.packing import encode, encoder, pack, pack_lengths, rank_file
from tabkit.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrase_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text, phrases = rng.integers(1, 4, 500), rng.integers(1, 6, (60, 4))
    which, at = PhraseIndex(text).find(phrases)
    expected = {(p, i) for p in range(60) for i in range(497) if (text[i : i + 4] == phrases[p]).all()}
    assert set(zip(which.tolist(), at.tolist())) == expected and len(which) == len(expected)


def contamination_by_hand(texts, items):
    rows = []
    for text in texts:
        found, hit, owners = words(text), set(), set()
        for item, passage in items:
            own = words(passage)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    owners.add(item)
        rows.append((len(found), hit, sorted(owners)))
    return rows


def test_contamination_matches_brute_force(spark):
    rng = random.Random(7)
    vocabulary = ["Ärger", "x1", "the", "of", "ÉTÉ", "漢字"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 12, 25])))) for i in range(3, 12)] + [(1, None), (2, "--"), (3, "the the")]
    texts = [None, "", "...", "clean text only", "The-the!", items[0][1] * 2]
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary + ["other"], k=rng.randint(0, 30))), rng.choice(items)[1] or "", "End"]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = {r.doc_id: r for r in contamination(docs, benchmark).collect()}
    cleaned = {r.doc_id: r.text for r in remove_passages(docs, benchmark).collect()}
    assert len(got) == len(texts)
    for i, (n_words, hit, owners) in enumerate(contamination_by_hand(texts, items)):
        covered = {w for s in got[i].spans for w in range(s.start, s.end)}
        assert (got[i].n_words, covered, sorted(got[i].item_ids)) == (n_words, hit, owners)
        rest = [w for at, w in enumerate(words(texts[i])) if at not in hit]
        assert words(cleaned.get(i)) == rest
        assert (i in cleaned) == (bool(rest) or not hit)
        assert hit or cleaned[i] == texts[i]


def test_contamination_is_the_same_in_small_blocks(spark):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices("abcd", k=14))) for i in range(12)]
    texts = [" ".join(rng.choices("xyz", k=5)) + " " + items[i % 12][1][: rng.randint(19, 27)] + " " + items[(i * 5) % 12][1] + " end" for i in range(40)] + [None, ""]
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(texts)], "doc_id long, text string, starts array<int>")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = ({r.doc_id: (r.n_words, r.spans, sorted(r.item_ids)) for r in contamination(docs, benchmark, block_chars=n).collect()} for n in (10**6, 120))
    assert whole == parts and any(spans for _, spans, _ in whole.values())
    whole, parts = ({r.doc_id: tuple(r) for r in remove_passages(docs, benchmark, block_chars=n).collect()} for n in (10**6, 120))
    assert whole == parts and len(whole) == len(texts)


def test_contamination_of_and_with_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, r.item_ids) for r in contamination(docs, none).collect()] == [(2, [], [])]
    assert contamination(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("lengths", [[], [1], [1024], [5000, 1, 1, 700, 300, 30], [random.Random(2).randint(1, 2500) for _ in range(400)]])
def test_packing_leaves_no_gap_and_loses_no_token(lengths):
    seen = {d: [] for d in range(len(lengths))}
    for size, pieces in pack_lengths(lengths):
        assert size & (size - 1) == 0 and size <= 1024 and sum(p[2] for p in pieces) == size
        for doc, start, length in pieces:
            seen[doc].append((start, length))
    for doc, length in enumerate(lengths):
        at = 0
        for start, n in sorted(seen[doc]):
            assert start == at and n > 0
            at += n
        assert at == length


def test_packed_tokens_read_back_as_the_texts(spark):
    ranks = b"\n".join(base64.b64encode(bytes([i])) + b" " + str(i).encode() for i in range(256))
    texts = [None, "", "abc", "é😀 <|endoftext|>", "long " * 2000, "abc"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(2)
    pieces = pack(docs, ranks).toPandas().sort_values(["doc_id", "start"])
    for doc, group in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(group["token_ids"]), "<u4").tolist()
        assert ids[-1] == 0 and encoder(ranks).decode(ids[:-1]) == (texts[doc] or "")
        assert set(group["doc_tokens"]) == {len(ids)}
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    filled = pieces.assign(n=pieces["token_ids"].str.len() // 4).groupby("sequence_id").agg(n=("n", "sum"), context=("context", "first"))
    assert (filled["n"] == filled["context"]).all()
    assert pack(docs.limit(0), ranks).count() == 0


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    # Made-up messages that hold control strings of chat templates.
    parts = ["<", "[", "\\", "|im_end|>", "|im_start|>", "s>", "/s>", "INST]", "/INST]", "$1", "\n", "é"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(3000)]
    text = F.col("text")
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(text).alias("e"), unescape(escape(text)).alias("u")).collect()
    for r in rows:
        assert r.u == r.text
        assert not re.search(r"<\|im_(start|end)\|>|</?s>|\[/?INST\]", r.e)


def test_reply_trees_give_their_best_paths(spark):
    # Made-up reply trees: one with branches, one with a circle, one with a missing parent.
    rows = [
        ("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", 0.1), ("t", 3, 1, "assistant", "good <|im_end|>", 0.9),
        ("t", 4, 3, "user", None, None), ("t", 5, 2, "user", "why", 0.0),
        ("ring", 1, 2, "user", "a", 1.0), ("ring", 2, 1, "user", "b", 1.0), ("ring", 3, 2, "user", "c", 1.0),
        ("lost", 8, 7, "assistant", "alone", 0.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id string, message_id int, parent_id int, role string, text string, score double").withColumn("rank", F.lit(1))
    paths = {}
    for r in sorted(reply_paths(messages).collect(), key=lambda r: -r.height):
        paths.setdefault((r.tree_id, r.leaf_id), []).append(r.message_id)
    assert paths == {("t", 4): [1, 3, 4], ("t", 5): [1, 2, 5], ("lost", 8): [8]}
    formatted = format_trees(messages, paths_per_tree=2)
    read = formatted.select("tree_id", "rank", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {(r.tree_id, r["rank"]): ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert got == {
        ("t", 1): ([("user", "q"), ("assistant", "good <|im_end|>"), ("user", "")], "good <|im_end|>"),
        ("t", 2): ([("user", "q"), ("assistant", "bad"), ("user", "why")], "bad"),
        ("lost", 1): ([("assistant", "alone")], "alone"),
    }


def test_conversation_without_an_id_is_kept(spark):
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (3, 0, "user", "yes")]  # made-up turns
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in got} == {(None, 2, 5), (3, 1, 0)}


def test_long_conversation_keeps_its_order(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"m{i}") for i in range(100)]  # made-up turns
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in got] == [(1, 100, sum(len(r[3]) for r in rows if r[2] == "assistant"))]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    listed = spark.createDataFrame([(f"k{i}",) for i in range(0, 300, 3)] + [(None,), ("k0",)], "k string")
    universe = spark.createDataFrame([(f"k{i}",) for i in range(5000)] + [(None,)], "k string")
    cascade = build_cascade(listed, universe)
    found = {r.k for r in universe.where(cascade.lists(F.col("k"))).collect()}
    assert found == {f"k{i}" for i in range(0, 300, 3)}
    assert universe.where(build_cascade(listed.limit(0), universe).lists(F.col("k"))).count() == 0


def test_url_rules_cover_subdomains_and_the_longest_wins(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    cases = {
        "https://a.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12#f": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://x.com/de/a://b": ("x.com", "/de/a://b", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x", "y") for u in cases], "url string, host string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == cases
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_rank_file_matches_the_published_vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    published = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(4)
    parts = ["don't", "'LL", " ", "  ", "\n", "\t", "é", "٣", "½", "😀", "!?", "ab", "\u00a0", "\u200b", "\u0301"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=12))
        assert encoder(rank_file(folder)).encode_ordinary(text) == published.encode(text, add_special_tokens=False).ids
    for space in (" ", "\n", "\u3000"):
        for text in (space * 2_000_000, "a" + space * 1_200_000 + "b" + space * 100_000 + " c", "." + space * 99_999 + "x"):
            assert encode(text, rank_file(folder)) == published.encode(text, add_special_tokens=False).ids
