"""Text operators against brute force, public libraries and exact round trips, on small odd tables."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rinkflow.llm import byte_bpe, context_tree, line_dedup, mixing, near_dedup, repeated_text, toxicity
from rinkflow.llm.blocks import pack_strings, unpack_strings
from rinkflow.llm.page_text import page_text, visible_text

from .rows import SCHEMA, odd_documents, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.mark.parametrize("at_once", [False, True])
def test_tokens_match_the_public_library_and_decode_to_the_text(docs, ranks_path, at_once):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    encoded = byte_bpe.encode(docs, ranks_path, decoded=at_once)
    rows = (encoded if at_once else byte_bpe.decode(encoded, ranks_path)).collect()
    got = Counter((r.doc_id, bytes(r.ids), r.n_tokens, bytes(r.decoded)) for r in rows)
    expected = Counter()
    for i, text, *_ in odd_documents():
        ids = library.encode_ordinary(text or "")
        expected[i, np.array(ids, "<u4").tobytes(), len(ids), (text or "").encode()] += 1
    assert got == expected


def _shingles(text: str | None) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicate_classes_match_all_pairs(docs):
    rows = [(i, _shingles(t)) for i, t, *_ in odd_documents()]
    root = {i: i for i, _ in rows if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    expected = Counter((i, len(s), i if i is None else find(i), i is None or find(i) == i) for i, s in rows)
    assert Counter(tuple(r) for r in near_dedup.near_duplicates(docs).collect()) == expected


def test_a_chain_of_changes_is_one_class(spark):
    base = words(200, 9)
    chain = [(i, " ".join(["new"] * 8 * i + base[8 * i :])) for i in range(12)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0}


def test_removed_bytes_are_those_of_repeated_strings(docs):
    texts = [(t or "").encode() for _, t, *_ in odd_documents()]
    size = repeated_text.THRESHOLD
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    expected = Counter()
    for (doc_id, *_), text in zip(odd_documents(), texts, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = True
        expected[doc_id, len(text), bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    rows = repeated_text.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in rows) == expected
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in rows)


def _one_edit(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    any_word = max(len(a), len(b)) >= line_dedup.LEAST_WORDS
    room = lambda w: len(" ".join(w)) // line_dedup.SHORT_PARTS
    if len(a) == len(b):
        differ = [(x, y) for x, y in zip(a, b, strict=True) if x != y]
        if len(differ) > 1:
            return False
        x, y = differ[0]
        same = max(len(os.path.commonprefix([x, y])), len(os.path.commonprefix([x[::-1], y[::-1]])))
        return any_word or len(x) - same <= room(a) and len(y) - same <= room(b)
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short and (any_word or len(w) <= room(long)) for i, w in enumerate(long))


def test_short_lines_go_like_long_ones_unless_unrelated(spark):
    chance = random.Random(4)
    lines = [
        "The enre of eain enesed of.", "The enre of ndly enesed of.", "The anhely eran.", "The, anhely eran.", "Mit und.", "Keitschung und.",
        "Onelle", "Onelle.", "Viré.", "a b c d e f g h", "a b c d e f g h longword", "The anhely eran. |", "This is ofthonreating", "This is ofthonreating,",
    ] + [" ".join(chance.choice(("ab", "abc", "b", "abcdefgh", "abcdefxh", "|")) for _ in range(chance.randint(1, 6))) for _ in range(300)]
    got = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    gone = {i for i, line in enumerate(lines) if any(_one_edit(line.split(" "), e.split(" ")) for e in lines[:i])}
    assert {1, 3, 7, 10, 11, 13} == {i for i in gone if i < 14}
    assert {r.doc_id for r in got if not r.text} == gone


def test_lines_one_edit_from_an_earlier_line_go(spark):
    line = words(17, 6)
    variants = [line, line[:3] + line[4:], line[:9] + ["x"] + line[9:], ["y", *line[1:]], [*line[:-1], "z"], ["p", "q", *line[2:]], line[8:], line[8:]]
    rows = [(i, "\n".join([" ".join(v), "", f"only {i}", "shared"])) for i, v in enumerate(variants)] + [(50, None), (51, "")]
    earlier: list[list[str]] = []
    expected = {50: None, 51: ""}
    for i, text in rows[:-2]:
        kept = []
        for raw in text.split("\n"):
            if not raw or not any(_one_edit(raw.split(" "), e) for e in earlier):
                kept.append(raw)
            if raw:
                earlier.append(raw.split(" "))
        expected[i] = "\n".join(kept)
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, hash int, place string")
    got = line_dedup.dedup_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_line_dedup_keeps_every_odd_row(docs):
    assert Counter(r.doc_id for r in line_dedup.dedup_lines(docs).collect()) == Counter(r[0] for r in odd_documents())


@pytest.mark.parametrize("kind", [context_tree.STRINGS, context_tree.WORDS])
def test_answers_return_to_every_place_of_their_key(kind):
    random_ = np.random.default_rng(4)
    texts = [random_.integers(0, 300, n).astype(np.uint64) << np.uint64(44) for n in (900, 1, 500)]
    distinct = np.unique(np.concatenate(texts))
    order, part = context_tree.by_part(kind, distinct, 7)
    assert (np.diff(part) >= 0).all() and len(set(part.tolist())) > 1
    coded = [pa.array(t).dictionary_encode() for t in texts]
    for text, answers in zip(texts, context_tree.spread(kind, coded, distinct[order] + np.uint64(1), 7), strict=True):
        assert np.array_equal(answers, text + np.uint64(1))


def test_context_tree_probabilities_add_up_and_beat_word_counts(spark):
    keys, counts = context_tree.tally(*(lambda k: (k, np.ones(len(k), bool)))(context_tree.byte_strings([[b"abab", b"abba"] * 50])[0]))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    context = keys[np.argmax(counts)] & ~np.uint64(255)
    every = np.sort(np.unique(np.append(keys, context + np.arange(256, dtype=np.uint64))))
    seen = np.zeros(len(every))
    seen[np.searchsorted(every, keys)] = counts
    tree = context_tree.Subtree(every, seen)
    top = context_tree.Top(*(np.concatenate(c) for c in zip(*(tree.bit(level)[0] for level in range(8)), strict=True)))
    chances = 10 ** context_tree.log10_chances(every, seen, top)
    assert chances[(every & ~np.uint64(255)) == context].sum() == pytest.approx(1)

    vocabulary = words(300, 7)
    texts = [(i, " ".join(vocabulary[(i * k * k + k) % 300] for k in range(150))) for i in range(150)]
    rows = context_tree.score(spark.createDataFrame([*texts, (None, None), (900, "")], "doc_id long, text string")).collect()
    held = [r for r in rows if r.held_out and r.n_tokens > 1]
    assert held and sum(r.score for r in held) > 1.3 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in rows if r.doc_id in (None, 900)} == {1}


def test_context_tree_remembers_six_bytes(spark):
    # Made-up words: their last byte follows from the one six places before it.
    chance = random.Random(3)
    texts = [(i, " ".join(chance.choice(("pmmmmmp", "rmmmmmr")) for _ in range(200))) for i in range(100)]
    rows = context_tree.score(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held = [r.score / r.n_tokens for r in rows if r.held_out]
    assert held and np.mean(held) > 1.3 * np.log10(0.5)


def test_packed_strings_come_back():
    keys, counts = np.array([0, 7, 2**55 + 1, 2**64 - 1], np.uint64), np.array([0, 1, 2**31, 2**32 - 1])
    for n in (1, 4):
        assert [a.tolist() for a in unpack_strings(pack_strings(keys[:n], counts[:n]))] == [keys[:n].tolist(), counts[:n].tolist()]


def test_log_gamma():
    assert np.exp(context_tree.log_gamma(np.array([0.5, 1.0, 5.0]))) == pytest.approx([np.pi**0.5, 1, 24])


def test_toxicity_on_texts_it_was_not_fitted_on(spark):
    plain, bad = words(400, 8), ["grobnik", "flumpwit", "snarkoid"]  # made-up insults
    def text(i):
        body = [plain[(i * 37 + k * k) % 400] for k in range(80)]
        return " ".join(body[:40] + [bad[i % 3]] * 2 + body[40:] if i % 4 == 0 else body)
    docs = spark.createDataFrame([(i, text(i)) for i in range(800)] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.fit_labelled(docs, labels)).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored if r.doc_id < 800]) > 0.97
    assert all(r.score < 0.5 for r in scored if r.doc_id >= 5000)


def test_toxicity_learns_from_a_large_sample(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(toxicity, "fit", lambda *texts: sizes.extend(map(len, texts)))
    docs = spark.range(16_000).selectExpr("id doc_id", "concat('text ', id) text", "int(id % 5 = 0) toxic")
    toxicity.fit_labelled(docs.drop("toxic"), docs.drop("text"))
    assert sizes == [2_500, 10_000]


def test_mixing_reads_every_document_and_meets_the_limit(spark):
    rows = [(i, "w " * 10, "large" if i < 600 else "small" if i < 800 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, mixing.word_count(), most_repeats=1.5).select("doc.*", "pass")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.select("doc_id").distinct().count() == 900
    assert counts["large"] == 600 and counts[None] == pytest.approx(150, abs=1) and 200 < counts["small"] < 300


def test_page_text_layout():
    source = """<title>no</title><p>One<p>Two &amp; <b>three</b><ul><li>a<li>b<ol><li>c</ol></ul><div hidden>no</div>
    <table><tr><td>aa<td>b<tr><th>c<th>dd</table><style>.x{display:none}</style><i class=x>no</i>end<pre>  k
 l</pre><script>if (a < b) "</p>"</script>"""
    assert visible_text(source) == "One\n\nTwo & three\n\n- a\n- b\n  1. c\n\naa  b\nc   dd\n\nend\n\n  k\n l"
    assert visible_text("") == "" and visible_text("<div>" * 5000 + "deep") == "deep" and visible_text("a < b <") == "a < b <"


def test_text_after_a_head_without_end_tag_shows():
    assert visible_text("<head><title>T</title><p>Text") == "Text"
    assert visible_text("<head> <meta charset=utf-8><title>T</title> Bare <b>text</b>") == "Bare text"
    assert visible_text("<html><head><title>T</title></head><body>Text") == "Text"


def test_rules_for_other_media_hide_nothing():
    page = "<style%s>%s</style><p class=menu>Menu</p>"
    hides = ".menu{color:red;display:none}"
    for media in ("print", "(max-width: 600px)", "screen and (max-width:40em)", "not screen", "(width <= 600px)", "print, (hover: none)"):
        assert visible_text(page % ("", f"@media {media}{{p{{margin:0}}{hides}}}")) == "Menu"
        assert visible_text(page % (f' media="{media}"', hides)) == "Menu"
    for media in ("screen", "all", "(min-width: 600px)", "print, screen", "not print", "(600px < width)", "only screen and (min-width:1em)"):
        assert visible_text(page % ("", f"@media {media}{{{hides}}}")) == ""
    assert visible_text(page % ("", "@import 'a.css'; @media print{p{margin:0}} /* } */ " + hides)) == ""


def test_text_of_forms_drawings_and_formulas_shows():
    assert visible_text("a <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> b") == "a x=1 b"
    assert visible_text("<svg><title>no</title><defs><text>no</text></defs><text>One</text><text>Two</text></svg>") == "One Two"
    assert visible_text("Say <textarea>\na &lt;b>\n  c</textarea>") == "Say a <b>\n  c"
    options = "<option>One<option%s>Two</option> <option>Three"
    assert visible_text(f"Pick <select>{options % ' selected'}</select> now") == "Pick Two now"
    assert visible_text(f"Pick <select>{options % ''}</select> now") == "Pick One now"
    assert visible_text(f"Pick <select multiple>{options % ''}</select> now") == "Pick One Two Three now"


@pytest.mark.parametrize(("page", "text"), [
    ("<style>.x{display:none}.x{display:block}</style><p class=x>A", "A"),
    ("<style>p{display:none}</style><p style='display:block'>A<p>B", "A"),
    ("<style>p{display:none!important}</style><p style='display:block'>A", ""),
    ("<style>#a{display:block}.x{display:none}</style><p id=a class=x>A", "A"),
    ("<div style='visibility:hidden'>A<p style='visibility:visible'>B</p>C</div>", "B"),
    ("<style>p.x{display:none}</style><p class=x>A<p>B<div class=x>C</div>", "B\n\nC"),
    ("<style>nav .x{display:none}</style><nav><p><b class=x>A</b>B</p></nav><b class=x>C</b>", "B\n\nC"),
    ("<style>nav>.x{display:none}</style><nav><i class=x>A</i><p><b class=x>B</b></p></nav>", "B"),
    ("<dialog>A</dialog><dialog open>B</dialog>", "B"),
    ("<details>A<summary>B</summary><p>C</p></details><details open><summary>D</summary>E</details>", "B\nD\nE"),
    ("<table><tr><td rowspan=2>A<td>B<tr><td>C<tr><td>D<td>E</table>", "A  B\n   C\nD  E"),
    ("<p don't>A</p>it's", "A\n\nit's"),
    ("A<a href='x", "A"),
])
def test_page_styles_and_spans(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("tags", ["<a ", "<div>", "<p><b>", "<ul>", "<a href='", "</p>", "<td>"])
def test_long_runs_of_open_tags_take_linear_time(tags):
    start = time.process_time()
    visible_text(tags * (200_000 // len(tags)))
    assert time.process_time() - start < 5


def test_empty_tables(spark, ranks_path):
    docs = spark.createDataFrame([], SCHEMA)
    for result in (
        byte_bpe.encode(docs, ranks_path), near_dedup.near_duplicates(docs), repeated_text.remove_repeats(docs), line_dedup.dedup_lines(docs),
        context_tree.score(docs), mixing.mix_sources(docs, mixing.word_count()), docs.select(page_text(F.col("text"))),
        docs.select(toxicity.toxicity(F.col("text"), toxicity.fit_labelled(docs, docs.selectExpr("doc_id", "1 toxic")))),
    ):
        assert result.count() == 0
