"""Operators on pages, conversations and vectors, on small tables that the tests make up."""

from __future__ import annotations

import itertools
import random

import numpy as np

from pyspark.sql import functions as F

from erpwise.llm.blocks import paired_blocks
from erpwise.llm.html_extraction import extract_main_text, main_text, minimum_cut
from erpwise.llm.preference_format import format_preferences
from erpwise.llm.vector_dedup import near_duplicate_vectors


def test_minimum_cut_matches_all_labellings():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randrange(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 1.5)) for i, j in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side, scores=scores, edges=edges):
            against = sum(abs(s) for s, x in zip(scores, side, strict=True) if (s > 0) != x)
            return against + sum(w for i, j, w in edges if side[i] != side[j])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(minimum_cut(scores, edges)) - best) < 1e-6


def test_article_without_what_surrounds_it():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><a href=/>Home</a> Site</header>
    <nav><ul><li><a href=/a>News</a></ul></nav><div class="cookie-notice">We use cookies to make this site better for you.</div>
    <article><header><h1>The   title</h1></header><p><b>First paragraph, with
    a line end &amp; a reference.<br><p>Yes.<div class="ad">Buy this now, it is really good for you.</div>
    <p>It is 3 &lt; 4.</p><script>var t = "</p>";</script></article>
    <aside>About the author, in a long sentence that could be text.</aside>
    <section id="comments"><article><p>What a great article, I liked it very much.</p></article></section>
    <form><label>Your name</label><input></form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "The title\nFirst paragraph, with a line end & a reference.\nYes.\nIt is 3 < 4."


def test_headings_lists_and_formulas_on_plain_pages():
    long = "Bread needs little more than time, and what it needs is found in every kitchen of the world."
    page = f"""<div><a href=a>Home</a> <a href=b>News</a></div><div><h1>How to bake</h1><p>{long}</p><h2>Shopping</h2>
    <ul><li>Flour<li>Dry yeast<li>Salt</ul><p>{long}</p><h2>Weight</h2><p>Take <math><mi>w</mi><mo>=</mo><mn>500</mn>
    <annotation>w = 500</annotation></math> grams of flour, and more for the table on which it is formed.</p>
    <ul><li>Mix<li>Bake</ul></div>
    <div><h3>More</h3><ul><li><a href=c>Cakes</a><li><a href=d>Pies</a><li><a href=e>Rolls</a></ul></div>"""
    kept = ["How to bake", long, "Shopping", "Flour", "Dry yeast", "Salt", long, "Weight"]
    assert main_text(page).split("\n") == [*kept, "Take w=500 grams of flour, and more for the table on which it is formed.", "Mix", "Bake"]


def test_topics_in_names_do_not_hide_sections():
    page = """<article><h1>Ants</h1><section id="related-work"><h2>Related work</h2><p>Few have asked.</p></section>
    <h2 id="menu-options">Menu options</h2><p>Ants eat seeds.</p>
    <section id="sec-social"><p>%s</p><p>So they share.</p></section>
    <div class="related"><a href=/b>Bees and their queens</a></div><div class="social-share">Share this page</div>
    <div class="comments-area"><p>%s</p></div></article>"""
    long = "Every ant of a nest has a task that changes with its age and with the needs of the others. " * 6
    kept = ["Ants", "Related work", "Few have asked.", "Menu options", "Ants eat seeds.", long.strip(), "So they share."]
    assert main_text(page % (long, long)) == "\n".join(kept)


def test_lines_of_a_poem_are_judged_together():
    lines = [f"line {i} of a quiet song about rain" for i in range(24)]
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
    foot = "<div><p>Copyright 2024 Rain</p><p>All rights reserved</p></div>"
    poem = "".join(f"<p>{line}</p>" for line in lines)
    for body in (poem, f"<div>{poem}</div>"):
        assert main_text(f"<body>{menu}<h1>Rain song</h1>{body}{foot}</body>").split("\n") == ["Rain song", *lines]


def test_readers_answers_go_but_a_section_of_that_name_stays():
    text = "A sentence of the article itself. " * 9
    answers = "<p>Ann: nice article, thank you for it all.</p><p>Bob: nice one, I would say so too.</p>"
    for name in ("responses", "replies", "user-reviews"):
        assert main_text(f"<article><p>{text}</p><div class='{name}'>{answers}</div></article>") == text.strip()
    section = "<section id='responses'><h2>Responses</h2><p>This part stays.</p></section>"
    assert main_text(f"<article><p>{text}</p>{section}</article>").split("\n")[1:] == ["Responses", "This part stays."]



def test_pages_without_hints_and_odd_pages(spark):
    long = "This is a page without any hints, but its sentences are long enough to tell what it is about."
    page = f"<div><a href=a>Home</a><a href=b>News</a></div><div><p>{long}</p><p>Short.</p><p>{long}</p></div><div><a href=c>Imprint</a></div>"
    rows = [(1, page), (2, None), (3, ""), (4, "<<<div <p"), (5, "<p>" * 3000 + "x")]
    found = {r.row.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found[1] == f"{long}\nShort.\n{long}" and found[2] == found[3] == ""


def test_preferences_share_their_prompt(spark):
    # Invented chat turns.
    turns = [
        (1, c, t, r, x)
        for c, end in ((True, "Four."), (False, "Five."))
        for t, r, x in ((0, "system", "Be brief."), (1, "user", "2 + 2?"), (2, "assistant", end), (3, "user", "Sure?"))
    ] + [(2, True, 0, "user", None), (3, False, None, None, "x"), (3, False, None, None, "x")]
    schema = "pair_id long, chosen boolean, turn long, role string, text string"
    one, two, three = format_preferences(spark.createDataFrame(turns, schema)).orderBy("pair_id").collect()
    assert one.prompt == "<|system|>\nBe brief.<|end|>\n<|user|>\n2 + 2?<|end|>\n" and one.shared_turns == 2
    assert [one.chosen[a:b] for a, b in one.chosen_learn] == ["Four.<|end|>"]
    assert [one.rejected[a:b] for a, b in one.rejected_learn] == ["Five.<|end|>"]
    assert (two.prompt, two.chosen, two.rejected) == ("", "<|user|>\n<|end|>\n", "")
    assert (three.chosen, three.rejected) == ("", "<|>\n".replace("<|>", "<||>") + "x<|end|>\n")
    assert format_preferences(spark.createDataFrame([], schema)).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    near = base[rng.integers(0, 20, 240)] + rng.standard_normal((240, 16)) * 0.18
    x = np.concatenate([base, near, near[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for i, j in np.argwhere(linked):
        label[label == max(label[i], label[j])] = min(label[i], label[j])
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [r.n_links for r in found[: len(x)]] == (linked.sum(axis=1) - 1).tolist()
    assert [r.component_id for r in found[: len(x)]] == label.tolist()
    assert [r.n_links for r in found[len(x) :]] == [0] * 6 + [1, 1]
    assert found[-1].component_id == len(rows) - 2


def test_equal_vectors_and_repeated_ids_are_vectors_of_their_own(spark):
    rows = [(7, [1.0, 2.0]), (7, [1.0, 2.0]), (8, [2.0, 4.0]), (8, [-5.0, 1.0]), (9, [1.0, 2.0, 0.0]), (10, [0.0, 0.0]), (11, None), (None, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*r, None) for r in rows], "vec_id long, embedding array<float>, vector string")
    found = sorted(map(tuple, near_duplicate_vectors(vectors).collect()), key=str)
    linked = [(7, 2, 7, True)] * 2 + [(8, 2, 7, False)]
    assert found == sorted([*linked, (8, 0, 8, True), (9, 0, 9, True), (10, 0, 10, True), (11, 0, 11, True), (None, 0, None, True)], key=str)
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_blocks_of_one_large_group_are_spread_over_tasks(spark):
    # On tables this small, Spark would broadcast one side and put all blocks into one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        ids = spark.range(4000)
        members = ids.selectExpr("id", "if(id < 3000, -1, id div 4) AS key", "1 AS weight")
        blocks = paired_blocks(members, ids.selectExpr("id", "struct(id) AS member"), "key", "id", 200)
        tasks = blocks.filter("key = -1").groupBy(F.spark_partition_id()).count().collect()
        pairs = blocks.filter("key = -1").groupBy("block").agg(F.count_if(F.col("side") < 2).alias("a"), F.count_if(F.col("side") == 2).alias("b"), F.max("side").alias("side"))
        compared = pairs.selectExpr("sum(if(side = 0, a * (a - 1) / 2, a * b))").first()[0]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 2
    assert compared == 3000 * 2999 / 2
