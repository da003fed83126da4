"""The corpus operators against plain Python on small texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from partlake.llm.components import connected_components
from partlake.llm.language import identify_language, language_samples
from partlake.llm.line_quality import clean_lines
from partlake.llm.main_text import extract_main_text, main_text
from partlake.llm.mixing import Mix, permuted
from partlake.llm.near_duplicates import near_duplicates
from partlake.llm.packing import pack, piece_lengths
from partlake.llm.token_counts import apply_edits, count_tokens
from partlake.llm.tokens import default_folder, encoder
from partlake.llm.url_lists import judge_captures
from partlake.llm.vector_search import top_products

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words)) + "."


def table(spark, texts, lang="en"):
    """Rows numbered from 0, with an extra column whose name an operator also uses."""
    rows = [(i, text, lang, f"s{i % 3}" if i % 7 else None, len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).withColumn("kept", F.lit("x"))


ODD = [None, "", " \t\n", "one", "one two", "a" * 50_000, "é\U0001f600 中文", prose(1, 3000), prose(2, 40), prose(2, 40)]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


def test_main_text_leaves_out_what_surrounds_the_article():
    html = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <header><a href=/>Home</a></header><nav><ul><li><a href=/a>Menu</a></ul></nav>
      <div class="cookie-notice">We use cookies on this page and would like you to agree.</div>
      <div id=content><h1>Fish &amp; chips</h1><p>First   paragraph is long enough<br>to matter, with <a href=/x>one link</a>.
      <p>Second paragraph is also long enough to count as text of the article.</div>
      <div class=comments><p>A reader comment that is rather long and should not be in the text.</p></div>
      <footer>&copy; nobody</footer></body>"""
    assert main_text(html) == ("Fish & chips\n\nFirst paragraph is long enough to matter, with one link.\n\n"
                               "Second paragraph is also long enough to count as text of the article.")
    assert [main_text(x) for x in (None, "", "<p>", "<!-- open", "<script>x")] == [""] * 5
    assert main_text("plain text") == "plain text"


def test_main_text_is_not_limited_to_article_elements():
    story = [prose(i, 60) for i in range(4)]
    cards = "".join(f"<article><a href=/{i}>{prose(10 + i, 5)}</a></article>" for i in range(3))
    text = main_text(f"<body><div>{''.join(f'<p>{part}</p>' for part in story)}</div><div>{cards}</div></body>")
    assert text.startswith("\n\n".join(story))


@pytest.mark.parametrize("wrapper", ["div id=content class=no-sidebar", "div class=has-sidebar", "form action=/"])
def test_main_text_inside_a_marked_wrapper(wrapper):
    story = [prose(i, 60) for i in range(4)]
    assert main_text(f"""<body><{wrapper}>{''.join(f'<p>{part}</p>' for part in story)}
        <div class=sidebar><p>{prose(9, 20)}</p></div></{wrapper.split()[0]}></body>""") == "\n\n".join(story)


@pytest.mark.parametrize("first", [1, 3, 5])
def test_main_text_of_an_article_in_two_parts(first):
    parts = [f"<p>{prose(i, 20 + 15 * i)}</p>" for i in range(6)]
    links = "".join(f"<a href=/{i}>{prose(20 + i, 4)}</a>" for i in range(9))
    html = f"<body><div>{''.join(parts[:first])}</div><div class=more>{links}</div><div>{''.join(parts[first:])}</div></body>"
    assert main_text(html) == "\n\n".join(part[3:-4] for part in parts)


@pytest.mark.parametrize("named", ["talk", "discussion", "x1"])
def test_main_text_with_comments_longer_than_the_article(named):
    comments = "".join(f"<div class=post><b>user{i}</b><p>{prose(30 + i, 80)}</p></div>" for i in range(20))
    html = f"<body><article><h1>Title</h1><p>{prose(1, 40)}</p><p>{prose(2, 30)}</p></article><div class={named}>{comments}</div>"
    assert main_text(html) == f"Title\n\n{prose(1, 40)}\n\n{prose(2, 30)}"


def test_main_text_keeps_the_heading_of_one_very_long_paragraph():
    text = prose(3, 100_000)
    assert main_text(f"<body><article><h1>On</h1><p>{text}</p></article></body>") == f"On\n\n{text}"


def test_main_text_counts_code_points(spark):
    pages = spark.createDataFrame([(1, "u", "<article><p>\U0001f600 a</p></article>"), (2, None, None)],
                                  "page_id long, url string, html string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [("\U0001f600 a", 3), ("", 0)]


def test_pieces_restore_every_document(spark, odd):
    encode, found = encoder(default_folder()), {}
    for row in pack(odd, default_folder(), longest=64).orderBy("doc_id", "start").collect():
        assert row.length & (row.length - 1) == 0 and row.length <= 64 and row.offset == 0
        assert row.start == len(found.setdefault(row.doc_id, []))
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert found == {i: [*encode(text or "").tolist(), 0] for i, text in enumerate(ODD)}
    assert piece_lengths(2 * 64 + 5, 64) == [64, 64, 4, 1]


def test_encoder_takes_white_space_runs_and_the_end_mark():
    encode = encoder(default_folder())
    assert len(encode(" " * 1_200_000)) > 0
    assert encode("a<|endoftext|>").tolist()[-1] == 50256


def test_mix_meets_its_targets(spark, odd):
    mix = Mix(odd, block_words=16, shard_slots=8)
    rows = mix.taken().toPandas()
    assert len(rows) == len(ODD) and (rows["taken"] <= 2 * rows["size"]).all()
    for _, own in rows.groupby("source_size"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
    assert abs(rows.drop_duplicates("source_no")["target"].sum() - 1.5 * rows["size"].sum()) < 1e-6
    words = mix.texts(odd).select(F.size(F.split(F.trim("text"), r"\s+")).alias("n")).agg(F.sum("n")).first()[0]
    assert words == rows["taken"].sum()
    assert Mix(odd.limit(0)).taken().count() == 0


def test_permutation_is_one():
    for count in (1, 2, 5, 64, 1000):
        index = np.arange(count)
        assert sorted(permuted(index, np.full(count, count), np.full(count, 9))) == index.tolist()


def _groups(texts, shingle, percent=80):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = range(max(len(words) - shingle + 1, 1)) if words else ()
        sets.append({tuple(words[i:i + shingle]) for i in runs})
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if own == high else own for own in group]
    return [(i, len(own), group[i], group[i] == i) for i, own in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(3), list(ODD)
    for seed in range(4):
        words = prose(seed + 50, 90).split()
        for _ in range(25):
            copy = list(words)
            for _ in range(draw.randint(0, 9)):
                copy[draw.randrange(len(copy))] = prose(draw.random(), 1)
            texts.append(" ".join(copy))
    for shingle in (2, 5):
        got = near_duplicates(table(spark, texts), shingle).orderBy("doc_id").collect()
        assert [tuple(row) for row in got] == _groups(texts, shingle)
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.range(1, 40).selectExpr("id a", "id - 1 b").union(spark.createDataFrame([(90, 80), (80, 90)], "a long, b long"))
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(40), 0), 80: 80, 90: 80}


def test_url_lists_hold_at_the_time_of_the_fetch(spark):
    log = spark.createDataFrame(
        [("spam", "bad.org", "add", 10), ("spam", "bad.org", "remove", 20), ("spam", "bad.org", "add", 30),
         ("adult", "x.com/night", "add", 5), ("spam", None, "add", 1)],
        "list_name string, entry string, action string, day int").withColumn("dated", F.timestamp_seconds("day"))
    urls = [("http://www.bad.org/a", 9), ("http://www.bad.org/a", 10), ("http://u@bad.ORG:80/", 19), ("http://bad.org", 20),
            ("http://bad.org", 99), ("https://x.com/night/1", 7), ("https://x.com/day", 7), ("http://notbad.org/", 99),
            (None, 7), ("nonsense", 7), ("http://bad.org", None), ("http://bad.org", 99)]
    captures = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "n int, url string, day int").withColumn(
        "fetched_at", F.timestamp_seconds("day"))
    got = [r.lists for r in judge_captures(captures, log).orderBy("n").collect()]
    assert got == [[], ["spam"], ["spam"], [], ["spam"], ["adult"], [], [], [], [], [], ["spam"]]


def test_url_lists_keep_the_case_of_folders(spark):
    log = spark.createDataFrame([("spam", " X.com/Night", "add", 1)], "list_name string, entry string, action string, dated long")
    urls = ["https://x.com/Night/1", "https://WWW.x.com/Night", "https://x.com/night/1", "https://x.com/"]
    captures = spark.createDataFrame([(url, 2) for url in urls], "url string, fetched_at long")
    got = {r.url: r.blocked for r in judge_captures(captures, log).collect()}
    assert got == dict(zip(urls, [True, True, False, False]))


def test_language_on_held_out_texts(spark):
    train = table(spark, [prose(i, 80, "abcdefgh") for i in range(9)]).union(
        table(spark, [prose(i + 9, 80, "aeioustr") for i in range(9)], "xx"))
    samples = language_samples(train.union(table(spark, ODD, None)))
    asked = table(spark, [prose(99, 30, "abcdefgh"), prose(98, 30, "aeioustr"), None, "", "12 %"])
    got = identify_language(asked, samples).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "xx", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in identify_language(asked, ()).collect()} == {"und"}


def test_counts_follow_edits(spark, odd):
    draw = random.Random(5)
    edits = spark.createDataFrame(
        [(i, n, draw.randrange(200), draw.randrange(30), draw.choice(["", " ", "x", "  new words ", prose(n, 300)]))
         for i in range(len(ODD)) for n in range(6)], "doc_id long, edit_no int, at int, removed int, inserted string")
    encode = encoder(default_folder())
    for row in apply_edits(count_tokens(odd, default_folder()), edits, default_folder()).collect():
        text = ODD[row.doc_id] or ""
        assert row.tokens_before == len(encode(text))
        for step in sorted(edits.where(F.col("doc_id") == row.doc_id).collect(), key=lambda step: step.edit_no):
            at = min(step.at, len(text))
            text = text[:at] + step.inserted + text[at + step.removed:]
        assert (row.text, row.tokens_after) == (text, len(encode(text)))


def test_quality_counts(spark):
    line = "This line has ten words and ends like it should."
    texts = [*ODD, f"{line}\n{line}\nHome | News | Sport | More | Log in", "\n".join(f"{w} | {w}x | menu |" for w in "abcdefgh")]
    for row in clean_lines(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + step for i, own in enumerate(windows) if windows.count(own) > 1 for step in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    verdicts = {r.doc_id: (r.kept, r.clean_text) for r in clean_lines(table(spark, texts)).collect()}
    assert verdicts[7] == (True, ODD[7]) and verdicts[len(texts) - 1] == (False, "")


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [*draw.normal(size=(300, 8)).round(2).tolist(), *[[0.5] * 8] * 90]
    rows = [*enumerate(vectors), (900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (3, vectors[3])]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = set(map(tuple, top_products(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0,
            shard_rows=60).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    want = set()
    for query in range(0, len(vectors), 50):
        scores = whole @ whole[query]
        best = sorted((-score, i) for i, score in enumerate(scores.tolist()) if i != query)[:5]
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want
