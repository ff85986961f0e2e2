"""Text operators on small made-up tables with odd rows, against plain Python versions of the same rules."""

import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestcurate.llm import (
    decontamination, line_chunks, mixing, page_text, personal_data, quality, secrets, sharding, simhash, spans, toxicity)

DOCUMENT = "doc_id long, text string, lang string, source string, shard int, fp string"


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdfglmnprst") for _ in range(rng.randint(2, 7))) for _ in range(n)) + "."


def documents(spark, texts):
    """Documents with a null id, a repeated row, and extra columns named like columns the operators add."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], None, None, None, None)], DOCUMENT)


ODD = ["", None, " \n\t", "one", "ÄÖ é 漢字", sentence(1, 30), sentence(1, 30), "a " * 20_000]


def test_secrets_are_found_where_a_regular_expression_search_finds_them(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 9
    texts = [*ODD, f"é password=token: abcdefgh {key} {'0a' * 20}", f'漢 API_KEY = "{"k9" * 6}" secret:abc', f"x {'Zz9-' * 8} y"]
    docs = documents(spark, texts).select("doc_id", "text", "source")
    report = secrets.secret_report(secrets.find_secrets(docs, "text", F.col("doc_id"), F.col("source")))
    got = {r["doc"]["doc_id"]: r for r in report.collect()}
    assert report.count() == len(texts) + 2
    rule = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        assigned = [m for m in rule.finditer(text or "") if len(m[1]) >= 6]
        assert got[i]["n_assign"] == len(assigned)
        assert all(f"assign:{m.start()}:{m.end()}" in got[i]["spans"] for m in assigned)
    assert got[8]["n_access"] == 1 and got[8]["n_hex"] == 1
    assert got[10]["spans"] == "live:2:34"


def test_a_widely_shared_value_counts_as_copied(spark):
    value = "Ab3" * 10  # made up
    docs = spark.createDataFrame([(i, f"see {value}", f"owner{i}") for i in range(4)], "doc_id long, text string, source string")
    rows = secrets.secret_report(secrets.find_secrets(docs, "text", F.col("doc_id"), F.col("source"))).collect()
    assert [(r["n_live"], r["n_copied"]) for r in rows] == [(0, 1)] * 4


def test_a_value_in_many_repositories_of_one_owner_counts_as_copied(spark):
    texts = ["see " + "Ab3" * 10] * 20 + ["see " + "Cd4" * 10]  # made up
    docs = spark.createDataFrame([(i, t, "owner") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = secrets.secret_report(secrets.find_secrets(docs, "text", F.col("doc_id"), F.col("source"))).orderBy("doc.doc_id").collect()
    assert [(r["n_live"], r["n_copied"]) for r in rows] == [(0, 1)] * 20 + [(1, 0)]
    assert [(r["spread"][0]["owners"], r["spread"][0]["repositories"]) for r in rows] == [(1, 20)] * 20 + [(1, 1)]


def test_personal_data_is_found_where_a_regular_expression_search_finds_it(spark):
    # Made-up addresses and numbers.
    texts = [*ODD, "é a.b@c.de_f@g.org x@y", "1.2.3.4.5.6.7.8 300.1.1.1 007.0.0.1", "4111 1111 1111 1111, 4111-1111-1111-1112",
             "+1 (202) 555-0143 +12 3", "9" * 5000 + " " + "a." * 5000 + "@" + "b." * 5000 + "c"]
    report = personal_data.personal_data_report(personal_data.find_personal_data(documents(spark, texts).select("doc_id", "text"), "text"))
    got = {r["doc"]["doc_id"]: r for r in report.collect()}
    counts = {i: tuple(got[i][f"n_{k}"] for k in personal_data.FIXED) for i in range(len(texts))}
    assert counts[8] == (2, 0, 0, 0) and got[8]["spans"].startswith("email:2:10,email:10:18")
    assert counts[9][1] == 3
    assert counts[10][2] == 1
    assert counts[11] == (0, 0, 0, 1)
    assert counts[12][0] == 1
    assert all(counts[i] == (0, 0, 0, 0) for i in range(8))


def test_names_addresses_and_local_phone_numbers_are_found(spark):
    # Made-up persons, places and numbers, and what only looks like them.
    rng = random.Random(6)

    def one(i):
        n, first, last = rng.randint(1, 99), rng.choice(["Anna", "Peter", "Maria", "John"]), rng.choice(["Kessler", "Moreau", "Whitfield"])
        return [
            ("please call ", f"{rng.randint(201, 989)}-555-01{n:02}", " today"), ("telefon ", f"(030) 12345{n:02}", " ab neun"),
            ("we met ", f"{first} {last}", " there"), ("it was signed, ", f"Dr. {first} {last}", " as before"),
            ("she lives at ", f"{n} Maple Street", ", near us"), ("er wohnt in der ", f"Lindenstraße {n}", " seit langem"),
            ("released on ", f"2024-01-{n % 28 + 1:02}", " at last", False), ("see order ", f"55512{n:02}", " again", False),
            ("the ", "Central Library", " is open", False), ("read ", f"Chapter {n}", " first", False), ("since ", f"March {n % 28 + 1}", " it rains", False),
        ][i % 11]

    planted = [one(i) for i in range(440)]
    docs = spark.createDataFrame([(i, f"{sentence(i, 8)} {p[0]}{p[1]}{p[2]}.") for i, p in enumerate(planted)], "doc_id long, text string")
    rows = personal_data.find_personal_data(docs, "text").select("doc.doc_id", "likely").join(docs, "doc_id").collect()
    hits = wrong = 0
    for r in rows:
        values = [r["text"][s["start"]:s["end"]] for s in r["likely"]]
        real = len(planted[r["doc_id"]]) == 3
        hits += real and planted[r["doc_id"]][1] in values
        wrong += sum(not real or v != planted[r["doc_id"]][1] for v in values)
    assert hits >= 0.9 * 240 and wrong <= 0.1 * hits


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = documents(spark, [sentence(i, 1 + i % 40) for i in range(600)])
    size = F.octet_length("text") + 8
    out = sharding.histogram_shards(docs, sharding.sort_key(F.col("doc_id"), F.col("text")), size, 5)
    rows = out.select("shard", "slot", size.alias("size")).toPandas()
    assert len(rows) == 602 and out.columns == [*[c for c in docs.columns if c != "shard"], "shard", "slot"]
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    parts = out.select("shard", "slot", F.spark_partition_id().alias("part")).collect()
    assert len({(r["shard"], r["part"]) for r in parts}) == len({r["part"] for r in parts}) == 5
    assert all([r["slot"] for r in parts if r["shard"] == k] == list(range(sum(r["shard"] == k for r in parts))) for k in range(5))
    assert sharding.histogram_shards(docs.limit(0), F.lit(1).cast("long"), F.lit(1), 5).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-2**62, 2**62, 40)
    prints = [int(x) ^ int(sum(1 << int(b) for b in set(rng.integers(0, 62, rng.integers(0, 4))))) for x in seeds for _ in range(8)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(prints)] + [(None, prints[0])], "doc_id long, fp long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(df, 4).collect()}
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    assert [got[i] for i in range(len(prints))] == label and got[None] == 0


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD)
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 7]


def test_matches_cover_every_window_and_short_item(spark):
    item = sentence(9, 14)
    benchmark = spark.createDataFrame([(1, item), (2, "Zwei Wörter"), (3, None), (4, "--"), (1, item)], "item_id long, text string")
    texts = [*ODD, f"x {item.upper()} y", "a zwei, WöRTER b zwei", " ".join(item.split()[:9])]
    found = decontamination.verbatim_matches(documents(spark, texts), "text", benchmark)
    docs = found.select("doc.doc_id", F.col("matches").alias("m"), decontamination.words_hit(F.col("matches")).alias("hit"))
    got = {r["doc_id"]: r for r in docs.collect()}
    assert [got[i]["hit"] for i in range(len(texts))] == [0] * 8 + [14, 2, 0]
    assert {(m["item_id"], m["start"], m["length"]) for m in got[8]["m"]} == {("1", 1, 14)}
    assert decontamination.decontaminate(documents(spark, texts), benchmark).count() == len(texts)


def test_matches_equal_a_comparison_of_all_words():
    rng = random.Random(8)
    texts = [" ".join(rng.choice("ab" if k % 2 else "abcdz") for _ in range(rng.randint(0, 40))) for k in range(60)]
    items = [(str(k), " ".join(rng.choice("ab" if k % 2 else "abcd") for _ in range(rng.randint(0, 12)))) for k in range(20)]
    got = decontamination.search(texts, decontamination.benchmark_suffixes(items, 4))
    for text, matches in zip(texts, got):
        own, expected = text.split(), set()
        for item_id, item in items:
            other = item.split()
            for i in range(len(own)):
                for j in range(len(other)):
                    if i and j and own[i - 1] == other[j - 1]:
                        continue
                    n = 0
                    while i + n < len(own) and j + n < len(other) and own[i + n] == other[j + n]:
                        n += 1
                    if n >= min(4, len(other)):
                        expected.add((item_id, j, i, n))
        assert {tuple(m.values()) for m in matches} == expected and len(matches) == len(expected)


def test_a_repeated_word_gives_one_match_for_each_place():
    found = decontamination.search(["a " * 20_000], decontamination.benchmark_suffixes([("1", "a " * 2_000)], 10))[0]
    assert len(found) < 22_000 and max(m["length"] for m in found) == 2_000


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    items = [sentence(700 + i, 12) for i in range(9)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [*items, *ODD])
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 200)
    found = decontamination.verbatim_matches(docs, "text", benchmark).select("doc.doc_id", "matches.item_id").collect()
    assert len(found) == docs.count() and all(r["item_id"] == ([str(r["doc_id"])] if (r["doc_id"] or 0) < 9 else [])
                                              for r in found if r["doc_id"] is not None)
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == docs.count()


def test_toxicity_is_learned_from_labels(spark):
    texts = [sentence(i, 40) + (" zorgon blat" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    weights = toxicity.toxicity_model(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(weights, F.col("text"), spark)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.drop_toxic(docs, labels.limit(0), 0.3).count() == 402


def test_statistics_count_repeats(spark):
    words = "a b c d e f g h"
    assert quality.statistics(f"{words} x {words}\n{words}\n\n#")[:5] == [26, 26, 1, 0, 24]
    assert quality.statistics(None)[:5] == [0, 0, 0, 0, 0]
    x = np.random.default_rng(1).random((800, 2))
    forest = quality.grow(x, (x[:, 0] + 0.2 * x[:, 1] < 0.5).astype(float), [-1, 0])
    line = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.4)])
    assert (np.diff(forest.scores(line)) <= 1e-12).all() and forest.scores(line)[0] > 0.9 > 0.1 > forest.scores(line)[-1]


def test_mix_has_its_target_shares(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "a" if i % 10 else "b") for i in range(5000)], "doc_id long, text string, source string")
    rows = mixing.mix(docs, {"source": F.col("source")}, F.lit(10), 0.5, 0.4).toPandas()
    assert len(rows) == 5000 and abs(rows["selected"].mean() - 0.4) < 0.03
    assert abs((rows[rows["selected"]]["source"] == "b").mean() - 0.25) < 0.03
    assert mixing.mix_corpus(documents(spark, ODD), 0.7, 0.7).count() == 10


def test_mix_rakes_small_levels_and_lifts_them_fully(spark):
    # One source holds a third, 200 others the rest; one language holds nine tenths, ten others a hundredth each.
    rng = random.Random(4)
    rows = [(i, f"t{i}", "hot" if rng.random() < 1 / 3 else f"s{rng.randrange(200)}",
             "en" if rng.random() < 0.9 else f"l{rng.randrange(10)}") for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    dimensions = {"source": F.col("source"), "lang": F.col("lang")}
    out = mixing.mix(docs, dimensions, F.lit(10), 0.7, 0.7).toPandas()
    for d in dimensions:
        present = out[d].value_counts(normalize=True)
        target = present ** 0.7 / (present ** 0.7).sum()
        raked = out.groupby(d)["factor"].sum() / out["factor"].sum()
        assert (raked / target - 1).abs().max() < 0.01
        mixed = out.groupby(d)["copies"].sum() / out["copies"].sum()
        assert (mixed - target).abs().max() < 0.02
    given = mixing.mix(docs, dimensions, F.lit(10), 0.7, 0.7, targets={"lang": {"en": 0.5}})
    picked = mixing.in_mix(given)
    assert abs(picked.where("lang = 'en'").count() / picked.count() - 0.5) < 0.02


def test_topics_do_not_depend_on_a_text_with_many_copies(spark):
    # The hash of this word is lower than that of nearly any other text.
    docs = spark.createDataFrame([("word1331",)] * 5000 + [(f"{sentence(i, 20)}",) for i in range(200)], "text string")
    assert len(np.unique(mixing.topic_centres(docs, "text"), axis=0)) == mixing.TOPICS


def test_repeated_passages_stay_once(spark):
    passage = " ".join(sentence(100 + i, 8) for i in range(9))
    texts = [f"{sentence(i, 9)}\n{passage}\n{sentence(50 + i, 9)}" for i in range(3)]
    docs = documents(spark, [*texts, *ODD])
    out = line_chunks.dedupe_chunks(docs, "doc_id", "text")
    left = {r["doc_id"]: r["text"] for r in out.where("doc_id IS NOT NULL").collect()}
    assert out.count() == len(texts) + len(ODD) + 2 and out.columns == [*docs.columns, "n_removed"]
    assert sum(passage in left[i] for i in range(3)) <= 1
    assert all(sentence(i, 9) in left[i] and sentence(50 + i, 9) in left[i] for i in range(3))
    assert left[3] == "" and left[4] is None and left[6] == "one"


def test_repeated_passages_go_however_their_lines_run(spark):
    def lines(seed, n, each):  # made-up text without sentence ends
        return "\n".join(sentence(seed * 100 + i, each)[:-1] for i in range(n))

    rng = random.Random(3)
    kanji = ["".join(chr(rng.randint(0x4E00, 0x9FA0)) for _ in range(60)) for _ in range(5)]
    passages = [lines(1000 + i, (1, 3, 5)[i % 3], 60 // (1, 3, 5)[i % 3]) for i in range(36)] + kanji
    texts = [f"{sentence(2 * i + j, 12)}\n{p}\n{sentence(5000 + 2 * i + j, 12)}" for i, p in enumerate(passages) for j in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_chunks.dedupe_chunks(docs, "doc_id", "text").collect()}
    for i, p in enumerate(passages):
        pair = [left[2 * i], left[2 * i + 1]]
        assert sum(p in t for t in pair) == 1
        short = min(pair, key=len)
        assert not any(w in short for w in (p[:20], p[-20:], p[len(p) // 2:][:20]))
        assert all(sentence(k + 2 * i + j, 12)[:-1] in pair[j] for j in (0, 1) for k in (0, 5000))


def test_a_cut_glues_no_words_and_finds_passages_inside_lines(spark):
    passages = [sentence(3000 + i, 50)[:-1] for i in range(60)]
    texts = [f"{sentence(2 * i + j, 15)[:-1]} {p} {sentence(6000 + 2 * i + j, 15)}" for i, p in enumerate(passages) for j in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_chunks.dedupe_chunks(docs, "doc_id", "text").collect()}
    known = {w for t in texts for w in t.split()}
    assert all(set(t.split()) <= known for t in left.values())
    single = sum(sum(p in left[2 * i + j] for j in (0, 1)) == 1 for i, p in enumerate(passages))
    assert single >= 0.95 * len(passages)
    assert all(sentence(2 * i + j, 15)[:-1] in left[2 * i + j] for i in range(60) for j in (0, 1))


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p", ""),
    ("<nav><a href=x>Menu</a></nav><article><h1>A&amp;B</h1><p>One\n two<br>three<p>Four <b>five</b>.</article><footer>End</footer>",
     "A&B\n\nOne two three\n\nFour five."),
    ("<article><p>Text of the article, long enough.</p><div class='comments'><p>A reader says something here.</p></div></article>",
     "Text of the article, long enough."),
])
def test_main_text(html, text):
    assert page_text.extract(html, page_text.learn(iter([]))) == text


def test_deep_pages_take_time_in_proportion():
    def seconds(depth):
        html = "<p>" + "<b>x" * depth + "<div>y</div></i>" * depth
        begin = time.process_time()
        page_text.parse(html)
        return time.process_time() - begin

    assert seconds(40_000) < 8 * max(seconds(10_000), 0.05)


def test_copies_of_a_page_count_once_in_the_model(spark):
    page = "<body><nav><a href=x>Home</a></nav><article><p>{}</p></article></body>"
    html = [page.format(sentence(i, 20)) for i in range(30)] + [None, ""]
    once = page_text.page_model(spark.createDataFrame([(h, 1) for h in html], "html string, h int"))
    assert once == page_text.page_model(spark.createDataFrame([(h, 1) for h in html + html[:1] * 300], "html string, h int"))
    assert once == pytest.approx(page_text.learn(iter(html)))
    assert page_text.page_model(spark.createDataFrame([], "html string")) == page_text.learn(iter([]))


def test_many_long_comments_are_not_content():
    def page(seed, comments):  # made-up pages
        article = "".join(f"<p>{sentence(seed * 50 + i, 40)}</p>" for i in range(5))
        said = "".join(f"<p>{sentence(seed * 50 + 10 + i, 40)}</p>" for i in range(comments))
        return f"<body><nav><a href=x>Home</a></nav><article>{article}</article><div class='comments'>{said}</div></body>"

    model = page_text.learn(iter([page(i, 1) for i in range(50)]))
    assert page_text.extract(page(90, 30), model) == page_text.extract(page(90, 0), model) != ""


def test_running_totals_of_any_length(spark):
    lengths = [0, 1, spans.BLOCK, spans.BLOCK + 1, spans.BLOCK ** 2 + 1, 3 * spans.BLOCK ** 2 + 5]
    rows = [(n, [i * 7 % 13 for i in range(n)]) for n in lengths]
    table = spark.createDataFrame([*rows, (-1, None)], "n int, steps array<int>")
    found = {r["n"]: r["totals"] for r in table.select("n", spans.running_totals(F.col("steps")).alias("totals")).collect()}
    assert found == {-1: []} | {n: list(itertools.accumulate(steps)) for n, steps in rows}
