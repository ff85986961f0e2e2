"""Dataset manifest, page archives and ranked search on small made-up tables, against plain Python versions."""

import base64
import gzip
import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nestcurate.llm import archives, merkle, ranking

DOCUMENT = "doc_id long, text string, lang string, digest string, tree int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes, paths):
    """The top of ``nodes``, a list of (digest, members); every member's path gets its siblings."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            digests = [digest for digest, _ in run]
            for j, (_, members) in enumerate(run):
                for member in members:
                    paths[member].append(("".join(digests[:j]), "".join(digests[j + 1:])))
            above.append((sha(*digests), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0]


def test_manifest_equals_a_plain_tree(spark):
    # 600 rows of one language span several windows; one language has a single row, and columns clash with inner names.
    rows = [(i, None if i % 7 == 0 else f"Text {i} é", "en" if i < 600 else None if i < 665 else "ß", "x", i) for i in range(666)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    found = merkle.manifest(docs, merkle.row_digest(F.col("doc_id"), F.col("text")), F.col("lang"), F.col("doc_id"))
    got = {r["row"]["doc_id"]: r for r in found.withColumn("again", merkle.folded(F.col("leaf"), F.col("path"))).withColumn(
        "forged", merkle.folded(F.lit(sha("other")), F.col("path"))).withColumn("proof", merkle.proof_digest(F.col("path"))).collect()}

    def leaf(i, text):
        return sha(f"{len(str(i))}:{i}", "-" if text is None else f"{len(text.encode())}:{text}")

    paths = defaultdict(list)
    groups = [[(leaf(r[0], r[1]), [r[0]]) for r in rows if r[2] == lang] for lang in (None, "en", "ß")]
    subroots = [plain_tree(g, paths) for g in groups]
    root = plain_tree(subroots, paths)[0]
    for digest, members in subroots:
        for i in members:
            r = got[i]
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf(i, rows[i][1]), digest, root)
            assert [tuple(step) for step in r["path"]] == paths[i]
            assert r["again"] == root != r["forged"]
            assert r["proof"] == sha(*[side for step in paths[i] for side in step])


def test_manifest_of_odd_tables(spark):
    odd = spark.createDataFrame([(1, "a", None, None, None)] * 3 + [(None, None, None, None, None)], DOCUMENT)
    found = merkle.manifest(odd, merkle.row_digest(F.col("text")), F.col("lang"), F.col("doc_id")).collect()
    leaves = [sha("-")] + [sha("1:a")] * 3
    assert len(found) == 4 and {r["root"] for r in found} == {sha(*leaves)}
    assert merkle.manifest(odd.limit(0), F.col("text"), F.col("lang"), F.col("doc_id")).count() == 0
    alone = merkle.manifest(odd.limit(1), F.lit("x"), F.col("lang"), F.col("doc_id")).first()
    assert (alone["leaf"], alone["subroot"], alone["root"], alone["path"]) == ("x", "x", "x", [])


PAGES = [(i, f"http://a/{i}", "<p>" + "same" * 50 if i % 3 == 0 else f"<p>é {i}\r\n\r\n" * (i + 1)) for i in range(1, 120)] + [
    (200, "http://a/b c\r\nWARC-Type: x", ""), (201, None, None), (-5, "漢", "<p>" + "same" * 50), (None, "nokey", "<p>" + "same" * 50)]


def write(spark, pages, folder, **options):
    columns = [F.col(c) for c in ("page_id", "url", "html")]
    return archives.write_archives(pages, f"file://{folder}", *columns, "2024-01-01T00:00:00Z", **options)


def test_pages_come_back_from_their_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "LEAST_SHARD", 20_000)
    monkeypatch.setattr(archives, "BLOCK_BITS", 2)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("shard", F.lit("x"))
    manifest = write(spark, pages.repartition(5), tmp_path / "a", file_bytes=3000, least_revisit=1)
    files = {r["name"]: r for r in manifest.collect()}
    assert len({n[:12] for n in files}) > 1 and any(n.endswith("-00001.warc.gz") for n in files)
    assert not list((tmp_path / "a").glob("unfinished*"))
    for name, r in files.items():
        data = (tmp_path / "a" / name).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (r["bytes"], r["sha256"])
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == r["records"]
    got = {r["record_id"] and int(r["record_id"]): r for r in archives.read_archives(spark, f"file://{tmp_path}/a", batch_bytes=900).collect()}
    assert len(got) == len(PAGES) and all(r["intact"] for r in got.values())
    for key, url, html in PAGES:
        r, payload = got[key], (html or "").encode()
        copy = "same" in (html or "") and key != -5
        assert (r["record_type"], r["refers_to"]) == (("revisit", "-5") if copy else ("response", None))
        assert r["payload"] == (None if copy else payload)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r["url"] == (url if key != 200 else "http://a/b%20c%0D%0AWARC-Type:%20x")

    # Other partitions, and so other blocks, give the same files.
    again = write(spark, pages.repartitionByRange(3, F.col("page_id").desc()), tmp_path / "b", file_bytes=3000, least_revisit=1)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in files.values()}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write(spark, pages, tmp_path / "a")


def test_damage_shows_and_an_empty_table_has_no_archives(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:2], "page_id long, url string, html string")
    name = write(spark, pages, tmp_path / "a").first()["name"]
    text = gzip.decompress((tmp_path / "a" / name).read_bytes())
    (tmp_path / "a" / name).write_bytes(gzip.compress(text.replace("é 1".encode(), "é 7".encode(), 1)))
    (tmp_path / "a" / f".{name}.crc").unlink(missing_ok=True)
    assert {r["record_id"]: r["intact"] for r in archives.read_archives(spark, f"file://{tmp_path}/a").collect()} == {"1": False, "2": True}
    assert write(spark, pages.limit(0), tmp_path / "b").count() == 0
    assert archives.read_archives(spark, f"file://{tmp_path}/b").count() == 0


def full_scores(docs, items, k):
    """Every document scored for every item; null keys rank last among equals."""
    def terms(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(key, Counter(terms(text))) for key, text in docs]
    holding = Counter(w for _, c in counted for w in c)
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    found = []
    for name, text in items:
        scored = []
        for key, c in counted:
            length = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length))
                        for w in terms(text) if w in c)
            scored += [(-score, key is None, key)] if score > 0 else []
        found += [(name, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:k])]
    return found


def plain(rows):
    return sorted(map(tuple, rows), key=str)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    vocabulary = [f"W{i}" if i % 2 else f"ü{i}" for i in range(60)]
    texts = [" ".join(vocabulary[(i * j * j + j) % (3 + i % 57)] for j in range(1 + i * 7 % 90)) for i in range(300)]
    docs = [*enumerate(texts), *((400 + i, texts[5]) for i in range(30)), (None, texts[5]), (500, None), (501, "-- ,"), (502, "w1 " * 30_000)]
    items = [(1, "w1 w3 ü2 w1"), (2, texts[5]), (3, None), (4, "unknown"), (5, " ".join(vocabulary)), (None, "ü4")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit(1)).repartition(7)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    wanted = plain(full_scores(docs, items, 10))
    assert plain(ranking.top_documents(frame, asked, 10).collect()) == wanted
    monkeypatch.setattr(ranking, "BLOCK_CHARS", 100)
    assert plain(ranking.top_documents(frame, asked, 10).collect()) == wanted


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([("a", "one two"), ("b", "one")], "doc_id string, text string")
    asked = spark.createDataFrame([(1, "two")], "item_id int, text string")
    assert [tuple(r)[:3] for r in ranking.top_documents(docs, asked, 3).collect()] == [(1, 1, "a")]
    assert ranking.top_documents(docs.limit(0), asked, 3).count() == 0
    assert ranking.top_documents(docs, asked.limit(0), 3).count() == 0
