"""Removing passages that repeat across documents, cut where their content says.

A text is a sequence of lines, and a long line is cut further before words with
certain first letters, so the same words are cut alike wherever they stand. A
rolling hash over the hashes of neighbouring pieces chooses where a chunk
begins: wherever it falls. Chunks that occur more than once propose repeats; the
bytes decide, and every repeat is extended to the first word on either side
that differs. A passage stays at its first place only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestcurate.llm.spans import given, running_totals
from nestcurate.sources.tables import shared_dir

#: Characters of scripts that put no blanks between words; each counts as a word.
BARE = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿"
#: A piece ends before a word that begins with one of the first letters of its alphabet: about every fourth does.
LATIN_LETTERS = "a-eA-E"
OTHER_LETTERS = "а-дА-ДαβγδΑΒΓΔא-דا-ث"
#: In scripts without blanks it ends after one of these characters, about one in five.
LAST_BARE = "ก-คက-ငあ-おア-オ" + "".join(f"{chr(at)}-{chr(at + 127)}" for at in range(0x3400, 0x9F80, 640))


def _piece(word: str, letters: str, end: str) -> str:
    """A pattern for words up to the next such place; every loop is possessive, so its cost is a glance at each character."""
    return rf"(?=[\s\S])(?:{word}*+[ \t](?![{letters}]))*+{word}*+(?:[ \t]|\n++|{end}\z)"


PIECE = _piece(r"[^ \t\n]", LATIN_LETTERS, "")
#: Texts that hold letters of other alphabets have more places to cut; Latin words are cut alike in both.
WIDE_PIECE = _piece(rf"[^ \t\n{LAST_BARE}]", LATIN_LETTERS + OTHER_LETTERS, f"[{LAST_BARE}]|")
#: Shorter passages repeat by chance and stay. Fifty words always have more bytes.
LEAST_BYTES = 80
#: Equal chunks side by side with fewer bytes are no sign of a longer passage.
LEAST_SIGN = 30
#: A repeat is extended by at most this many bytes on either side of its chunks.
REACH = 400
#: Texts are told apart by this many bits of their key before any text moves: 4 million small numbers at most.
SIEVE_BITS = 22


def with_chunks(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``chunks``: structs of start, end (in bytes) and hash, which together cover the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    wide = (F.octet_length(body) > F.length(body)) & body.rlike("[\u0370-\u9fff]")
    pieces = docs.withColumn("__pieces", F.when(wide, F.regexp_extract_all(body, F.lit(WIDE_PIECE), F.lit(0))).otherwise(
        F.regexp_extract_all(body, F.lit(PIECE), F.lit(0))))
    rolled = pieces.withColumn("__rolled", F.transform(
        "__pieces", lambda piece, i: F.xxhash64(piece, F.get("__pieces", i - 1))))

    def begins(i: Column) -> Column:
        # Hashes seldom rise for long, so few chunks are long. Equal ones are a word said over and over, which is one chunk.
        return (i == 0) | (F.get("__rolled", i) < F.get("__rolled", i - 1))

    count = F.size("__pieces")
    cut = rolled.withColumn("__cuts", F.when(count > 0, F.filter(F.sequence(F.lit(0), count - 1), begins)).otherwise(
        F.array().cast("array<int>")))

    def chunk(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("__cuts", i + 1), count)
        return F.array_join(F.slice("__pieces", start + 1, end - start), "")

    parts = cut.withColumn("__parts", F.transform("__cuts", chunk))
    ended = parts.withColumn("__ends", running_totals(F.transform("__parts", F.octet_length)))
    return ended.withColumn("chunks", F.zip_with("__parts", "__ends", lambda part, end: F.struct(
        (end - F.octet_length(part)).alias("start"), end.alias("end"), F.xxhash64(part).alias("hash")))).drop(
        "__pieces", "__rolled", "__cuts", "__parts", "__ends")


def _common(ours: Column, theirs: Column, whole: Column, backwards: bool) -> Column:
    """Bytes of the words that two pieces of equal length share from their near end; the far word counts if ``whole``."""
    def near(of: Column, n: Column) -> Column:
        return F.substring(of, -n, n) if backwards else F.substring(of, F.lit(1), n)

    def shared(pair: Column) -> Column:
        # Twice as many equal bytes are equal half as often: the length is found bit by bit.
        steps = F.array(*[F.lit(1 << bit) for bit in range(REACH.bit_length() - 1, -1, -1)])
        return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
            (n + step <= pair["size"]) & (near(pair["ours"], n + step) == near(pair["theirs"], n + step)), n + step).otherwise(n))

    def in_words(pair: Column, n: Column) -> Column:
        edge = rf"(?s)[\s{BARE}].*$" if backwards else rf"(?s)^.*[\s{BARE}]"
        return F.when(n == 0, 0).when((n == pair["size"]) & whole, n).otherwise(
            F.octet_length(F.regexp_extract(near(pair["ours"], n).cast("string"), edge, 0)))

    pair = F.struct(ours.alias("ours"), theirs.alias("theirs"), F.length(ours).alias("size"))
    return given(pair, lambda p: F.when(p["size"] > 0, given(shared(p), lambda n: in_words(p, n))).otherwise(0))


def _repeat(body: Column, m: Column) -> Column:
    """The place in ``body`` of a proposed repeat, extended as far as it goes; empty if the bytes differ."""
    size, at = m["end"] - m["start"], F.least(m["from"], F.lit(REACH))
    after = m["end"], at + size
    left = F.least(m["start"], at)
    right = F.least(F.length(body) - after[0], F.length(m["original"]) - after[1])

    def piece(of: Column, start: Column, length: Column) -> Column:
        return F.substring(of, start + 1, length)

    def blank(at: Column) -> Column:
        return piece(body, at, F.lit(1)).isin(*[bytearray(c) for c in (b" ", b"\n", b"\t", b"\r")])

    before = _common(piece(body, m["start"] - left, left), piece(m["original"], at - left, left),
                     (left == m["start"]) | blank(m["start"] - left - 1), True)
    behind = _common(piece(body, after[0], right), piece(m["original"], after[1], right),
                     (after[0] + right == F.length(body)) | blank(after[0] + right), False)
    same = piece(body, m["start"], size) == piece(m["original"], at, size)
    return F.when(same, F.struct((m["start"] - before).alias("start"), (m["end"] + behind).alias("end"))).otherwise(
        F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))


def _apart(body: Column, r: Column) -> Column:
    """A repeat without its last blank where the words around it would otherwise run together."""
    def blank(at: Column) -> Column:
        return F.substring(body, at + 1, F.lit(1)).isin(*[bytearray(c) for c in (b" ", b"\n", b"\t", b"\r")])

    kept = (r["start"] > 0) & ~blank(r["start"] - 1) & blank(r["end"] - 1)
    return F.struct(r["start"].alias("start"), (r["end"] - kept.cast("int")).alias("end"))


def dedupe_chunks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` without repeated passages: ``text`` is shortened, and ``n_removed`` counts the passages taken out.

    Of equal passages of ``LEAST_BYTES`` or more, the one in the document
    with the smallest hash of id and text stays, at its first place there.
    Documents equal in id and text are one document and are treated alike.
    Null texts stay null; all rows are kept.
    """
    shared_dir(docs.sparkSession)
    key, source = ["key", "check"], ["from_key", "from_check"]
    columns = [c for c in docs.columns if c != "n_removed"]
    rows = docs.select(F.struct(*columns).alias("doc"),
                       F.xxhash64(doc_id, text).alias("key"), F.xxhash64(text, doc_id).alias("check"))
    texts = rows.select(F.col("doc")[text].alias("text"), *key)
    # An outer generator: for an inner one, Spark would first cut every text only to see whether it has chunks.
    places = with_chunks(texts, "text").select(*key, F.explode_outer("chunks").alias("chunk")).where(
        "chunk IS NOT NULL").select(*key, "chunk.*")
    here = F.struct(*key, "start")
    copies = places.withColumn("first", F.min(here).over(Window.partitionBy("hash"))).where(here != F.col("first"))

    # Chunks side by side in both documents are one repeat.
    aligned = copies.groupBy(*key, F.col("first.key").alias("from_key"), F.col("first.check").alias("from_check"),
                             (F.col("start") - F.col("first.start")).alias("shift")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("parts"))
    opening = F.filter("parts", lambda p, i: ~F.get("parts", i - 1)["end"].eqNullSafe(p["start"]))
    closing = F.filter("parts", lambda p, i: ~F.get("parts", i + 1)["start"].eqNullSafe(p["end"]))
    repeats = aligned.select(*key, *source, "shift", F.explode(F.zip_with(
        opening, closing, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))).alias("run")).select(
        *key, *source, "run.*", (F.col("run.start") - F.col("shift")).alias("from"),
        (F.col("run.end") - F.col("shift")).alias("to")).where(F.col("end") - F.col("start") >= LEAST_SIGN).checkpoint()

    # The text of every repeat with what surrounds it, from the document where it stays.
    givers = repeats.groupBy(*source).agg(F.collect_set(F.struct("from", "to")).alias("given")).withColumnsRenamed(
        dict(zip(source, key)))
    sieve = F.shiftrightunsigned("key", 64 - SIEVE_BITS).alias("sieve")
    likely = texts.select("*", sieve).join(F.broadcast(givers.select(sieve).distinct()), "sieve", "left_semi").drop("sieve")
    begin = F.greatest(F.col("one.from") - REACH, F.lit(0))
    originals = likely.join(givers, key).dropDuplicates(key).select(
        *[F.col(k).alias(s) for k, s in zip(key, source)], F.col("text").cast("binary").alias("body"),
        F.explode("given").alias("one")).select(
        *source, "one.*", F.substring("body", begin + 1, F.col("one.to") + REACH - begin).alias("original"))
    proposed = repeats.join(originals, [*source, "from", "to"]).groupBy(*key).agg(
        F.collect_list(F.struct("start", "end", "from", "original")).alias("proposed"))

    # One join brings texts and repeats together.
    marked = rows.join(proposed, key, "left").withColumn("body", F.when(
        F.col("proposed").isNotNull(), F.col("doc")[text].cast("binary")))
    extended = marked.withColumn("found", F.transform("proposed", lambda m: _repeat(F.col("body"), m)))
    found = extended.withColumn("found", F.array_sort(F.transform(F.filter(
        "found", lambda r: r["end"] - r["start"] >= LEAST_BYTES), lambda r: _apart(F.col("body"), r))))

    def step(seen: Column, r: Column) -> Column:
        apart = (r["start"] > seen["at"]) | (seen["n"] == 0)
        gap = F.substring("body", seen["at"] + 1, r["start"] - seen["at"]).cast("string")
        return F.struct(F.greatest(seen["at"], r["end"]).alias("at"), (seen["n"] + apart.cast("int")).alias("n"),
                        F.when(r["start"] > seen["at"], F.concat(seen["left"], gap)).otherwise(seen["left"]).alias("left"))

    none = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.lit("").alias("left"))
    shortened = found.withColumn("rest", F.when(F.size("found") > 0, F.aggregate("found", none, step)))
    left = F.when(F.col("rest").isNull(), F.col("doc")[text]).otherwise(F.concat(
        "rest.left", F.substring("body", F.col("rest.at") + 1, F.length("body")).cast("string")))
    return shortened.select(
        *[left.alias(c) if c == text else F.col("doc")[c].alias(c) for c in columns],
        F.coalesce("rest.n", F.lit(0)).alias("n_removed"))
