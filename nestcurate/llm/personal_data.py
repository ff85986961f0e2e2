"""Personal data found by labelers that vote, weighed by how reliable each one turns out to be.

Strict patterns give spans that always count. Looser patterns only propose
candidates: numbers like those of cards, phone numbers without a country
code, handles, names of persons and postal addresses. On every candidate,
format, gazetteer, context and boundary labelers vote for, against, or not at
all. Votes that occur together are counted over the corpus;
expectation-maximisation on the counts estimates each labeler's reliability
for each kind without any labels, and its verdicts train a logistic
classifier over votes and sizes that decides on the candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcurate.llm.spans import labelled, with_spans, written
from nestcurate.sources.tables import shared_dir

#: A capitalised word or short abbreviation, and such a word after particles.
WORD = r"\p{Lu}(?:\p{Ll}{0,3}+\.|[\p{L}'’-]++)"
NEXT = rf"(?:\x20(?:de|la|del|des|du|di|da|van|von|der|den)){{0,2}}+\x20{WORD}"
HOUSE = r"\x20[0-9]{1,4}+[a-z]?+(?![\p{L}\p{N}.,]\p{N}|[\p{L}\p{N}])"
#: Two capitalised words or more, or some with a house number before or after them.
PROPER = (
    rf"(?<![\p{{L}}\p{{N}}.,])(?:{WORD}(?:(?:{NEXT})++(?:{HOUSE})?+|{HOUSE})"
    rf"|[0-9]{{1,5}}+[a-z]?+,?+(?:\x20(?:rue|avenue|boulevard|place|chemin|quai))?+(?:{NEXT})++)")

#: A run that a match could start in is entered only at its head or right after the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "handle": r"(?<![A-Za-z0-9@._%+-])@[A-Za-z0-9_]{3,30}+(?![.@A-Za-z0-9_])",
    "proper": PROPER,
}
FIXED = ("email", "ip", "card", "phone")
LOOSE = ("number", "local", "handle", "name", "address")

#: Leading card digits and country codes that are in wide use.
CARD_PREFIXES = "3[47]|4|5[1-5]|6011|65|2[2-7]"
PHONE_CODES = "1|33|34|39|41|43|44|49|52|55|61|81|86|91"
#: Common given names of the languages that the corpus is expected to hold.
GIVEN_NAMES = (
    "Alexander|Alice|Amanda|Amy|Ana|Andrea|Andreas|Andrew|Angela|Anna|Anne|Anthony|Antonio|Barbara|Ben|Brian|Camille|Carlos|"
    "Carmen|Carol|Catherine|Charles|Charlotte|Christian|Christine|Claire|Claudia|Daniel|David|Deborah|Diego|Donald|Edward|Elena|"
    "Elizabeth|Emily|Emma|Eric|Eva|Felix|Fernando|Francisco|Frank|Gabriel|George|Hannah|Hans|Helen|Henry|Isabel|Jack|Jacques|"
    "James|Jan|Javier|Jean|Jennifer|Jessica|Joe|John|Jonas|Jorge|José|Joseph|Juan|Julia|Julie|Karen|Karl|Katharina|Kevin|Klaus|"
    "Laura|Lena|Linda|Lisa|Louis|Lucas|Lucía|Luis|Manuel|Maria|María|Marie|Mark|Martin|Mary|Matthew|Max|Michael|Michel|Miguel|"
    "Nancy|Nicolas|Nina|Olivia|Pablo|Patricia|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Rachel|Richard|Robert|Sabine|Sandra|Sara|"
    "Sarah|Sofia|Sophie|Stefan|Stephen|Steven|Susan|Thomas|Ursula|William|Wolfgang")
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sra?"
#: Words for streets, alone or at the end of a longer word.
STREETS = (
    r"\b(?:street|st|avenue|ave|road|rd|lane|ln|drive|boulevard|blvd|court|rue|place|chemin|quai|calle|avenida|plaza|paseo|via|piazza)\b|"
    r"(?:stra(?:ß|ss)e|str\.|weg|gasse|platz|allee)(?![\p{L}])")
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December|Januar|Februar|März|Mai|Juni|Juli|Oktober|Dezember"
#: Words just before a value that announce it, and words that announce some other number.
ANNOUNCING = "mail|e-mail|contact|phone|tel|mobile|call|fax|card|visa|iban|account|write to|reach|follow|kontakt|telefon|correo|courriel"
DENYING = "version|order|invoice|isbn|issn|doi|release|build|page|error|serial|sku|part no|chapter|figure|section|model"
NAMING = "name is|name|signed|sincerely|regards|contact|ask for|written by|call|grüßen|gruß|heiße|appelle|llamo|saludos"
LIVING = "address|lives? at|living at|ship to|deliver to|send to|visit us at|adresse|anschrift|wohnt in|habite|domicilio|dirección"

LABELERS = ("format", "gazetteer", "context", "boundary")
#: Candidates of more words or groups of digits count as this long.
MOST_WORDS = 4
EM_ROUNDS = 25


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    from_right = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(from_right, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _fixed(kind: str) -> Column:
    """Matches of a strict kind that hold."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    holds = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{octet}(?:\.{octet}){{3}}$"),
        "card": lambda s: F.length(_digits(s["value"])).between(12, 19) & luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }
    return F.filter(kind, holds[kind])


def _digit_count(s: Column) -> Column:
    return F.length(_digits(s["value"]))


def _from(s: Column, start: Column, value: Column, before: Column) -> Column:
    """The span ``s`` with another beginning."""
    return F.struct(start.alias("start"), s["end"].alias("end"), value.alias("value"), before.alias("before"), s["after"].alias("after"))


def _with_area(s: Column, i: Column) -> Column:
    """The run of digits at ``i`` with the area code before it, a run of its own in brackets or before a slash."""
    code = F.get("card", i - 1)
    bracket = s["before"].rlike(r"^\)\x20?$") & code["before"].endswith("(") & code["value"].rlike("^[0-9]{2,5}$")
    slash = s["before"].rlike(r"^/\x20?$") & code["value"].rlike("^0[0-9]{1,4}$")
    opening = F.when(bracket, "(").otherwise("")
    whole = _from(s, code["start"] - F.length(opening), F.concat(opening, code["value"], s["before"], s["value"]),
                  F.left(code["before"], F.length(code["before"]) - F.length(opening)))
    return F.when(bracket | slash, whole).otherwise(_from(s, s["start"], s["value"], s["before"]))


def _from_name(s: Column) -> Column:
    """Capitalised words from the title or given name on, if there is one."""
    person = F.regexp_extract(s["value"], rf"(?:\b(?:{TITLES})\b\.?\x20.+|\b(?:{GIVEN_NAMES})\b\x20.+)$", 0)
    cut = F.when(person == "", 0).otherwise(F.length(s["value"]) - F.length(person))
    return _from(s, s["start"] + cut, F.substring(s["value"], cut + 1, F.length(s["value"])),
                 F.concat(s["before"], F.left(s["value"], cut)))


def _candidates() -> dict[str, Column]:
    """Spans that may be personal data, by kind."""
    abroad = "^(?:00|011)[1-9]"
    unproven = F.filter("card", lambda s: _digit_count(s).between(12, 19) & ~luhn(_digits(s["value"])))
    short = F.filter(F.transform("card", _with_area), lambda s: _digit_count(s) <= 11)
    return {
        "number": F.filter(unproven, lambda s: ~s["value"].rlike(abroad)),
        "local": F.filter(F.concat(short, F.filter(unproven, lambda s: s["value"].rlike(abroad))),
                          # The rest of a number with a country code is no number of its own.
                          lambda s: _digit_count(s).between(7, 15) & ~s["before"].rlike(r"\+[\x20().0-9-]*$")),
        "handle": F.col("handle"),
        "name": F.transform(F.filter("proper", lambda s: ~s["value"].rlike("[0-9]")), _from_name),
        "address": F.filter("proper", lambda s: s["value"].rlike("[0-9]")),
    }


def _vote(yes: Column | bool, no: Column | bool) -> Column:
    """1 for personal data, 0 against it, -1 for no opinion."""
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def _votes(kind: str, span: Column) -> dict[str, Column]:
    """What each labeler says of a candidate."""
    value, before, after = span["value"], span["before"], span["after"]
    glued = before.rlike(r"[\w.#/=]$") | after.rlike(r"^[\w%#/=]")
    denied = before.rlike(rf"(?i)(?:{DENYING})[^\n]{{0,12}}$")
    announced = before.rlike(rf"(?i)(?:{ANNOUNCING})[^\n]{{0,12}}$")
    never = F.lit(False)
    if kind == "number":
        digits = _digits(value)
        found = F.length(digits).isin(15, 16), digits.rlike(f"^(?:{CARD_PREFIXES})")
        return {"format": found[0].cast("int"), "gazetteer": found[1].cast("int"),
                "context": _vote(announced, denied), "boundary": (~glued).cast("int")}
    if kind == "handle":
        return {"format": value.rlike("(?i)[a-z]").cast("int"), "gazetteer": F.lit(-1),
                "context": _vote(announced, denied), "boundary": (~glued).cast("int")}
    if kind == "local":
        date = value.rlike(r"^(?:(?:19|20)[0-9]{2}[\x20-]?[0-9]{2}[\x20-]?[0-9]{2}|[0-9]{1,2}[\x20-][0-9]{1,2}[\x20-](?:19|20)[0-9]{2})(?![0-9])")
        known = value.rlike(
            rf"^(?:\(?[2-9][0-9]{{2}}\)?[\x20-]*[2-9][0-9]{{2}}[\x20-][0-9]{{4}}$|\(?0[1-9]|(?:00|011)(?:{PHONE_CODES}))")
        return {"format": _vote(~date & value.rlike(r"[0-9)][\x20/-]+[0-9]"), F.lit(True)), "gazetteer": known.cast("int"),
                "context": _vote(announced, denied), "boundary": _vote(never, glued)}
    words = F.split(value, " ")
    if kind == "name":
        titled = value.rlike(rf"^(?:{TITLES})\b")
        return {"format": _vote(never, (F.size(words) > 5) | (F.size(F.array_distinct(words)) < F.size(words))),
                "gazetteer": value.rlike(rf"^(?:(?:{TITLES})\b\.?\x20)?(?:{GIVEN_NAMES})\b").cast("int"),
                "context": _vote(titled | before.rlike(rf"(?i)\b(?:{NAMING})[^\p{{L}}]{{1,4}}$"),
                                 after.rlike(r"(?i)^,?\x20(?:inc|ltd|llc|gmbh|university|institute|street|airport)\b")),
                "boundary": _vote(never, glued)}
    return {"format": _vote(never, (F.size(words) > 7) | value.rlike(rf"\b(?:{MONTHS})\b")),
            "gazetteer": value.rlike(f"(?i){STREETS}").cast("int"),
            "context": _vote(before.rlike(rf"(?i)\b(?:{LIVING})[^\n]{{0,6}}$") | after.rlike(r"^,\x20(?:[0-9]{4,5}\b|\p{Lu}\p{L}+,?\x20[A-Z0-9])"), denied),
            "boundary": _vote(never, glued)}


#: By kind: the share of personal data, and each labeler's rate of positive votes on true and on false candidates.
Estimates = dict[str, tuple[float, dict[str, tuple[float, float]]]]


def reliabilities(votes: DataFrame, rounds: int = EM_ROUNDS) -> Estimates:
    """How far each labeler can be trusted on each kind of candidate.

    ``votes`` has one row per kind, size and combination of votes with its
    count ``n``, so few rows whatever the corpus, and they come to the driver.
    Labelers are taken as independent given the truth and start out better
    than chance.
    """
    found: Estimates = {}
    counted = votes.groupBy("kind", *LABELERS).agg(F.sum("n").alias("n")).collect()
    for kind in LOOSE:
        rows = [r for r in counted if r["kind"] == kind]
        prior, rates = 0.5, dict.fromkeys(LABELERS, (0.7, 0.3))
        for _ in range(rounds if rows else 0):
            true = []
            for r in rows:
                sides = [prior, 1 - prior]
                for k in LABELERS:
                    if r[k] >= 0:
                        sides = [x * (rate if r[k] else 1 - rate) for x, rate in zip(sides, rates[k])]
                true.append(r["n"] * sides[0] / sum(sides))
            weights = true, [r["n"] - t for r, t in zip(rows, true)]

            def rate(k: str, side: int, start: float) -> float:
                # One imagined vote keeps every rate off 0 and 1.
                spoke = sum(w for r, w in zip(rows, weights[side]) if r[k] >= 0)
                return (sum(w for r, w in zip(rows, weights[side]) if r[k] == 1) + start) / (spoke + 1)

            prior = (sum(true) + 0.5) / (sum(r["n"] for r in rows) + 1)
            rates = {k: (rate(k, 0, 0.7), rate(k, 1, 0.3)) for k in LABELERS}
        found[kind] = prior, rates
    return found


def posterior(estimates: Estimates) -> Column:
    """The probability that a candidate with these votes is personal data."""

    def of(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
        def likelihood(side: int) -> Column:
            return reduce(Column.__mul__, [
                F.when(F.col(k) == 1, r[side]).when(F.col(k) == 0, 1 - r[side]).otherwise(1.0) for k, r in rates.items()])

        true, false = likelihood(0) * prior, likelihood(1) * (1 - prior)
        return true / (true + false)

    return F.coalesce(*[F.when(F.col("kind") == kind, of(*found)) for kind, found in estimates.items()])


def _features() -> list[Column]:
    """What the classifier sees of each kind: every labeler's vote for and against, and the number of words or groups of digits."""
    seen = [F.lit(True), *[F.col(k) == side for k in LABELERS for side in (0, 1)], *[F.col("size") == n for n in range(1, MOST_WORDS + 1)]]
    return [((F.col("kind") == kind) & x).cast("double") for kind in LOOSE for x in seen]


def classifier(votes: DataFrame, label: Column) -> Column:
    """A logistic model of ``label``, a probability, over the counted votes; as a score of a candidate's columns."""
    soft = votes.withColumn("p", label).select(
        array_to_vector(F.array(*_features())).alias("features"),
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("p") * F.col("n")).alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), ((1 - F.col("p")) * F.col("n")).alias("weight")))).alias("side"),
    ).select("features", "side.*").coalesce(1).checkpoint()  # as few rows as there are votes
    if soft.isEmpty():
        return F.lit(0.0)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(soft)
    terms = [c * float(w) for c, w in zip(_features(), model.coefficients)]
    return 1 / (1 + F.exp(-(reduce(Column.__add__, terms) + float(model.intercept))))


def find_personal_data(docs: DataFrame, text: str, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the row without its text), email, ip, card, phone and likely.

    Each is an array of spans. ``likely`` holds the candidates whose score
    passes ``threshold``, with their kind, one of ``LOOSE``. Null texts have none, and a corpus without
    candidates needs no model.
    """
    shared_dir(docs.sparkSession)
    kept = [F.col(c) for c in docs.columns if c != text]
    found = with_spans(docs.select(F.struct(*kept).alias("doc"), F.col(text).alias("text")), "text", PATTERNS)

    def judged(kind: str, spans: Column) -> Column:
        def one(s: Column) -> Column:
            size = F.least(F.size(F.split(s["value"], r"[\x20/-]+")), F.lit(MOST_WORDS))
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), size.alias("size"),
                            *[vote.cast("int").alias(k) for k, vote in _votes(kind, s).items()])

        return F.transform(spans, one)

    def places(kind: str) -> Column:
        return F.transform(_fixed(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind)

    proposed = found.withColumn("candidates", F.concat(*[judged(*c) for c in _candidates().items()]))
    rows = proposed.select("doc", *[places(k) for k in FIXED], "candidates").checkpoint()
    ballot = ["kind", "size", *LABELERS]
    votes = rows.select(F.inline("candidates")).groupBy(*ballot).agg(F.count("*").alias("n")).checkpoint()
    score = classifier(votes, posterior(reliabilities(votes)))
    # Kinds, sizes and votes have at most 5 * 4 * 3**4 combinations, few of which occur: the likely ones are listed in the plan.
    likely = [tuple(r) for r in votes.where(score >= threshold).select(*ballot).collect()]
    wanted = F.array(*[F.lit(":".join(map(str, r))) for r in likely]).cast("array<string>")
    fixed = F.concat(*FIXED)
    return rows.select("doc", *FIXED, F.filter("candidates", lambda c: F.array_contains(
        wanted, F.concat_ws(":", *[c[k] for k in ballot])) & ~F.exists(
        fixed, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))).alias("likely"))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts, places and a digest of the places per row of ``find_personal_data``, with its ``doc``."""
    fixed = {k: F.col(k) for k in FIXED}

    def likely(kind: str) -> Column:
        return F.filter("likely", lambda s: s["kind"] == kind)

    return found.select(
        "doc", *[F.size(c).cast("long").alias(f"n_{k}") for k, c in fixed.items()],
        F.sha2(written(labelled(fixed)).cast("binary"), 256).alias("base_sha256"),
        written(labelled(fixed | {k: likely(k) for k in LOOSE})).alias("spans"),
        F.size("likely").cast("long").alias("n_likely"))
