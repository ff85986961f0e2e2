"""The main text of web pages, by a graphical model over the page's element tree.

Every block element and every run of text is a node that is either content
or boilerplate. What a node looks like speaks for one or the other, and a
child tends to be what its parent is. Messages passed from the leaves up and
from the root down combine both into each node's probability. The numbers
are learned from pages whose own markup says where the article is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The model is learned from at most this many pages, chosen by a hash of their text.
TRAINING_PAGES = 2_000

#: Stands for any block element among the names of open elements.
ANY_BLOCK = "any block"
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
             "tr ul".split())
#: Elements without readable text, and elements that never have an end tag.
SILENT = set("script style head title template noscript select option button textarea svg math iframe object canvas".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of the same group, up to the nearest element of the last column.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
               "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
ARTICLE_TAGS = {"article", "main"}
#: Parts of class names, ids and roles that mark what surrounds an article.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|"
    r"toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.IGNORECASE)

#: Feature of elements that by tag or name surround an article. They are never content, whatever they hold.
SURROUND = "surround"
#: Other features only lean to one side, so that no single one decides; article tags lean further.
MOST_ODDS, ARTICLE_ODDS = 2.0, 6.0


class Tree(HTMLParser):
    """Block elements and runs of text in page order; a node's parent always comes before it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts = [-1], [["root"]], [""]
        self.stack: list[tuple[str, int]] = []
        self.open: dict[str, list[int]] = defaultdict(list)  # places in the stack, by name
        self.silent = self.linked = 0
        self.run: list[str] = []
        self.run_linked = 0

    def _node(self, features: list[str], text: str = "") -> int:
        self.parents.append(self.stack[-1][1] if self.stack else 0)
        self.features.append(features)
        self.texts.append(text)
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            links = min(int(4 * self.run_linked / len(text)), 4)
            ends = "sentence" if text[-1] in ".!?\"'”»…" else "fragment"
            self._node([f"links{links}", f"length{min(len(text).bit_length(), 10)}", ends], text)
        self.run, self.run_linked = [], 0

    def _pop(self, to: int) -> None:
        for tag, _ in self.stack[to:]:
            self.silent -= tag in SILENT
            self.linked -= tag == "a"
            self.open[tag].pop()
            if tag in BLOCKS:
                self.open[ANY_BLOCK].pop()
        del self.stack[to:]

    def _push(self, tag: str, node: int) -> None:
        self.open[tag].append(len(self.stack))
        if tag in BLOCKS:
            self.open[ANY_BLOCK].append(len(self.stack))
        self.stack.append((tag, node))
        self.silent += tag in SILENT
        self.linked += tag == "a"

    def _innermost(self, tags: set[str]) -> int:
        return max((self.open[t][-1] for t in tags if self.open.get(t)), default=-1)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        at = self._innermost(tags)
        if at >= 0 and at > self._innermost(within):
            self._pop(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.run.append(" ")
        if tag == "body":
            self._pop(0)  # a head left open would hide the page
        if tag in BLOCKS:
            self._end_run()
            self._close({"p"}, {"td", "th", "table", "button", "object"})
            if tag in IMPLIED_END:
                self._close(*IMPLIED_END[tag])
        if tag in VOID:
            return
        node = self.stack[-1][1] if self.stack else 0
        if tag in BLOCKS:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            # A header inside an article is the article's own.
            around = tag in BOILERPLATE_TAGS or tag == "header" and self._innermost(ARTICLE_TAGS) < 0
            node = self._node([f"<{tag}>"] + [SURROUND] * bool(around or BOILERPLATE_NAMES.search(names)))
        self._push(tag, node)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_run()
        self._close({tag}, set() if tag in BLOCKS or tag in SILENT else {ANY_BLOCK})

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.run.append(data)
            self.run_linked += len(data) * bool(self.linked)


def parse(html: str | None) -> Tree:
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    tree._end_run()
    return tree


def markup_labels(tree: Tree) -> list[int] | None:
    """1 for nodes in the article that the page's own markup names, else 0; none if it names no article."""
    labels, barred = [0], [False]
    for parent, features in zip(tree.parents[1:], tree.features[1:]):
        tag = features[0].strip("<>")
        barred.append(barred[parent] or SURROUND in features)
        labels.append(int(not barred[-1] and (labels[parent] == 1 or tag in ARTICLE_TAGS)))
    return labels if any(labels) else None


def edge(tree: Tree, i: int) -> str:
    """The kind of link between a node and its parent.

    Articles begin below the page, rarely below other boilerplate. What
    surrounds an article may stand anywhere, so it says nothing of its parent.
    """
    if SURROUND in tree.features[i]:
        return "loose"
    below_page = tree.features[tree.parents[i]][0] in ("root", "<html>", "<body>")
    return f"{'text' if tree.texts[i] else 'block'} in {'page' if below_page else 'block'}"


EDGES = [f"{a} in {b}" for a in ("text", "block") for b in ("page", "block")]


def evidence(pages: Iterator[str | None]) -> Counter:
    """How often each feature, and each kind of link, stands with content (1) and without (0). Counts of pages add up."""
    seen: Counter = Counter()
    for html in pages:
        tree = parse(html)
        labels = markup_labels(tree)
        for i, label in enumerate(labels or []):
            seen[f"{label} node"] += 1
            seen.update(f"{label} {f}" for f in tree.features[i])
            if i:
                seen[f"{labels[tree.parents[i]]}{label} {edge(tree, i)}"] += 1
    return seen


def model_of(seen: dict[str, int]) -> dict[str, float]:
    """Log odds of content for every feature, and the chance of content below each kind of parent in either state."""
    seen = Counter(seen)
    names = {k[2:] for k in seen if k[1] == " "} - {"node"}
    odds = {f: log((seen[f"1 {f}"] + 1) / (seen["1 node"] + 1)) - log((seen[f"0 {f}"] + 1) / (seen["0 node"] + 1)) for f in names}
    model = {f: max(-MOST_ODDS, min(MOST_ODDS, x)) for f, x in odds.items()}
    model |= {f"<{t}>": ARTICLE_ODDS for t in ARTICLE_TAGS}

    def chance(kind: str, parent: int) -> float:
        # Imagined links keep chances off 0 and 1.
        out, content = (seen[f"{parent}{state} {kind}"] + (200 if state == parent else 0.2) for state in (0, 1))
        return content / (out + content)

    return model | {"loose 0": 0.5, "loose 1": 0.5} | {f"{k} {a}": chance(k, a) for k in EDGES for a in (0, 1)}


def learn(pages: Iterator[str | None]) -> dict[str, float]:
    """The model of these pages; those whose markup names no article teach nothing."""
    return model_of(evidence(pages))


def marginals(tree: Tree, model: dict[str, float]) -> list[float]:
    """The probability of content at every node, by one pass up the tree and one down."""
    n = len(tree.parents)
    likely = [exp(sum(model.get(f, 0.0) for f in fs)) for fs in tree.features]
    # No evidence from below, however much, may turn what surrounds an article into content.
    own = [(1.0, 0.0) if SURROUND in fs else (1 / (1 + x), x / (1 + x)) for fs, x in zip(tree.features, likely)]
    pairs = {k: [(1 - model[f"{k} {a}"], model[f"{k} {a}"]) for a in (0, 1)] for k in [*EDGES, "loose"]}
    given = [pairs[edge(tree, i)] for i in range(n)]
    below, up = own[:], [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        (b0, b1), (in0, in1) = below[i], given[i]
        u0, u1 = in0[0] * b0 + in0[1] * b1, in1[0] * b0 + in1[1] * b1
        up[i] = (u0, u1)
        p0, p1 = below[tree.parents[i]]
        total = p0 * u0 + p1 * u1
        below[tree.parents[i]] = (p0 * u0 / total, p1 * u1 / total)
    belief = below[:]
    for i in range(1, n):
        # What the parent believes without this child's own message.
        q0, q1 = belief[tree.parents[i]][0] / up[i][0], belief[tree.parents[i]][1] / up[i][1]
        in0, in1 = given[i]
        d0, d1 = q0 * in0[0] + q1 * in1[0], q0 * in0[1] + q1 * in1[1]
        b0, b1 = below[i][0] * d0, below[i][1] * d1
        belief[i] = (b0 / (b0 + b1), b1 / (b0 + b1))
    return [b1 for _, b1 in belief]


def extract(html: str | None, model: dict[str, float]) -> str:
    """Content blocks in page order, joined by an empty line."""
    tree = parse(html)
    return "\n\n".join(text for text, p in zip(tree.texts, marginals(tree, model)) if text and p > 0.5)


def page_model(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """The model learned from a sample of ``pages``; pages that name no article teach nothing.

    The sample is the ``TRAINING_PAGES`` different pages with the smallest
    hashes. They are found by their hashes alone and counted where they lie.
    """
    hashed = pages.select(F.col(html).alias("html"), F.xxhash64(html).alias("hash")).where("html IS NOT NULL")
    last = hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last).cast("long")).dropDuplicates(["hash"]).select("html")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = evidence(h for batch in batches for h in batch["html"])
        yield pd.DataFrame({"name": list(seen), "n": [int(x) for x in seen.values()]})

    # There are as many counts as features: tags, lengths and the like, whatever the pages hold.
    return model_of(dict(map(tuple, sample.mapInPandas(count, "name string, n long").groupBy("name").agg(F.sum("n")).collect())))


def main_text(model: dict[str, float], html: Column) -> Column:
    """The article's text; null and empty pages give the empty string."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(h, model) for h in pages], dtype=object)

    return text(html)
