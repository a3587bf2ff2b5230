"""Main text of web pages by a probabilistic model of the page tree.

Every block element is content or not. Its names (tag, words of class, id and
role) speak for one or the other, and children tend to be what their parent is.
Where a page names no part as its main text, the shape of blocks speaks too:
their sentences, links and share of the page. The strength of all this is
learned from labelled pages, each also with the names of its main text taken
away. For a new page the sum-product algorithm passes messages from the leaves
to the root and back, which gives each block its exact probability of being
content given the whole page.

Text of content blocks is kept in page order, one line per block, with white
space inside a block turned into single spaces.

Defined results: null and empty pages give an empty text; scripts, styles and
form fields never give text; unclosed and misnested tags are closed where
their parent ends.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub "
    "msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style template noscript select textarea button svg iframe object annotation annotation-xml".split())
# Elements that can stand in a head; any other ends it, as its end tag may be left out.
HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
# Open elements that a new element of the kind ends.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"},
        "dd": {"dt", "dd"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())
# Elements that say nothing themselves: they are what surrounds them is.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SENTENCE_END = re.compile(r"[.!?…。！？؟।]")
PLAIN = frozenset("p div ul ol li dl dt dd table tbody thead tr td th h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption hr".split())


class PageTree(HTMLParser):
    """Block elements of a page in page order, and its runs of text.

    ``parents`` holds each block's parent, ``names`` its tag and words of
    class, id and role, ``labels`` its label if it has one. ``runs`` are pairs
    of block and text.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.labels = [-1], [["root"]], [None]
        self.sizes, self.linked, self.ends = [0], [0], [0]
        self.runs: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("root", 0)]
        self._text: list[str] = []
        self._silent: str | None = None
        self._head = False
        self._depth = self._links = 0
        self.feed(html or "")
        self.close()
        self._end_run()
        self.own = list(self.sizes)
        for block in range(len(self.parents) - 1, 0, -1):
            for sums in (self.sizes, self.linked, self.ends):
                sums[self.parents[block]] += sums[block]
        # Blocks that directly hold a paragraph of some length.
        self.around_prose = {parent for parent, own, ends in zip(self.parents, self.own, self.ends) if own > 80 and ends}

    def _end_run(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.runs.append((self._open[-1][1], text))
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._head and tag == "body":
            self._silent = None
        if self._silent:
            self._depth += tag == self._silent
            return
        self._head = self._head and tag in HEAD
        if tag == "head":
            self._head = len(self.parents) <= 3
            return
        if tag in SILENT or self._head and tag == "title":
            self._silent, self._depth = tag, 1
            return
        if self._head:
            return
        if tag in INLINE:
            self._links += tag == "a"
            if tag in ("br", "img"):
                self._text.append(" ")
            return
        self._end_run()
        self._links = 0
        ends = ENDS.get(tag, {"p"})
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in ends:
                del self._open[at:]
                break
            if self._open[at][0] in LISTS or tag not in ENDS:
                break
        values = dict(attrs)
        words = re.findall("[a-z]{2,}", " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower())
        self.parents.append(self._open[-1][1])
        self.names.append([tag, *sorted(set(words))])
        self.labels.append(values.get("label"))
        self.sizes.append(0)
        self.linked.append(0)
        self.ends.append(0)
        if tag not in VOID:
            self._open.append((tag, len(self.parents) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in INLINE and tag in SILENT and self._silent == tag:
            self._silent = None

    def handle_endtag(self, tag: str) -> None:
        if self._head and tag == "head":
            self._head, self._silent = False, None
            return
        if self._silent:
            self._depth -= tag == self._silent
            if not self._depth:
                self._silent = None
            return
        if tag in INLINE:
            self._links -= tag == "a" and self._links > 0
            return
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._end_run()
                self._links = 0
                del self._open[at:]
                return

    def handle_data(self, data: str) -> None:
        self._head = self._head and bool(self._silent or not data.strip())
        if not self._silent and not self._head:
            self._text.append(data)
            block = self._open[-1][1]
            self.sizes[block] += len(data)
            self.linked[block] += len(data) if self._links else 0
            self.ends[block] += 0 if self._links else len(SENTENCE_END.findall(data))

    def names_of(self, block: int) -> list[str]:
        """What the names of a block say."""
        tag, *words = self.names[block]
        return words if tag in PLAIN else [*words, f"<{tag}>"]

    def signs(self, block: int) -> list[str]:
        """What speaks for or against a block being content on a page that names its main text."""
        names = self.names_of(block) or (["bare in body"] if self.names[self.parents[block]][0] == "body" else [])
        return ["any", *names, *(["mostly links"] if self.linked[block] * 2 > self.sizes[block] else [])]

    def shape_signs(self, block: int, named: bool = True) -> list[str]:
        """The same for other pages: the shape of the block, and what its names say if they are to be heard."""
        return [f"by shape: {sign}" for sign in ("any", *self._shape(block), *(self.names_of(block) if named else []))]

    def _shape(self, block: int) -> list[str]:
        size, unlinked = self.sizes[block], self.sizes[block] - self.linked[block]
        share = unlinked / max(1, self.sizes[0] - self.linked[0])
        signs = ["mostly links"] if self.linked[block] * 2 > size else []
        signs.append("most of the page" if share > 0.5 else "much of the page" if share > 0.2 else "little of the page")
        if self.own[block]:
            above = [self.parents[block]]
            while len(above) < 4 and above[-1] > 0:  # as far as from a table cell to what surrounds the table
                above.append(self.parents[above[-1]])
            signs.append("apart from prose" if self.around_prose.isdisjoint(above) else "beside prose")
            if self.names[block][0] not in HEADINGS:
                signs.append("no sentence" if not self.ends[block] else "long sentences" if unlinked > 80 else "short sentences")
        return signs


class PageModel:
    """Potentials of a page tree: weights of the signs of a block, and the pull between parent and child."""

    def __init__(self, pages: list[str], rounds: int = 400, rate: float = 0.3, penalty: float = 0.05):
        """Fit on labelled pages by the likelihood of their labels, whose slope the marginals give."""
        self.weights: dict[str, float] = {"any": 0.0}
        self.pull = 1.0
        examples = []
        for page in pages:
            tree, states = PageTree(page), [0]
            for block in range(1, len(tree.parents)):
                label = tree.labels[block]
                states.append(states[tree.parents[block]] if label is None else int(label == "main"))
            blocks = range(len(tree.parents))
            examples.append((tree.parents, [tree.signs(block) for block in blocks], states))
            if any(states[block] for block in tree.around_prose if block > 0):  # others have no shape to learn from
                examples.append((tree.parents, [tree.shape_signs(block, named=False) for block in blocks], states))
                examples.append((tree.parents, [tree.shape_signs(block, named=not states[block]) for block in blocks], states))
        speed: dict[str, float] = {}
        for _ in range(rounds):
            slope = {sign: -penalty * weight for sign, weight in self.weights.items()}
            agree = -penalty * self.pull
            for parents, signs, states in examples:
                odds, same = self._propagate(parents, signs)
                for block in range(1, len(parents)):
                    missing = states[block] - 1 / (1 + math.exp(-odds[block]))
                    for sign in signs[block]:
                        slope[sign] = slope.get(sign, 0.0) + missing
                    agree += (states[block] == states[parents[block]]) - same[block]
            for sign, value in slope.items():  # steps scaled by the slopes seen so far
                speed[sign] = speed.get(sign, 1e-6) + value**2
                self.weights[sign] = self.weights.get(sign, 0.0) + 3 * rate * value / math.sqrt(speed[sign])
            speed["pull"] = speed.get("pull", 1e-6) + agree**2
            self.pull += rate * agree / math.sqrt(speed["pull"])

    @classmethod
    def from_labelled_pages(cls) -> PageModel:
        """Fit on the labelled pages that come with the package."""
        text = files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
        return cls(text.split("<!-- page -->")[1:])

    def _propagate(self, parents: list[int], signs: list[list[str]]) -> tuple[list[float], list[float]]:
        """Each block's log-odds of being content, and its probability of being what its parent is."""
        like, unlike = math.exp(self.pull), math.exp(-self.pull)

        def message(odds: float) -> float:
            ratio = math.exp(max(-50.0, min(50.0, odds)))
            return math.log((like * ratio + unlike) / (unlike * ratio + like))

        n = len(parents)
        odds, sent, same = [0.0] * n, [0.0] * n, [1.0] * n
        for block in range(n - 1, 0, -1):  # upward: what a block and all below it say about its parent
            odds[block] += sum([self.weights.get(sign, 0.0) for sign in signs[block]])
            sent[block] = message(odds[block])
            odds[parents[block]] += sent[block]
        odds[0] = -50.0  # the page itself is not content
        for block in range(1, n):  # downward: what the rest of the page says about a block
            above = max(-50.0, min(50.0, odds[parents[block]] - sent[block]))
            below = max(-50.0, min(50.0, odds[block]))
            agree = like * (1 + math.exp(above + below))
            same[block] = agree / (agree + unlike * (math.exp(above) + math.exp(below)))
            odds[block] = max(-50.0, min(50.0, odds[block] + message(above)))
        return odds, same

    def content_odds(self, tree: PageTree) -> list[float]:
        """Log-odds of each block being content, given the whole page."""
        signs = tree.signs if self._names_main_text(tree) else tree.shape_signs
        return self._propagate(tree.parents, [signs(block) for block in range(len(tree.parents))])[0]

    def _names_main_text(self, tree: PageTree) -> bool:
        """Whether the names of some block with others inside speak for content."""
        return any(sum(self.weights.get(name, 0.0) for name in tree.names_of(block)) > 1 for block in set(tree.parents[2:]) - {0})

    def main_text(self, html: str | None) -> str:
        """The page's main text, one line per block."""
        tree = PageTree(html)
        odds = self.content_odds(tree)
        if len(tree.parents) == 1:  # text without any element
            return "\n".join(text for _, text in tree.runs)
        return "\n".join(text for block, text in tree.runs if odds[block] > 0)


def main_text(spark: SparkSession, html: Column, model: PageModel | None = None) -> Column:
    """The main text of pages as a string column."""
    shared = spark.sparkContext.broadcast(model or PageModel.from_labelled_pages())

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([shared.value.main_text(page) for page in pages], dtype=object)

    return extract(html)
