"""Main text of web pages by a tree-structured graphical model over their elements.

Every element is content or not. A parent's label sways its children's, and each element's own
traits (kind of tag, what its class and id hint at, share of text in links, length of text) speak for
one label. Inline elements such as links belong to the block around them, or are left out if their class
hints at surroundings; lists and tables are judged by their links as a whole, not item by item. Messages passed up and then down the tree give each element's exact probability. All
chances are counted from labelled pages.

Defined results: a null or empty page, and one without content, gives an empty text; broken markup
is read as far as it goes, with unclosed elements closed by what follows and a tag that the page's end cuts off left out; scripts, styles, forms'
controls and comments in the markup are never text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.sources.tables import read_table

AROUND = frozenset("nav footer aside header form menu dialog".split())
ARTICLE = frozenset("article main".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
                   "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext "
                   "mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title select button textarea svg iframe object canvas audio video datalist annotation annotation-xml".split())
#: What may stand in a page's head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Names of surroundings, and words that may stand beside them in a class or id.
NAMES_AROUND = (r"(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|cookies?|consent|disqus|foot(?:er)?|head(?:er)?|masthead|menus?|modal|nav\w*|newsletter|notices?|pager|"
                r"pagination|popup|promo\w*|related|replies|share|sharing|side(?:bar)?|signup|social|sponsor\w*|subscribe|toolbar|widgets?)")
NAMES_BESIDE = (r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|form|global|icons?|inner|items?|left|links?|list|main|outer|page|posts?|primary|right|secondary|"
                r"section|site|slot|thread|top|unit|wrap(?:per)?|\d+)")
HINTS_AROUND = re.compile(rf"(?<!\S)(?:{NAMES_BESIDE}[-_]+)*{NAMES_AROUND}(?:[-_]+(?:{NAMES_AROUND}|{NAMES_BESIDE}))*(?!\S)", re.I)
HINTS_ARTICLE = re.compile(r"(?:^|[\W_])(?:article|body|content|entry|main|post|story|text)(?:$|[\W_])", re.I)
SHIFTS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Parts of a list, table or text, which are linked or not as the author needs.
PARTS = frozenset("p li dt dd tr td th thead tbody tfoot caption figcaption figure blockquote pre address h1 h2 h3 h4 h5 h6".split())
HOLDERS = frozenset("article aside blockquote body div dl fieldset footer form header html main nav ol section table td th ul".split())


@dataclass
class Element:
    tag: str
    hint: str = ""
    parent: int = -1
    linked: int = 0
    every: int = 0


@dataclass
class Page(HTMLParser):
    """The elements in page order, parents first, and the text blocks with the element of each part."""

    elements: list[Element] = field(default_factory=lambda: [Element("html")])
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open tags, each with the element that its text belongs to (none if left out), and how many there are of each.
        self.open: list[tuple[str, int | None]] = [("html", 0)]
        self.counts = Counter({"html": 1})
        self.unseen: list[str] = []

    def close_to(self, depth: int) -> None:
        tags = [tag for tag, _ in self.open[depth:]]
        if not INLINE.issuperset(tags):
            self.blocks.append([])
        self.counts.subtract(tags)
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen == ["head"] and tag not in IN_HEAD or tag == "body" and "head" in self.unseen:
            self.unseen.clear()
        if tag in VOID:
            self.handle_data(" " if tag != "wbr" else "")
            if tag == "hr":
                self.blocks.append([])
            return
        if self.unseen or tag in UNSEEN:
            self.unseen.append(tag)
            return
        if tag not in INLINE:
            ends = SHIFTS.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, 0, -1) if any(self.counts[x] for x in ends) else ():
                own = self.open[depth][0]
                if own in ends:
                    self.close_to(depth)
                    break
                if own in HOLDERS:
                    break
            self.blocks.append([])
        hint, element = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")), self.open[-1][1]
        if tag in INLINE:
            element = None if HINTS_AROUND.search(hint) else element
        elif element is not None:
            self.elements.append(Element(tag, hint, element))
            element = len(self.elements) - 1
        self.open.append((tag, element))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[len(self.unseen) - 1 - self.unseen[::-1].index(tag) :]
            elif tag == "head":
                self.unseen.clear()
            return
        for depth in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            own = self.open[depth][0]
            if own == tag:
                self.close_to(depth)
                break
            if tag in INLINE and own not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.unseen == ["head"] and data.strip():
            self.unseen.clear()
        element = self.open[-1][1]
        if not self.unseen and data and element is not None:
            self.blocks[-1].append((element, data))
            self.elements[element].every += len(data.strip())
            self.elements[element].linked += len(data.strip()) if self.counts["a"] else 0


def read_page(html: str | None) -> Page:
    page, html = Page(), html or ""
    # Without its end, a comment or tag would be searched for that end again and again.
    opened = html.find("<!--", html.rfind("-->") + 1)
    if opened >= 0:
        html = html[:opened] + html[opened:].replace("<!--", "")
    ended = html.rfind(">") + 1
    page.feed(html[:ended] + re.split(r"<[A-Za-z/!?]", html[ended:], maxsplit=1)[0])
    page.close()
    for element in reversed(page.elements[1:]):
        page.elements[element.parent].every += element.every
        page.elements[element.parent].linked += element.linked
    return page


def traits(element: Element) -> tuple[str, ...]:
    tag, hint = element.tag, element.hint
    kind = "around" if tag in AROUND else "article" if tag in ARTICLE else "block"
    hinted = "around" if hint and HINTS_AROUND.search(hint) else "article" if hint and HINTS_ARTICLE.search(hint) else "none"
    links = "most" if element.linked and 2 * element.linked >= element.every else "few"
    size = min(3, len(str(element.every // 10)))
    found = f"tag {kind}", f"hint {hinted}", f"links {links}", f"length {size}"
    # Short or linked parts are as common in articles as around them.
    return tuple(trait for trait in found if trait not in ("links most", "length 1")) if tag in PARTS else found


#: Least chance of each trait under either label: telling traits may be rare, the rest is never decisive.
LEAST = {"tag": 1e-4, "hint": 1e-4, "links": 0.2, "length": 0.2}
#: Least chance of another label than the parent's: articles hold surroundings (forms, reader comments) more readily than the reverse.
LEAST_TURNS = np.array([[0.5, 0.02], [0.2, 0.5]])
#: Chances of a hint that pages with a marked article seldom need.
ARTICLE_HINT = np.array([0.002, 0.05])


@dataclass
class TreeModel:
    """Chances by label, 0 for the page's surroundings and 1 for content."""

    turns: np.ndarray
    speaks: dict[str, np.ndarray]
    seen: dict[tuple[str, ...], tuple[float, float]] = field(default_factory=dict)

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being content: sums of products up the tree, then down."""
        (stay, enter), (leave, remain) = self.turns.tolist()
        local = [self.local(traits(element)) for element in elements]
        local[0] = 1.0, 1e-6  # the page as a whole is no content
        sent = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            around, content = local[i]
            scale = around + content
            local[i] = around, content = around / scale, content / scale
            sent[i] = a, c = stay * around + enter * content, leave * around + remain * content
            above = elements[i].parent
            local[above] = local[above][0] * a / (a + c), local[above][1] * c / (a + c)
        belief = [local[0][1] / sum(local[0])] * len(elements)
        for i in range(1, len(elements)):
            above = belief[elements[i].parent]
            a, c = (1 - above) / sent[i][0], above / sent[i][1]
            around, content = local[i][0] * (a * stay + c * leave), local[i][1] * (a * enter + c * remain)
            belief[i] = content / (around + content)
        return belief

    def local(self, found: tuple[str, ...]) -> tuple[float, float]:
        """How likely these traits are under each label."""
        if found not in self.seen:
            self.seen[found] = tuple(np.prod([self.speaks[trait] for trait in found if trait in self.speaks], axis=0, initial=1.0) * np.ones(2))
        return self.seen[found]


def fit_tree(counts: dict[tuple[str, int], int]) -> TreeModel:
    """Chances from counts of (trait, label) and of ("turn" + parent's label, label)."""
    turns = np.array([[counts.get((f"turn {above}", label), 0) + 1.0 for label in (0, 1)] for above in (0, 1)])
    turns = np.maximum(turns / turns.sum(axis=1, keepdims=True), LEAST_TURNS)
    turns /= turns.sum(axis=1, keepdims=True)
    totals = {(kind, label): sum(n for (trait, own), n in counts.items() if own == label and trait.split()[0] == kind) for kind in LEAST for label in (0, 1)}
    names = {trait for trait, _ in counts if trait.split()[0] in LEAST}
    chance = lambda trait, label: max(LEAST[kind := trait.split()[0]], counts.get((trait, label), 0) / max(1, totals[kind, label]))
    return TreeModel(turns, {trait: np.array([chance(trait, 0), chance(trait, 1)]) for trait in names} | {"hint article": ARTICLE_HINT})


def marked_labels(elements: list[Element]) -> list[int] | None:
    """Labels of a page whose author marked the article: its elements but for navigation and the like.

    None for pages without such a mark.
    """
    if not any(element.tag in ARTICLE for element in elements):
        return None
    labels = [0]
    for element in elements[1:]:
        labels.append(int(element.tag in ARTICLE or labels[element.parent] and element.tag not in AROUND and not HINTS_AROUND.search(element.hint)))
    return labels


def count_labelled(pages: DataFrame) -> dict[tuple[str, int], int]:
    """What fit_tree needs, counted over all pages (`html`) with a marked article."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for html in batch["html"]:
                elements = read_page(html).elements
                if labels := marked_labels(elements):
                    for element, label in zip(elements[1:], labels[1:], strict=True):
                        found[f"turn {labels[element.parent]}", label] += 1
                        found.update((trait, label) for trait in traits(element))
        yield pd.DataFrame([(trait, label, n) for (trait, label), n in found.items()], columns=["trait", "label", "n"])

    rows = pages.select("html").where("html is not null").mapInPandas(counted, "trait string, label int, n long").groupBy("trait", "label").agg(F.sum("n").alias("n"))
    return {(row["trait"], row["label"]): row["n"] for row in rows.collect()}


def main_text(model: TreeModel, html: str | None) -> str:
    """The page's content blocks, white space within each turned into one space, one per line."""
    page = read_page(html)
    kept = [chance > 0.5 for chance in model.marginals(page.elements)]
    blocks = (" ".join("".join(part for i, part in block if kept[i]).split()) for block in page.blocks)
    return "\n".join(filter(None, blocks))


def extract_text(model: TreeModel, html: Column) -> Column:
    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(model, html) for html in column], dtype=object)

    return extracted(html)


def labelled_pages(pages: DataFrame, limit: int) -> DataFrame:
    """At most `limit` pages to train on, the same ones on each run."""
    chosen = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(limit)
    return pages.join(F.broadcast(chosen), "page_id", "left_semi")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by a model trained on up to 5,000 pages that mark their article."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_tree(count_labelled(labelled_pages(pages, 5_000)))
    return pages.select("page_id", "url", extract_text(model, F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
