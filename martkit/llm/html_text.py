"""Main text of web pages from flat text blocks and a decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by
its word count and link density, those of its neighbours, and where it stands.
A decision tree trained on a small labelled table says which blocks are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martkit.llm.common import text_udf

TOKENS = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
# Elements whose content is not text of the page: up to their closing tag whatever stands between, or with markup inside.
RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in "iframe noscript script style textarea title".split()}
HTML_IN_SVG = frozenset("article blockquote body center dd div dl dt h1 h2 h3 h4 h5 h6 hr li main menu ol p pre section table ul".split())
# Opening tags that end an element of the second kind before its closing tag.
ENDED_BY = {
    "button": frozenset(["button"]),
    "option": frozenset(["hr", "optgroup", "option"]),
    "select": frozenset(["input", "select", "textarea"]),
    "svg": HTML_IN_SVG,
    "template": frozenset(),
}
INLINE = frozenset("a abbr b big bdi bdo br cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside blockquote body div dl fieldset figure footer form header li main nav ol section table ul".split())
ASIDE_TAGS = frozenset("aside footer header nav".split())
# Words that begin or end the class, id or role of parts beside the main text.
ASIDE_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav\w*|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|replies|reply|respond|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
ASIDE_NAME = re.compile(
    rf"(?!(?:has|no|with|without)[_-])(?:{ASIDE_WORDS}(?:[_-].*)?|.*[_-]{ASIDE_WORDS}|share(?:[_-](?:bar|buttons?|icons?|links?|tools?))?)", re.IGNORECASE
)
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav\w*|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
BLANKS = re.compile(r"\s+")

BLOCK_FEATURES = ("words", "link_density", "words_before", "density_before", "words_after", "density_after", "beside", "in_article", "page_has_article")

# Labelled blocks in the order of BLOCK_FEATURES, then 1 for main text.
LABELLED_BLOCKS = (
    (6, 1.0, 0, 0.0, 5, 1.0, 1, 0, 1, 0), (5, 1.0, 6, 1.0, 9, 0.0, 1, 0, 1, 0), (9, 0.0, 5, 1.0, 12, 0.0, 1, 0, 1, 0),
    (12, 0.0, 9, 0.0, 64, 0.0, 0, 1, 1, 1), (64, 0.0, 12, 0.0, 80, 0.1, 0, 1, 1, 1), (80, 0.1, 64, 0.0, 3, 0.0, 0, 1, 1, 1),
    (3, 0.0, 80, 0.1, 41, 0.0, 0, 1, 1, 1), (41, 0.0, 3, 0.0, 8, 0.0, 0, 1, 1, 1), (8, 0.0, 41, 0.0, 0, 0.0, 1, 0, 1, 0),
    (1, 0.0, 70, 0.0, 1, 0.0, 0, 1, 1, 1), (1, 0.0, 1, 0.0, 90, 0.0, 0, 1, 1, 1), (55, 0.0, 20, 0.0, 30, 0.0, 1, 1, 1, 0),
    (30, 0.0, 55, 0.0, 6, 0.5, 1, 1, 1, 0), (14, 1.0, 60, 0.0, 50, 0.0, 0, 1, 1, 1), (120, 0.9, 4, 1.0, 3, 1.0, 0, 1, 1, 1),
    (60, 0.0, 7, 0.0, 45, 0.0, 0, 0, 1, 0), (45, 0.0, 60, 0.0, 2, 1.0, 0, 0, 1, 0), (10, 0.0, 0, 0.0, 20, 0.0, 0, 0, 1, 0),
    (3, 1.0, 0, 0.0, 4, 1.0, 0, 0, 0, 0), (4, 1.0, 3, 1.0, 9, 0.0, 0, 0, 0, 0), (9, 0.0, 4, 1.0, 70, 0.0, 0, 0, 0, 1),
    (70, 0.0, 9, 0.0, 95, 0.05, 0, 0, 0, 1), (95, 0.05, 70, 0.0, 5, 0.0, 0, 0, 0, 1), (5, 0.0, 95, 0.05, 60, 0.0, 0, 0, 0, 1),
    (60, 0.0, 5, 0.0, 12, 0.8, 0, 0, 0, 1), (12, 0.8, 60, 0.0, 6, 1.0, 0, 0, 0, 0), (6, 1.0, 12, 0.8, 7, 0.0, 0, 0, 0, 0),
    (7, 0.0, 6, 1.0, 0, 0.0, 0, 0, 0, 0), (6, 0.0, 3, 1.0, 4, 1.0, 0, 0, 0, 0), (40, 0.7, 10, 0.9, 30, 0.8, 0, 0, 0, 0),
    (50, 0.0, 0, 0.0, 60, 0.0, 1, 0, 0, 0), (35, 0.0, 60, 0.0, 20, 0.0, 1, 0, 0, 0), (25, 0.0, 0, 0.0, 0, 0.0, 0, 0, 0, 1),
    (2, 0.0, 0, 0.0, 40, 0.0, 0, 0, 0, 1), (4, 0.0, 50, 0.0, 0, 0.0, 0, 0, 0, 1), (18, 0.1, 30, 0.0, 22, 0.0, 0, 0, 0, 1),
)


def _names_aside(attributes: str) -> bool:
    """Whether a class, id or role says that an element stands beside the main text."""
    return any(ASIDE_NAME.fullmatch(name) for value in NAMES.findall(attributes) for name in value.strip("\"'").split())


class _Blocks:
    """Collects the flat text blocks of one page."""

    def __init__(self) -> None:
        self.blocks: list[list] = []  # text, words, link density, beside the main text, in the article
        self.parts: list[tuple[str, bool]] = []
        # Tag, beside the main text by a tag or by a name, in the article, number of its form or 0.
        self.open: list[tuple[str, bool, bool, bool, int]] = []
        self.named = False  # the current block itself, by the name of its paragraph or heading
        self.forms: list[int] = []  # of each block
        self.n_forms = 0
        self.has_article = False
        self.links = 0

    def end_block(self) -> None:
        text = BLANKS.sub(" ", "".join(part for part, _ in self.parts)).strip()
        if text:
            words = text.count(" ") + 1
            linked = sum(len(part.split()) for part, link in self.parts if link)
            by_tag, by_name, article, form = self.open[-1][1:] if self.open else (False, False, False, 0)
            self.blocks.append([text, words, min(1.0, linked / words), by_tag or by_name or self.named, article])
            self.forms.append(form)
        self.parts, self.named = [], False

    def close(self, name: str, within: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of that name, unless one of `within` is met first."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == name:
                del self.open[at:]
            elif self.open[at][0] not in within:
                continue
            return

    def tag(self, name: str, closing: bool, attributes: str) -> None:
        if name == "a":
            self.links = 0 if closing else 1
        elif name == "br":
            self.parts.append((" ", False))
        if name in INLINE:
            return
        self.end_block()
        self.links = 0
        if name not in CONTAINERS:
            self.named = not closing and _names_aside(attributes)
        elif closing:
            self.close(name)
        elif not attributes.endswith("/"):
            if name == "li":
                self.close(name, within=frozenset(["ol", "ul"]))
            by_tag, by_name, article, form = self.open[-1][1:] if self.open else (False, False, False, 0)
            if name == "main" or (name == "article" and not by_tag and not self.has_article):
                # Here the main text begins, whatever the names of the parts around it.
                self.has_article = self.has_article or name == "article"
                by_name, article, form = False, True, 0
            else:
                by_name = by_name or (name != "body" and _names_aside(attributes))
                article = article or name == "article"
                if name == "form" and not form:
                    form = self.n_forms = self.n_forms + 1
            self.open.append((name, by_tag or name in ASIDE_TAGS, by_name, article, form))

    def mark_forms(self) -> None:
        """Blocks of a form stand beside the main text, unless the form holds most of the page's words."""
        words: Counter[int] = Counter()
        for block, form in zip(self.blocks, self.forms):
            words[form] += block[1]
        total = words.total()
        for block, form in zip(self.blocks, self.forms):
            block[3] = block[3] or (form > 0 and 2 * words[form] <= total)


def _is_empty(attributes: str) -> bool:
    """Whether a tag closes itself; a slash that ends an unquoted value does not."""
    return attributes.endswith("/") and "=" not in QUOTED.sub("", attributes).split()[-1]


def _hidden_end(html: str, name: str, at: int) -> int:
    """Where an element without page text ends whose content starts at `at`.

    One with markup inside also ends before a tag that closes it implicitly: one
    of ENDED_BY, or the closing tag of a block that was opened before it.
    """
    if name in RAW_ENDS:
        end = RAW_ENDS[name].search(html, at)
        return end.end() if end else len(html)
    opened: Counter[str] = Counter()
    while token := TOKENS.search(html, at):
        at, tag = token.end(), (token["tag"] or "").lower()
        if token["close"]:
            if opened[tag]:
                opened[tag] -= 1
            elif tag == name:
                return at
            elif name != "template" and tag != "p" and tag not in INLINE:
                return token.start()
        elif tag and not _is_empty(token["attributes"]):
            if tag in ENDED_BY[name] and not (name == "svg" and (opened["foreignobject"] or opened["desc"])):
                return token.start()
            if tag in RAW_ENDS:
                at = _hidden_end(html, tag, at)
            else:
                opened[tag] += 1
    return len(html)


def text_blocks(html: str | None) -> list[list]:
    """Flat blocks of a page in order: text, words, link density, beside the main text, in the article."""
    page, at, html = _Blocks(), 0, html or ""
    while token := TOKENS.search(html, at):
        if token.start() > at:
            page.parts.append((unescape(html[at : token.start()]), bool(page.links)))
        at = token.end()
        name = (token["tag"] or "").lower()
        if name in RAW_ENDS or name in ENDED_BY:
            if not token["close"] and not _is_empty(token["attributes"]):
                at = _hidden_end(html, name, at)
        elif name:
            page.tag(name, bool(token["close"]), token["attributes"])
    if at < len(html):
        page.parts.append((unescape(html[at:]), bool(page.links)))
    page.end_block()
    page.mark_forms()
    return page.blocks


def block_features(blocks: list[list]) -> list[tuple[float, ...]]:
    """Features of each block, with those of the blocks before and after it."""
    sizes = [(0, 0.0), *((words, density) for _, words, density, _, _ in blocks), (0, 0.0)]
    has_article = any(block[4] for block in blocks)
    return [
        (*sizes[i + 1], *sizes[i], *sizes[i + 2], float(beside), float(article), float(has_article))
        for i, (_, _, _, beside, article) in enumerate(blocks)
    ]


def train_block_tree(spark: SparkSession, labelled: tuple[tuple, ...] = LABELLED_BLOCKS) -> tuple:
    """Fit a decision tree and return it as nested (feature, threshold, left, right) tuples with 0 or 1 at the leaves."""
    rows = spark.createDataFrame([([float(x) for x in row[:-1]], float(row[-1])) for row in labelled], "features array<double>, label double")
    classifier = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=1, seed=1)
    model = classifier.fit(rows.coalesce(1).select(array_to_vector("features").alias("features"), "label"))

    def nested(node) -> tuple | int:
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def is_main(tree: tuple | int, row: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if row[feature] <= threshold else right
    return tree == 1


def extract_main_text(pages: DataFrame, html: str = "html", tree: tuple | None = None) -> DataFrame:
    """Add ``text``: the main text of each page, its blocks joined by one space.

    A missing or empty page, or one without main text, gives an empty string; an
    empty table gives an empty table.  The header of an article (its title and
    author lines, if marked as a header) counts as beside the text.  A column
    that is called ``text`` already is replaced.
    """
    tree = tree or train_block_tree(pages.sparkSession)

    def main_text(html: str | None) -> str:
        blocks = text_blocks(html)
        return " ".join(block[0] for block, row in zip(blocks, block_features(blocks)) if is_main(tree, row))

    return pages.withColumn("text", text_udf(lambda batch: pa.array(map(main_text, batch), pa.string()), StringType())(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
