"""Main text of web pages by composite text density.

Every element gets a density: characters for each tag, less where they stand in
links. Tags that only format words don't count. The element whose children have the
greatest sum of densities lies in the main text; the least density on the path
from it to the body is the threshold for what belongs to that text beside it.
Headlines are short, so they belong to it whatever their density.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.columns import fresh_name

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
FORMATS = INLINE - {"a"}
#: Elements that never hold main text.
HIDDEN = set("aside button canvas dialog footer head iframe input menu nav noscript object script select style "
             "svg template textarea title".split())
MAIN = {"article", "main"}
#: Words in class, id and role that name what surrounds the main text.
ASIDE_WORDS = set("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
                  "popup promo promoted promotion related respond share sharing sidebar skip social sponsor sponsored "
                  "subscribe toolbar complementary contentinfo alert search".split())
#: Names of what readers add, which may well be longer than the text itself.
COMMENT_WORDS = {"comment", "comments", "disqus", "respond"}
#: Names such as "has-sidebar" tell what is in or beside an element, not what it is.
TELLS_OF_OTHERS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]+[a-z]+")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
UNSEEN_STYLE = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
#: So much text beside comments can be what they are about.
TEXT_CHARS = 200
#: Start tags that end an open element: the open ones, and where to stop looking.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
P_STAYS = INLINE | {"script", "style", "template", "noscript", "html", "body", "head"}


class PageTree(HTMLParser):
    """Elements of a page in document order, each with its parent, and the text between tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hidden = ["html"], [-1], [False]
        self.names: list[set[str]] = [set()]  # the words that name an element as an aside
        self.texts: list[tuple[int, str]] = []  # element and text; a null text ends a block
        self.open = [0]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # where elements of each tag are open
        self.feed(html)
        self.close()
        self.hide_asides()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and tag in self.tags:
            return
        if tag not in P_STAYS:
            self.end_open({"p"}, {"table", "td", "th", "button", "object"})
        if tag in CLOSES:
            self.end_open(*CLOSES[tag])
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.hidden.append(self.hidden[parent] or tag in HIDDEN or self.is_unseen(tag, attrs))
        self.names.append(self.aside_names(tag, attrs))
        if tag not in INLINE:
            self.texts.append((parent, ""))
        if tag == "br":
            self.texts.append((parent, " "))
        elif tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def is_unseen(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """A page header, or an element that isn't shown."""
        if tag in MAIN or tag in ("html", "body"):
            return False
        if tag == "header" and not any(self.depths[name] for name in MAIN):
            return True
        return any(name == "hidden" or name == "aria-hidden" and value == "true"
                   or name == "style" and UNSEEN_STYLE.search(value or "") for name, value in attrs)

    def aside_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words by which an element may be an aside."""
        if tag in ("html", "body"):
            return set()
        values = [TELLS_OF_OTHERS.sub(" ", value.lower()) for name, value in attrs
                  if name in ("class", "id", "role") and value]
        found = ASIDE_WORDS & set(re.split(r"[^a-z]+", " ".join(values)))
        return found | {"form"} if tag == "form" else found

    def hide_asides(self) -> None:
        """Hide forms and elements named as asides, except those around the main text.

        The `article` or `main` with the most text outside links, or else the page, holds
        the main text. What lies around it stays, and so does what has most of its text;
        the elements in there are judged by themselves.
        """
        size = len(self.tags)
        if not any(self.names):
            return
        plain, in_link, titles = [0] * size, [False] * size, [int(tag in HEADINGS) for tag in self.tags]
        for i in range(1, size):
            in_link[i] = in_link[self.parents[i]] or self.tags[i] == "a"
        for i, text in self.texts:
            if not self.hidden[i] and not in_link[i]:
                plain[i] += len(text.strip())
        for i in range(size - 1, 0, -1):  # children come after their parents
            plain[self.parents[i]] += plain[i]
            titles[self.parents[i]] += titles[i]
        marked = [i for i in range(size) if self.tags[i] in MAIN and plain[i] and not self.names[i]]
        main = max(marked, key=lambda i: plain[i], default=0)
        around, i = set(), main
        while i >= 0:
            around.add(i)
            i = self.parents[i]
        within = [False] * size
        for i in range(size):
            parent = self.parents[i]
            within[i] = i == main or parent >= 0 and within[parent]
            if parent >= 0 and self.hidden[parent]:
                self.hidden[i] = True
            elif self.names[i] and self.tags[i] not in MAIN and i not in around:
                # A few words without a headline aren't what a page with headlines is about.
                beside_title = plain[i] < TEXT_CHARS and titles[main] and not titles[i]
                most = within[i] and 2 * plain[i] > plain[main] and not beside_title
                about_other = self.names[i] & COMMENT_WORDS and plain[main] - plain[i] >= TEXT_CHARS
                self.hidden[i] = self.hidden[i] or not most or bool(about_other)

    def handle_endtag(self, tag: str) -> None:
        self.end_open({tag}, set())

    def end_open(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of these tags, and all inside it, unless one of `within` lies between."""
        innermost = lambda names: max((self.depths[name][-1] for name in names if self.depths[name]), default=0)
        depth = innermost(tags)
        if not depth or depth < innermost(within):
            return
        ended = self.open[depth:]
        block = next((i for i in ended if self.tags[i] not in INLINE), None)
        if block is not None:
            self.texts.append((self.parents[block], ""))
        for i in ended:
            self.depths[self.tags[i]].pop()
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))


def densities(tree: PageTree) -> tuple[list[float], list[float]]:
    """Composite text density of every element, and the sum over its children."""
    size = len(tree.tags)
    chars, link_chars, tags, link_tags = ([0] * size for _ in range(4))
    in_link = [False] * size
    for i in range(1, size):
        in_link[i] = in_link[tree.parents[i]] or tree.tags[i] == "a"
    for i, text in tree.texts:
        if not tree.hidden[i]:
            length = len(text.strip())
            chars[i] += length
            link_chars[i] += length * in_link[i]
    for i in range(size - 1, 0, -1):  # children come after their parents
        if not tree.hidden[i]:
            parent = tree.parents[i]
            chars[parent] += chars[i]
            link_chars[parent] += link_chars[i]
            tags[parent] += tags[i] + (tree.tags[i] not in FORMATS)
            link_tags[parent] += link_tags[i] + (tree.tags[i] == "a")
    density, sums = [0.0] * size, [0.0] * size
    page_links = link_chars[0] / max(chars[0], 1)
    for i in range(size - 1, -1, -1):
        if chars[i]:
            links, plain = max(link_chars[i], 1), max(chars[i] - link_chars[i], 1)
            base = math.log(chars[i] / plain * link_chars[i] + page_links * chars[i] + math.e)
            scale = max(chars[i] / links * max(tags[i], 1) / max(link_tags[i], 1), 1.0)
            density[i] = chars[i] / max(tags[i], 1) * math.log(scale) / math.log(base) if base > 1 else (
                chars[i] / max(tags[i], 1) * math.log(scale))
        if i and tree.tags[i] not in FORMATS:
            sums[tree.parents[i]] += density[i]
    return density, sums


def main_elements(tree: PageTree) -> set[int]:
    """The elements whose whole subtrees make up the main text."""
    density, sums = densities(tree)
    best = max(range(len(sums)), key=lambda i: (sums[i], density[i], -i))
    path = [best]
    while tree.parents[path[-1]] >= 0:
        path.append(tree.parents[path[-1]])
    threshold = min(density[i] for i in path)
    on_path = set(path)
    titled = [False] * len(sums)
    for i in range(len(sums) - 1, 0, -1):
        titled[i] = titled[i] or tree.tags[i] in HEADINGS
        titled[tree.parents[i]] = titled[tree.parents[i]] or titled[i]
    return {best} | {i for i in range(len(sums)) if tree.parents[i] in on_path and i not in on_path
                     and (density[i] >= threshold or titled[i] and density[i] > 0)}


def extract_text(html: str | None) -> str:
    """Blocks of the main text joined by line ends, white space inside them made one space."""
    if not html:
        return ""
    tree = PageTree(html)
    chosen = main_elements(tree)
    inside = [False] * len(tree.tags)
    for i, parent in enumerate(tree.parents):
        inside[i] = not tree.hidden[i] and (i in chosen or parent >= 0 and inside[parent])
    blocks, block = [], []
    for i, text in [*tree.texts, (0, "")]:
        if not text:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif inside[i]:
            block.append(text)
    return "\n".join(filter(None, blocks))


def extract_pages(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the column `html` by the page's main text.

    Null and empty pages, and pages without text, give an empty text. All other
    columns and all rows, repeated ones included, stay. A column that is already
    called `text` is replaced too.
    """
    out = fresh_name(pages, "main_text")
    others = [c for c in pages.columns if c not in (html, text)]
    chosen = pages.select(*(pages[c] for c in others), F.col(html).alias(out))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(extract_text, batch.column(batch.num_columns - 1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return chosen.mapInArrow(extract, chosen.schema).withColumnRenamed(out, text)
