"""Main text of web pages, with the template parts of each site removed.

Every box of a page is hashed with all it contains. Spark counts on how many pages of a host each hash
occurs; what recurs on many of them is the site's template and is deleted, also within articles.
Elements whose kind or name says that they are no main text go as well, as menus and adverts may
differ from page to page.

Pages are read in one pass whose time and memory follow their length, however they are nested or broken.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wellspring.llm.batches import slices, stored

# A tag's name and attributes; the possessive parts never try another way through a broken tag.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is taken as raw text, and dropped.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand inside a line of text.
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup td th time tt u var".split())
#: Elements that are no main text.
_ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object", "audio", "video"}
#: Boxes: elements that group others. Their names may tell what they are for.
_BOXES = {"div", "section", "ul", "ol", "dl", "table", "figure", "center", "fieldset", "details"}
#: Words in a box's class, id or role that tell the same as the elements above.
_ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice notices popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Words that may stand beside them. Others, as in ``related-work`` or ``share-price``, give a name another meaning.
_BESIDE = set(
    "area articles bar block bottom box bottoms button buttons container content footer form global icons inner item items left "
    "links list main media outer page panel posts primary reader right row secondary section site slot stories sticky "
    "text thread top unit user widget wrap wrapper".split()
)
#: An opening tag of these ends an open element of the same kind.
_CLOSES = {"p", "li", "dt", "dd", "tr", "option"}


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no main text. In articles, ids follow headings, so only reader comments go by their id."""
    if tag in _ASIDE:
        return True
    if tag not in _BOXES or not attributes:
        return False
    for kind, *values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            words = {w.lower() for w in _WORD.findall(name)}
            known = words & _ASIDE_NAMES
            if kind.lower() == "id" and in_article:
                known &= {"comment", "comments"}
            if known and words <= _ASIDE_NAMES | _BESIDE:
                return True
    return False


class _Element:
    """An open element; what holds for its surroundings holds inside too."""

    __slots__ = ("tag", "aside", "article", "number", "digest", "block")

    def __init__(self, tag: str, around: _Element | None, aside: bool = False):
        self.tag = tag
        self.aside = aside or around is not None and around.aside
        self.article = not self.aside and (tag == "article" or around is not None and around.article)
        self.number, self.digest, self.block = -1, None, None


class _Page:
    """One pass over a page: its blocks of text, and a tree of the boxes that hold them.

    ``texts`` has the blocks and ``at`` the number of the box around each, -1 for none. ``parents`` has the
    box around each box, ``hashes`` a hash of all that each contains.
    """

    def __init__(self, source: str):
        self.open = [_Element("", None)]
        self.count: Counter[str] = Counter()
        self.texts: list[str] = []
        self.at: list[int] = []
        self.inside: list[bool] = []
        self.parents: list[int] = []
        self.hashes: list[int] = []
        self.line: list[str] = []
        self._read(source)
        self._keep()

    def _flush(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            inner = self.open[-1]
            self.texts.append(text)
            self.at.append(inner.number)
            self.inside.append(inner.article)
            if inner.digest:
                inner.digest.update(text.encode(errors="surrogatepass") + b"\n")

    def _enter(self, tag: str, attributes: str) -> None:
        around = self.open[-1]
        new = _Element(tag, around, not around.aside and _is_aside(tag, attributes, around.article))
        new.number, new.digest = around.number, around.digest
        new.block = around.block if tag in _INLINE else new
        # Outside of articles any element can be part of the template, within them only boxes.
        if not new.aside and tag not in _INLINE | {"html", "body", "main", "article"} and (tag in _BOXES or not new.article):
            new.number = len(self.hashes)
            self.parents.append(around.number)
            self.hashes.append(0)
            new.digest = hashlib.blake2b(tag.encode(errors="surrogatepass"), digest_size=8)
        self.open.append(new)
        self.count[tag] += 1

    def _leave(self) -> None:
        gone = self.open.pop()
        self.count[gone.tag] -= 1
        around = self.open[-1]
        if gone.number != around.number:
            value = gone.digest.digest()
            self.hashes[gone.number] = int.from_bytes(value, "little", signed=True)
            if around.digest:
                around.digest.update(value)

    def _leave_all(self, tag: str) -> None:
        """Close the innermost open element of this kind and all within it."""
        while self.open[-1].tag != tag:
            self._leave()
        self._leave()

    def _text(self, text: str) -> None:
        if text and not self.open[-1].aside:
            self.line.append(html.unescape(text))

    def _read(self, source: str) -> None:
        at, last = 0, source.rfind(">")
        while 0 <= (start := source.find("<", at)) < last:
            found = _TAG.match(source, start)
            if source.startswith("<!--", start):
                self._text(source[at:start])
                end = source.find("-->", start)
                at = len(source) if end < 0 else end + 3
                continue
            if source[start + 1] in "!?" or not found and re.match("/?[a-zA-Z]", source[start + 1 : start + 3]):
                # A declaration, or a tag with an open quote: it ends at the next bracket.
                self._text(source[at:start])
                at = source.find(">", start) + 1
                continue
            if not found:
                self._text(source[at : start + 1])
                at = start + 1
                continue
            self._text(source[at:start])
            at, tag = found.end(), found[2].lower()
            if tag not in _INLINE and tag not in ("br", "wbr", "img"):
                self._flush()
            elif tag in ("br", "td", "th"):
                self.line.append(" ")
            if found[1]:
                if self.count[tag]:
                    self._leave_all(tag)
            elif tag in _RAW:
                end = re.compile(rf"</{tag}\s*+>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag not in _VOID and not found[3].endswith("/"):
                while tag in _CLOSES and (block := self.open[-1].block) and block.tag == tag:
                    self._leave_all(tag)
                self._enter(tag, found[3])
        self._text(source[at:])
        self._flush()
        while len(self.open) > 1:
            self._leave()

    def _keep(self) -> None:
        """Of a page with articles keep only these, and only boxes that hold text."""
        if any(self.inside):
            kept = [i for i, inside in enumerate(self.inside) if inside]
            self.texts, self.at = [self.texts[i] for i in kept], [self.at[i] for i in kept]
        used = set(self.at) - {-1}
        for number in range(len(self.parents) - 1, -1, -1):  # a box follows the one around it
            if number in used and self.parents[number] >= 0:
                used.add(self.parents[number])
        place = {-1: -1} | {number: i for i, number in enumerate(sorted(used))}
        self.at = [place[number] for number in self.at]
        self.hashes = [self.hashes[number] for number in sorted(used)]
        self.parents = [place[self.parents[number]] for number in sorted(used)]


def _without(texts: list[str], at: list[int], parents: list[int], hashes: list[int], template: set[int]) -> str:
    """The blocks that no box of the template holds."""
    gone: list[bool] = []
    for parent, value in zip(parents, hashes):
        gone.append(value in template or parent >= 0 and gone[parent])
    return "\n".join(text for text, box in zip(texts, at) if box < 0 or not gone[box])


_TREE = {"texts": pa.list_(pa.string()), "at": pa.list_(pa.int32()), "parents": pa.list_(pa.int32()), "hashes": pa.list_(pa.int64())}


def _parsed(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``row``, the blocks of text and the boxes that hold them."""
    columns = [c for c in pages.columns if c != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for part in slices(batches, "html"):
            read = [_Page(source or "") for source in part.column("html").to_pylist()]
            made = [pa.array([getattr(page, name) for page in read], kind) for name, kind in _TREE.items()]
            made.append(pa.array(range(row, row + part.num_rows), pa.int64()))
            row += part.num_rows
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *made], names=[*columns, *_TREE, "row"])

    tree = StructType.fromDDL("texts array<string>, at array<int>, parents array<int>, hashes array<long>, row long")
    return pages.select(*columns, "html").mapInArrow(run, StructType([pages.schema[c] for c in columns] + tree.fields))


def extract_text(pages: DataFrame, id_column: str = "page_id", min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """Return the id, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    The text is that of the page's articles or, without any, of its whole body. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out,
    and so is every box (without an article: every element) that recurs on at least ``min_pages``
    different pages and ``min_share`` of its host's. Pages with equal text count once, so copies
    of a page don't turn it into a template. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by line feeds.

    NULL or empty html gives an empty text. Pages without a host form one group. Repeated rows
    are extracted each.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), "://([^/?#]*)", 1))
    pages = stored(_parsed(pages.select(F.col(id_column), "url", host.alias("host"), "html")), "parsed_pages")
    content = F.xxhash64("texts").alias("content")
    boxes = pages.select("row", "host", content, F.explode("hashes").alias("box"))
    per_host = pages.select("host", content).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    template = (
        boxes.select("host", "content", "box").distinct()
        .groupBy("host", "box")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
        .join(per_host, "host")
        .where(F.col("n") >= min_share * F.col("pages"))
        .select("host", "box")
    )
    recurring = boxes.join(template, ["host", "box"]).groupBy("row").agg(F.collect_set("box").alias("template"))
    # Only pages with boxes can hold template parts; the others' texts needn't be shuffled.
    boxed = F.size("hashes") > 0
    joined = pages.where(boxed).join(recurring, "row", "left").select(id_column, "url", *_TREE, "template")

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = zip(*(batch.column(name).to_pylist() for name in [*_TREE, "template"]))
            texts = ["\n".join(tree[0]) if not tree[-1] else _without(*tree[:-1], set(tree[-1])) for tree in trees]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[id_column, "url", "text"])

    schema = StructType([joined.schema[id_column], joined.schema["url"], StructField("text", StringType())])
    plain = pages.where(~boxed).select(id_column, "url", F.array_join("texts", "\n").alias("text"))
    return plain.unionByName(joined.mapInArrow(delete, schema)).withColumn("n_chars", F.length("text").cast("long"))
