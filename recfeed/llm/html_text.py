"""Main text of web pages by text-to-tag ratio.

A page streams through the standard library's parser. Every block element
gives one line with its text and number of tags. Lines inside menus, adverts
and the like are skipped as the events pass. The ratios of text to tags of the
other lines are smoothed, and the regions that reach the threshold are the
page's content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold a page's main text.
SKIPPED = frozenset("aside button canvas dialog footer head header iframe math menu nav noscript object script select style svg template textarea title".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Classes and ids that mark an element as something other than the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice popup promo promoted recommended related share sharing sidebar social sponsor sponsored subscribe toolbar widget header".split()
)
#: First and second parts of compound ones. Others, such as has-sidebar or widget-container, are often on a wrapper of the whole page.
SKIPPED_COMPOUNDS = [
    ("site page main global", "header footer nav navbar navigation menu"),
    ("cookie cookies gdpr consent", "banner bar box consent dialog message modal notice popup"),
    ("ad ads advert", "banner block box container slot unit wrapper"),
    ("comment comments", "area form list section"),
    ("newsletter subscribe", "box form popup signup"),
    ("related recommended", "articles links posts stories"),
    ("share sharing social", "bar buttons icons links"),
    ("footer nav sidebar", "bar links menu nav widget widgets"),
]
SKIPPED_CLASSES = SKIPPED_NAMES | {f"{a}-{b}" for first, second in SKIPPED_COMPOUNDS for a in first.split() for b in second.split()}
#: Elements that a new one of the same group closes.
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("dl ol table ul".split())
#: Elements whose lines are content or not as a whole.
REGIONS = frozenset("article div main section td".split())
SMOOTHING_WIDTH = 1.0


def is_skipped(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in SKIPPED:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name, value in attrs:
        if name == "hidden" or (name == "role" and (value or "").strip().lower() in SKIPPED_ROLES):
            return True
        if name in ("class", "id") and value:
            if not SKIPPED_CLASSES.isdisjoint(value.lower().replace("_", "-").split()):
                return True
    return False


class LineReader(HTMLParser):
    """Collects (text, tags, region, region's kind, forms around it) of every block outside skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, str, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, int, str, tuple[int, ...]]] = []
        self.parents = {0: 0}
        self.text: list[str] = []
        self.tags = 0
        self.elements = 0

    def where(self) -> tuple[bool, int, str, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, 0, "", ())

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, *self.where()[1:]))
        self.text, self.tags = [], 0

    def close_to(self, names: set[str], limits: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these names, unless one of ``limits`` lies between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in names:
                if any(entry[0] in BLOCKS for entry in self.open[at:]):
                    self.end_line()
                del self.open[at:]
                return
            if self.open[at][0] in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_to({"p"}, BLOCKS)
            self.close_to(CLOSES_ITSELF.get(tag, set()), LISTS)
            self.end_line()
        self.tags += 1
        if tag in VOID:
            self.text.append(" " if tag == "br" else "")
            return
        skipped, region, kind, forms = self.where()
        self.elements += 1
        if tag == "form" or ("role", "form") in attrs:
            forms = (*forms[:1], self.elements)
        if tag in REGIONS:
            self.parents[self.elements] = region
            region = self.elements
            if tag in ("article", "main") and kind != "article":
                kind = tag
        self.open.append((tag, skipped or is_skipped(tag, attrs), region, kind, forms))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.close_to({tag})

    def handle_data(self, data: str) -> None:
        if not self.where()[0]:
            self.text.append(data)


def smoothed(ratios: np.ndarray, width: float = SMOOTHING_WIDTH) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines."""
    reach = int(np.ceil(3 * width))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    return np.convolve(ratios, kernel)[reach:-reach] / weights


def outside_forms(lines: list[tuple]) -> list[tuple]:
    """Lines that are in no form, or only in forms that wrap most of the page's text."""
    sizes = Counter()
    for line in lines:
        sizes.update({form: len(line[0]) for form in line[4]})
    total = sum(len(line[0]) for line in lines)
    return [line for line in lines if all(2 * sizes[form] > total for form in line[4])]


def main_text(html: str) -> str:
    """The blocks of the page's content, joined by an empty line; empty if it has none.

    Where a page names its article, or else its main part, what lies outside is
    left out. Of the rest, a region is content if the smoothed ratios of its lines
    reach the ratios' standard deviation on average. So does what lies between lines of
    one content region, or between content regions side by side: short sections
    are part of an article, while a list of links before or after it is not.
    Ratios count by their logarithm, which tells short text from links.
    """
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    found = outside_forms(reader.lines)
    kinds = {line[3] for line in found}
    kind = next((k for k in ("article", "main") if k in kinds), "")
    lines = [line for line in found if line[3] == kind]
    if not lines:
        return ""
    ratios = np.log1p([len(text) / max(tags, 1) for text, tags, *_ in lines])
    _, region_of = np.unique([line[2] for line in lines], return_inverse=True)
    density = np.bincount(region_of, smoothed(ratios)) / np.bincount(region_of)
    dense = density >= min(ratios.std(), density.max())
    kept = dense[region_of]
    spans: dict[int, list[int]] = {}
    for at in np.flatnonzero(kept).tolist():
        region = lines[at][2]
        for around in {region, reader.parents.get(region, 0)}:
            spans.setdefault(around, [at, at])[1] = at
    for first, last in spans.values():
        kept[first : last + 1] = True
    return "\n\n".join(line[0] for line, stays in zip(lines, kept, strict=True) if stays)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace column ``html`` by ``text``, each page's main text.

    A null page gives an empty text. Other columns stay, except one already
    named ``text``.
    """
    rest = pages.drop(*({text} - {html}))
    names = [c for c in rest.columns if c != html]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(page.as_py() or "") for page in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, found], names=[*names, text])

    schema = ", ".join([*(f"`{c}` {rest.schema[c].dataType.simpleString()}" for c in names), f"`{text}` string"])
    return rest.select(*names, html).mapInArrow(extract, schema)


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
