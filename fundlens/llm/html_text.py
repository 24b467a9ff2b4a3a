"""Main text of web pages, by two passes of rules over their blocks.

A page is cut into blocks of running text. The first pass judges each block on
its own: by the elements it lies in where these say what it is, and else by
stop-word density, length and link density. Short blocks can stay undecided;
the second pass gives them the label of the nearest decided neighbour.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import read_corpus_table

# Elements whose content is never main text.
BOILERPLATE_TAGS = frozenset(
    "head title nav header footer aside noscript template button select option textarea iframe object svg "
    "canvas audio video menu dialog".split()
)
# Elements with raw content, which ends only at their own end tag.
RAW_TAGS = ("script", "style", "textarea", "title", "template", "noscript", "iframe")
# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul caption".split()
)
# Elements within running text. With names of boilerplate they drop their text without ending the block.
INLINE_TAGS = frozenset("a abbr b bdi bdo big cite em font i ins label mark q s small span strong sub sup u".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role attributes of boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices popup modal overlay sidebar sidebars widget widgets comment comments disqus discussion "
    "replies menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager share sharing social related "
    "recommended newsletter subscribe signup login search footer header masthead toolbar copyright legal disclaimer "
    "complementary contentinfo alert".split()
)
# Beginnings of names that say what a page has around or beside its text, such as has-sidebar.
LAYOUT_NAMES = ("has-", "has_", "no-", "no_", "with-", "with_", "without-", "without_")
# Names that in an article are as likely those of its own parts, such as a section on related work.
ARTICLE_NAMES = frozenset("alert copyright disclaimer discussion header legal recommended related search social".split())
# Names of sections that can be longer than the text they follow.
COMMENT_NAMES = frozenset("comment comments disqus discussion replies".split())
# Frequent function words of the languages served.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which "
    "you were their we has will would there what if can all who so no said about into than them only some could these "
    "der die das und ist in den von zu mit sich des auf für nicht ein eine als auch es an werden aus er hat dass sie "
    "nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch "
    "le la les de des et en un une du que qui dans pour pas sur au avec son par plus ne se ce il sont mais ont est "
    "el los las y del se por con para una su al lo como más o pero sus le ya este sí porque esta son entre cuando".split()
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[a-zA-Z/!?][^>]*\Z",
    re.S,
)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in RAW_TAGS}
_NAMES = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORDS = re.compile(r"[^\W\d_]+")
# Characters of scripts without spaces between words; two count as a word.
_UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def _boilerplate_names(tag: str, attributes: str, in_article: bool) -> set[str]:
    """What in an element's tag or names speaks for boilerplate, unless the page's main text is inside.

    In an article, ids count for nothing, as they are often made from headings.
    """
    found = {"form"} if tag == "form" else set()
    if attributes and tag not in ("html", "body", "article", "main"):
        for kind, *names in _NAMES.findall(attributes):
            for name in "".join(names).lower().split() if not in_article or kind.lower() != "id" else ():
                if not name.startswith(LAYOUT_NAMES):
                    found.update(BOILERPLATE_NAMES.intersection(re.split(r"[_\-]+", name)))
    return found - ARTICLE_NAMES if in_article else found


def _wrappers(
    rows: list[tuple[str, int, bool, tuple[int, ...], tuple[int, ...]]],
    around: dict[int, tuple[int, ...]],
    mains: set[int],
    comments: set[int],
) -> set[int]:
    """The elements with names of boilerplate that nevertheless hold the page's main text.

    These are the ones around its <main> or else its least enclosed, longest
    <article>; without either, those with more than half of its text, comments aside.
    """
    inside: Counter[int] = Counter()
    articles: Counter[int] = Counter()
    total = 0
    for text, linked, dropped, named, within in rows:
        if not dropped and linked <= 0.3 * len(text):
            total += len(text)
            inside.update(dict.fromkeys(named, len(text)))
            articles.update({k: len(text) for k in within if around[k] == named})
    if articles:
        return set(around[min(articles, key=lambda k: (k not in mains, len(around[k]), -articles[k]))])
    return {k for k, size in inside.items() if 2 * size > total and k not in comments}


class _Elements:
    """The elements that are open at a place in a page, with what is asked about them kept up to date."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, bool, bool]] = []  # tag, has names of boilerplate, is boilerplate by its tag
        self.breaks: defaultdict[str, list[bool]] = defaultdict(list)  # by tag: whether it starts and ends a block
        self.named: list[int] = []
        self.articles: list[int] = []
        self.dropped = self.muted = self.count = 0

    def open(self, tag: str, named: bool, breaks: bool) -> int:
        """Add an element and return its number. Names in running text mute it: it neither counts nor ends the block."""
        self.count += 1
        boilerplate = tag in BOILERPLATE_TAGS and not (tag == "header" and self.articles)
        self.stack.append((tag, named, boilerplate))
        self.breaks[tag].append(breaks)
        self.dropped += boilerplate
        if named and breaks:
            self.named.append(self.count)
        self.muted += named and not breaks
        if tag in ("article", "main"):
            self.articles.append(self.count)
        return self.count

    def close(self, tag: str) -> None:
        """Close the last ``tag`` and all in it, if one is open."""
        while self.breaks[tag]:
            last, named, boilerplate = self.stack.pop()
            breaks = self.breaks[last].pop()
            self.dropped -= boilerplate
            if named and breaks:
                self.named.pop()
            self.muted -= named and not breaks
            if last in ("article", "main"):
                self.articles.pop()
            if last == tag:
                break


def blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """The text blocks of a page: ``(text, characters in links, boilerplate element, article element)``."""
    # Text, characters in links, boilerplate tag, elements with names of boilerplate and articles around the block.
    rows: list[tuple[str, int, bool, tuple[int, ...], tuple[int, ...]]] = []
    parts: list[str] = []
    opened = _Elements()
    around: dict[int, tuple[int, ...]] = {}  # for each article, the elements with names of boilerplate around it
    mains: set[int] = set()
    comments: set[int] = set()
    linked = at = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not opened.muted:
            parts.append(text)
            if opened.breaks["a"]:
                linked += len(text)

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            rows.append((text, linked, opened.dropped > 0, tuple(opened.named), tuple(opened.articles)))
        parts.clear()
        linked = 0

    while token := _TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag, attributes = token[2].lower(), token[3]
        breaks = tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS
        if token[1]:
            if breaks or (opened.breaks[tag] and opened.breaks[tag][-1]):
                close_block()
            opened.close(tag)
            continue
        names = _boilerplate_names(tag, attributes, bool(opened.articles))
        breaks = breaks or (bool(names) and tag not in INLINE_TAGS)
        if breaks:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if tag in _RAW_END:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            if tag in ("p", "li", "a", "option") and any(tag == name for name, *_ in opened.stack[-2:]):
                opened.close(tag)  # these end where the next one starts
            named_around = tuple(opened.named) if tag in ("article", "main") else ()
            number = opened.open(tag, bool(names), breaks)
            if tag in ("article", "main"):
                around[number] = named_around
            if tag == "main":
                mains.add(number)
            if not COMMENT_NAMES.isdisjoint(names):
                comments.add(number)
    add(page[at:])
    close_block()
    kept = _wrappers(rows, around, mains, comments)
    return [
        (text, linked, dropped or not kept.issuperset(named), bool(within)) for text, linked, dropped, named, within in rows
    ]


def stop_word_share(text: str) -> float:
    """The share of frequent function words in the words of a text."""
    words = _WORDS.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def judge(text: str, linked: int, boilerplate: bool, article: bool, served: bool = True) -> bool | None:
    """First pass: main text (True), boilerplate (False) or undecided (None).

    Where the page's language isn't ``served`` by the stop words, length and links decide alone.
    """
    if boilerplate:
        return False
    if article:
        return True
    if linked > 0.3 * len(text):
        return False
    if len(_WORDS.findall(text)) + len(_UNSPACED.findall(text)) // 2 < 12:
        return None
    return not served or stop_word_share(text) >= 0.1 or None


def spread_labels(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks get the label of the decided block fewest blocks away.

    Between two equally near, and where nothing is decided, they are main text.
    """
    near: list[tuple[float, bool]] = [(math.inf, True)] * len(labels)
    for places in (range(len(labels)), reversed(range(len(labels)))):
        away, last = math.inf, True
        for k in places:
            away, last = (away + 1, last) if labels[k] is None else (0, labels[k])
            near[k] = min(near[k], (away, last), key=lambda found: (found[0], not found[1]))
    return [label for _, label in near]


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    found = blocks(page or "")
    labels = [judge(*block) for block in found]
    if None in labels:
        open_text = " ".join(block[0] for block, label in zip(found, labels) if label is not False)
        if stop_word_share(open_text) < 0.1:
            labels = [judge(*block, served=False) for block in found]
        labels = spread_labels(labels)
    return "\n".join(block[0] for block, label in zip(found, labels) if label)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text`` of every page; text is empty where a page is null, empty or has no main text.

    Whole pages are read, whatever their length. Repeated rows give repeated results.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": [main_text(p) for p in batch["html"]]})

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kept = "id {}, url string, text string".format(rows.schema["id"].dataType.simpleString())
    return rows.mapInPandas(extract, kept).select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
