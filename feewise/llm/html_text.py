"""Main text of web pages, found by what the pages of a host agree on.

Each page scores its containers by the running text in them and votes for
the best one, named by its path of tags and classes.  The votes of a host
are counted in Spark, and every page is then read again at the path that won
on its host.  One odd page thus follows its siblings, and a page without that
path falls back on its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>",
    re.DOTALL,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
CLASS = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
CONTAINERS = frozenset("body div article main section td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote caption center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
# What an open element of this name is closed by, beside its own end tag.
ENDED_BY = {
    "p": BLOCKS - {"td", "th", "tr", "tbody"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
    "head": {"body"},
}
ASIDE_TAGS = frozenset("nav footer aside menu button select dialog head".split())
PROSE_TAGS = frozenset("h1 h2 p".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Says what a layout has or lacks, not what the element is.
TRAIT = re.compile(r"(?<![A-Za-z0-9])(?:has|no|with|without)[-_]\S+")
DIGITS = re.compile(r"\d+")

Block = tuple[tuple[int, ...], str]  # the containers around it, outermost first, and its text


def _is_aside(tag: str, inside: set[str]) -> bool:
    return tag in ASIDE_TAGS or (tag == "header" and not inside & {"article", "main"})


def _named_aside(tag: str, attributes: str) -> bool:
    """Whether its tag or names say that an element stands beside the text; a wrapper of the whole page may have such ones too."""
    if tag == "form":
        return True
    if tag in ("body", "html", "article", "main") or "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
    return any(word.lower() in ASIDE_WORDS for word in WORD.findall(TRAIT.sub(" ", names)))


def _wrappers(blocks: list[tuple[Block, tuple[int, ...]]], holding: dict[str, set[int]]) -> set[int]:
    """The elements with names of asides that are really wrappers.

    ``blocks`` have the named elements around them, and ``holding`` the named
    elements around each kind of element that marks the main text (0 for one
    without any).  A wrapper holds ``main``; or, if no article stands outside,
    an article or the title and most of the text; or all the text there is.
    """
    size: dict[int, int] = {}
    for (_, text), named in blocks:
        for element in named or (0,):
            size[element] = size.get(element, 0) + len(text)
    total = sum(len(text) for (_, text), _ in blocks)
    found = set(holding["main"])
    if not found and 0 not in holding["article"]:
        found = {e for e in holding["article"] | holding["h1"] if 2 * size.get(e, 0) > total}
    if not found and not size.get(0):
        found = {e for e, own in size.items() if own == total}
    return found


def _label(tag: str, attributes: str) -> str:
    """Tag and classes, without numbers, which differ from page to page."""
    found = CLASS.search(attributes) if "=" in attributes else None
    names = sorted({DIGITS.sub("", name) for name in (found[1] or found[2] or found[3] or "").split()}) if found else []
    return ".".join([tag, *filter(None, names)])


def read_page(page: str) -> tuple[list[Block], list[str], set[int]]:
    """The blocks of text outside menus, adverts and the like, in order, the path of each container,
    and the containers in which headings or paragraphs stand directly."""
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    paths, prose = ["body"], set()
    # Tag, whether set aside, containers, and elements with names of asides.
    open_: list[tuple[str, bool, tuple[int, ...], tuple[int, ...]]] = [("", False, (0,), ())]
    holding: dict[str, set[int]] = {"main": set(), "article": set(), "h1": set()}
    elements = 0
    words: list[str] = []

    def end_block() -> None:
        if words:
            if text := " ".join(html.unescape("".join(words)).split()):
                blocks.append(((open_[-1][2], text), open_[-1][3]))
            words.clear()

    at, end = 0, len(page)
    while at < end:
        mark = MARKUP.search(page, at)
        if not open_[-1][1]:
            words.append(page[at : mark.start() if mark else end])
        if not mark:
            break
        at = mark.end()
        tag = (mark[2] or mark[5] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            words.append(" ")
        if mark[1] or mark[4]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    del open_[depth:]
                    break
                if open_[depth][0] in CONTAINERS and tag not in BLOCKS:
                    break  # a stray end tag of an inline element closes no container
            continue
        attributes = mark[3] or mark[6] or ""
        if tag in ("svg", "math") and attributes.endswith("/"):
            continue
        if tag in RAW:
            closing = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else end
            continue
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            continue
        if tag in BLOCKS:
            for depth in range(len(open_) - 1, 0, -1):
                if tag in ENDED_BY.get(open_[depth][0], ()):
                    del open_[depth:]
                    break
                if open_[depth][0] in CONTAINERS | {"table", "ul", "ol", "dl"}:
                    break
        _, aside, around, named = open_[-1]
        aside = aside or _is_aside(tag, {name for name, *_ in open_} if tag == "header" else set())
        if not aside and tag in holding and not (tag == "article" and _named_aside("", attributes)):
            holding[tag].update(named or (0,))
        if not aside and _named_aside(tag, attributes):
            elements += 1
            named = (*named, elements)
        if tag in PROSE_TAGS and not aside:
            prose.add(around[-1])
        if tag in CONTAINERS and tag != "body" and not aside:
            paths.append(f"{paths[around[-1]]}>{_label(tag, attributes)}")
            around = (*around, len(paths) - 1)
        open_.append((tag, aside, around, named))
    end_block()
    wrappers = _wrappers(blocks, holding) if elements else set()
    return [block for block, named in blocks if wrappers.issuperset(named)], paths, prose


def best_container(blocks: list[Block], paths: list[str], prose: set[int]) -> int:
    """The container with the most running text: all of its own, half of that one level down, and so on.

    An article often has its title and lead outside the part with most of
    the text.  So the outermost container around that part is taken in which
    headings or paragraphs stand beside it and which has at most as much text more.
    """
    score = [0.0] * len(paths)
    for around, text in blocks:
        weight = float(len(text))
        for container in reversed(around):
            score[container] += weight
            weight /= 2
    for i, path in enumerate(paths):
        if path.rsplit(">", 1)[-1].split(".")[0] in ("article", "main"):
            score[i] *= 2
    best = max(range(len(paths)), key=lambda i: (score[i], -i))
    around = next((around for around, _ in blocks if best in around), (best,))
    size = {i: sum(len(text) for own, text in blocks if i in own) for i in around[: around.index(best) + 1]}
    return next((i for i in size if i and i in prose and size[i] <= 2 * size[best]), best)


def vote(page: str | None) -> str | None:
    """The path of the page's best container; null for a page without text."""
    blocks, paths, prose = read_page(page or "")
    return paths[best_container(blocks, paths, prose)] if blocks else None


def extract(page: str | None, path: str | None) -> str:
    """The blocks in the containers with this path, or else in the page's best container, one on a line."""
    blocks, paths, prose = read_page(page or "")
    chosen = {i for i, own in enumerate(paths) if own == path}
    if not any(chosen.intersection(around) for around, _ in blocks):
        chosen = {best_container(blocks, paths, prose)}
    return "\n".join(text for around, text in blocks if chosen.intersection(around))


def host(url: Column | str) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))


def consensus_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the path with the most votes on each host, ties to the last in order."""

    @F.pandas_udf("string")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([vote(t) for t in texts], dtype=object)

    counted = pages.select(host("url").alias("host"), votes("html").alias("path")).groupBy("host", "path").count()
    # Not a filter, which Spark would move before the count and so read every page twice.
    best = F.max(F.when(F.col("path").isNotNull(), F.struct("count", "path")))
    return counted.groupBy("host").agg(best.alias("best")).select("host", "best.path")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; empty for a null page or one without text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, paths in batches:
            yield pd.Series([extract(t, p) for t, p in zip(texts, paths, strict=True)], dtype=object)

    own = pages.select("page_id", "url", "html", host("url").alias("host"))
    return own.join(consensus_paths(pages), "host", "left").select("page_id", "url", text("html", "path").alias("text"))
