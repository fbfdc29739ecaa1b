"""Main text of web pages by consensus on each host.

Pages of a host share a template. Every page names the container that holds
most of its running text, as a path of tags and classes without digits. Each page
is then extracted by the path that most pages of its host named, out of those that it
has itself, also where its own text is too short to tell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import staged

#: Tags that never hold content, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg object select annotation annotation-xml".split())
#: Tags whose text runs on with the text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
                   + "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
#: Tags, roles and words in class or id that mark what is not part of an article. Words also name the layout around one.
ASIDE_TAGS = frozenset("nav aside footer form button dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert menu".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words in class or id of wrappers around a whole article.
STORY_WORDS = frozenset("article entry post story".split())
#: A new tag of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article body div main section table td th ul ol dl blockquote".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
#: One attribute: its whole name and its value; a quote that is never closed runs to the end of the tag.
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""")
WORD = re.compile(r"[a-z]+")
#: Words on elements with more than this share of a page's running text tell its layout, not what stands beside the article.
LAYOUT_SHARE = 0.8
#: Longer attributes, such as images written out in the page, are not remembered.
REMEMBERED_LETTERS = 256


@dataclass
class Element:
    """An open tag: the number of its path, whether it is surely no part of the text, and the words that make this likely."""

    tag: str
    path: int
    aside: bool
    parent: Element | None = None
    story: bool = False
    in_story: bool = False
    words: frozenset[str] = frozenset()
    text: int = 0
    blocks: list[tuple[int, str]] = field(default_factory=list)


@lru_cache(maxsize=1 << 14)
def _marks(tag: str, attributes: str) -> tuple[bool, frozenset[str], str, bool]:
    """Whether a tag is no part of an article, the words that make this likely, its name with its classes, and whether it is named as a story."""
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        found.setdefault(m[1].lower(), (m[2] or m[3] or m[4] or "").lower())
    names = f"{found.get('class', '')} {found.get('id', '')}"
    story = not STORY_WORDS.isdisjoint(WORD.findall(names))
    aside = tag in ASIDE_TAGS or found.get("role") in ASIDE_ROLES or "hidden" in found or found.get("aria-hidden") == "true"
    words = ASIDE_WORDS.intersection(WORD.findall(names))
    if words and tag in INLINE:  # a phrase holds no article
        aside, words = True, frozenset()
    classes = ".".join(sorted({re.sub(r"\d+", "", c) for c in found.get("class", "").split()} - {""}))
    return aside, words, f"{tag}{'.' if classes else ''}{classes}", story


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    aside, words, name, story = (_marks if len(attributes) <= REMEMBERED_LETTERS else _marks.__wrapped__)(tag, attributes)
    if tag == "header":
        aside = aside or not parent.in_story
    whole = tag in ("html", "body")
    path = xxhash.xxh64_intdigest(name, parent.path) >> 1
    main = tag in ("article", "main")
    return Element(tag, path, parent.aside or aside and not whole, parent, main or story, parent.in_story or main, frozenset() if whole else words)


def _from_above(found: list[Element], value: Callable[[Element, Any], Any], first: Any) -> list[Any]:
    """For each element the ``value`` that follows from its own facts and its parent's value; each element is visited once."""
    known: dict[int, Any] = {}
    for e in found:
        chain, up = [], e
        while up is not None and id(up) not in known:
            chain.append(up)
            up = up.parent
        for one in reversed(chain):
            known[id(one)] = value(one, first if one.parent is None else known[id(one.parent)])
    return [known[id(e)] for e in found]


def _without_asides(found: list[Element]) -> list[Element]:
    """``found`` without what lies in elements whose words mark them as asides.

    Elements with the same word may lie in each other, such as a sidebar in a
    wrapper for text and sidebar, so each depth of a word is judged by itself.
    Where words mark everything, they tell nothing.
    """
    def counted(e: Element, depths: dict[str, int]) -> dict[str, int]:
        return depths | {word: depths.get(word, 0) + 1 for word in e.words} if e.words else depths

    marks = [{(word, k + 1) for word, depth in depths.items() for k in range(depth)} for depths in _from_above(found, counted, {})]
    texts: Counter[tuple[str, int]] = Counter()
    for e, own in zip(found, marks):
        for mark in own:
            texts[mark] += e.text
    most = LAYOUT_SHARE * sum(e.text for e in found)
    layout = {mark for mark, text in texts.items() if text > most}
    return [e for e, own in zip(found, marks) if own <= layout] or found


def containers(html: str) -> list[Element]:
    """The containers of a page that hold text of their own, each with its blocks of text and their order."""
    root = Element("", 0, False)
    stack, used, run, order = [root], {}, [], 0
    linked, article = 0, False

    def close_block() -> None:
        nonlocal order, linked
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            holder = next((e for e in reversed(stack) if e.tag in SCOPES or e.words), root)
            order += 1
            holder.blocks.append((order, text))
            holder.text += max(len(text) - 2 * linked, 0)
            used[id(holder)] = holder
        linked = 0

    at, end = 0, len(html)
    while at < end:
        m = TAG.search(html, at)
        if (m.start() if m else end) > at and not stack[-1].aside:
            text = unescape(html[at:m.start() if m else end])
            run.append(text)
            if any(e.tag == "a" for e in stack[-3:]):
                linked += len(text)
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing = m[1] or m[4]
        if tag in VOID:
            run.append(" ")
        elif tag in RAW:
            if not closing and not (tag == "svg" and (m[3] or m[6] or "").endswith("/")):
                done = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = done.end() if done else end
        elif closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if tag not in INLINE or depth and any(e.tag not in INLINE for e in stack[depth:]):
                close_block()
            if depth and (tag not in INLINE or all(e.tag in INLINE for e in stack[depth:])):
                del stack[depth:]
        else:
            if tag not in INLINE:
                close_block()
                ends = ENDS.get(tag, set()) | {"p"}
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag in ends:
                        del stack[k:]
                        break
                    if stack[k].tag in SCOPES and stack[k].tag not in ends:
                        break
            stack.append(_opened(tag, m[3] or m[6] or "", stack[-1]))
            if tag in ("main", "article") and not stack[-1].aside:
                # what holds the main element or the first article is no aside; readers' comments may be articles, too
                if tag == "main" or not article and not (stack[-1].words and any(e.words for e in stack[:-1])):
                    for e in stack:
                        e.words = frozenset()
                article = True
    close_block()
    return _without_asides(list(used.values()))


def best_container(found: list[Element]) -> int | None:
    """The path of the container with most running text, or of the article that it is a part of.

    A container counts in full, those around it by half.
    """
    scores: dict[int, tuple[float, Element]] = {}
    for e in found:
        share, up = float(e.text), e
        while up is not None and share >= 1:
            if up.tag in SCOPES or up.parent is None:
                scores[id(up)] = (scores.get(id(up), (0.0, up))[0] + share, up)
                share /= 2
            up = up.parent
    return _whole_article(max(scores.values(), key=lambda x: (x[0], x[1].path))[1], found).path if scores else None


def _whole_article(best: Element, found: list[Element]) -> Element:
    """The ``article`` element around a container, else the outermost wrapper named as a story of which it is the greater part.

    Headings and lead paragraphs often have containers beside that of the body.
    """
    around: list[Element] = []
    up: Element | None = best
    while up is not None and up.tag not in ("html", "body", ""):
        around.append(up)
        up = up.parent
    places = {id(e): k for k, e in enumerate(around)}
    texts = [0] * (len(around) + 1)
    for e, k in zip(found, _from_above(found, lambda e, near: places.get(id(e), near), len(around))):
        texts[k] += e.text
    chosen, total = best, 0
    for e, text in zip(around, texts):
        total += text
        if total >= 2 * max(texts[0], 1):
            break
        if e.tag in SCOPES and e.story:
            chosen = e
        if e.tag == "article":
            break
    return chosen


def container_paths(found: list[Element]) -> list[int]:
    """The paths of all containers with text in or below them."""
    seen: dict[int, Element] = {}
    for e in found:
        up: Element | None = e
        while up is not None and id(up) not in seen:
            seen[id(up)] = up
            up = up.parent
    return sorted({e.path for e in seen.values() if e.tag in SCOPES or e.parent is None})


def main_text(html: str | None, path: int | None = None) -> str:
    """All text below ``path``, or below the page's own best container if there is none."""
    found = containers(html or "")

    def below(path: int) -> str:
        inside = _from_above(found, lambda e, above: above or e.path == path, False)
        return "\n\n".join(text for _, text in sorted(b for e, kept in zip(found, inside) if kept for b in e.blocks))

    if path is not None and (text := below(path)):
        return text
    own = best_container(found)
    return "" if own is None else below(own)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; an empty string if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def extract(pages: DataFrame, url: str = "url", html: str = "html", name: str = "main_text") -> DataFrame:
    """``pages`` with the main text in the column ``name``; empty if a page is null or has none.

    Blocks of text are separated by an empty line. Pages without a host vote as one host.
    """
    @F.arrow_udf("struct<own: bigint, paths: array<bigint>>")
    def layout(sources: pa.Array) -> pa.Array:
        found = [containers(h.as_py() or "") for h in sources]
        return pa.StructArray.from_arrays([pa.array(map(best_container, found), pa.int64()), pa.array(map(container_paths, found), pa.list_(pa.int64()))], ["own", "paths"])

    @F.arrow_udf("string")
    def text(sources: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), p.as_py()) for h, p in zip(sources, paths)], pa.string())

    # the path depends on host and markup alone, so these two tell pages apart
    host, page, path = f"{name}_host", f"{name}_page", f"{name}_path"
    keyed = pages.withColumn(host, host_of(F.col(url))).withColumn(page, F.xxhash64(html))
    layouts = staged(keyed.select(host, page, layout(F.col(html)).alias("layout")).select(host, page, "layout.*"), "page-layouts")
    votes = staged(layouts.groupBy(host, F.col("own").alias(path)).count(), "host-paths")
    voted = layouts.select(host, page, "own", F.explode("paths").alias(path)).join(votes, [host, path])
    chosen = voted.groupBy(host, page, "own").agg(F.min(F.struct(-F.col("count"), path))[path].alias(path))
    others = staged(chosen.filter(F.col(path) != F.col("own")).select(host, page, path), "page-paths")
    return keyed.join(others, [host, page], "left").withColumn(name, text(F.col(html), F.col(path))).select(*(F.col(f"`{c}`") for c in pages.columns if c != name), name)
