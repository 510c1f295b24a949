"""Main text of web pages through wrappers inferred for each host.

A wrapper is a union-free regular expression over the blocks of a host's pages:
a sequence of groups, each there once, optionally or repeatedly. Their members
are text slots, named by their place in the markup, and template texts, named by
their place and a digest: what most pages of the host repeat word for word.
Pages are aligned one after another; where they differ, a group becomes
optional or repeated. Only what fills slots can be the article.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.S)
_NAMED = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

# Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that flow with the text around them; every other one starts a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
# White space between words, not a new block.
SPACES = {"br", "td", "th"}
MAIN = {"article", "main"}
# Their ids are mostly made from headings, such as "related-work".
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "section", "p", "li", "dt", "dd"}
BOILERPLATE = {"nav", "footer", "aside", "menu", "dialog", "button", "head"}
# Words of a class, id or role that mark what is not the article.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "promo", "banner", "menu", "nav", "navbar", "navigation",
    "breadcrumb", "breadcrumbs", "footer", "header", "masthead", "sidebar", "aside", "widget", "cookie", "cookies", "consent", "notice", "popup",
    "modal", "newsletter", "subscribe", "signup", "login", "comment", "comments", "respond", "disqus", "share", "sharing", "social", "related",
    "recommended", "complementary", "contentinfo", "search", "reply", "replies", "commentlist", "discussion", "gdpr", "toolbar", "topbar",
}
# Words that only say what kind of box a mark names, as in "comments-area".
BOXES = {
    "area", "bar", "block", "body", "box", "buttons", "container", "content", "form", "group", "inner", "item", "items", "articles", "links", "list",
    "posts", "section", "slot", "thread", "title", "unit", "wrap", "wrapper",
}
MAX_WRAPPER_BYTES = 64 << 20
#: Fewer pages than this don't show that a text belongs to the template.
TEMPLATE_PAGES = 3


def _marks(name: str, attributes: str, inside: bool) -> list[str]:
    """Words of an element's class, role and id that say what it is.

    ``inside`` a main element only whole classes and roles count, for what is there is the article unless it is named as something else.
    """
    found: set[str] = set()
    for m in _NAMED.finditer(attributes):
        if m[1].lower() == "id" and (inside or name in TITLED):
            continue
        for value in (m[2] or m[3] or m[4] or "").split():
            words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)}
            if not inside or words <= MARKS | MAIN | BOXES:
                found |= words & (MARKS | MAIN)
    return sorted(found)


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(place, text) of each block with text, in page order.

    The place lists the open elements from the outside in, with the words of
    their class, id and role. References are decoded, and white space is one space.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    at, end = 0, len(page)

    def close_block():
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                places = [sign for _, sign in stack]
                blocks.append(("/".join(p for k, p in enumerate(places) if not k or p != places[k - 1]), text))
            parts.clear()

    while at < end:
        token = _TOKEN.match(page, at)
        at = token.end()
        if token["text"]:
            parts.append(token["text"])
            continue
        if not token["name"]:
            continue
        name = token["name"].lower()
        if name in SPACES:
            parts.append(" ")
        if name in INLINE or name in SPACES:
            continue
        if token["close"]:
            if any(name == open_name for open_name, _ in stack):
                close_block()
                while stack.pop()[0] != name:
                    pass
            continue
        close_block()
        if name == "svg" and token["rest"].endswith("/"):
            continue
        if name in HIDDEN:
            closing = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else end
            continue
        if name in VOID:
            continue
        if stack and stack[-1][0] == "p" or stack and name == stack[-1][0] in ("li", "tr", "dt", "dd", "option"):
            stack.pop()
        # The page's own classes say what it has, such as "with-sidebar", not what it is.
        marks = [] if name in ("html", "body") or "=" not in token["rest"] else _marks(name, token["rest"], any(_is_main(sign) for _, sign in stack))
        stack.append((name, ".".join([name, *marks])))
    close_block()
    return blocks


def fold(places: list[str]) -> list[list]:
    """A page as a wrapper: groups [places, optional, repeated], with runs of up to four places folded."""
    groups: list[list] = []
    at = 0
    while at < len(places):
        for width in range(1, 5):
            unit = places[at:at + width]
            times = 1
            while places[at + times * width:at + (times + 1) * width] == unit:
                times += 1
            if times > 1:
                break
        else:
            unit, times = places[at:at + 1], 1
        groups.append([unit, False, times > 1])
        at += times * len(unit)
    return groups


def align(one: list[list], other: list[list]) -> list[list]:
    """The wrapper of all pages that either wrapper describes."""
    if one == other:
        return one
    keys = [[tuple(unit) for unit, _, _ in wrapper] for wrapper in (one, other)]
    merged: list[list] = []
    for kind, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(one[a:b], other[c:d])]
        else:
            merged += [[unit, True, many] for unit, _, many in one[a:b] + other[c:d]]
    compact: list[list] = []
    for unit, optional, many in merged:
        if compact and compact[-1][0] == unit:
            compact[-1] = [unit, compact[-1][1] and optional, True]
        else:
            compact.append([unit, optional, many])
    return compact


@lru_cache(1 << 16)
def _is_boilerplate(place: str) -> bool:
    inside = False
    for sign in place.split("/"):
        name, *marks = sign.split(".")
        if name in BOILERPLATE or any(m not in MAIN and not (inside and m == "header") for m in marks) or name == "header" and not inside:
            return True
        inside = inside or name in MAIN or any(m in MAIN for m in marks)
    return False


@lru_cache(1 << 16)
def _is_main(place: str) -> bool:
    return any(part in MAIN for sign in place.split("/") for part in sign.split("."))


def text_digest(place: str, text: str) -> int:
    """A signed 64-bit hash of a block."""
    import xxhash

    value = xxhash.xxh64_intdigest(f"{place}\n{text}".encode("utf-8", "surrogatepass"))
    return value - (value >> 63 << 64)


def tokens(blocks: list[tuple[str, str]], template: set[int]) -> list[str]:
    """The members of a wrapper that describe a page: places, with the digest if the text is the template's."""
    digests = [text_digest(*block) if template else 0 for block in blocks]
    return [f"{place}#{digest}" if digest in template else place for (place, _), digest in zip(blocks, digests)]


def template_digests(wrapper: list[list]) -> set[int]:
    return {int(token.rpartition("#")[2]) for unit, _, _ in wrapper for token in unit if "#" in token}


@lru_cache(1 << 16)
def _in_form(place: str) -> bool:
    """Whether a place is in a form that holds no main element around it."""
    signs = [sign.split(".") for sign in place.split("/")]
    forms = [k for k, sign in enumerate(signs) if sign[0] == "form"]
    return bool(forms) and not any(part in MAIN for sign in signs[forms[-1]:] for part in sign)


def article_text(blocks: list[tuple[str, str]], template: set[int]) -> str:
    """The article of a page: blocks that nothing marks as something else and that aren't the template's.

    Those in a main element are preferred, if the page has any. Of these, forms are left out, unless
    they hold a main element or most of the text, as where a whole page is one form. A main element is the
    article whatever other pages repeat of it, such as a heading. A page on which all other blocks are the template's keeps them.
    """
    unmarked = [block for block in blocks if not _is_boilerplate(block[0])]
    unmarked = [block for block in unmarked if _is_main(block[0])] or unmarked
    outside = [block for block in unmarked if not _in_form(block[0])]
    if 2 * sum(len(text) for _, text in outside) >= sum(len(text) for _, text in unmarked):
        unmarked = outside
    varying = [block for block in unmarked if _is_main(block[0]) or text_digest(*block) not in template] if template else unmarked
    return "\n".join(text for _, text in varying or unmarked)


def with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))


def template_texts(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, digests of the blocks that more than half of its pages repeat, at least ``TEMPLATE_PAGES``.

    Pages with the same blocks count as one, so copies of a page don't make it a template.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[text_digest(*block) for block in page_blocks(page.as_py())] for page in batch.column(1)]
            whole = [text_digest("", " ".join(map(str, digests))) for digests in found]
            digests = [sorted(set(digests)) for digests in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(whole, pa.int64()), pa.array(digests, pa.list_(pa.int64()))], names=["host", "page", "digests"])

    found = with_host(pages).select("host", "html").mapInArrow(run, "host string, page long, digests array<long>")
    found = staged(found.where(F.size("digests") > 0).dropDuplicates(["host", "page"]))
    hosts = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    repeated = found.select("host", F.explode("digests").alias("digest")).groupBy("host", "digest").agg(F.count("*").alias("times"))
    common = repeated.where(F.col("times") >= TEMPLATE_PAGES).join(hosts, "host").where(2 * F.col("times") > F.col("pages"))
    return common.groupBy("host").agg(F.sort_array(F.collect_list("digest")).alias("template"))


def _with_small(pages: DataFrame, hosts: DataFrame, size: int, how: str) -> DataFrame:
    """``pages`` joined with a table of hosts, which is broadcast only if it is small."""
    return pages.join(F.broadcast(hosts) if size <= MAX_WRAPPER_BYTES else hosts, "host", how)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) from all pages of each host.

    Each task first aligns the pages it reads, host by host, so that a host with
    many pages sends one wrapper per task. These are then aligned with each other.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}

        def rows():
            texts = [json.dumps(w) for w in wrappers.values()]
            return pa.RecordBatch.from_arrays([pa.array([*wrappers], pa.string()), pa.array(texts, pa.string())], names=["host", "wrapper"])

        for batch in batches:
            for host, page, template in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                found = fold(tokens(page_blocks(page.as_py()), set(template.as_py() or ())))
                wrappers[host] = align(wrappers[host], found) if host in wrappers else found
            if len(wrappers) > 100_000:
                yield rows()
                wrappers.clear()
        yield rows()

    def whole(table: pa.Table) -> pa.Table:
        host, *_ = table["host"].to_pylist()
        first, *others = [json.loads(w) for w in sorted(table["wrapper"].to_pylist())]
        for other in others:
            first = align(first, other)
        return pa.table({"host": [host], "wrapper": [json.dumps(first)]})

    schema = "host string, wrapper string"
    templates = staged(template_texts(pages))
    size = templates.agg(F.sum(F.length("host") + 8 * F.size("template"))).first()[0] or 0
    return _with_small(with_host(pages), templates, size, "left").select("host", "html", "template").mapInArrow(partial, schema).distinct().groupBy("host").applyInArrow(whole, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article, of every row of ``pages``.

    The blocks of a page that fill article slots of its host's wrapper, joined by
    line breaks; empty if there are none. Texts that most pages of the host repeat are left out. Null pages are empty, and pages
    without a usable address share one wrapper. Repeated rows are extracted each; other columns are ignored.
    Wrappers are broadcast only if they are small, else pages are joined by host.
    """
    wrappers = staged(infer_wrappers(pages))
    size = wrappers.agg(F.sum(F.length("host") + F.length("wrapper"))).first()[0] or 0
    joined = _with_small(with_host(pages), wrappers, size, "inner")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict[str, set[int]] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column(2), batch.column(3).to_pylist()):
                if wrapper not in templates:
                    if len(templates) > 10_000:
                        templates.clear()
                    templates[wrapper] = template_digests(json.loads(wrapper))
                texts.append(article_text(page_blocks(page.as_py()), templates[wrapper]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    fields = {f.name: f.dataType.simpleString() for f in pages.schema}
    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(run, f"page_id {fields['page_id']}, url {fields['url']}, text string")
