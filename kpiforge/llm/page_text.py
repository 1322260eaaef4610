"""Main text of web pages, by wrappers inferred from all pages of a host.

Pages of one host come from a few templates. Pages that mark their text by
different elements (article, main, named ones) count as different templates.
Each is inferred as a union-free regular expression over the page's tags: the pages are aligned one
after the other; a part that only some pages have becomes optional, a part that
follows itself becomes repeated, and text that differs becomes a slot. The
result, the template's wrapper, says for every slot whether it belongs to the
article: by the meaning of the elements around it, and where these say nothing
by what all pages show there (links, the same words every time).

Wrappers are small. Each task aligns the pages it reads, then the tasks'
wrappers of a template are aligned with each other, so a host with very many pages
never meets in one task.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import table_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|iframe|textarea)\b[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
#: Elements whose content isn't text of the page. One that isn't closed is empty.
UNREAD = frozenset("noscript template svg select button object".split())
#: Elements that structure a page; the template consists of them.
CONTAINERS = frozenset(
    "html body div section article main nav aside header footer form figure fieldset dialog details menu ul ol dl table".split()
)
#: Elements that start or end a block of text.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption blockquote pre address hr head center summary".split())
#: Elements and names that never hold the article.
ASIDE_TAGS = frozenset("nav aside footer form dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie"
    " cookies copyright disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination"
    " popup promo promotion promoted recommended related replies reply respond search share sharing sidebar signup skip social sponsor"
    " sponsored subscribe subscription toolbar widget hidden contentinfo complementary".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: Class names such as no-sidebar, has-header-image, comments-open or ad-free say how a page is set up, not what an element holds.
SETTING = re.compile(r"(?:no|non|not|has|with|without)[-_]|.*[-_](?:free|open|closed|enabled|disabled|on|off)$", re.I)
#: Containers nested deeper belong to the one at this depth.
_MOST_DEPTH = 200


def _label(tag: str, attributes: str) -> str:
    """An element's tag and the words of its class, id and role, without numbers. Those of the whole page say nothing."""
    if not attributes.strip() or tag in ("html", "body"):
        return tag
    words = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            value = re.sub(r"([a-z])([A-Z])", r"\1-\2", value)
            for part in value.strip("\"'").split():
                if not SETTING.match(part):
                    words.update(re.findall(r"[a-z]+", part.lower()))
        elif name == "hidden" or (name == "aria-hidden" and "true" in value) or re.search(r"display\s*:\s*none", value):
            words.add("hidden")
    return " ".join([tag, *sorted(words)])


def _aside(label: str, within_article: bool) -> bool:
    """Whether an element can't hold the article. An article may have a header of its own."""
    tag, *words = label.split(" ")
    names = ASIDE_NAMES.intersection(words)
    if within_article or ARTICLE_NAMES.intersection(words):
        names -= {"header"}
    return tag in ASIDE_TAGS or bool(names) or (tag == "header" and not within_article)


def _unread(tokens: list[re.Match]) -> dict[int, int]:
    """Where elements that aren't read start and end, as positions in ``tokens``."""
    started: dict[str, list[int]] = {tag: [] for tag in UNREAD}
    ends = {}
    for k, token in enumerate(tokens):
        tag = (token.group(3) or "").lower()
        if tag not in UNREAD:
            continue
        if not token.group(2):
            if not token.group(4).endswith("/"):
                started[tag].append(k)
        elif started[tag]:
            ends[started[tag].pop()] = k
    return ends


def parse(page: str) -> list:
    """A page as ``[label, children]``; a child is the same or a block ``[label, text, characters in links]``."""
    root: list = ["", []]
    stack, parts, block = [root], [], "#"
    # The tags of all open containers, each with the label of blocks in it: below the depth of the stack, that of an aside.
    opened: list[tuple[str, str]] = [("", "#")]
    count: Counter[str] = Counter()
    at = links = depth = 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            stack[-1][1].append([block, text, min(links, len(text))])
        parts.clear()
        links = 0

    tokens = list(TOKEN.finditer(page))
    unread, last = _unread(tokens), -1
    for k, token in enumerate(tokens):
        if k <= last:
            continue
        if token.start() > at:
            parts.append(text := page[at : token.start()])
            links += len(text) * (depth > 0)
        last = unread.get(k, k)
        at = tokens[last].end()
        closing, tag, attributes = token.group(2), (token.group(3) or "").lower(), token.group(4) or ""
        if tag == "a":
            depth = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            label = "p" if closing else _label("p", attributes)
            block = opened[-1][1]
            if block == "#" and _aside(label, False):
                block = f"# {label}"
        elif tag in CONTAINERS:
            end_block()
            if not closing:
                label, inner = _label(tag, attributes), opened[-1][1]
                if tag == "main":  # whatever it lies in isn't beside it
                    for around in stack[1:]:
                        name, *words = around[0].split(" ")
                        around[0] = " ".join([name, *(word for word in words if word == "hidden" or word not in ASIDE_NAMES)])
                if len(stack) < _MOST_DEPTH:
                    stack[-1][1].append([label, []])
                    stack.append(stack[-1][1][-1])
                elif inner == "#" and _aside(label, False):
                    inner = f"# {label}"
                opened.append((tag, inner))
                count[tag] += 1
            elif count[tag]:
                ended = ""
                while ended != tag:
                    ended = opened.pop()[0]
                    count[ended] -= 1
                del stack[len(opened) :]
            block = opened[-1][1]
    parts.append(page[at:])
    end_block()
    return root


def wrapper_of(node: list) -> dict:
    """The wrapper of a single page: like neighbours are one repeated part."""
    if node[0].startswith("#"):
        return {"label": node[0], "seen": 1, "repeated": False, "text": node[1], "size": len(node[1]), "links": node[2]}
    return {"label": node[0], "seen": 1, "repeated": False, "parts": _folded([wrapper_of(child) for child in node[1]])}


def _folded(parts: list[dict]) -> list[dict]:
    """Turn parts that follow themselves into repeated ones."""
    out = []
    for _, same in groupby(parts, key=lambda part: part["label"]):
        same = list(same)
        seen = max(part["seen"] for part in same)
        out.append(reduce(align, same) | {"seen": seen, "repeated": len(same) > 1 or same[0]["repeated"]})
    return out


def align(a: dict, b: dict) -> dict:
    """Align two wrappers of equal label: ``seen`` below that of the whole marks optional parts, ``text`` None a slot."""
    out = {"label": a["label"], "seen": a["seen"] + b["seen"], "repeated": a["repeated"] or b["repeated"]}
    if "parts" not in a:
        return out | {"text": a["text"] if a["text"] == b["text"] else None, "size": a["size"] + b["size"], "links": a["links"] + b["links"]}
    left, right, parts, i, j = a["parts"], b["parts"], [], 0, 0
    same = _matches([part["label"] for part in left], [part["label"] for part in right])
    for k, l in [*same, (len(left), len(right))]:
        parts += left[i:k] + right[j:l]
        if k < len(left):
            parts.append(align(left[k], right[l]))
        i, j = k + 1, l + 1
    return out | {"parts": _folded(parts)}


def _matches(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    inner = _differing_matches(a[start : len(a) - end], b[start : len(b) - end])
    return [
        *((i, i) for i in range(start)), *((start + i, start + j) for i, j in inner),
        *((len(a) - i, len(b) - i) for i in range(end, 0, -1)),
    ]


def _differing_matches(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """The same for lists that start and end differently."""
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            longest[i][j] = longest[i + 1][j + 1] + 1 if a[i] == b[j] else max(longest[i + 1][j], longest[i][j + 1])
    i, j, out = 0, 0, []
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        elif longest[i + 1][j] >= longest[i][j + 1]:
            i += 1
        else:
            j += 1
    return out


def expression(wrapper: dict) -> str:
    """The wrapper as a regular expression over elements: ``?`` optional, ``+`` repeated, ``#`` a text slot."""
    if "parts" not in wrapper:
        inner = "#" if wrapper["text"] is None or wrapper["repeated"] else repr(wrapper["text"])
    else:
        inner = " ".join(
            f"({expression(p)})" + "+" * p["repeated"] + "?" * (p["seen"] < wrapper["seen"]) if p["repeated"] or p["seen"] < wrapper["seen"]
            else expression(p) for p in wrapper["parts"]
        )
        inner = f"<{wrapper['label']}> {inner} </>" if wrapper["label"] else inner
    return inner


@lru_cache(10_000)
def _place(label: str, place: str) -> str | None:
    """What marks the text in an element, given what marks the element itself. None if it can't hold the article."""
    label = label.removeprefix("# ")
    tag, *words = label.split(" ")
    if _aside(label, place == "article"):
        return None
    if tag == "article" or place == "article":
        return "article"
    if tag == "main" or "main" in words or place == "main":
        return "main"
    return "named" if ARTICLE_NAMES.intersection(words) else place


def template_of(page: list) -> str:
    """The name of a parsed page's template: all that marks text on it."""
    found = set()

    def walk(node: list, place: str) -> None:
        inner = _place(node[0], place)
        if inner is None:
            return
        if node[0].startswith("#"):
            found.add(inner)
        else:
            for child in node[1]:
                walk(child, inner)

    walk(page, "")
    return " ".join(sorted(found - {""}))


def choose_slots(wrapper: dict) -> dict:
    """Set ``keep`` on every text slot that belongs to the article."""
    slots: list[tuple[dict, str]] = []  # with the best that the elements around a slot say of it

    def walk(part: dict, place: str) -> None:
        place = _place(part["label"], place)
        if place is None:
            return
        if "parts" not in part:
            slots.append((part, place))
        for inner in part.get("parts", ()):
            walk(inner, place)

    walk(wrapper, "")
    total = sum(slot["size"] for slot, _ in slots)
    for wanted in ("article", "main", "named"):
        found = [slot for slot, place in slots if place == wanted]
        if found and 10 * sum(slot["size"] for slot in found) >= 3 * total:
            break
    else:
        # Nothing is marked: leave out lists of links and what all pages say alike.
        found = [s for s, _ in slots if 2 * s["links"] < s["size"] and not (s["text"] is not None and s["seen"] >= 3)]
        found = found or [slot for slot, _ in slots]
    for slot in found:
        slot["keep"] = True
    return wrapper


def extract(node: list, wrapper: dict) -> Iterator[str]:
    """The article's blocks in page order: match a page with its wrapper and read the slots to keep."""
    if "parts" not in wrapper:
        if wrapper.get("keep"):
            yield node[1]
        return
    children = [list(same) for _, same in groupby(node[1], key=lambda child: child[0])]
    parts = wrapper["parts"]
    same = _matches([group[0][0] for group in children], [part["label"] for part in parts])
    matched = dict(same)
    by_label = {part["label"]: part for part in parts}
    for i, group in enumerate(children):
        part = parts[matched[i]] if i in matched else by_label.get(group[0][0])
        for child in group if part else ():
            yield from extract(child, part)


_BY_HOST = "host string, wrapper string"


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))


def _align_all(a: dict[str, dict], b: dict[str, dict]) -> dict[str, dict]:
    """Align the wrappers of equal templates."""
    return a | {name: align(a[name], wrapper) if name in a else wrapper for name, wrapper in b.items()}


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrappers of each host that a task reads, by template."""
    found: dict[str, dict[str, dict]] = {}
    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            node = parse(page.as_py())
            found[host] = _align_all(found.get(host, {}), {template_of(node): wrapper_of(node)})
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(map(json.dumps, found.values()), pa.string())], ["host", "wrapper"])


def _combine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    wrappers = reduce(_align_all, map(json.loads, sorted(rows["wrapper"])))
    return pd.DataFrame({"host": [key[0]], "wrapper": [json.dumps({name: choose_slots(w) for name, w in wrappers.items()})]})


def _article(page: str, wrappers: dict[str, dict]) -> str:
    node = parse(page)
    return "\n\n".join(extract(node, wrappers[template_of(node)]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = lru_cache(1000)(json.loads)
    for batch in batches:
        texts = [
            _article(page, read(wrapper)) if page and wrapper else ""
            for page, wrapper in ((p.as_py(), w) for p, w in zip(batch.column("html"), batch.column("wrapper").to_pylist()))
        ]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and in ``wrapper`` the wrappers of its templates as JSON, from all pages (``url``, ``html``)."""
    known = pages.select(_host().alias("host"), F.col("html").cast("string").alias("html")).where("html is not null")
    return known.mapInArrow(_infer, _BY_HOST).groupBy("host").applyInPandas(_combine, _BY_HOST)


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the article from every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns ``page_id``,
    ``url``, ``text`` and ``n_chars``, one row per input row. Character
    references are decoded, white space within a block is one space, and blocks
    are joined by an empty line. A null or empty page has an empty text; pages
    without a host in their URL are treated as one host.
    """
    wrappers = write_report(pages.sparkSession, infer_wrappers(pages), "page-wrappers")
    named = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), _host().alias("host"))
    texts = named.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return texts.mapInArrow(_extract, schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(spark.read.parquet(table_path(tables_dir, "pages")))
