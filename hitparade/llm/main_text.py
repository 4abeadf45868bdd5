"""The main text of a web page: the run of words and tags with the highest score.

Words score positive and tags negative. How much a tag costs is learned from
pages whose markup names the main part: tags that stand outside it (menus,
lists of links, notices) cost a lot, those inside (paragraphs, emphasis) next
to nothing. One pass over a page finds the contiguous region with the best sum.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pages that tag costs are learned from, at most.
LEARNED_PAGES = 1000

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|textarea|svg|iframe|select)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^<>]*>|([^<]+|<)", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
# Elements, and names or roles of elements, that never hold main text.
_FURNITURE = frozenset("nav footer aside form button dialog menu head".split())
_FURNITURE_WORD = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|comments?|sidebar|side|related|share|social|nav|"
                   r"navigation|menu|breadcrumbs?|footer|newsletter|subscribe|popup|modal|complementary|contentinfo)")
_FURNITURE_NAME = re.compile(rf"{_FURNITURE_WORD}(?:[_-]+{_FURNITURE_WORD})*", re.I)
# Words that name furniture wherever they stand in a name, unless it says that something lacks it or has it inside.
_FURNITURE_PART = frozenset("ad ads advert adverts advertisement advertising sponsored comment comments sidebar menu nav navbar navigation "
                            "footer cookie cookies newsletter breadcrumb breadcrumbs".split())
_ABOUT_OTHERS = frozenset("no not non has have with without hide hidden wrap wrapper layout page".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAMES = re.compile(r"([^\s\"'=/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
# Elements that are no furniture whatever they are named.
_NEVER_FURNITURE = frozenset("html body h1 h2 h3 h4 h5 h6".split())


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    above: _Element | None
    named: bool
    furniture: bool
    words: int


def names_furniture(name: str) -> bool:
    """Whether a name is one of furniture: "side", "social-share" and "main-menu" are, "side-effects" and "no-sidebar" are not."""
    if _FURNITURE_NAME.fullmatch(name):
        return True
    words = [w.lower() for w in _PARTS.findall(name)]
    return (not _FURNITURE_PART.isdisjoint(words) or words[:1] == ["related"]) and _ABOUT_OTHERS.isdisjoint(words)


@lru_cache(maxsize=10_000)
def named_furniture(attributes: str) -> bool:
    """Whether a class, id or role names furniture."""
    return any(names_furniture(name) for m in _NAMES.finditer(attributes) if m[1].lower() in ("class", "id", "role")
               for name in (m[2] or m[3] or m[4] or "").split())


def parts(page: str) -> list[tuple[str, str, bool, bool]]:
    """Tags (name, "", ...) and texts ("", text, ...) in page order, with whether they stand in furniture and in a named main part.

    The tags of a furniture element stand in it. The largest named main part and
    what holds it are no furniture, nor is a form around most of a page without one.
    """
    found: list[tuple[str, str, _Element | None, list[_Element]]] = []
    open_tags: list[_Element] = []
    mains: list[_Element] = []
    forms: list[_Element] = []
    open_names: Counter[str] = Counter()
    words = main = 0

    def close(depth: int) -> list[_Element]:
        nonlocal main
        closed = open_tags[depth:]
        del open_tags[depth:]
        for one in closed:
            open_names[one.name] -= 1
            one.words = words - one.words
            main -= one.name in _MAIN
        return closed

    for m in _PART.finditer(page):
        if m[5] is not None:
            words += len(m[5].split())
            found.append(("", m[5], None, []))
        elif m[3]:
            name, opened, closed = m[3].lower(), None, []
            if m[2]:
                if open_names[name] > 0:
                    closed = close(next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i].name == name))
            elif name not in _VOID and not m[4].endswith("/"):
                if name == "p" and open_tags and open_tags[-1].name == "p":  # a paragraph ends the one before it
                    closed = close(len(open_tags) - 1)
                named = name not in _NEVER_FURNITURE and named_furniture(m[4])
                opened = _Element(name, open_tags[-1] if open_tags else None, named,
                                  named or name in _FURNITURE or (name == "header" and not main), words)
                open_tags.append(opened)
                open_names[name] += 1
                main += name in _MAIN
                if name in _MAIN or name == "form":
                    (forms if name == "form" else mains).append(opened)
            found.append((name, "", opened, closed))
    close(0)
    holder = max(mains, key=lambda x: x.words, default=None)
    while holder:
        holder.furniture, holder = False, holder.above
    for form in forms if not mains else ():
        form.furniture = form.named or form.words * 2 <= words

    out, furniture = [], 0
    for name, text, opened, closed in found:
        main -= sum(x.name in _MAIN for x in closed)
        after = furniture - sum(x.furniture for x in closed) + (opened is not None and opened.furniture)
        main += opened is not None and opened.name in _MAIN
        out.append((name, text, max(furniture, after) > 0, main > 0))
        furniture = after
    return out


def tag_costs(pages: list[str]) -> dict[str, float]:
    """Cost of each tag name, from pages that name their main part; without any, common costs."""
    inside, outside = Counter(), Counter()
    for page in pages:
        found = parts(page)
        if any(x[3] for x in found):
            for name, _, _, main in found:
                if name and name not in _MAIN:
                    (inside if main else outside)[name] += 1
    if not inside:
        return {"p": 0.1, "br": 0.1, "b": 0.1, "i": 0.1, "em": 0.1, "strong": 0.1, "h1": 0.2, "h2": 0.2, "h3": 0.2, "a": 1.0}
    return {name: max(0.05, math.log((outside[name] + 1) / (inside[name] + 1)) + 0.5) for name in inside | outside}


def extract(page: str | None, costs: dict[str, float]) -> str:
    """The page's main text, one line per block; empty if no run of words outweighs its tags."""
    found = parts(page or "")
    best, start, score, region = 0.0, 0, 0.0, (0, 0)
    for i, (name, text, furniture, _) in enumerate(found):
        if not furniture:
            score += -costs.get(name, 2.0 if name not in _MAIN else 0.0) if name else len(text.split())
        if score > best:
            best, region = score, (start, i + 1)
        elif score <= 0:
            score, start = 0.0, i + 1
    blocks, block = [], []
    for name, text, furniture, _ in [*found[slice(*region)], ("p", "", False, False)]:
        if name == "br":
            block.append(" ")
        elif name and name not in _INLINE:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
        elif text and not furniture:
            block.append(text)
    return "\n".join(b for b in blocks if b)


def labelled_pages(pages: DataFrame, most: int = LEARNED_PAGES) -> list[str]:
    """A fixed sample of up to ``most`` pages that name their main part."""
    named = pages.filter(F.col("html").rlike("(?i)<(article|main)\\b"))
    chosen = named.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most).distinct()
    return [r[0] for r in pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html").collect() if r[0]]


def main_texts(pages: DataFrame, costs: dict[str, float], keep: list[Column]) -> DataFrame:
    """``keep`` with ``text`` and ``n_chars``, from each page's whole ``html``. Null pages give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(v.as_py(), costs) for v in batch.column("__html")]
            kept = batch.drop_columns(["__html"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             [*kept.schema.names, "text", "n_chars"])

    rows = pages.select(*keep, F.col("html").alias("__html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "__html")
    return rows.mapInArrow(run, f"{fields}, text string, n_chars long")
