"""Main text of web pages, found by tag-path ratios.

Blocks of an article share their path of tags from the page's root, while each
menu, advert or notice has a path of its own with little text. So text length
and punctuation are added up per path, along with the paths below it, and fused
into one weight. From the root on, the heaviest branch is followed for as long as
no branch beside it comes near; that is where the article begins. Below it, paths
whose blocks hold much less text than the others' aren't content. The ratios are
smoothed with those of the blocks before and behind.

Elements that name themselves navigation, advert, comment and the like never
belong to it. Nor do forms, unless one is wrapped around the article or most of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starforge.llm.arrow import changed_schema, map_batches, replace_columns

#: least weight of a branch, and least ratio of a path, as a share of the best one's
CONTENT_SHARE = 0.35

# elements whose content is never text, and where they end; a page's head holds no other text, so it doesn't matter where that ends
_HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I)
           for name in "script style noscript template svg math iframe object select textarea".split()}
_HIDDEN["title"] = re.compile(r"</title\s*>|(?=</head\b|<body\b)", re.I)
_COMMENT_END = re.compile("-->")
# the last part takes broken tags, up to the next one
_TAG = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z!?/][^<>]*>?""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…](?!\S)|[。、，]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: an opening tag ends an open element of these names, up to the given containers
_ENDS = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}),
         "tr": ("tr", {"table"}), "td": ("td th", {"tr"}), "th": ("td th", {"tr"})}
_CONTAINERS = _BLOCK - {"p"}
#: elements that divide a page, rather than a text, into parts
_SECTIONS = frozenset("article aside body center div fieldset footer form header html main nav section table tbody td tr".split())
#: elements that never hold main text, and words that mark such elements in class, id or role
_APART = frozenset("nav footer aside button menu dialog label".split())
_APART_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disclaimer discussion footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promoted recommended related replies respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())


class _Paths:
    """The page's tag paths as a tree: each one's last element and the path it continues, by number."""

    def __init__(self):
        self.names, self.parents, self.numbers = [""], [0], {}

    def below(self, parent: int, name: str, attributes: str) -> int:
        """The path of an element; the class is part of it where elements divide the page."""
        kind = _CLASS.search(attributes) if name in ("div", "section") else None
        step = parent, name, kind and kind[1]
        if step not in self.numbers:
            self.numbers[step] = len(self.names)
            self.names.append(name)
            self.parents.append(parent)
        return self.numbers[step]


@dataclass
class _Block:
    path: int
    apart: bool
    form: int | None
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


@dataclass
class _Element:
    name: str
    path: int
    apart: bool
    link: bool
    form: int | None  # where the outermost form around it begins
    article: bool


def _opened(paths: _Paths, parent: _Element, name: str, attributes: str, at: int) -> _Element:
    apart = parent.apart or name in _APART or (name == "header" and not parent.article)
    if not apart and name not in ("html", "body", "article", "main") and attributes:
        for values in _NAMES.findall(attributes):
            apart = apart or any(w.lower() in _APART_WORDS for w in _WORD.findall("".join(values)))
    path = paths.below(parent.path, name, attributes) if name in _BLOCK else parent.path
    return _Element(name, path, apart, parent.link or name == "a",
                    at if name == "form" and parent.form is None else parent.form, parent.article or name in ("article", "main"))


def _close(stack: list[_Element], opened: Counter[str], names: set[str], within: frozenset[str] | set[str]) -> None:
    """End the innermost open element of these names, unless one of ``within`` stands between."""
    if not any(opened[name] for name in names):
        return
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].name in names:
            opened.subtract(element.name for element in stack[i:])
            del stack[i:]
            return
        if stack[i].name in within:
            return


def page_blocks(page: str) -> tuple[list[_Block], _Paths]:
    """The page's blocks of text in order, with references decoded and white space folded, and their paths."""
    paths = _Paths()
    stack, opened = [_Element("", 0, False, False, None, False)], Counter()
    wrappers = set()  # forms around an article
    found, block, at = [], None, 0

    def add(raw: str) -> None:
        nonlocal block
        if block is None:
            if raw.isspace():
                return
            block = _Block(stack[-1].path, stack[-1].apart, stack[-1].form)
            found.append(block)
        block.parts.append(raw)
        if stack[-1].link:
            block.link_chars += len(raw)

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if tag[0] == "<!--" or name in _HIDDEN and not tag[1]:
            end = _COMMENT_END.search(page, at) if tag[0] == "<!--" else _HIDDEN[name].search(page, at)
            if not (name in ("svg", "math") and tag[3].endswith("/")):
                at = end.end() if end else len(page)
            if block is not None:
                block.parts.append(" ")
            continue
        if not name:
            continue
        apart_before = stack[-1].apart
        if tag[1]:
            _close(stack, opened, {name}, frozenset() if name in _CONTAINERS else _CONTAINERS)
        elif name in _VOID:
            if name == "br" and block is not None:
                block.parts.append(" ")
        else:
            if name in _BLOCK:
                _close(stack, opened, {"p"}, _CONTAINERS)
            if name in _ENDS:
                names, within = _ENDS[name]
                _close(stack, opened, set(names.split()), within)
            stack.append(_opened(paths, stack[-1], name, tag[3], tag.start()))
            opened[name] += 1
            if name in ("article", "main") and not stack[-1].apart:
                wrappers.add(stack[-1].form)
        if name in _BLOCK or stack[-1].apart != apart_before:
            block = None
    if at < len(page):
        add(page[at:])
    for b in found:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    chars: dict[int | None, int] = defaultdict(int)
    for b in found:
        chars[b.form] += 0 if b.apart else len(b.text)
    half = sum(chars.values()) / 2
    for b in found:
        if b.form is not None and b.form not in wrappers and chars[b.form] <= half:
            b.apart = True
    return [b for b in found if b.text], paths


def _content_paths(blocks: list[_Block], paths: _Paths) -> set[int]:
    """Paths in the page's heaviest part whose ratios of text and punctuation come near the best one."""
    count = len(paths.names)
    text, marks, held = [0] * count, [0] * count, [0] * count
    for b in blocks:
        text[b.path] += max(0, len(b.text) - 2 * b.link_chars)
        marks[b.path] += len(_PUNCTUATION.findall(b.text)) + (paths.names[b.path] in _HEADINGS)
        held[b.path] += 1
    ratio = [(t * (1 + m / n) / n) ** 0.5 if n else 0 for t, m, n in zip(text, marks, held)]
    smooth = [0.0] * count
    for i, b in enumerate(blocks):
        near = blocks[max(0, i - 1)].path, b.path, b.path, blocks[min(len(blocks) - 1, i + 1)].path
        smooth[b.path] += sum(ratio[p] for p in near) / 4 / held[b.path]

    below: list[list[int]] = [[] for _ in range(count)]
    for p in range(count - 1, 0, -1):  # a path's number is above that of the path it continues
        parent = paths.parents[p]
        text[parent] += text[p]
        marks[parent] += marks[p]
        smooth[parent] = max(smooth[parent], smooth[p])
        below[parent].append(p)
    weight = [t * (1 + m) for t, m in zip(text, marks)]
    part = 0
    while below[part]:
        best = max(below[part], key=weight.__getitem__)
        near = [p for p in below[part] if weight[p] >= CONTENT_SHARE * weight[best]]
        if near != [best] or paths.names[best] not in _SECTIONS:
            break
        part = best

    kept = {part}
    for p in range(part + 1, count):
        if paths.parents[p] in kept and (paths.names[p] not in _SECTIONS or smooth[p] >= CONTENT_SHARE * smooth[part]):
            kept.add(p)
    return kept


def main_text(page: str | None) -> str:
    """The article of one page: its blocks joined by newlines; empty if there is none."""
    blocks, paths = page_blocks(page or "")
    blocks = [b for b in blocks if not b.apart]
    kept = _content_paths(blocks, paths)
    return "\n".join(b.text for b in blocks if b.path in kept and b.link_chars * 2 <= len(b.text))


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Replace each page's markup by ``text``, its main text.

    The whole page is read, however long. A NULL or empty page and a page without
    an article give the empty string. An existing column named ``text`` is
    replaced; other columns and repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column(page)]
            yield replace_columns(batch, page, {text: pa.array(texts, pa.string())})
    pages = pages.drop(*({text} - {page}))
    return map_batches(pages, run, changed_schema(pages.schema, page, **{text: T.StringType()}))
