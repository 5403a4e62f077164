"""A small, forgiving reader of HTML pages, and the matching of two page trees."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np

#: Elements whose start and end separate pieces of running text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that end when one of the given elements starts beside them.
CLOSED_BY = {
    "p": BLOCKS - {"option"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}, "head": {"body"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"},
}
#: Elements that an end tag or a new sibling inside them does not reach beyond.
SCOPES = frozenset("html body article aside main section nav header footer table td th div ul ol dl form blockquote".split())
_CLOSERS = frozenset().union(*CLOSED_BY.values())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s/=]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@dataclass(slots=True)
class Node:
    """An element with its children and texts in page order.

    ``size`` counts the elements of its subtree; equal subtrees have an equal
    ``shape``, and an equal ``wording`` if their texts are equal too. The three are set by `measure`.
    """

    tag: str
    names: str = ""
    hidden: bool = False
    children: list[Node | str] = field(default_factory=list)
    size: int = 1
    shape: int = 0
    wording: int = 0

    @property
    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def parse(html: str) -> Node:
    """The tree of a page. Missing, crossed and unknown tags are repaired or ignored; nothing raises an error."""
    root = Node("")
    stack, at, opened = [root], 0, Counter()
    while found := _TAG.search(html, at):
        if found.start() > at:
            stack[-1].children.append(unescape(html[at : found.start()]))
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        attributes = found[3] or found[6] or ""
        if found[1] or found[4]:
            if opened[tag]:
                _close(stack, tag, opened)
            continue
        for depth in range(len(stack) - 1, 0, -1) if tag in _CLOSERS else ():
            if tag in CLOSED_BY.get(stack[depth].tag, ()):
                _leave(stack, depth, opened)
            elif stack[depth].tag in SCOPES:
                break
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        node = Node(tag, names, bool(attributes and _HIDDEN.search(attributes)))
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>]|\\Z)[^>]*>?", re.I).search(html, at)
            node.children.append(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            opened[tag] += 1
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


def _leave(stack: list[Node], depth: int, opened: Counter) -> None:
    """End the open elements from ``depth`` on."""
    opened.subtract(n.tag for n in stack[depth:])
    del stack[depth:]


def _close(stack: list[Node], tag: str, opened: Counter) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            return _leave(stack, depth, opened)
        if stack[depth].tag in SCOPES and tag not in SCOPES:
            return


def measure(root: Node) -> Node:
    """Set size, shape and wording of every element below ``root``, and return it."""
    order = [root]
    for node in order:
        order.extend(node.elements)
    for node in reversed(order):
        below = node.elements
        node.size = 1 + sum(c.size for c in below)
        node.shape = hash((node.tag, node.names, *(c.shape for c in below)))
        node.wording = hash((node.shape, *(" ".join(c.split()) if isinstance(c, str) else c.wording for c in node.children)))
    return root


def _matched(a: Node, b: Node, known: dict[tuple[int, int], int]) -> int | None:
    """How many elements of two subtrees match, as far as that is known."""
    if a.shape == b.shape:
        return a.size
    if a.tag != b.tag or a.names != b.names:
        return 0
    return known.get((a.shape, b.shape))


def _weights(left: list[Node], right: list[Node], known: dict[tuple[int, int], int]) -> Callable[[int], np.ndarray]:
    """Function from the number of a left element to its matches with all right ones."""
    kinds = {c.shape: c for c in right}
    place = {shape: i for i, shape in enumerate(kinds)}
    column = np.array([place[c.shape] for c in right], np.int64)
    rows = {c.shape: c for c in left}
    rows = {shape: np.array([_matched(c, k, known) for k in kinds.values()], np.int64) for shape, c in rows.items()}
    return lambda i: rows[left[i].shape][column]


def _best_sums(rows: Iterable[np.ndarray], width: int) -> np.ndarray:
    """The largest sums of weights of pairs in order, for every number of leading columns."""
    best = np.zeros(width + 1, np.int64)
    for row in rows:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + row))
    return best


def _count_matches(a: Node, b: Node, known: dict[tuple[int, int], int]) -> None:
    """Simple tree matching: find the most element pairs that keep order and ancestry, for ``a`` and ``b`` and all pairs below that it takes."""
    todo = [(a, b)]
    while todo:
        x, y = todo[-1]
        if _matched(x, y, known) is None:
            left, right = x.elements, y.elements
            kinds = [{c.shape: c for c in side}.values() for side in (left, right)]
            missing = [(p, q) for p in kinds[0] for q in kinds[1] if _matched(p, q, known) is None]
            if missing:
                todo += missing
                continue
            weights = _weights(left, right, known)
            known[x.shape, y.shape] = 1 + int(_best_sums(map(weights, range(len(left))), len(right))[-1])
        todo.pop()


def _pairs(row: Callable[[int], np.ndarray], top: int, end: int, first: int, last: int) -> Iterator[tuple[int, int]]:
    """Pairs in order with the largest sum of weights, found by halving the rows, so that no table of all pairs is kept."""
    if top == end or first == last:
        return
    if end - top == 1:
        best = first + int(row(top)[first:last].argmax())
        if row(top)[best]:
            yield top, best
        return
    middle = (top + end) // 2
    above = _best_sums((row(i)[first:last] for i in range(top, middle)), last - first)
    below = _best_sums((row(i)[first:last][::-1] for i in reversed(range(middle, end))), last - first)[::-1]
    cut = first + int((above + below).argmax())
    yield from _pairs(row, top, middle, first, cut)
    yield from _pairs(row, middle, end, cut, last)


def match_trees(a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
    """The element pairs of a simple tree matching of two measured trees; of equally good ones, one with more equal texts."""
    known: dict[tuple[int, int], int] = {}
    todo = [(a, b)] if a.tag == b.tag and a.names == b.names else []
    while todo:
        x, y = todo.pop()
        yield x, y
        left, right = x.elements, y.elements
        # Equal children at both ends belong to a best matching; only what lies between is searched.
        while left and right and left[-1].wording == right[-1].wording:
            todo.append((left.pop(), right.pop()))
        start = next((i for i, (p, q) in enumerate(zip(left, right)) if p.wording != q.wording), min(len(left), len(right)))
        todo += zip(left[:start], right[:start])
        left, right = left[start:], right[start:]
        if left and right:
            for p, q in ((p, q) for p in {c.shape: c for c in left}.values() for q in {c.shape: c for c in right}.values()):
                _count_matches(p, q, known)
            weights, wordings = _weights(left, right, known), np.array([c.wording for c in right])
            more = min(len(left), len(right)) + 1

            def row(i: int) -> np.ndarray:
                return weights(i) * more + (wordings == left[i].wording)

            todo += [(left[i], right[j]) for i, j in _pairs(row, 0, len(left), 0, len(right))]
