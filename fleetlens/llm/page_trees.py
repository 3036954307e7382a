"""Web pages as trees of blocks and texts, and their alignment by simple tree matching."""

from __future__ import annotations

import re
from html.parser import HTMLParser

TEXT = "#text"
#: Elements that begin a block of text of their own; the others run on within one.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody tfoot
thead tr ul""".split())
#: Elements that never hold an article's text.
BESIDE = frozenset("aside dialog fieldset footer form head menu nav".split())
MUTE = frozenset("""applet audio button canvas datalist embed iframe input label math noembed noframes noscript object
script select style svg template textarea title video""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that tell what stands beside an article.
ROLES = frozenset("""ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies discussion disqus footer gdpr login masthead menu nav navbar navigation
newsletter notice notices pager pagination popup promo promoted reply replies related search share sharing
sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
COMMENTS = frozenset("comment comments discussion reply replies".split())
#: An opening tag ends an open one of these, unless one of the limits lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"})}
#: Deeper elements hang on the last level, as in browsers.
DEPTH = 256


class PageTree(HTMLParser):
    """Nodes in page order: ``labels``, ``parents``, ``texts`` (of text nodes), and whether a text is all links."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.labels, self.parents, self.texts, self.linked = ["page"], [-1], [""], [False]
        self.beside, self.article = [False], [False]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.words: list[str] = []
        self.plain = self.links = 0
        self.muted: list[str] = []
        html = html or ""
        last = html.rfind("<")
        # A page that breaks off within a tag ends before it.
        self.feed(html[:last] if last >= 0 and re.fullmatch("</?[A-Za-z][^>]*", html[last:]) else html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self._add(TEXT, text, not self.plain)
        self.words, self.plain = [], 0

    def _add(self, label: str, text: str = "", linked: bool = False, beside: bool = False, article: bool = False) -> int:
        for values, value in ((self.labels, label), (self.parents, self.open[-1][1]), (self.texts, text),
                              (self.linked, linked), (self.beside, beside), (self.article, article)):
            values.append(value)
        return len(self.labels) - 1

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    @staticmethod
    def _roles(tag: str, named: dict[str, str | None]) -> tuple[set[str], bool]:
        """The words that name an element, and whether they put it beside the article."""
        roles = set(re.findall("[a-z]+", " ".join([named.get(a) or "" for a in ("class", "id", "role")]).lower()))
        hidden = "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        telling = COMMENTS if tag == "article" else ROLES
        return roles, hidden or tag not in ("html", "body", "main") and not telling.isdisjoint(roles)

    def handle_data(self, data: str) -> None:
        if not self.muted:
            self.words.append(data)
            self.plain += not self.links and not data.isspace()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.muted:
            if tag == self.muted[0]:
                self.muted.append(tag)
            return
        if tag in VOID or tag in ("td", "th"):
            self.words.append(" " if tag in ("br", "hr", "td", "th") else "")
            return
        roles, beside = self._roles(tag, dict(attrs)) if attrs else (set(), False)
        if tag in BLOCKS:
            self._flush()
            self._end("p", BLOCKS - {"p"})
            for ended in _ENDS.get(tag, ((), ()))[0]:
                self._end(ended, _ENDS[tag][1])
            beside = beside or tag in BESIDE or tag == "header" and all(name != "article" for name, _ in self.open)
            node = self._add(" ".join([tag, *sorted(roles)]) if roles else tag, beside=beside,
                             article=tag == "article" and not beside)
            self.open.append((tag, node if len(self.open) < DEPTH else self.open[-1][1]))
        elif beside or tag in MUTE:
            self.muted.append(tag)
        elif tag == "a":
            self.links = 1

    def _end(self, tag: str, limits: set[str] | frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in limits:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.muted:
            if tag == self.muted[0]:
                self.muted.pop()
        elif tag in BLOCKS:
            self._flush()
            self.links = 0
            self._end(tag, frozenset())
        elif tag == "a":
            self.links = 0

    def main_texts(self) -> list[int]:
        """Text nodes of the article; without an article element, all that don't stand beside one or are only links."""
        holds = list(self.article)
        for node in range(len(holds) - 1, 0, -1):
            holds[self.parents[node]] |= holds[node]
        beside, inside = [False], [False]
        for node in range(1, len(holds)):
            above = self.parents[node]
            # What holds the article can't stand beside it, whatever its name.
            beside.append(beside[above] or self.beside[node] and not holds[node])
            inside.append(inside[above] or self.article[node])
        texts = [n for n, label in enumerate(self.labels) if label == TEXT and not beside[n]]
        found = [n for n in texts if inside[n]]
        return found or [n for n in texts if not self.linked[n]]


class Shape:
    """A tree ready for matching: children and a number for the shape of every subtree."""

    def __init__(self, labels: list[str], parents: list[int]):
        self.labels = labels
        self.children: list[list[int]] = [[] for _ in labels]
        for node in range(1, len(labels)):
            self.children[parents[node]].append(node)
        self.shape, self.size = [0] * len(labels), [1] * len(labels)
        for node in range(len(labels) - 1, -1, -1):
            below = self.children[node]
            self.shape[node] = hash((labels[node], *[self.shape[c] for c in below]))
            self.size[node] += sum(self.size[c] for c in below)


def match_trees(a: Shape, b: Shape) -> list[tuple[int, int]]:
    """The largest set of node pairs that keeps labels, parents and the order of children (simple tree matching)."""
    sizes: dict[tuple[int, int], int] = {}

    def middle(x: int, y: int) -> tuple[list[tuple[int, int]], list[int], list[int]]:
        # Equal subtrees at either end always belong to a largest matching, so only the rest needs the table.
        left, right = a.children[x], b.children[y]
        start, least = 0, min(len(left), len(right))
        while start < least and a.shape[left[start]] == b.shape[right[start]]:
            start += 1
        end = 0
        while end < least - start and a.shape[left[-1 - end]] == b.shape[right[-1 - end]]:
            end += 1
        equal = list(zip(left[:start], right[:start])) + list(zip(left[len(left) - end:], right[len(right) - end:]))
        return equal, left[start:len(left) - end], right[start:len(right) - end]

    def table(left: list[int], right: list[int]) -> list[list[int]]:
        rows = [[0] * (len(right) + 1)]
        for x in left:
            row = [0]
            for j, y in enumerate(right):
                row.append(max(row[j], rows[-1][j + 1], rows[-1][j] + size(x, y)))
            rows.append(row)
        return rows

    def size(x: int, y: int) -> int:
        if a.labels[x] != b.labels[y]:
            return 0
        if a.shape[x] == b.shape[y]:
            return a.size[x]
        if (x, y) not in sizes:
            equal, left, right = middle(x, y)
            sizes[x, y] = 1 + sum(a.size[c] for c, _ in equal) + table(left, right)[-1][-1]
        return sizes[x, y]

    pairs, todo = [], [(0, 0)] if a.labels[:1] == b.labels[:1] else []
    while todo:
        x, y = todo.pop()
        pairs.append((x, y))
        equal, left, right = middle(x, y)
        todo += equal
        rows = table(left, right)
        i, j = len(left), len(right)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((left[i], right[j]))
    return pairs
