"""Main text of web pages, found by agreement among the pages of a host.

Pages of a host share a layout.  Each page scores its containers by the text
that stands in them outside links, and votes for their paths (tags and
classes, digits generalised).  The host's winning path then tells where the
article is, also on pages whose own scores would mislead.

Without an article or main element, that path may hold only a part of the
article, such as its sections without title and lead.  Other text of the page
then belongs to it too, unless it stands in links or its container says the
same on most pages of the host.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More hosts than this are joined by a shuffle instead of being sent to every executor.
BROADCAST_HOSTS = 20_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMING = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")

# Elements that hold other blocks; a block of text belongs to the nearest one.
CONTAINERS = frozenset("html body main article section div td th table tbody tr ul ol dl header footer nav aside form blockquote figure details fieldset center".split())
# Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary thead tfoot head option legend".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
# Elements that end an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
# Elements that aren't part of the article.
ASIDE_TAGS = frozenset("nav aside footer button head menu dialog".split())
# Names of a class, id or role that mark what isn't the article, alone or joined to each other and to words of the second list.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices"
    " popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments disqus respond"
    " share sharing social related recommended newsletter subscribe signup login search pagination pager toolbar widget"
    " complementary contentinfo".split()
)
PLAIN_NAMES = frozenset(
    "area bar block bottom box button buttons container form global icons inner item left links list main mobile outer page"
    " pages post posts articles stories primary right secondary section site slot small story top unit wrap wrapper".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond".split())


@dataclass(eq=False, slots=True)
class Container:
    """An element that holds blocks; ``path`` is a digest of the tags and classes from the page's root down to it."""

    parent: Container | None = None
    path: int = 0
    kind: str = ""
    # The path of the nearest article or main element, itself included.
    article: int | None = None
    # Named like a menu, notice or advert, or a form: not of the article unless most of the page stands in it.
    doubtful: bool = False
    # Characters outside links and whether there is a title, further containers within included.
    weight: int = 0
    title: bool = False


@dataclass(slots=True)
class Block:
    """A run of text and the nearest container that it stands in."""

    container: Container
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    title: bool = False

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())

    def weight(self) -> int:
        return max(0, sum(map(len, self.parts)) - 2 * self.linked)


def aside_names(names: str) -> set[str]:
    """The words that mark an aside, of those names that say nothing else (``sidebar-left``, but not ``with-sidebar``)."""
    found: set[str] = set()
    for name in names.split():
        words = set(_NAME_WORD.findall(name))
        if words <= ASIDE_NAMES | PLAIN_NAMES:
            found |= words & ASIDE_NAMES
    return found


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page outside menus, notices, adverts, forms and the like."""
    stack: list[tuple[str, bool]] = []  # tag, hidden
    opened: Counter[str] = Counter()
    inner = Container()
    containers = [inner]
    blocks = [Block(inner)]
    hidden = at = 0

    def close(depth: int) -> None:
        nonlocal hidden, inner
        while len(stack) > depth:
            tag, aside = stack.pop()
            opened[tag] -= 1
            hidden -= aside
            if tag in CONTAINERS:
                inner = inner.parent

    def text(part: str) -> None:
        if part and not hidden:
            blocks[-1].parts.append(part)
            blocks[-1].linked += len(part) if opened["a"] else 0

    for mark in _MARKUP.finditer(page):
        text(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
        if mark[2]:
            if opened[tag]:
                # An inline end tag doesn't reach out of the block that it stands in.
                depth = len(stack) - 1
                while stack[depth][0] != tag and (tag in BLOCKS or stack[depth][0] not in BLOCKS):
                    depth -= 1
                if stack[depth][0] == tag:
                    close(depth)
        else:
            if tag in BLOCKS or tag in SELF_CLOSING:
                ends = tag if tag in SELF_CLOSING else "p"
                for i in range(len(stack) - 1, -1, -1) if opened[ends] else ():
                    if stack[i][0] == ends:
                        close(i)
                        break
                    if stack[i][0] in CONTAINERS:
                        break
            if tag not in VOID:
                names = " ".join(a or b or c for _, a, b, c in _NAMING.findall(mark[4])).lower() if mark[4] else ""
                marks = aside_names(names) if names and tag not in ("html", "body", "main") else set()
                comments = not COMMENT_NAMES.isdisjoint(marks)
                doubtful = tag == "form" or tag != "article" and bool(marks)
                aside = tag in ASIDE_TAGS or tag == "header" and not opened["article"] + opened["main"]
                aside |= comments or doubtful and tag not in CONTAINERS
                stack.append((tag, aside))
                opened[tag] += 1
                hidden += aside
                if tag in CONTAINERS:
                    path = _digest(f"{inner.path}>{tag}.{' '.join(sorted(_DIGITS.sub('0', names).split()))}")
                    inner = Container(inner, path, tag, path if tag in ("article", "main") else inner.article, doubtful)
                    containers.append(inner)
                    inner.title = tag in ("article", "main") and not hidden
        if tag in BLOCKS:
            blocks.append(Block(inner, title=tag == "h1" and not mark[2]))
    text(page[at:])
    blocks = [b for b in blocks if b.parts]
    for block in blocks:
        block.container.weight += block.weight()
        block.container.title |= block.title
    for container in reversed(containers[1:]):
        container.parent.weight += container.weight
        container.parent.title |= container.title
    outside = set()
    for container in containers[1:]:
        frame = container.title and 2 * container.weight > containers[0].weight
        if container.parent in outside or container.doubtful and not frame:
            outside.add(container)
    return [b for b in blocks if b.container not in outside]


def container_scores(blocks: Iterable[Block]) -> dict[int, float]:
    """By path: text outside links, in full for the nearest container and halved at each further one; an article counts four times."""
    scores: dict[int, float] = {}
    for block in blocks:
        weight, container = block.weight(), block.container
        while container.parent and weight >= 1:
            scores[container.path] = scores.get(container.path, 0) + weight * (4 if container.kind in ("article", "main") else 1)
            weight /= 2
            container = container.parent
    return scores


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def container_texts(blocks: Iterable[Block]) -> dict[int, int]:
    """By path: a digest of the text whose nearest container has that path."""
    texts: dict[int, list[str]] = {}
    for block in blocks:
        if block.container.parent and (text := block.text()):
            texts.setdefault(block.container.path, []).append(text)
    return {path: _digest("\n".join(parts)) for path, parts in texts.items()}


def _within(blocks: Iterable[Block], path: int) -> dict[Container, bool]:
    """Of every container around ``blocks``: is it, or does it stand in, one with that path?"""
    known: dict[Container, bool] = {}
    for block in blocks:
        container, passed = block.container, []
        while container and container not in known and container.path != path:
            passed.append(container)
            container = container.parent
        inside = known.get(container, container is not None)
        known.update(dict.fromkeys(passed if container is None else [*passed, container], inside))
    return known


def main_text(page: str, path: int | None = None, repeated: Iterable[int] = ()) -> str:
    """The blocks of the article that ``path`` is a part of, a line each; a page without that path goes by its own best container.

    ``repeated`` are the paths of containers that say the same on most pages.
    """
    blocks = page_blocks(page)
    within = {} if path is None else _within(blocks, path)
    if not any(within.values()):
        scores = container_scores(blocks)
        path = min(scores, key=lambda p: (-scores[p], p)) if scores else None
        within = {} if path is None else _within(blocks, path)
    article = next((c.article for c in within if c.path == path), None)
    if article is not None:
        within = _within(blocks, article)
    repeated = frozenset(repeated)

    def belongs(block: Block) -> bool:
        if path is None or within[block.container]:
            return True
        if article is not None or block.container.path in repeated:
            return False
        return block.title or 2 * block.linked < sum(map(len, block.parts))

    inside = (b.text() for b in blocks if belongs(b))
    return "\n".join(t for t in inside if t)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text): the main text of every page, one row per row.

    Null or empty html gives an empty text.  A page whose url is null or names
    no host goes by its own scores.  Repeated pages vote as often as they
    occur; a tie between paths is decided alike in every run.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.when(host != "", host).alias("host"))

    def vote(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            votes = []
            for host, page in zip(frame.column(0).to_pylist(), frame.column(1).to_pylist()):
                blocks = page_blocks(page)
                own, texts, digest = container_scores(blocks), container_texts(blocks), _digest(page)
                total = sum(own.values())
                for path in own.keys() | texts.keys():
                    # Whole numbers: sums don't depend on their order.
                    votes.append((host, path, texts.get(path), digest, round(1e6 * own[path] / total) if path in own else 0))
            columns = zip(*votes) if votes else [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "text", "page", "score"])

    def extract(frames: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            texts = [main_text(page.as_py() or "", path.as_py(), same.as_py() or ()) for page, path, same in zip(*frame.columns[2:])]
            yield pa.RecordBatch.from_arrays([*frame.columns[:2], pa.array(texts, pa.string())], [id_col, url_col, "text"])

    votes = rows.where("host is not null and html is not null").select("host", "html").mapInArrow(
        vote, "host string, path bigint, text bigint, page bigint, score bigint"
    )
    # Copies of a page count once where texts are compared.
    texts = votes.groupBy("host", "path", "text", "page").agg(F.sum("score").alias("score")).groupBy("host", "path", "text").agg(
        F.sum("score").alias("score"), F.count(F.lit(1)).alias("pages")
    )
    paths = texts.groupBy("host", "path").agg(
        F.sum("score").alias("score"), F.count("text").alias("texts"), F.sum(F.when(F.col("text").isNotNull(), F.col("pages"))).alias("pages")
    )
    same = (F.col("texts") > 0) & (2 * F.col("texts") <= F.col("pages"))
    winners = paths.groupBy("host").agg(
        F.max_by(F.when(F.col("score") > 0, F.col("path")), F.struct("score", "path")).alias("path"), F.collect_list(F.when(same, F.col("path"))).alias("repeated")
    ).persist()
    few = winners.count() <= BROADCAST_HOSTS
    chosen = rows.join(F.broadcast(winners) if few else winners, "host", "left").select("id", "url", "html", "path", "repeated")
    kind = dict(rows.dtypes)["id"]
    return chosen.mapInArrow(extract, f"`{id_col}` {kind}, `{url_col}` string, text string")
