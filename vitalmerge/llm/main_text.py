"""Main text of web pages, by the template that a site's pages share.

Tokens are a page's containers, named by all containers around them, and its pieces of text. Tokens of
one host that occur equally often on the same pages share an occurrence vector and form an equivalence
class; the vectors are compared by a fingerprint that Spark adds up, so no host is gathered in one place.
Classes found on most of a host's pages are valid. Their containers nest into the template; their texts
are its constants, but a text that recurs on its own, without anything else of its class, is no part of
it. What remains are the slots. A slot that a host fills mostly with links is a menu. Names of
containers are hints: they tell the article's slots from the others, and notices, forms and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_PAGES = 4  # of a host, for a template
LEAST_SHARE = 0.6  # of a host's pages, for a valid class
MOST_LINKED = 0.5  # of a container's characters over all pages of a host; with more in links, it is a menu
HOST_PARTS = 32  # shares in which a host's pages meet its template, as one host may hold a third of all pages
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>", re.S)
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "select", "object"}
CONTAINERS = {"html", "head", "body", "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "dialog", "menu", "figure", "blockquote", "td"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
WHOLE_PAGE = {"html", "body"}  # their names describe the page, not a part of it
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
ASIDE_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|replies|disqus|sidebar|widget|related|share|social|menu|nav\w*|breadcrumbs?|footer|header|masthead|pagination|pager)(?:$|[\s_-])")
LAYOUT = re.compile(r"(?i)(?<![\w-])(?:no|has|with|without|hide|show)[_-][\w-]+")  # tells what stands near a container, not what it is
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)"


def read_blocks(source: str | None) -> Iterator[tuple[str, int, str, int]]:
    """(containers, role, text, characters in links) of each block in page order, and of each container, without text, as it opens.

    Role 1: article, 2: container inside one, -1: menu or the like, 0: none of these.
    """
    source, at, held, linked, in_link = source or "", 0, [], 0, False
    stack: list[tuple[str, str, int]] = [("", "", 0)]

    def block() -> Iterator[tuple[str, int, str, int]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            yield stack[-1][1], stack[-1][2], text, min(linked, len(text))
        held.clear()
        linked = 0

    while True:
        tag = TAG.search(source, at)
        held.append(source[at : tag.start() if tag else len(source)])
        linked += len(held[-1]) if in_link else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if not name or name in INLINE:
            continue
        yield from block()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name in CONTAINERS | ASIDE_TAGS:
            if tag[1]:
                open_at = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
                del stack[open_at or len(stack) :]
            else:
                names = " ".join("".join(m) for m in NAMES.findall(tag[3]))
                role = stack[-1][2]
                if role < 0 or name in ASIDE_TAGS or name not in WHOLE_PAGE and ASIDE_NAMES.search(LAYOUT.sub(" ", names)):
                    role = -1
                elif name in ("article", "main") or names.lower() in ("main", "article"):
                    role = 1
                elif role == 1:
                    role = 2
                stack.append((name, f"{stack[-1][1]}>{name}.{names}", role))
                yield *stack[-1][1:], "", 0
    yield from block()


def _token(kind: str, value: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{kind}\0{value}".encode("utf-8", "surrogatepass")) >> 1


def page_tokens(source: str | None) -> dict[int, list[int]]:
    """Each token's count on a page and, of containers, the characters they hold and those in links (of texts, -1).

    What stands directly in an article is never a constant, however often it recurs, so it is left out.
    """
    out: dict[int, list[int]] = {}
    for path, role, text, linked in read_blocks(source):
        container = out.setdefault(_token("tag", path), [0, 0, 0])
        if not text:
            container[0] += 1
            continue
        container[1] += len(text)
        container[2] += linked
        if role != 1:
            out.setdefault(_token(path, text), [0, -1, -1])[0] += 1
    return out


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple, list[int]] = {}
        for host, page, source in zip(*(c.to_pylist() for c in batch.columns)):
            for token, (times, held, linked) in page_tokens(source).items():
                entry = seen.setdefault((host, token), [0, 0, 0, 0])
                entry[0] += 1
                entry[1] ^= _token(str(times), str(page))
                entry[2] += held
                entry[3] += linked
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((*k, *v) for k, v in seen.items()))], ["host", "token", "pages", "vector", "held", "linked"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: each container of a host's valid classes with true, or false for menus, and each constant with false."""
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages")).where(F.col("all_pages") >= LEAST_PAGES)
    tokens = pages.select("host", "page_id", "html").mapInArrow(_occurrences, "host string, token long, pages long, vector long, held long, linked long")
    tokens = tokens.groupBy("host", "token").agg(F.bit_xor("vector").alias("vector"), *(F.sum(c).alias(c) for c in ("pages", "held", "linked")))
    valid = tokens.join(sizes, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
    part = F.struct("token", ((F.col("held") >= 0) & (F.col("linked") <= MOST_LINKED * F.col("held"))).alias("slot"), (F.col("held") >= 0).alias("container"))
    classes = valid.groupBy("host", "vector", "pages").agg(F.collect_list(part).alias("parts"))
    parts = F.filter("parts", lambda p: p["container"] | (F.size("parts") > 1))
    return classes.groupBy("host").agg(F.map_from_entries(F.transform(F.flatten(F.collect_list(parts)), lambda p: F.struct(p["token"], p["slot"]))).alias("template"))


def slot_text(source: str | None, template: dict[int, bool]) -> str:
    """The main text of a page: what fills the slots of its article or, where it names none, all slots.

    Should the template leave nothing of an article, as on a host that repeats one page, all of it counts.
    """
    kept, article, slots = [], [], {}

    def in_slot(path: str) -> bool:
        """Whether the innermost container that belongs to the template is a slot."""
        if path not in slots:
            slots[path] = not path or template.get(_token("tag", path), None if ">" in path[1:] else True)
            if slots[path] is None:
                slots[path] = in_slot(path[: path.rindex(">")])
        return slots[path]

    for path, role, text, _ in read_blocks(source):
        if not text or role < 0:
            continue
        if role > 0:
            article.append(text)
        if role == 1 or in_slot(path) and _token(path, text) not in template:
            kept.append((role > 0, text))
    return " ".join([text for main, text in kept if main] or article or [text for _, text in kept])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row.

    Null and empty pages have an empty text. Pages without a host, and hosts of few pages, have no
    template and are judged by their containers alone. Repeated rows stay; other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), HOST, 1)).alias("host"))
    templates = deduce_templates(pages.where("host <> ''"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [slot_text(source, dict(template or ())) for source, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # Both sides are shuffled by host and share, so Spark can also split a share that is still too large.
    pages = pages.withColumn("share", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)))
    templates = templates.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))))
    return pages.join(templates, ["host", "share"], "left").select("page_id", "url", "html", "template").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
