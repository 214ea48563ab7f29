"""Main text of web pages, without the templates that a site repeats."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.sources.tables import cut_lineage

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S
)
#: The same, with tags that end at the first >, whatever is quoted.
LOOSE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
BROKEN_TAGS = 8
NAMES = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title iframe noscript xmp".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PROSE = set("article main h1 h2 h3 h4 h5 h6 p li ul ol dl dt dd blockquote pre table tbody thead tr td th b i em strong a span code br".split())
DROPPED = RAW | set("head nav footer aside form button select option svg canvas template dialog menu object audio video".split())
#: Words in class, id or role that name page parts other than the article.
PARTS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disqus menu modal nav navbar navigation newsletter notice popup promo promoted related search share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
#: Words that say nothing else beside one of those.
FILLERS = set("area bar block bottom box container content footer form header inner item left link links list main outer page panel post right section site top wrap wrapper".split())
#: Elements whose names may tell what they hold; headings and prose get theirs from their own text.
CONTAINERS = set("div section fieldset figure center details summary table tbody tr td ul ol dl iframe span header".split())
LEAST_PAGES = 5


class Page:
    """Elements in page order with their parents, and the texts between tags."""

    def __init__(self, html: str) -> None:
        self.tags, self.names, self.parents = ["html"], [""], [0]
        self.texts: list[tuple[int, str]] = []
        stack, at, last, broken, opened = [0], 0, html.rfind(">") + 1, 0, Counter()

        def close(depth: int) -> None:
            opened.subtract(self.tags[e] for e in stack[depth:])
            del stack[depth:]

        # Up to the last > every tag ends somewhere, so no search runs further than the tag that it finds.
        while (m := (MARKUP if broken < BROKEN_TAGS else LOOSE).search(html, at, last)) is not None:
            if m.start() > at:
                self.texts.append((stack[-1], html[at : m.start()]))
            at = m.end()
            groups = m.groups()
            ending, tag, names = groups[:3] if groups[1] or len(groups) == 3 else groups[3:]
            if not tag:
                at = len(html) if m[0].startswith("<!--") and not m[0].endswith("-->") else at
                continue
            tag = tag.lower()
            broken += groups[1] is None
            if ending:
                if opened[tag] > 0:
                    close(next(depth for depth in range(len(stack) - 1, 0, -1) if self.tags[stack[depth]] == tag))
            else:
                closes = "p" if tag in BLOCKS else ""
                if tag in ("li", "td", "tr", "dt", "dd", "option"):
                    closes = tag
                if closes and closes in (open_tags := [self.tags[e] for e in stack[-8:]]):
                    depth = len(stack) - 1 - open_tags[::-1].index(closes)
                    if not {"ul", "ol", "table", "dl", "article", "div"} & {self.tags[e] for e in stack[depth + 1 :]}:
                        close(depth)
                self.tags.append(tag)
                self.names.append(names)
                self.parents.append(stack[-1])
                if tag in BLOCKS:
                    self.texts.append((len(self.tags) - 1, ""))
                if tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                elif tag not in VOID:
                    stack.append(len(self.tags) - 1)
                    opened[tag] += 1
                elif tag == "br":
                    self.texts.append((stack[-1], " "))
        if at < len(html):
            self.texts.append((stack[-1], html[at:]))

    def within(self, chosen) -> list[bool]:
        """For every element, whether it or an element around it is chosen."""
        found: list[bool] = []
        for i, parent in enumerate(self.parents):
            found.append((i > 0 and found[parent]) or chosen(i))
        return found

    def holding(self, tags: tuple[str, ...]) -> list[bool]:
        """For every element, whether one with such a tag is inside it."""
        found = [False] * len(self.tags)
        for i in range(len(self.tags) - 1, 0, -1):
            if found[i] or self.tags[i] in tags:
                found[self.parents[i]] = True
        return found

    def hashes(self) -> list[int]:
        """Hash of every subtree: tags and texts in order, without attributes."""
        inside: list[list] = [[] for _ in self.tags]
        for element, text in self.texts:
            inside[element].append(" ".join(text.split()))
        found = [0] * len(self.tags)
        for i in range(len(self.tags) - 1, -1, -1):
            found[i] = xxhash.xxh64_intdigest(f"{self.tags[i]} {inside[i]}") - (1 << 63)
            if i:
                inside[self.parents[i]].append(found[i])
        return found

    def other_parts(self) -> list[bool]:
        """Whether each element is a menu, advert, sidebar or another part that its tag or names give away.

        An element that holds the article, or most of its paragraphs, never is.
        Nor does a tag or name count that marks most of them piece by piece, as
        page builders do that call every block a widget.
        """
        article = self.within(lambda i: self.tags[i] in ("article", "main"))
        marks = [self._marks(i, article[self.parents[i]]) for i in range(len(self.tags))]
        own = self._prose(self.within(lambda i: bool(marks[i])))
        held = own[:]
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] += held[i]
        mains = self.holding(("main",))
        marks = [set() if 2 * h > held[0] or mains[i] else m for i, (m, h) in enumerate(zip(marks, held))]
        around: list[set[str]] = []
        marked: Counter[str] = Counter()
        for i, parent in enumerate(self.parents):
            around.append((around[parent] | marks[i] if marks[i] else around[parent]) if i else marks[i])
            if own[i]:
                marked.update(dict.fromkeys(around[i], own[i]))
        usual = {m for m, length in marked.items() if 2 * length > held[0]}
        return [bool(m - usual) for m in marks]

    def _marks(self, i: int, in_article: bool) -> set[str]:
        """The tag or the words in an element's names that speak for another part than the article.

        Any word of a class or role counts.  An id often repeats the heading of
        its section, so it counts only if it holds no word of another kind.
        """
        tag, names = self.tags[i], self.names[i]
        if tag in DROPPED:
            return {tag}
        if tag == "header" and not in_article:
            return {tag}
        found = set()
        for kind, *value in NAMES.findall(names) if names and tag in CONTAINERS else ():
            words = [w for w in re.split(r"[\s_\d-]+", "".join(value).lower()) if w]
            if kind.lower() != "id" or all(w in PARTS or w in FILLERS for w in words):
                found.update(w for w in words if w in PARTS)
        return found

    def _prose(self, marked: list[bool]) -> list[int]:
        """Length of the paragraph text directly in each element of the article.

        The article is the longest one outside marked elements, else the longest
        main or article element, else the page.  Without paragraphs, all text
        counts that is no link or button.
        """
        paragraph = self.within(lambda i: self.tags[i] == "p")
        control = self.within(lambda i: self.tags[i] in ("a", "button", "option", "nav"))
        own, plain = [0] * len(self.tags), [0] * len(self.tags)
        for element, text in self.texts:
            length = len(text.strip())
            own[element] += length * paragraph[element]
            plain[element] += length * (not control[element])
        own = own if any(own) else plain
        articles = [i for i, tag in enumerate(self.tags) if tag == "article"]
        mains = [i for i, tag in enumerate(self.tags) if tag == "main"]
        for roots in ([i for i in articles if not marked[i]], mains, articles):
            lengths = Counter()
            top = [0] * len(self.tags)
            for i in range(1, len(self.tags)) if roots else ():
                top[i] = top[self.parents[i]] or (i if i in roots else 0)
                lengths[top[i]] += own[i] if top[i] else 0
            longest = max(roots, key=lambda i: lengths[i], default=0)
            if lengths[longest]:
                return [length if t == longest else 0 for length, t in zip(own, top)]
        return own

    def template_candidates(self) -> set[int]:
        """Subtree hashes that may belong to a site's template.

        Prose inside an article is content, even on sites whose pages copy each other.
        """
        article, hashes = self.within(lambda i: self.tags[i] in ("article", "main")), self.hashes()
        holds = self.holding(("article", "main"))
        return {h for i, h in enumerate(hashes) if i and not holds[i] and not (article[i] and self.tags[i] in PROSE)}

    def main_text(self, template: set[int]) -> str:
        hashes = self.hashes() if template else []
        other = self.other_parts()
        gone = self.within(lambda i: other[i] or (bool(template) and hashes[i] in template and i > 0))
        kept = self._root(gone)
        block = self._blocks()
        blocks: list[list[str]] = []
        before = None
        for element, text in self.texts:
            if gone[element] or not kept[element]:
                continue
            if text == "" or block[element] != before:
                blocks.append([])
                before = block[element]
            blocks[-1].append(unescape(text))
        return "\n".join(line for b in blocks if (line := " ".join("".join(b).split())))

    def _root(self, gone: list[bool]) -> list[bool]:
        """Which elements belong to the story: those of the article or main element that has most of the text, else all.

        A title that stands in the main element before its article belongs to it.
        """
        if not {"article", "main"} & set(self.tags):
            return [True] * len(self.tags)
        length = [0] * len(self.tags)
        for element, text in self.texts:
            length[element] += 0 if gone[element] else len(text.strip())
        main = self.within(lambda i: self.tags[i] == "main")
        title = self.within(lambda i: self.tags[i] == "h1" and main[i])
        for tag in ("article", "main"):
            inside = self.within(lambda i: self.tags[i] == tag)
            if 2 * sum(n for n, i in zip(length, inside) if i) > sum(length):
                return [i or t for i, t in zip(inside, title)]
        return [True] * len(self.tags)

    def _blocks(self) -> list[int]:
        """The nearest block element at or above every element."""
        found: list[int] = []
        for i, parent in enumerate(self.parents):
            found.append(i if i == 0 or self.tags[i] in BLOCKS else found[parent])
        return found


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page from its whole HTML.

    Subtrees are hashed and counted over the distinct pages of each host, and of
    each section of it: the pages below the same first folder.  One that stands
    on at least half of the pages of either, and on five or more, is part of the
    site's template and goes, along with elements whose tag or name marks them
    as something else than the article.  A host or section has only a few such
    subtrees, so its list is short.

    Returns page_id, url, text and n_chars.  NULL or empty HTML gives an empty
    text; pages without a host in their URL have no template.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))
    folder = F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/([^/?#]+)/[^?#]", 1), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"), F.concat(host, F.lit("/"), folder).alias("section"))

    @F.pandas_udf("array<long>")
    def subtrees(html: pd.Series) -> pd.Series:
        return pd.Series([list(Page(h).template_candidates()) for h in html])

    parts = pages.where("host IS NOT NULL").select("host", "section", F.xxhash64("html").alias("page"), F.concat(F.array(F.lit(0)), subtrees("html")).alias("parts"))
    sites = parts.select(F.explode(F.array_compact(F.array("host", "section"))).alias("site"), "page", "parts")
    distinct = sites.dropDuplicates(["site", "page"]).select("site", F.explode(F.array_distinct("parts")).alias("part"))
    often = distinct.groupBy("site", "part").count().where(F.col("count") >= LEAST_PAGES)
    totals = often.where("part = 0").select("site", F.col("count").alias("total"))
    template = often.where("part <> 0").join(totals, "site").where(F.col("count") * 2 >= F.col("total"))
    lists = cut_lineage(template.groupBy("site").agg(F.collect_list("part").alias("template")))
    of_host, of_section = (lists.select(F.col("site").alias(by), F.col("template").alias(f"{by}_template")) for by in ("host", "section"))
    template = F.concat(*[F.coalesce(f"{by}_template", F.array().cast("array<long>")) for by in ("host", "section")])

    @F.pandas_udf("string")
    def extracted(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([Page(h).main_text(set(t)) for h, t in zip(html, template)], dtype="object")

    return (
        pages.join(of_host, "host", "left")
        .join(of_section, "section", "left")
        .select("page_id", "url", extracted("html", template).alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
