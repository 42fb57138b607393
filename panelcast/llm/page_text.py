"""Main text of web pages: the best-scoring contiguous run of words and tags.

Words score positive and tags negative. The scores are learned from the pages of the corpus that label
their own main text with a single ``<article>`` or ``<main>`` element: a tag that is common outside
of it and rare inside costs much. Menus, adverts, forms and the like are known by element name, role,
class or id; their words and tags do not count, and their words are never returned. One linear scan then finds the run of
blocks with the highest sum.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.texts import add_text_columns
from panelcast.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|[^<]+|<", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
LABELS = frozenset(["article", "main"])
#: Elements that never hold main text, and the words that mark such elements in class, id or role.
BOILERPLATE_TAGS = frozenset("head title nav footer aside form button select textarea input iframe svg canvas object dialog menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notification "
    "popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: These mark readers' comments, which may be ``<article>`` elements of their own.
COMMENT_NAMES = frozenset("comment comments disqus".split())
#: Other tag names are scored together, so the table of scores stays small whatever the pages hold.
SCORED_TAGS = frozenset("article main section div p br ul ol li dl dt dd table tr td th h1 h2 h3 h4 h5 h6 blockquote pre img figure figcaption hr body html header".split()) | INLINE
WORD_KEY, OTHER = "#word", "#other"


def _hides(name: str, attributes: str, inside: list[str]) -> int:
    """0 for an element that may hold main text, 2 for page furniture, and 1 for what is furniture unless the main text lies in it.

    Whole pages stand in forms or in elements named after their sidebar. Headers count only outside the main text; there they
    hold the headline.
    """
    headline = not LABELS.isdisjoint(inside)
    if name in BOILERPLATE_TAGS or name == "header" and not headline:
        return 1 if name == "form" else 2
    if name in LABELS or name in ("html", "body") or not attributes:
        return 0
    values = " ".join("".join(m) for m in ATTRIBUTE.findall(attributes)).lower()
    found = BOILERPLATE_NAMES.intersection(re.split(r"[^a-z]+", values)) - ({"header"} if headline else set())
    return 2 if found & COMMENT_NAMES else int(bool(found))


def page_parts(page: str) -> list[tuple[str, str, bool, bool]]:
    """The page as (tag name or "", text, inside a labelled element, inside boilerplate) in page order.

    What encloses the first labelled element outside of menus, comments and the like is no boilerplate from there on. An end
    tag closes everything opened since its start tag; unmatched end tags are ignored, so unclosed elements end with their parent.
    """
    parts, opened, hidden, labelled, found = [], [], 0, 0, False
    for m in TOKEN.finditer(page):
        name = (m[3] or m[6] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                parts.append(("", m[0], labelled > 0, hidden > 0))
            continue
        if m[2] or m[5]:
            parts.append((name, "", labelled > 0, hidden > 0))
            if name in (x[0] for x in opened):
                while True:
                    last, hides, labels = opened.pop()
                    hidden -= hides > 0
                    labelled -= labels
                    if last == name:
                        break
            continue
        labels = name in LABELS
        if labels and not found:
            opened = [(x, hides if hides > 1 else 0, inner) for x, hides, inner in opened]
            hidden = sum(hides > 0 for _, hides, _ in opened)
            found = not hidden
        hides = _hides(name, m[4] or m[7] or "", [x[0] for x in opened])
        parts.append((name, "", labelled > 0 or labels, hidden > 0 or hides > 0))
        if name not in VOID:
            opened.append((name, hides, labels))
            hidden += hides > 0
            labelled += labels
    return parts


def _key(name: str) -> str:
    return name if name in SCORED_TAGS else OTHER


def count_parts(pages: list[str]) -> Counter:
    """Words and tags inside and outside of the main text, over the pages that label it once.

    What is known as boilerplate is left out: it is dropped anyway, whatever surrounds it.
    """
    counts: Counter = Counter()
    for page in pages:
        if len(re.findall(r"<(?:article|main)\b", page, re.I)) != 1:
            continue
        for name, text, inside, hidden in page_parts(page):
            if not hidden:
                counts[_key(name) if name else WORD_KEY, inside] += 1 if name else len(text.split())
    return counts


def part_scores(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds of being main text, relative to a word's: words 1, tags from -4 to -0.1.

    Ten imagined sightings with a word's odds keep rare tags near -0.1.
    """
    inside, outside = (counts.get((WORD_KEY, x), 0) + 1 for x in (True, False))
    share = inside / (inside + outside)
    odds = lambda k: math.log((counts.get((k, True), 0) + 10 * share) / (counts.get((k, False), 0) + 10 * (1 - share)) * outside / inside)
    return {WORD_KEY: 1.0} | {k: max(-4.0, min(-0.1, odds(k))) for k in sorted(SCORED_TAGS | {OTHER})}


def main_text(page: str, scores: dict[str, float]) -> str:
    """Text of the run of blocks with the highest sum of scores; of equal runs the first and longest."""
    parts = page_parts(page)
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for i, (name, text, _, hidden) in enumerate(parts):
        if total <= 0:
            total, start = 0.0, i
        total += 0.0 if hidden else scores[_key(name)] if name else scores[WORD_KEY] * len(text.split())
        if total > best:
            best, best_run = total, (start, i + 1)
    kept = [" " if name and name not in INLINE else text for name, text, _, hidden in parts[slice(*best_run)] if name or not hidden]
    return " ".join(html.unescape("".join(kept)).split())


def learn_scores(pages: DataFrame, column: str = "html") -> dict[str, float]:
    """Scores from all pages that label their main text; at most one count per known tag name is collected."""
    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            counts += count_parts([x or "" for x in batch.column(0).to_pylist()])
        rows = sorted(counts.items())
        yield pa.RecordBatch.from_pydict({"part": pa.array([k for (k, _), _ in rows], pa.string()),
                                          "inside": pa.array([i for (_, i), _ in rows], pa.bool_()),
                                          "n": pa.array([n for _, n in rows], pa.int64())})

    sums = pages.select(column).mapInArrow(run, "part string, inside boolean, n long").groupBy("part", "inside").agg(F.sum("n").alias("n"))
    return part_scores({(r["part"], r["inside"]): r["n"] for r in sums.collect()})


def extract_text(pages: DataFrame, scores: dict[str, float], column: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page; NULL, empty and wordless pages give ""."""
    return add_text_columns(pages, column, [T.StructField(name, T.StringType())],
                            lambda: lambda texts: [pa.array([main_text(t, scores) for t in texts], pa.string())])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_text(pages, learn_scores(pages)).drop("html")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
