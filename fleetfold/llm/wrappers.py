"""Main text of web pages by wrapper induction.

Pages of one host are made from few templates. Every page is reduced to the tree
of its block elements, repeated siblings taken together. Each form of tree that
a host has is aligned with its most frequent one by simple tree matching, so that
corresponding places are compared across pages. A text that stands in one place in
most of the articles that have the place belongs to the template, however its
element is called; what varies is content. Copies of an article count as one,
so their own text never looks like a template. What varies but is no article
(menus of related pages, adverts, reader comments) is known by its element or name.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetfold.llm.common import packed, store

LEAST_ARTICLES = 5  # different articles on which a text must recur to be template

# A tag ends with the first > outside quotes; a quote that never ends is none.
_TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>")
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that start a block of text; all others are part of the text around them.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements whose content is no markup, and further ones whose content is no text of the page.
RAW = set("script style textarea iframe noscript title".split())
SKIPPED = RAW | set("template svg math object canvas audio video select button".split())
# Elements of which a new one ends an open one, and the element in which it does.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
SIBLINGS = {tag: (set(ended.split()), set(inside.split())) for tag, (ended, inside) in _ENDS.items()}

# How many open elements up an end tag is looked for, as browsers also limit it.
REACH = 500

# Elements and names of elements that hold no article text. A header within an
# article is the article's own.
ASIDE = set("nav aside footer form menu dialog".split())
ASIDE_NAME = re.compile(
    "ads?|advert.*|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav.*|newsletter|"
    "notices?|popup|promo.*|related|share|sharing|sidebar|social|sponsor.*|subscribe|toolbar|widgets?"
)
# What such a name may be joined with and still mean the same: a social-links, but not a social-history.
PART_NAME = re.compile(
    "|area|articles|bar|block|body|bottom|box|buttons?|container|content|form|global|header|icons?|inner|items?|left|"
    "links?|list|main|message|outer|page|panel|posts|primary|right|section|secondary|signup|site|slot|text|thread|top|"
    "unit|wrap|wrapper|\\d+"
)


def _is_aside(names: str) -> bool:
    """Whether one of an element's names says that it holds no article text."""
    for name in names.lower().split():
        parts = re.split("[_-]", name)
        known = [bool(ASIDE_NAME.fullmatch(p)) for p in parts]
        if any(known) and all(k or PART_NAME.fullmatch(p) for k, p in zip(known, parts)):
            return True
    return False


def parse_page(html: str | None) -> tuple[str, list[tuple[int, str]], str]:
    """(tree, blocks, title) of a page, in one pass and without recursion.

    The tree has one line per node, in page order: the number of its parent and
    its tag and names without digits; the top is node 0, and siblings of one name are one
    node. A block is the number of its node and its text; blocks inside elements
    that hold no article text are left out.
    """
    html = html or ""
    nodes: dict[tuple[int, str], int] = {(0, ""): 0}
    blocks: list[tuple[int, str]] = []
    held: list[str] = []
    title = ""
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, node, aside, in an article
    unclosed: set[str] = set()

    def flush():
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text and not stack[-1][2]:
            blocks.append((stack[-1][1], text))

    at = 0
    while at < len(html):
        start = html.find("<", at)
        held.append(html[at : start if start >= 0 else len(html)])
        if start < 0:
            break
        if html.startswith(("<!", "<?"), start):
            close = "-->" if html.startswith("<!--", start) else ">"
            stop = html.find(close, start + 2)
            at = stop + len(close) if stop >= 0 else len(html)
            continue
        match = _TAG.match(html, start)
        if not match:
            if html[start + 1 : start + 3].lstrip("/")[:1].isalpha():
                break  # a tag that never ends
            held.append("<")
            at = start + 1
            continue
        at = match.end()
        tag, ends = match["tag"].lower(), bool(match["end"])
        if tag in SKIPPED:
            if not ends and not (match["rest"].endswith("/") and tag not in RAW):
                close = None if tag in unclosed else re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
                if tag == "title" and close and not title:
                    title = " ".join(unescape(html[at : close.start()]).split())
                if close:
                    at = close.end()
                else:  # without an end, only content that is no markup reaches to the page's end
                    unclosed.add(tag)
                    at = len(html) if tag in RAW else at
            continue
        if tag not in BLOCKS:
            if tag == "br":
                held.append(" ")
            continue
        flush()
        if ends:
            depth = next((i for i in range(len(stack) - 1, max(0, len(stack) - REACH), -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p":
            stack.pop()
        if tag in SIBLINGS:
            ended, inside = SIBLINGS[tag]
            for i in range(len(stack) - 1, max(0, len(stack) - REACH), -1):
                if stack[i][0] in inside:
                    break
                if stack[i][0] in ended:
                    del stack[i:]
                    break
        if tag == "hr":
            continue
        names = " ".join(filter(None, (x for m in _NAMES.findall(match["rest"]) for x in m)))
        _, parent, aside, own = stack[-1]
        label = " ".join([tag, *sorted(re.sub(r"\d+", "", names).split())])
        node = nodes.setdefault((parent, label), len(nodes))
        aside = aside or tag in ASIDE or (tag == "header" and not own)
        aside = aside or (tag not in ("html", "body", "article", "main") and _is_aside(names))
        stack.append((tag, node, aside, own or tag in ("article", "main")))
    flush()
    return "\n".join(f"{parent} {label}" for parent, label in nodes), blocks, title


def _read_tree(tree: str) -> tuple[list[str], list[list[int]], list[int]]:
    """(labels, children, depths) of a tree's nodes."""
    labels, below, depths = [], [], []
    for i, line in enumerate(tree.split("\n")):
        parent, _, label = line.partition(" ")
        labels.append(label)
        below.append([])
        depths.append(depths[int(parent)] + 1 if i else 0)
        if i:
            below[int(parent)].append(i)
    return labels, below, depths


def match_trees(a: str, b: str) -> dict[int, int]:
    """Simple tree matching: which node of ``a`` corresponds to which of ``b``.

    Nodes match only under matched parents, with the same tag and in the same
    order. The matching has as many nodes as possible, those with equal names
    counting twice. Pairs are weighed from the deepest level up, so depth doesn't matter.
    """
    if a == b:
        return {i: i for i in range(a.count("\n") + 1)}
    labels_a, below_a, depths_a = _read_tree(a)
    labels_b, below_b, depths_b = _read_tree(b)
    places: dict[tuple[int, str], list[int]] = {}
    for j, label in enumerate(labels_b):
        places.setdefault((depths_b[j], label.partition(" ")[0]), []).append(j)
    weights: dict[tuple[int, int], int] = {}

    def align(i: int, j: int) -> list[list[int]]:
        """Greatest weight of the first children of ``i`` with the first children of ``j``."""
        table = [[0] * (len(below_b[j]) + 1)]
        for x in below_a[i]:
            row = [0]
            for k, y in enumerate(below_b[j]):
                row.append(max(row[k], table[-1][k + 1], table[-1][k] + weights.get((x, y), 0)))
            table.append(row)
        return table

    for i in range(len(labels_a) - 1, -1, -1):  # children come after their parents
        for j in places.get((depths_a[i], labels_a[i].partition(" ")[0]), []):
            weights[i, j] = 1 + (labels_a[i] == labels_b[j]) + align(i, j)[-1][-1]
    matched, ahead = {0: 0}, [(0, 0)]
    while ahead:
        i, j = ahead.pop()
        table, m, n = align(i, j), len(below_a[i]), len(below_b[j])
        while m and n:
            if table[m][n] == table[m - 1][n]:
                m -= 1
            elif table[m][n] == table[m][n - 1]:
                n -= 1
            else:
                m, n = m - 1, n - 1
                matched[below_a[i][m]] = below_b[j][n]
                ahead.append((below_a[i][m], below_b[j][n]))
    return matched


def _places(tree: str) -> list[int]:
    """A number for every node that is the same for equal paths from the top."""
    found: list[int] = []
    for line in tree.split("\n"):
        parent, _, label = line.partition(" ")
        above = found[int(parent)] if found else 0
        found.append(xxhash.xxh64_intdigest(label.encode("utf-8", "replace"), above & (2**64 - 1)) - 2**63)
    return found


_PAGE = (
    T.StructType()
    .add("tree", T.StringType())
    .add("blocks", T.ArrayType(T.StructType().add("node", "integer").add("text", "string")))
    .add("article", T.LongType())
)


@F.pandas_udf(_PAGE)
def _parsed(html: pd.Series) -> pd.DataFrame:
    rows = []
    for tree, blocks, title in map(parse_page, html):
        # Copies of an article share its title and longest text, whatever else the pages differ in.
        longest = max((text for _, text in blocks), key=len, default="")
        article = xxhash.xxh64_intdigest(f"{title}\n{longest}".encode("utf-8", "replace")) - 2**63
        rows.append((tree, [{"node": n, "text": t} for n, t in blocks], article))
    return pd.DataFrame(rows, columns=["tree", "blocks", "article"])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _slots(tree: pd.Series, main: pd.Series) -> pd.Series:
    """Per node of ``tree``, its place in ``main``, or its own where it has no counterpart there."""
    out = []
    for a, b in zip(tree, main):
        matched, own, common = match_trees(a, b), _places(a), _places(b)
        out.append([common[matched[i]] if i in matched else place for i, place in enumerate(own)])
    return pd.Series(out)


def host_templates(rows: DataFrame) -> DataFrame:
    """``host, template``: hashes of the (place, text) pairs that belong to each host's template.

    ``rows`` has host, article, and one (slot, text hash) pair per block as ``texts``. One page of each
    article counts. A text is template if at least ``LEAST_ARTICLES`` articles, and half
    of all that have anything in its place, have it there.
    """
    one = rows.groupBy("host", "article").agg(F.min("row").alias("row"))
    seen = rows.join(one.select("row"), "row", "left_semi").select(
        "host",
        F.explode(
            F.array_union(
                F.transform("texts", lambda t: F.struct(t["slot"].alias("slot"), t["text"].alias("text"))),
                F.transform("texts", lambda t: F.struct(t["slot"].alias("slot"), F.lit(None).cast("long").alias("text"))),
            )
        ).alias("t"),
    )
    counts = seen.groupBy("host", "t").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_ARTICLES)
    of_slot = counts.where("t.text IS NULL").select("host", F.col("t.slot").alias("slot"), F.col("n").alias("of"))
    texts = counts.where("t.text IS NOT NULL").withColumn("slot", F.col("t.slot"))
    common = texts.join(of_slot, ["host", "slot"]).where("2 * n >= of")
    return common.groupBy("host").agg(F.collect_list(F.xxhash64("t.slot", "t.text")).alias("template"))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``text``, the main text, to every row of ``pages``; the html column is left out.

    White space in a block becomes one space; blocks are joined in page order by
    an empty line. Texts of the host's template (:func:`host_templates`) are left out.
    Pages without a host are taken as those of one host. Null, empty and
    textless pages give an empty text; repeated pages count once for the
    template and are all returned. An input column named ``text`` is replaced.
    """
    keep = [c for c in pages.columns if c.lower() != "text" and c != html]
    name = F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(
        packed(keep), name.alias("host"), F.monotonically_increasing_id().alias("row"), _parsed(F.col(html)).alias("page")
    )
    rows = store(rows, "pages")
    forms = rows.groupBy("host", F.col("page.tree").alias("tree")).agg(F.count(F.lit(1)).alias("n"))
    main = forms.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("main"))
    slots = forms.join(main, "host").select("host", F.xxhash64("tree").alias("form"), _slots("tree", "main").alias("slots"))
    rows = rows.withColumn("form", F.xxhash64("page.tree")).join(store(slots, "slots"), ["host", "form"], "left")
    placed = F.transform(
        "page.blocks", lambda b: F.struct(F.get("slots", b["node"]).alias("slot"), F.xxhash64(b["text"]).alias("text"))
    )
    template = host_templates(rows.select("host", "row", F.col("page.article").alias("article"), placed.alias("texts")))
    template = store(template, "template")  # with its size known, the pages need not be moved to meet it
    rows = rows.withColumn("texts", placed).join(template, "host", "left")
    varying = F.filter(
        "page.blocks",
        lambda b, i: ~F.coalesce(
            F.array_contains("template", F.xxhash64(F.get("texts", i)["slot"], F.get("texts", i)["text"])), F.lit(False)
        ),
    )
    return rows.select("_in.*", F.array_join(F.transform(varying, lambda b: b["text"]), "\n\n").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
