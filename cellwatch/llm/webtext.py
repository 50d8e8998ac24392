"""Main text of web pages by a linear-chain conditional random field.

A page is read as its sequence of text blocks, the leaves of the document tree.
Each block is described by the elements around it and their class names, those
of the innermost frame once more, and by the shape of its text.  The field scores every labelling of the whole sequence, so a
block's neighbours count as well, and Viterbi decoding finds the best one.

Training needs no labels by hand.  Pages that mark up their article label
themselves.  Their texts are also dressed in other frames, with the elements and
class names that sites commonly use for articles, menus, notices, comments and
so on, so that the field also knows pages without such markup.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import hash_sample, table

#: Pages the field is trained on, about, and the longest of them in characters.
SAMPLE = 200
SAMPLE_CHARS = 100_000
ROUNDS = 12

# Elements without content, elements whose text nobody reads, and elements that end a block of text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNREAD = set("script style noscript template title textarea select svg iframe object head".split())
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section summary table tbody
tfoot thead tr ul""".split())
# Elements that frame a part of a page even without a class name.
FRAMING = set("article aside body dialog footer form header main nav".split())
# Starting one of these ends an open element of the same kind; any block ends an open paragraph.
REPEATED = set("li p dt dd tr td th option".split())

# Frames of the parts of a page: element and class name, as commonly found on sites.
FRAMES = {
    "main": "article main div.article div.post div.content div.entry-content section.article-body div.story div.text td.content div.main",
    "menu": "nav div.nav div.menu ul.navbar div.navigation div.breadcrumbs ul.menu div.topnav",
    "header": "header div.header div.masthead div.top div.logo div.site-header",
    "footer": "footer div.footer div.copyright div.bottom div.site-footer div.legal",
    "sidebar": "aside div.sidebar div.related div.widget td.sidebar div.recommended div.popular aside.right",
    "notice": "div.cookie div.notice div.consent div.banner div.gdpr div.alert div.popup dialog.privacy section.cookies",
    "advert": "div.ad div.ads div.advert div.sponsored div.promo aside.advertisement div.sponsor ins.adsbygoogle",
    "form": "form div.newsletter div.subscribe div.login form.search div.signup div.contact-form",
    "comments": "div.comments section.comments div.comment ol.comment-list div.replies div.discussion section.responses div.reader-comments article.comment",
}
LABEL = "data-main"


@dataclass
class Block:
    """A run of text, the features of the elements around it, and the share of its text in links."""

    text: str
    around: frozenset[str]
    frame: frozenset[str]
    tag: str
    linked: float
    labelled: bool


@dataclass
class _Element:
    tag: str
    marks: frozenset[str] = frozenset()
    frame: frozenset[str] = frozenset()
    labelled: bool = False


class BlockReader(HTMLParser):
    """Text blocks of a page in order; tolerant of unclosed and stray tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.hidden = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            last = self.open[-1] if self.open else _Element("")
            tag = next((e.tag for e in reversed(self.open) if e.tag in BLOCKS), "")
            self.blocks.append(Block(text, last.marks, last.frame, tag, min(self.linked / len(text), 1.0), last.labelled))
        self.parts, self.linked = [], 0

    def _close(self, index: int) -> None:
        self.hidden -= sum(e.tag in UNREAD for e in self.open[index:])
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ("body", "article", "main", "nav", "div") and self.hidden:
            unread = [i for i, e in enumerate(self.open) if e.tag in UNREAD]
            if tag == "body" or self.open[unread[-1]].tag in ("head", "title"):  # one that was never closed
                self._close(unread[0])
        for i in range(len(self.open) - 1, max(len(self.open) - 4, -1), -1):
            if self.open[i].tag == tag and tag in REPEATED or self.open[i].tag == "p" and tag in BLOCKS:
                self._close(i)
                break
        given = dict(attrs)
        names = re.findall(r"[a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
        above = self.open[-1] if self.open else _Element("")
        own = {f"in {tag}"} | {f"named {n}" for n in names}
        frame = frozenset(f"framed {m}" for m in own) if names or tag in FRAMING else above.frame
        self.open.append(_Element(tag, above.marks | own, frame,
                                  given[LABEL] == "yes" if LABEL in given else above.labelled))
        self.hidden += tag in UNREAD

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self._close(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if any(e.tag == "a" for e in self.open[-3:]):
                self.linked += len(data.strip())


def blocks(html: str | None) -> list[Block]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.blocks


def features(b: Block) -> list[str]:
    words = b.text.count(" ") + 1
    return ["any", *sorted(b.around), *sorted(b.frame), f"is {b.tag}", f"words {min(words, 200).bit_length()}", f"linked {round(b.linked * 3)}",
            f"ends {b.text[-1] in '.!?…\"”'}", f"signed {'©' in b.text}"]


@dataclass
class ChainField:
    """Weights per feature for a block being main text, and per pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def _scores(self, page: list[list[str]]) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in block) for block in page])

    def label(self, page: list[list[str]]) -> list[bool]:
        """Viterbi: the labelling with the highest total score; ties go to the label before."""
        best, back = np.zeros(2), []
        for i, score in enumerate(self._scores(page)):
            through = best[:, None] + (self.steps if i else np.zeros((2, 2)))
            back.append(through.argmax(0))
            best = through.max(0) + (0.0, score)
        labels, state = [], int(best.argmax()) if page else 0
        for choice in reversed(back):
            labels.append(bool(state))
            state = int(choice[state])
        return labels[::-1]

    def learn(self, pages: list[tuple[list[list[str]], list[bool]]], rounds: int = ROUNDS) -> ChainField:
        """Ascend the likelihood page by page with steps that shrink per weight (AdaGrad); mild decay keeps weights small."""
        past, past_steps = defaultdict(lambda: 1e-2), np.full((2, 2), 1e-2)
        order = random.Random(1)
        for _ in range(rounds):
            for page, truth in order.sample(pages, len(pages)):
                if not page:
                    continue
                scores, n = self._scores(page), len(page)
                ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
                ahead[:, 1] = scores
                for i in range(1, n):
                    ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps, axis=0)
                for i in range(n - 2, -1, -1):
                    behind[i] = np.logaddexp.reduce(self.steps + behind[i + 1] + (0.0, scores[i + 1]), axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                wrong = np.array(truth, float) - np.exp(ahead[:, 1] + behind[:, 1] - total)
                pull: dict[str, float] = defaultdict(float)
                for block, w in zip(page, wrong):
                    for f in block:
                        pull[f] += w
                for f, g in pull.items():
                    g -= 1e-3 * self.weights.get(f, 0.0)
                    past[f] += g * g
                    self.weights[f] = self.weights.get(f, 0.0) + 0.3 * g / past[f] ** 0.5
                expected, seen = np.zeros((2, 2)), np.zeros((2, 2))
                for i in range(1, n):
                    expected += np.exp(ahead[i - 1][:, None] + self.steps + behind[i] + (0.0, scores[i]) - total)
                    seen[int(truth[i - 1]), int(truth[i])] += 1
                g = seen - expected - 1e-3 * self.steps
                past_steps += g * g
                self.steps += 0.3 * g / past_steps ** 0.5
        return self


def _own_labels(page: list[Block]) -> list[bool]:
    """Main text by the page's own markup, or its paragraphs outside menus and the like if it has none."""
    aside = {f"in {t}" for t in ("nav", "aside", "footer", "form", "dialog")}
    for mark in ("in article", "in main"):
        if any(mark in b.around for b in page):
            return [mark in b.around and not aside & b.around for b in page]
    return [b.tag in ("p", "h1", "h2", "h3") and not (aside | {"in header"}) & b.around for b in page]


def _dressed(main: list[str], other: list[str], sentences: list[str], rnd: random.Random) -> str:
    """The same main text in another page, its frame marked by an attribute that is no feature."""
    def part(kind: str, inside: str, mark: str = "") -> str:
        tag, _, name = rnd.choice(FRAMES[kind].split()).partition(".")
        return f"<{tag}{f' class={name}' if name else ''}{mark}>{inside}</{tag}>"

    def some(texts: list[str], most: int, tag: str = "p") -> str:
        return "".join(f"<{tag}>{escape(rnd.choice(texts))}</{tag}>" for _ in range(rnd.randint(1, most)))

    links = lambda: "<ul>" + "".join(f"<li><a href=x>{escape(' '.join(rnd.choice(sentences).split()[:3]))}</a></li>" for _ in range(5)) + "</ul>"
    prose = [f"<{(t := 'p' if len(m) > 60 or i else 'h1')}>{escape(m)}</{t}>" for i, m in enumerate(main)]
    if rnd.random() < 0.3:
        prose[0] = f"<header>{prose[0]}</header>"
    if rnd.random() < 0.6:  # something else in the midst of the article
        kind = rnd.choice(["advert", "advert", "sidebar", "notice", "form", "comments"])
        prose.insert(rnd.randint(0, len(prose)), part(kind, rnd.choice([links(), some(sentences, 2)]), f" {LABEL}=no"))
    before = [part("notice", some(sentences, 2)), part("header", some(other, 2, "div")), part("menu", links()), part("advert", some(sentences, 1))]
    after = [part("comments", some(sentences, 5)), part("sidebar", rnd.choice([links(), some(sentences, 3)])), part("form", some(sentences, 2, "label")),
             part("advert", some(sentences, 2)), part("footer", some(other, 2))]
    pick = lambda parts: "".join(rnd.sample(parts, rnd.randint(1, len(parts))))
    return f"<body>{pick(before)}{part('main', "".join(prose), f' {LABEL}=yes')}{pick(after)}</body>"


def train(pages: Iterable[str]) -> ChainField:
    """A field from pages as they are and in other frames; equal pages give an equal field."""
    rnd, examples = random.Random(7), []
    read = [(b, _own_labels(b)) for b in map(blocks, pages) if b]
    sentences = [s for b, own in read for x, o in zip(b, own) if o for s in re.split(r"(?<=[.!?]) ", x.text)[:3]] or ["Some words."]
    for page, own in read:
        examples.append(([features(b) for b in page], own))
        main, other = ([b.text for b, o in zip(page, own) if o is want] for want in (True, False))
        for _ in range(3 if main else 0):
            new = blocks(_dressed(main[:12], other or sentences, sentences, rnd))
            examples.append(([features(b) for b in new], [b.labelled for b in new]))
    return ChainField().learn(examples)


def main_text(html: str | None, chain: ChainField) -> str:
    """The page's main text, blocks parted by an empty line; empty if there is none."""
    page = blocks(html)
    return "\n\n".join(b.text for b, keep in zip(page, chain.label([features(b) for b in page])) if keep)


def extract_main_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``pages`` (with page_id and html) as a struct ``row``, and ``main_text`` beside it.

    The field is trained on about ``sample`` pages, chosen by a hash of page_id; every
    page is then read whole.  Null and empty pages have an empty text, and repeated rows equal texts.
    """
    usable = pages.where((F.length("html") > 0) & (F.length("html") <= SAMPLE_CHARS))
    chain = train(sorted(r.html for r in hash_sample(usable.select("page_id", "html"), "page_id", sample).collect()))

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: main_text(h, chain))

    return pages.select(F.struct("*").alias("row"), extract("html").alias("main_text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    found = extract_main_text(table(spark, folder, "pages")).select("row.page_id", "row.url", F.col("main_text").alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
