"""Main text of web pages by a linear-chain conditional random field.

The page's leaf text blocks form a chain. Features of a block are its ancestor
elements, hints in their class names and a few facts about its text; the field
weighs them and the change from one block to the next, and Viterbi decoding
picks the most likely labelling of the whole page.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks as row_blocks
from studyflow.llm.batches import map_batches
from studyflow.llm.markup import Block, text_blocks
from studyflow.session import query
from studyflow.sources.tables import table_path

ELEMENTS = """article main section div nav header footer aside form ul ol li table p h1 h2 h3 h4 h5 h6 blockquote pre button
figure figcaption address select""".split()
# Beginnings of words in class names, ids and roles.
HINTS = """ad ads advert sponsor promo banner sidebar side widget menu nav breadcrumb header masthead footer copyright cookie
notice consent alert popup modal newsletter subscribe signup login search form comment reply discuss related recommend share
social tag meta content article post entry story body text main page""".split()
TEXT_FACTS = ("linked", "partly_linked", "short", "long", "sentence_end", "copyright_sign", "constant")
FEATURES = [*(f"<{e}>" for e in ELEMENTS), *(f".{h}" for h in HINTS), *(f"<{e}>." for e in ("article", "main")), *TEXT_FACTS]
PLACES = {name: at for at, name in enumerate(FEATURES)}
WORD = re.compile(r"[a-z]+")


@lru_cache(maxsize=4096)
def _element_features(element: str, names: str) -> tuple[int, ...]:
    found = {PLACES[f"<{element}>"]} if element in ELEMENTS else set()
    for word in WORD.findall(names):
        exact = word if word in HINTS else next((h for h in HINTS if len(h) > 3 and word.startswith(h)), None)
        if exact:
            found.add(PLACES[f".{exact}"])
    return tuple(found)


def features(blocks: list[Block]) -> np.ndarray:
    """One row of zeros and ones per block."""
    rows = np.zeros((len(blocks), len(FEATURES)))
    for row, block in zip(rows, blocks):
        for element, names in block.path:
            row[list(_element_features(element, names))] = 1
            if element in ("article", "main") and block.path[-1][0] in ("h1", "h2", "h3", "p"):
                row[PLACES[f"<{element}>."]] = 1
        size = len(block.text)
        facts = (block.link_characters >= 0.8 * size, 0 < block.link_characters < 0.8 * size, size < 40, size > 300,
                 block.text[-1] in ".!?:;\"'”»)", "©" in block.text[:80], True)
        row[-len(facts):] = facts
    return rows


@dataclass(frozen=True)
class ChainModel:
    weights: np.ndarray  # features x 2 labels
    moves: np.ndarray  # from label x to label

    def labels(self, rows: np.ndarray) -> np.ndarray:
        """The most likely labels (1: main text) of a chain of blocks."""
        scores = rows @ self.weights
        best, back = scores[0], []
        for own in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        state = int(best.argmax())
        path = [state]
        for choice in reversed(back):
            state = int(choice[state])
            path.append(state)
        return np.array(path[::-1])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> ChainModel:
    """Maximise the likelihood of labelled chains (features, labels) by adaptive gradient steps.

    Chains are padded to one length and run forward and backward together.
    """
    count, longest = len(pages), max(len(labels) for _, labels in pages)
    rows = np.zeros((count, longest, pages[0][0].shape[1]))
    truth, real = np.zeros((count, longest), int), np.zeros((count, longest))
    for at, (chain, labels) in enumerate(pages):
        rows[at, :len(labels)], truth[at, :len(labels)], real[at, :len(labels)] = chain, labels, 1
    weights, moves = np.zeros((rows.shape[2], 2)), np.zeros((2, 2))
    squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    is_label = np.eye(2)[truth] * real[..., None]
    true_moves = np.einsum("nti,ntj->ij", is_label[:, :-1], is_label[:, 1:])
    for _ in range(steps):
        scores = (rows @ weights) * real[..., None]
        forward, backward = [scores[:, 0]], [np.zeros((count, 2))]
        for t in range(1, longest):
            step = _log_sum(forward[-1][:, :, None] + moves, 1) + scores[:, t]
            forward.append(np.where(real[:, t, None] > 0, step, forward[-1]))
        for t in range(longest - 1, 0, -1):
            step = _log_sum(moves + (scores[:, t] + backward[-1])[:, None, :], 2)
            backward.append(np.where(real[:, t, None] > 0, step, backward[-1]))
        forward, backward = np.stack(forward, 1), np.stack(backward[::-1], 1)
        total = _log_sum(forward[:, -1], 1)
        likely = np.exp(forward + backward - total[:, None, None]) * real[..., None]
        pair = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None])
        gradients = (np.einsum("ntf,ntl->fl", rows, is_label - likely) / count - decay * weights,
                     (true_moves - (pair * real[:, 1:, None, None]).sum(axis=(0, 1))) / count - decay * moves)
        for values, gradient, square in zip((weights, moves), gradients, squares):
            square += gradient ** 2
            values += rate * gradient / np.sqrt(square)
    return ChainModel(weights, moves)


# Zones of the training pages, which are made up: {} takes the text, and only zones under data-main are main text.
MAIN_ZONES = ("<article data-main>{}</article>", "<main data-main>{}</main>", '<div class="content" data-main>{}</div>',
              '<div id="main-content" data-main>{}</div>', '<div class="post-body" data-main>{}</div>',
              '<section class="article-text" data-main>{}</section>', '<div class="entry" data-main>{}</div>',
              '<main><article data-main>{}</article></main>', '<div class="page"><div class="story" data-main>{}</div></div>')
OTHER_ZONES = ("<nav><ul>{links}</ul></nav>", '<div class="menu">{links}</div>', "<header><p>{short}</p></header>",
               '<div id="header"><h1>{short}</h1></div>', "<footer>&copy; {text}</footer>", '<div class="footer"><p>{text}</p></div>',
               "<aside><h3>{short}</h3><p>{text}</p></aside>", '<div class="sidebar"><p>{text}</p>{links}</div>',
               '<div class="ad">{text}</div>', '<div class="advertisement"><p>{text}</p></div>', '<div class="sponsored">{text}</div>',
               '<div class="cookie-notice">{text}</div>', '<div class="banner"><p>{text}</p></div>',
               "<form><label>{short}</label><button>{short}</button></form>", '<div class="newsletter"><p>{text}</p></div>',
               '<div class="related"><h2>{short}</h2>{links}</div>', '<div class="share">{links}</div>',
               '<section id="comments"><h2>{short}</h2><div class="comment"><p>{text}</p></div><div class="comment"><p>{text}</p></div></section>',
               '<div class="comments"><ul><li>{text}</li><li>{text}</li></ul></div>', '<div class="breadcrumbs">{links}</div>')


def training_pages(count: int = 400, seed: int = 5) -> list[str]:
    """Made-up pages of random words in varied layouts, main text marked by ``data-main``."""
    random = np.random.Generator(np.random.PCG64(seed))

    def words(least: int, most: int) -> str:
        letters = random.integers(97, 123, (int(random.integers(least, most)), 6))
        return " ".join(bytes(w.tolist()).decode()[:2 + w[0] % 5] for w in letters)

    def zone() -> str:
        links = "".join(f"<li><a href='#'>{words(1, 4)}</a></li>" for _ in range(random.integers(2, 6)))
        filled = OTHER_ZONES[random.integers(len(OTHER_ZONES))]
        while "{text}" in filled or "{short}" in filled:
            filled = filled.replace("{text}", words(3, 45) + ".", 1).replace("{short}", words(1, 5), 1)
        return filled.replace("{links}", links)

    pages = []
    for _ in range(count):
        parts = [f"<h1>{words(2, 10)}</h1>"] if random.random() < 0.7 else []
        for _ in range(random.integers(1, 8)):
            kind = random.random()
            parts.append(f"<h2>{words(1, 6)}</h2>" if kind < 0.1 else f"<ul><li>{words(2, 12)}</li><li>{words(2, 12)}</li></ul>" if kind < 0.2
                         else f"<p>{words(1, 9)}</p>" if kind < 0.4 else f"<p>{words(8, 90)}.</p>")
            if random.random() < 0.08:
                parts.append(zone())
        main = MAIN_ZONES[random.integers(len(MAIN_ZONES))].format("".join(parts))
        before, after = ("".join(zone() for _ in range(random.integers(0, 5))) for _ in range(2))
        pages.append(f"<html><body>{before}{main}{after}</body></html>")
    return pages


def labelled_chain(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a training page; a zone of another kind inside the main text isn't part of it."""
    marked = page.replace(" data-main>", ' role="zz-main">')
    others = {(b.path[0] if b.path else None) for z in OTHER_ZONES for b in text_blocks(z.replace("{links}", "<li>x</li>"))}
    labels = []
    for block in text_blocks(marked):
        inside = next((i for i, (_, names) in enumerate(block.path) if "zz-main" in names), None)
        labels.append(int(inside is not None and not others.intersection(block.path[inside + 1:])))
    return features(text_blocks(page)), np.array(labels)


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The field trained on the made-up pages."""
    return train([labelled_chain(page) for page in training_pages()])


def main_text(page: str | None, model: ChainModel) -> str:
    """The main text's blocks in page order, one per line."""
    found = text_blocks(page)
    if not found:
        return ""
    return "\n".join(b.text for b, label in zip(found, model.labels(features(found))) if label)


def extract(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Main text of every whole page (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has an empty text. Character references are decoded
    and white space inside a block becomes one space. One row per input row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def run(frames):
        for frame in row_blocks(frames):
            texts = [main_text(page, shared.value) for page in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    rows = pages.select("page_id", "url", "html")
    return map_batches(rows, run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


@query
def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(spark.read.parquet(table_path(data_dir, "pages")))
