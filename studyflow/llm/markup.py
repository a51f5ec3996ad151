"""Leaf text blocks of an HTML page, with the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is never text of the page.
UNSEEN = frozenset("""head title script style noscript template svg annotation annotation-xml mphantom iframe object canvas
audio video""".split())
# Anything else, text too, ends an open head, as in browsers.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
RAW = frozenset("script style".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr
annotation annotation-xml math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt
mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split())
# An opening tag on the left ends an open element on the right, as browsers do.
CLOSES = {"li": ("li",), "p": ("p",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main
nav ol pre section table ul""".split())
SCOPES = frozenset("ul ol dl table article section div main body aside nav".split())


@dataclass(frozen=True)
class Block:
    text: str
    path: tuple[tuple[str, str], ...]  # element and its class, id and role, outermost first
    link_characters: int


def text_blocks(page: str | None) -> list[Block]:
    """The page's text by innermost block element, white space collapsed, empty blocks left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                blocks.append(Block(text, tuple(e for e in stack if e[0] not in INLINE), linked))
            pieces.clear()
        linked = 0

    def leave(names: tuple[str, ...], scopes: frozenset = frozenset()) -> None:
        for at in range(len(stack) - 1, -1, -1):
            if stack[at][0] in names:
                if any(name not in INLINE for name, _ in stack[at:]):
                    close_block()
                del stack[at:]
                return
            if stack[at][0] in scopes:
                return

    page = page or ""
    at = hidden = 0
    while at < len(page):
        token = TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if stack and stack[-1][0] == "head" and text.strip():
            leave(("head",))
            hidden = sum(element in UNSEEN for element, _ in stack)
        if text and not hidden:
            pieces.append(text)
            linked += len(text) if any(name == "a" for name, _ in stack) else 0
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        name = token[2].lower()
        if token[1]:
            leave((name,))
            hidden = sum(element in UNSEEN for element, _ in stack)
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            pieces.append(" ")
        if name == "body" or (stack and stack[-1][0] == "head" and name not in IN_HEAD):
            leave(("head",))
        if name in CLOSES:
            leave(CLOSES[name], SCOPES)
        elif name in ENDS_PARAGRAPH:
            leave(("p",), SCOPES)
        if name not in INLINE:
            close_block()
        if name not in VOID and not token[3].endswith("/"):
            stack.append((name, " ".join(v.strip("\"'") for v in NAMES.findall(token[3])).lower()))
        hidden = sum(element in UNSEEN for element, _ in stack)
    close_block()
    return blocks
