"""Tokenize HTML into a balanced stream of opening and closing block tags and the text blocks between them."""

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Hints derived from an element's markup: main content, boilerplate, or possible boilerplate judging only by its name.
CONTENT, FURNITURE, SUSPECT = "content", "furniture", "suspect"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level HTML elements. All other tags are stripped, and their text merges with the surrounding text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
# Elements whose content is never rendered as prose.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Skipped elements that cannot nest within themselves, and so end at the first end tag.
_NON_NESTING_TAGS = _SKIPPED_TAGS - {"svg", "template"}
# Elements with optional end tags: start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Tags, ARIA roles and class name words that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar tooltip".split()
)
_ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement".split())
_BOILERPLATE_HINT_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright foot
    footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share side sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that describe layout rather than topic, as in ``related-posts`` versus ``related-work``.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box container content heading left links list main page panel posts right section
    site slot stories title top wrapper""".split()
)
# Also match names written without a separator, such as ``commentlist`` and ``topnav``.
_BOILERPLATE_HINT_NAMES = _BOILERPLATE_HINT_WORDS | {
    name
    for word in _BOILERPLATE_HINT_WORDS
    for layout in _LAYOUT_WORDS
    for name in (word + layout, layout + word)
}
# As in browsers, elements nested beyond this depth are flattened into siblings. Their text is kept.
_MAX_DEPTH = 64

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RELEVANT_ATTRIBUTE = re.compile("hidden|style|class", re.IGNORECASE)
# Modifier classes like ``has-sidebar``, ``tag-social`` or ``comments-open`` describe an element's traits, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?:category|has|no|tag|with|without)[-_A-Z]|.*[-_](?:closed|disabled|enabled|free|open)\Z"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Open(NamedTuple):
    """The start of an element. ``name`` is its first class or its id, with any serial number removed."""

    tag: str
    name: str
    hint: str


class Close(NamedTuple):
    """The end of the innermost open element."""

    tag: str


class Text(NamedTuple):
    """An unescaped, whitespace-normalized text block and the approximate number of its characters inside links."""

    text: str
    link_chars: int


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _extract_name_words(names: str) -> set[str]:
    return {
        word.lower()
        for name in names.split()
        if not _MODIFIER_CLASS.match(name)
        for word in _NAME_WORD.findall(name)
    }


def _make_open_token(tag: str, attribute_text: str) -> Open:
    attributes = _parse_attributes(attribute_text)
    classes = attributes.get("class", "")
    element_id = attributes.get("id", "")
    role = attributes.get("role", "").lower()
    # The id of a heading or section is often just a slug of its title, such as ``side-effects``, used as a link anchor.
    is_anchor = (tag in HEADING_TAGS or tag == "section") and not _extract_name_words(
        element_id
    ) <= _BOILERPLATE_HINT_WORDS | _LAYOUT_WORDS
    words = _extract_name_words(
        f"{classes} {'' if is_anchor else element_id} {attributes.get('itemprop', '')}"
    )
    is_advert = attributes.get("aria-label", "").lower() in _ADVERT_WORDS
    if (
        _is_hidden(attributes)
        or is_advert
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        hint = FURNITURE
    elif tag in ("form", "fieldset") or words & _BOILERPLATE_HINT_NAMES:
        hint = SUSPECT
    else:
        hint = (
            CONTENT
            if {tag, role} & {"article", "main"}
            or attributes.get("itemprop") == "articleBody"
            else ""
        )
    names = (classes if tag in HEADING_TAGS else f"{classes} {element_id}").split()
    return Open(
        tag, re.sub(r"[-_][0-9]+|[0-9]{3,}", "", names[0]) if names else "", hint
    )


def _should_skip_element(tag: str, attribute_text: str) -> bool:
    """Return whether an inline element has a non-prose tag, is hidden, or is an advert."""
    if tag in _SKIPPED_TAGS or not _RELEVANT_ATTRIBUTE.search(attribute_text):
        return tag in _SKIPPED_TAGS
    attributes = _parse_attributes(attribute_text)
    return _is_hidden(attributes) or bool(
        _extract_name_words(attributes.get("class", "")) & _ADVERT_WORDS
    )


@lru_cache(256)
def _compile_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(
        rf"<(/{'' if tag in _NON_NESTING_TAGS else '?'}){re.escape(tag)}(?![^\s/>])([^>]*+)>?",
        re.IGNORECASE,
    )


def _find_element_end(tag: str, html: str, start: int) -> int | None:
    """Return the offset after the end tag of the element whose content begins at ``start``, or None if it is unclosed."""
    depth = 1
    for match in _compile_tag_pattern(tag).finditer(html, start):
        depth += -1 if match[1] else not _SELF_CLOSING.search(match[2])
        if not depth:
            return match.end()
    return None


_DEFAULT_OPEN_TOKENS = {tag: _make_open_token(tag, "") for tag in _BLOCK_TAGS}
_CLOSE_TOKENS = {tag: Close(tag) for tag in _BLOCK_TAGS}


def _block(fragments: list[str], link_chars: int) -> Iterator[Text]:
    raw = "".join(fragments)
    if text := " ".join(
        unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw) if "&#" in raw else raw).split()
    ):
        yield Text(text, min(link_chars, len(text)))


def _iter_raw_tokens(html: str) -> Iterator[Open | Close | Text]:
    """Yield block tags, without balancing them, and the text between them. Two consecutive ``<br>`` tags also end a block."""
    fragments = []
    link_chars = 0
    in_link = False
    after_break = False
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP.search(html, pos):
        if fragment := html[pos : match.start()]:
            fragments.append(fragment)
            link_chars += len(fragment) * in_link
            after_break = after_break and fragment.isspace()
        is_end, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if tag in _BLOCK_TAGS or tag == "hr" or (tag == "br" and after_break):
            if fragments:
                yield from _block(fragments, link_chars)
                fragments = []
                link_chars = 0
                in_link = in_link and not is_end
            if tag in _BLOCK_TAGS:
                yield (
                    _CLOSE_TOKENS[tag]
                    if is_end
                    else (
                        _make_open_token(tag, attributes)
                        if attributes
                        else _DEFAULT_OPEN_TOKENS[tag]
                    )
                )
        elif tag == "br":
            fragments.append(" ")
            after_break = True
        elif not (is_end or tag in unclosed_tags) and _should_skip_element(
            tag, attributes
        ):
            if end := (
                pos
                if _SELF_CLOSING.search(attributes)
                else _find_element_end(tag, html, pos)
            ):
                pos = end
            elif tag in ("script", "style"):
                pos = len(html)
            else:
                unclosed_tags.add(tag)
        elif tag == "a":
            in_link = not is_end and "href" in attributes.lower()
    yield from _block(
        [*fragments, html[pos:]], link_chars + (len(html) - pos) * in_link
    )


def _depth_after(token: Open | Close, stack: list[str]) -> int:
    """Return how many elements on the non-empty ``stack`` remain open when ``token`` is encountered."""
    if isinstance(token, Close):
        tags_to_close = HEADING_TAGS if token.tag in HEADING_TAGS else (token.tag,)
        scope_tags = ("table",)
        default_depth = len(stack)
    else:
        tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(
            token.tag, ((), stack[-1:])
        )
        default_depth = len(stack) - (stack[-1] == "p" or stack[-1] in HEADING_TAGS)
    for depth in range(len(stack) - 1, max(len(stack) - _MAX_DEPTH, 0) - 1, -1):
        if stack[depth] in tags_to_close:
            return depth
        if stack[depth] in scope_tags:
            break
    return default_depth


def _find_unclosed_boilerplate(raw_tokens: list[Open | Close | Text]) -> set[int]:
    """Return the token indices of boilerplate elements, such as menus and headers, that have no end tag."""
    open_indices = {tag: [] for tag in _BOILERPLATE_TAGS}
    for index, token in enumerate(raw_tokens):
        if isinstance(token, Open) and token.tag in open_indices:
            open_indices[token.tag].append(index)
        elif isinstance(token, Close) and open_indices.get(token.tag):
            open_indices[token.tag].pop()
    return {index for indices in open_indices.values() for index in indices}


def tokenize_html(html: str) -> list[Open | Close | Text]:
    """Tokenize a possibly malformed page, inserting missing end tags and dropping unmatched ones.

    Boilerplate elements are removed with their contents, except headers, which may contain the article's title.
    An unclosed boilerplate element ends where the main content or an ``h1`` begins.
    """
    raw_tokens = list(_iter_raw_tokens(html))
    unclosed_indices = _find_unclosed_boilerplate(raw_tokens)
    tokens, stack, boilerplate_depth, unclosed_depth = [], [], None, None

    def close_to_depth(depth: int) -> None:
        nonlocal boilerplate_depth, unclosed_depth
        while len(stack) > depth:
            tag = stack.pop()
            if unclosed_depth == len(stack):
                unclosed_depth = None
            if boilerplate_depth is None and len(stack) < _MAX_DEPTH:
                tokens.append(_CLOSE_TOKENS[tag])
            elif boilerplate_depth == len(stack):
                boilerplate_depth = None

    for index, token in enumerate(raw_tokens):
        if stack and not isinstance(token, Text):
            close_to_depth(_depth_after(token, stack))
        if isinstance(token, Open):
            if unclosed_depth is None:
                unclosed_depth = len(stack) if index in unclosed_indices else None
            elif token.hint == CONTENT or token.tag == "h1":
                close_to_depth(unclosed_depth)
            if (
                boilerplate_depth is None
                and token.hint == FURNITURE
                and token.tag != "header"
            ):
                boilerplate_depth = len(stack)
            if boilerplate_depth is None and len(stack) < _MAX_DEPTH:
                tokens.append(token)
            stack.append(token.tag)
        elif boilerplate_depth is None and isinstance(token, Text):
            tokens.append(token)
    close_to_depth(0)
    return tokens
