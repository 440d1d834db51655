"""Main text extraction from web pages, using a wrapper (page template) inferred per host from all of its pages.

A wrapper captures what a single page cannot: which text is static, which parts repeat, and which slots
usually contain the prose. Inference shuffles only wrappers, never pages. Each task first pre-aggregates
pages by shape, and a host's shapes are then aligned in a tree merge, so even a very large host is spread
across tasks. The merge order depends only on the shapes, not on row order or partitioning.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, groupby, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingworks.llm.batches import sanitize_text, with_struct_fields
from filingworks.llm.html_tokens import (
    CONTENT,
    FURNITURE,
    HEADING_TAGS,
    SUSPECT,
    Text,
    tokenize_html,
)
from filingworks.llm.wrappers import (
    MIN_SUPPORTING_PAGES,
    TEXT,
    Part,
    generalized,
    packed,
    prune_wrapper,
    shape_of,
    unpacked,
    build_page_wrapper,
)
from filingworks.operators.keyed import skew_join
from filingworks.scratch import materialize_with_metrics

# Larger wrappers have their rarest parts pruned. Aligning a page that contains those parts restores them.
MAX_WRAPPER_PARTS = 2_000
BROADCAST_BYTES = 32 << 20

_WRAPPER_SCHEMA = "host string, shape long, wrapper binary"
# Number of groups a host's shapes are split into at each level of the tree merge.
_MERGE_GROUP_COUNTS = (65_536, 256, 1)
_SHAPES_PER_FLUSH = 256

_PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
}
_TITLE_TAGS = ("h1", "h2", "h3")
_MENU_LINK_DENSITY = 0.8
# Lower than the menu threshold because separators between links on the same line count as text.
_LINK_LINE_DENSITY = 0.7
_DOMINANCE_RATIO = 2
_MAX_BYLINE_CHARS = 60
_COMMENT_WEIGHT = 0.05


def _iter_descendants(part: Part) -> Iterator[Part]:
    yield part
    for member in part.members:
        yield from _iter_descendants(member)


def _get_present_members(part: Part) -> list[Part]:
    return [member for member in part.members if member.blocks is not None]


def _is_boilerplate(part: Part) -> bool:
    """Return whether a part is boilerplate.

    A form, or an element with a name like ``sidebar-layout``, may wrap the whole page, so its contents are checked too.
    """
    if part.hint != SUSPECT:
        return part.hint == FURNITURE
    tags = {descendant.tag for descendant in _iter_descendants(part)}
    return "main" not in tags and not ("h1" in tags and tags & {"p", "article"})


def _is_menu(part: Part) -> bool:
    if part.tag not in ("ul", "ol", "div", "section"):
        return False
    slots = list(_iter_descendants(part))
    return sum(slot.link_chars for slot in slots) > _MENU_LINK_DENSITY * sum(
        slot.chars for slot in slots
    )


def _is_comment(part: Part) -> bool:
    """Return whether a part is a repeated record that starts with a short non-heading line, such as an author name."""
    if (
        part.count == part.pages
        or part.tag not in ("div", "article")
        or len(members := part.members) < 2
    ):
        return False
    first_member = members[0]
    is_short = (
        sum(slot.chars for slot in _iter_descendants(first_member))
        <= _MAX_BYLINE_CHARS * first_member.count
    )
    return (
        is_short
        and bool(first_member.parts or first_member.chars)
        and first_member.tag not in _TITLE_TAGS
    )


def _is_static(part: Part) -> bool:
    return len(part.witnesses) == MIN_SUPPORTING_PAGES


def _count_prose_chars(part: Part) -> float:
    """Count a part's non-static, non-link characters across all pages, down-weighting comments."""
    if part.tag == TEXT:
        return 0 if _is_static(part) else part.chars - part.link_chars
    return (
        0
        if _is_boilerplate(part)
        else sum(map(_count_prose_chars, part.members))
        * (_COMMENT_WEIGHT if _is_comment(part) else 1)
    )


def _mean_prose_chars(part: Part) -> float:
    return _count_prose_chars(part) / part.pages


def _find_headlines(part: Part) -> list[Part]:
    return [
        node
        for node in _iter_descendants(part)
        if node.tag == "h1" and node.blocks is not None and _count_prose_chars(node)
    ]


def _is_title(part: Part) -> bool:
    """Return whether a part is a heading with non-static text on the current page."""
    return part.tag in HEADING_TAGS and any(
        slot.blocks and not _is_static(slot) for slot in _iter_descendants(part)
    )


def _has_marked_content(part: Part) -> bool:
    is_marked = part.hint == CONTENT or any(map(_has_marked_content, part.members))
    return is_marked and part.count == part.pages and not _is_boilerplate(part)


def _are_teasers(marked: list[Part], siblings: list[Part]) -> bool:
    """Return whether the parts marked as content have no headline, while a sibling has one and far more prose."""
    if len(marked) == len(siblings) or any(map(_find_headlines, marked)):
        return False
    articles = (
        node
        for part in marked
        for node in _iter_descendants(part)
        if node.hint == CONTENT
    )
    max_article_chars = max(map(_mean_prose_chars, articles))
    body_lengths = (
        _mean_prose_chars(part) - _mean_prose_chars(title)
        for part in siblings
        for title in _find_headlines(part)
    )
    return any(length > _DOMINANCE_RATIO * max_article_chars for length in body_lengths)


def _is_title_of(preceding: list[Part], body: Part) -> bool:
    """Return whether a title directly precedes a body that doesn't start with its own."""
    if not preceding or preceding[-1].tag not in _TITLE_TAGS or body.hint == CONTENT:
        return False
    return _is_title(preceding[-1]) and not any(
        map(_is_title, _get_present_members(body)[:1])
    )


def _find_article_parts(region: Part) -> list[Part]:
    """Recursively search the parts present on this page for those that usually contain the host's prose."""
    present = [
        part for part in _get_present_members(region) if not _is_boilerplate(part)
    ]
    if region.tag == "article" or not present:
        return [region]
    marked = [part for part in present if _has_marked_content(part)]
    if marked and _are_teasers(marked, present):
        marked = [part for part in present if _find_headlines(part)]
    best = (
        marked[0] if len(marked) == 1 else max(marked or present, key=_mean_prose_chars)
    )
    if not marked:
        direct_prose_chars = sum(
            _mean_prose_chars(part) for part in present if part.tag in _PROSE_TAGS
        )
        has_duplicate_key = sum(part.key == best.key for part in present) > 1
        is_repeated = best.count > best.pages or (
            has_duplicate_key
            and (best.name or best.tag != "div" or len(best.parts) == 1)
        )
        if is_repeated or 2 * direct_prose_chars >= _mean_prose_chars(best):
            return [region]
    body_parts = _find_article_parts(best)
    preceding = list(takewhile(lambda part: part is not best, present))
    headline_indices = [i for i, part in enumerate(preceding) if _find_headlines(part)]
    if not headline_indices:
        return (
            [*preceding[-1:], best]
            if body_parts[0] is best and _is_title_of(preceding, best)
            else body_parts
        )
    if any(map(_find_headlines, body_parts)):
        return body_parts
    lead_parts = [
        part
        for part in preceding[headline_indices[-1] + 1 :]
        if part.tag in _PROSE_TAGS
    ]
    return [*_find_headlines(preceding[headline_indices[-1]]), *lead_parts, *body_parts]


def _is_duplicated_article(article: list[Part]) -> bool:
    """Return whether the pages are near-duplicates of one article, i.e. its headings and most of its text are static."""
    parts = [node for part in article for node in _iter_descendants(part)]
    heading_prose_chars = [
        _count_prose_chars(part) for part in parts if part.tag in HEADING_TAGS
    ]
    static_chars = sum(part.chars for part in parts if _is_static(part))
    return (
        bool(heading_prose_chars)
        and not any(heading_prose_chars)
        and static_chars > sum(map(_count_prose_chars, article))
    )


def _has_own_text(part: Part) -> bool:
    """Return whether a part has text on this page, excluding headings, boilerplate and nested articles."""
    children = (
        child
        for child in _get_present_members(part)
        if child.tag not in (*HEADING_TAGS, "article") and not _is_boilerplate(child)
    )
    return part.tag == TEXT or any(map(_has_own_text, children))


def _is_untitled_article(part: Part) -> bool:
    return part.tag == "article" and not any(
        node.tag in _TITLE_TAGS for node in _iter_descendants(part)
    )


def _find_titles_in_boilerplate(boilerplate: Part, parent: Part) -> list[Part]:
    """Return the headlines to keep from a boilerplate element.

    In an article's own header, fall back to the highest-level heading, even if it is a link.
    """
    if boilerplate.tag == "header" and parent.tag == "article":
        return (
            _find_headlines(boilerplate)
            or sorted(
                filter(_is_title, _iter_descendants(boilerplate)),
                key=lambda title: title.tag,
            )[:1]
        )
    return (
        _find_headlines(boilerplate)
        if boilerplate.tag == "header" or boilerplate.hint == SUSPECT
        else []
    )


def _trim_blocks(blocks: set[int], leading: set[int], trailing: set[int]) -> set[int]:
    """Strip ``leading`` blocks from the start and ``trailing`` blocks from the end, unless nothing would remain."""
    first = min(blocks - leading, default=0)
    last = max(blocks - trailing, default=-1)
    return {block for block in blocks if first <= block <= last} or blocks


def _select_content_blocks(article: list[Part], link_lines: set[int]) -> set[int]:
    """Return the article's text block indices, excluding boilerplate, menus, comments and text most pages repeat.

    A static heading, such as "Ingredients", is kept if the text below it is kept. A trailing heading is
    dropped if it regularly introduces excluded content, such as comments. Leading and trailing
    ``link_lines`` are also dropped, unless the markup delimits the article.
    """
    prose_chars = sum(map(_count_prose_chars, article))
    n_pages = max(part.pages for part in article)
    is_marked = any(part.tag == "article" and _has_own_text(part) for part in article)

    def is_excluded(part: Part) -> bool:
        is_comment = (
            _is_comment(part) and 2 * _count_prose_chars(part) < prose_chars
        ) or (is_marked and _is_untitled_article(part))
        return is_comment or _is_menu(part)

    content_blocks, static_blocks, title_blocks, orphan_headings, stack = (
        set(),
        set(),
        set(),
        set(),
        list(article),
    )
    while stack:
        part = stack.pop()
        (
            static_blocks
            if prose_chars and _is_static(part) and 2 * part.pages >= n_pages
            else content_blocks
        ).update(part.blocks)
        for member in _get_present_members(part):
            if part.tag in HEADING_TAGS:
                title_blocks.update(member.blocks)
            if _is_boilerplate(member):
                stack += _find_titles_in_boilerplate(member, part)
            elif not is_excluded(member):
                stack.append(member)
        for heading, next_part in pairwise(part.members):
            is_template_heading = (
                heading.tag in HEADING_TAGS
                and heading.count == heading.pages >= MIN_SUPPORTING_PAGES
            )
            if (
                is_template_heading
                and 2 * heading.pages >= n_pages
                and (_is_boilerplate(next_part) or is_excluded(next_part))
            ):
                orphan_headings.update(
                    block
                    for slot in _get_present_members(heading)
                    for block in slot.blocks
                )
    if static_blocks and _is_duplicated_article(article):
        return content_blocks | static_blocks
    menu_blocks = set() if is_marked else link_lines - title_blocks
    content_blocks = _trim_blocks(
        content_blocks, menu_blocks, menu_blocks | orphan_headings
    )
    return content_blocks | {
        title
        for title in static_blocks & title_blocks
        if title + 1 in content_blocks and title > min(content_blocks)
    }


def _iter_suspected_boilerplate(part: Part) -> Iterator[Part]:
    """Yield the outermost elements classified as boilerplate only by name or for being a form, skipping comments."""
    for member in _get_present_members(part):
        if not _is_boilerplate(member):
            yield from _iter_suspected_boilerplate(member)
        elif member.hint == SUSPECT and "comment" not in member.name.lower():
            yield member


def _find_misclassified_boilerplate(page: Part) -> Part | None:
    """Return the suspect element, if any, with a title and on average far more prose than the non-boilerplate parts."""

    def mean_text_chars(part: Part) -> float:
        return (
            sum(
                _count_prose_chars(slot)
                for slot in _iter_descendants(part)
                if slot.tag == TEXT
            )
            / part.pages
        )

    candidates = (
        part
        for part in _iter_suspected_boilerplate(page)
        if any(map(_is_title, _iter_descendants(part)))
    )
    best = max(candidates, key=mean_text_chars, default=None)
    return (
        best
        if best and mean_text_chars(best) > _DOMINANCE_RATIO * _mean_prose_chars(page)
        else None
    )


def _clear_boilerplate_hint(part: Part, target: Part) -> Part:
    if part is target:
        return part._replace(hint="")
    return part._replace(
        parts=tuple(_clear_boilerplate_hint(child, target) for child in part.parts)
    )


def _find_article_blocks(page: Part, link_lines: set[int]) -> set[int]:
    """Return the indices of the text blocks in the page's article.

    If almost no prose is found, a suspected boilerplate element may wrap the article, so retry with its hint cleared.
    """
    blocks = _select_content_blocks(article := _find_article_parts(page), link_lines)
    has_article = any(
        _count_prose_chars(part) and (len(blocks) > 1 or part.hint == CONTENT)
        for part in article
    )
    if has_article or not (misclassified := _find_misclassified_boilerplate(page)):
        return blocks
    return _find_article_blocks(
        _clear_boilerplate_hint(page, misclassified), link_lines
    )


def extract_page_text(html: str, wrapper: Part | None = None) -> str:
    """Extract a page's main text. Structure missing from ``wrapper`` is aligned into it, so any page is supported."""
    tokens = tokenize_html(html)
    texts = [token for token in tokens if isinstance(token, Text)]
    page = build_page_wrapper(tokens)
    link_lines = {
        block
        for block, (text, link_chars) in enumerate(texts)
        if link_chars > _LINK_LINE_DENSITY * len(text)
    }
    blocks = _find_article_blocks(
        page if wrapper is None else generalized(wrapper, page), link_lines
    )
    return "\n\n".join(texts[block].text for block in sorted(blocks))


def extract_host(url: str) -> Column:
    """Return the lowercase host of a URL, without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        sanitize_text(url), r"://(?:[^/?#@]*@)?([^/?#]*?)(?::[0-9]*)?(?:[/?#]|$)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _serialize_wrappers(
    wrappers: Iterable[tuple[str, int, Part]],
) -> Iterator[pa.RecordBatch]:
    for rows in batched(
        ((host, shape, packed(wrapper)) for host, shape, wrapper in wrappers),
        _SHAPES_PER_FLUSH,
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), ["host", "shape", "wrapper"])


def _aggregate_wrappers_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def aggregate_pages() -> Iterator[tuple[str, int, Part]]:
        cache = {}
        for host, html in _iter_rows(batches):
            page = build_page_wrapper(tokens := tokenize_html(html))
            page = (
                prune_wrapper(page, MAX_WRAPPER_PARTS)
                if len(tokens) > MAX_WRAPPER_PARTS
                else page
            )
            key = host, shape_of(page)
            cache[key] = generalized(cache.pop(key), page) if key in cache else page
            if len(cache) > _SHAPES_PER_FLUSH:
                yield *(lru_key := next(iter(cache))), cache.pop(lru_key)
        yield from ((*key, wrapper) for key, wrapper in cache.items())

    return _serialize_wrappers(aggregate_pages())


def _merge_wrapper_groups(
    n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sequentially merge the wrappers of each host and group, combining those with the same shape first."""

    def merge_groups() -> Iterator[tuple[str, int, Part]]:
        for key, rows in groupby(
            _iter_rows(batches), lambda row: (row[0], row[1] % n_groups)
        ):
            by_shape = (
                map(unpacked, (row[2] for row in shape_rows))
                for _, shape_rows in groupby(rows, lambda row: row[1])
            )
            shape_wrappers = (reduce(generalized, wrappers) for wrappers in by_shape)
            yield *key, reduce(
                lambda acc, wrapper: prune_wrapper(
                    generalized(acc, wrapper), MAX_WRAPPER_PARTS
                ),
                shape_wrappers,
            )

    return _serialize_wrappers(merge_groups())


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages. Use ``str(unpacked(wrapper))`` to view the expression."""
    host_pages = pages.select(
        extract_host(url_column).alias("host"), sanitize_text(html_column)
    ).where("host IS NOT NULL")
    wrappers = host_pages.toDF("host", "html").mapInArrow(
        _aggregate_wrappers_by_shape, _WRAPPER_SCHEMA
    )
    for n_groups in _MERGE_GROUP_COUNTS:
        group = F.col("shape") % n_groups
        sorted_wrappers = wrappers.repartition("host", group).sortWithinPartitions(
            "host", group, "shape"
        )
        wrappers = sorted_wrappers.mapInArrow(
            partial(_merge_wrapper_groups, n_groups), _WRAPPER_SCHEMA
        )
    return wrappers.drop("shape")


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    deserialize_wrapper = lru_cache(64)(lambda data: data and unpacked(data))
    for pages, wrappers in batches:
        texts = (
            extract_page_text(html.as_py(), deserialize_wrapper(wrapper.as_py()))
            for html, wrapper in zip(pages, wrappers)
        )
        yield pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``, each page's article as blocks separated by blank lines, and its length ``n_chars``.

    Pass ``wrappers`` to reuse the output of :func:`infer_wrappers`; otherwise they are inferred from ``pages``.
    A page whose host has no wrapper, or whose URL is null or has no host, uses only its own structure. Null
    or empty HTML yields empty text, pages are never truncated, and empty input yields an empty DataFrame.
    Duplicate rows are preserved, and duplicates of a page never cause its text to be treated as template text.

    Wrappers totalling at most ``BROADCAST_BYTES`` are broadcast to avoid shuffling the pages. Above
    that threshold, pages are joined to wrappers by host with a skew join that splits large hosts.
    """
    host_wrappers = (
        infer_wrappers(pages, url_column, html_column) if wrappers is None else wrappers
    )
    size_expr = "coalesce(sum(octet_length(host) + octet_length(wrapper)), 0)"
    materialized_wrappers, metrics = materialize_with_metrics(
        host_wrappers.select("host", "wrapper"), n_bytes=size_expr
    )
    keyed_pages = pages.select(
        extract_host(url_column).alias("host"), F.struct("*").alias("row")
    )
    if metrics["n_bytes"] <= BROADCAST_BYTES:
        joined = keyed_pages.join(F.broadcast(materialized_wrappers), "host", "left")
    else:
        joined = skew_join(keyed_pages, materialized_wrappers, ["host"], "left")
    text = F.arrow_udf(_extract_text_batches, "string")(
        sanitize_text(joined["row"][html_column]), "wrapper"
    )
    extracted = with_struct_fields(joined, F.struct(text.alias("text")))
    row = (
        extracted["row"]
        .withField("text", extracted["text"])
        .withField("n_chars", F.length(extracted["text"]).cast("long"))
    )
    return extracted.select(row.alias("row")).select("row.*")
