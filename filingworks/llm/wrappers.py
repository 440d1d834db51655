"""Wrapper induction for the pages of one site, based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a union-free regular expression. A page's token stream is its initial wrapper, and aligning
two wrappers produces one that matches both. A text mismatch becomes a slot. On a tag mismatch, parts
with different repeat counts become a repeated group, and other parts missing from one side become optional.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from difflib import SequenceMatcher
from heapq import heappop, heappush
from itertools import chain
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from filingworks.llm.html_tokens import Close, Open, Text

TEXT, GROUP = "#text", "#group"

# Text counts as template once this many distinct pages have it at the same position and no page differs there.
MIN_SUPPORTING_PAGES = 3
# This many siblings with the same key are treated as a repetition, even within a single page.
_REPEAT_THRESHOLD = 8
# These tags carry little meaning on their own, so their keys also include the tokens up to their first text.
_GENERIC_TAGS = frozenset("article center div section table td tr".split())


class Part(NamedTuple):
    """A wrapper node: a text, an element with child ``parts``, or a repeated group of parts.

    Only parts with the same ``key`` are aligned. The part occurred ``count`` times across ``pages`` pages and
    directly holds ``chars`` characters, ``link_chars`` of them in links. For constant text, ``literal`` is its
    hash and ``witnesses`` holds the hashes of a few supporting pages. ``blocks`` holds the indices of the current
    page's text blocks at this position, or None if that page lacks the part.
    """

    tag: str
    name: str = ""
    hint: str = ""
    key: int = 0
    optional: bool = False
    pages: int = 1
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    witnesses: tuple[int, ...] = ()
    parts: tuple = ()
    blocks: tuple[int, ...] | None = ()

    @property
    def members(self) -> list["Part"]:
        """The child parts, with groups flattened."""
        return _flatten_groups(self.parts)

    def __str__(self) -> str:
        pattern = "".join(map(str, self.parts))
        if self.tag == TEXT:
            pattern = "SLOT" if self.literal is None else "TEXT"
        elif self.tag == GROUP:
            pattern = f"({pattern})+"
        elif self.tag:
            pattern = (
                f"<{self.tag}{'.' * bool(self.name)}{self.name}>{pattern}</{self.tag}>"
            )
        return f"({pattern})?" if self.optional else pattern


def _part_keys(parts: Iterable[Part]) -> list[int]:
    return [part.key for part in parts]


def _flatten_groups(parts: Iterable[Part]) -> list[Part]:
    return [
        member
        for part in parts
        for member in (part.parts if part.tag == GROUP else [part])
    ]


def build_page_wrapper(tokens: list[Open | Close | Text]) -> Part:
    """Build the wrapper for one page. Pages are identified by a hash of their text, so duplicates count once."""
    page_hash = xxh3_64_intdigest(
        "\n".join(token.text for token in tokens if isinstance(token, Text))
    )
    stack, n_texts = [(Open("", "", ""), [])], 0
    for token in (*tokens, Close("")):
        if isinstance(token, Open):
            stack.append((token, []))
            continue
        if isinstance(token, Text):
            char_counts = {"chars": len(token.text), "link_chars": token.link_chars}
            part = Part(
                TEXT,
                **char_counts,
                literal=xxh3_64_intdigest(token.text),
                witnesses=(page_hash,),
                blocks=(n_texts,),
            )
            n_texts += 1
        else:
            open_tag, parts = stack.pop()
            first_child_key = (
                parts[0].key if parts and open_tag.tag in _GENERIC_TAGS else 0
            )
            if len(parts) >= _REPEAT_THRESHOLD:
                counts = Counter(_part_keys(parts))
                parts = _collapse_repeats(
                    parts, {key for key in counts if counts[key] >= _REPEAT_THRESHOLD}
                )
            part = Part(
                *open_tag,
                key=xxh3_64_intdigest(" ".join(open_tag), first_child_key),
                parts=tuple(parts),
            )
        if stack:
            stack[-1][1].append(part)
    return part


def generalized(*parts: Part, same_pages: bool = False) -> Part:
    """Merge parts that share a key into one that matches them all. Set ``same_pages`` for repetitions within a group."""
    if len(parts) == 1:
        return parts[0]
    first, field_values = parts[0], Part(*zip(*parts))
    if first.tag == GROUP:
        children = _merge_repetitions(field_values.parts, same_pages)
    else:
        children = (
            _generalize_sequences(field_values.parts, same_pages)
            if any(field_values.parts)
            else ()
        )
    is_literal = first.literal is not None and len(set(field_values.literal)) == 1
    current_page_blocks = [
        blocks for blocks in field_values.blocks if blocks is not None
    ]
    return Part(
        first.tag,
        first.name,
        first.hint,
        first.key,
        optional=any(field_values.optional),
        pages=max(field_values.pages) if same_pages else sum(field_values.pages),
        count=sum(field_values.count),
        chars=sum(field_values.chars),
        link_chars=sum(field_values.link_chars),
        literal=first.literal if is_literal else None,
        witnesses=(
            tuple(sorted(set(chain(*field_values.witnesses)))[:MIN_SUPPORTING_PAGES])
            if is_literal
            else ()
        ),
        parts=children,
        blocks=tuple(chain(*current_page_blocks)) if current_page_blocks else None,
    )


def _generalize_sequences(
    sequences: Sequence[tuple[Part, ...]], same_pages: bool
) -> tuple[Part, ...]:
    """Merge sequences into one that matches them all: element-wise if their keys agree, otherwise by alignment."""
    keys = _part_keys(sequences[0])
    if all(_part_keys(parts) == keys for parts in sequences[1:]):
        return tuple(
            [
                generalized(*matching, same_pages=same_pages)
                for matching in zip(*sequences)
            ]
        )
    mid = len(sequences) // 2
    return _align_sequences(
        _generalize_sequences(sequences[:mid], same_pages),
        _generalize_sequences(sequences[mid:], same_pages),
        same_pages,
    )


def _merge_repetitions(
    repetitions: Sequence[tuple[Part, ...]], same_pages: bool
) -> tuple[Part, ...]:
    """Build a group body with one part per key, optional unless all repetitions contain it and agree on the order."""
    by_key = {}
    for part in (part for parts in repetitions for part in parts):
        by_key.setdefault(part.key, []).append(part)
    positions = {key: index for index, key in enumerate(by_key)}
    in_order = all(
        positions[prev.key] < positions[curr.key]
        for parts in repetitions
        for prev, curr in zip(parts, parts[1:])
    )
    body = (
        (generalized(*matching, same_pages=same_pages), len(matching))
        for matching in by_key.values()
    )
    return tuple(
        part if in_order and count == len(repetitions) else part._replace(optional=True)
        for part, count in body
    )


def _run_to_group(run: list[Part]) -> Part:
    repetitions = [{}]
    for part in run:
        if part.tag == GROUP:
            repetitions += [{member.key: member for member in part.parts}, {}]
        elif part.key in repetitions[-1]:
            repetitions.append({part.key: part})
        else:
            repetitions[-1][part.key] = part
    body = _merge_repetitions(
        [tuple(parts.values()) for parts in repetitions if parts], same_pages=True
    )
    pages = max(part.pages for part in run)
    optional = all(part.optional for part in run)
    return Part(GROUP, key=1, optional=optional, pages=pages, parts=body)


def _collapse_repeats(
    parts: Iterable[Part], repeated_keys: set[int]
) -> tuple[Part, ...]:
    """Collapse each run of groups and ``repeated_keys`` into one group, including optional parts inside the run."""
    collapsed, run, trailing_optional = [], [], []
    for part in (*parts, None):
        if part and (part.tag == GROUP or part.key in repeated_keys):
            run += [*trailing_optional, part]
            trailing_optional = []
        elif part and run and part.optional:
            trailing_optional.append(part)
        else:
            collapsed += (
                [_run_to_group(run), *trailing_optional, part] if run else [part]
            )
            run, trailing_optional = [], []
    return tuple(collapsed[:-1])


def _align_sequences(
    left: tuple[Part, ...], right: tuple[Part, ...], same_pages: bool
) -> tuple[Part, ...]:
    """Align and merge two sequences. A mismatch becomes a repetition if possible, otherwise an optional part."""
    left_counts = Counter(_part_keys(left))
    right_counts = Counter(_part_keys(right))
    repeated_keys = {
        key
        for key, max_count in (left_counts | right_counts).items()
        if max_count > 1 and left_counts[key] != right_counts[key]
    }
    repeated_keys.update(
        _part_keys(
            _flatten_groups(part for part in (*left, *right) if part.tag == GROUP)
        )
    )
    left, right, merged = (
        _collapse_repeats(left, repeated_keys),
        _collapse_repeats(right, repeated_keys),
        [],
    )
    if _part_keys(left) == _part_keys(right):
        return _generalize_sequences([left, right], same_pages)
    for opcode, left_start, left_stop, right_start, right_stop in SequenceMatcher(
        None, _part_keys(left), _part_keys(right)
    ).get_opcodes():
        spans = left[left_start:left_stop], right[right_start:right_stop]
        if opcode == "equal":
            merged += _generalize_sequences(spans, same_pages)
        else:
            merged += (part._replace(optional=True) for part in chain(*spans))
    return _collapse_repeats(merged, repeated_keys)


def prune_wrapper(wrapper: Part, max_parts: int) -> Part:
    """Prune the wrapper to the ``max_parts`` parts that occur on the most pages."""
    kept_paths, heap = set(), [(0, (), wrapper)]
    while heap and len(kept_paths) < max_parts:
        _, path, part = heappop(heap)
        kept_paths.add(path)
        for index, child in enumerate(part.parts):
            heappush(heap, (-child.pages, (*path, index), child))

    def prune_subtree(part: Part, path: tuple[int, ...]) -> Part:
        children = ((child, (*path, index)) for index, child in enumerate(part.parts))
        return part._replace(
            parts=tuple(
                prune_subtree(*pair) for pair in children if pair[1] in kept_paths
            )
        )

    return prune_subtree(wrapper, ()) if heap else wrapper


def shape_of(wrapper: Part) -> int:
    """Hash a wrapper's structure. Wrappers with the same structure generalize to the same result in any order."""
    return xxh3_64_intdigest(f"{wrapper.key}{list(map(shape_of, wrapper.parts))}") >> 1


def packed(wrapper: Part) -> bytes:
    """Serialize a wrapper to compressed JSON for storage in a table, omitting the page-specific ``blocks``."""

    def to_list(part: Part) -> list:
        return [*part[:-2], list(map(to_list, part.parts))]

    return zlib.compress(json.dumps(to_list(wrapper)).encode())


def unpacked(data: bytes) -> Part:
    """Deserialize a wrapper written by :func:`packed`."""

    def from_list(fields: list) -> Part:
        return Part(
            *fields[:-2],
            tuple(fields[-2]),
            tuple(map(from_list, fields[-1])),
            blocks=None,
        )

    return from_list(json.loads(zlib.decompress(data)))
