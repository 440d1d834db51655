"""Format conversations for training, preventing message content from injecting extra turns.

Content is escaped only when necessary. Each turn is rendered unescaped and parsed back; if the
round trip changes it, the escape level is raised until the parsed turn matches the original.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.llm.batches import sanitize_text, with_struct_fields
from filingworks.operators.keyed import skew_join
from filingworks.operators.ordered import OrderedGroups
from filingworks.scratch import materialize

Turn = tuple[str, str]

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RENDERED_TYPE = pa.struct(
    {"formatted": pa.string(), "loss_spans": _SPANS_TYPE, "n_escaped_turns": pa.int32()}
)
_PARSED_TYPE = pa.struct({"turns": _TURNS_TYPE, "loss_text": pa.string()})


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format with the grammar ``conversation = (opening role separator text closing trailer)*``.

    Within a role or text, ``escape`` makes the next character literal if it is ``escape`` itself or the first
    or last character of a marker. Neither field may contain an unescaped ``opening`` or ``closing``, and a role
    may not contain an unescaped ``separator``. Training loss is computed on the texts of ``loss_roles``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trailer: str = "\n"
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if (
            not all(self._markers)
            or len(self.escape) != 1
            or self.escape in "".join(self._markers)
        ):
            raise ValueError(
                "markers must not be empty, and the escape must be one character that none of them has"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @cached_property
    def _escaped(self) -> re.Pattern:
        boundary_chars = (marker[pos] for marker in self._markers for pos in (0, -1))
        return re.compile(
            f"{re.escape(self.escape)}({_regex_alternation([self.escape, *boundary_chars])})"
        )

    @cached_property
    def _scanners(self) -> dict[str, re.Pattern]:
        """Map each field terminator to a regex matching the escape sequences and markers within that field."""
        marker_patterns = {
            terminator: _regex_alternation([terminator, self.opening, self.closing])
            for terminator in (self.separator, self.closing)
        }
        return {
            terminator: re.compile(f"{self._escaped.pattern}|{markers}")
            for terminator, markers in marker_patterns.items()
        }

    def unescape(self, content: str) -> str:
        """Return the original content of a rendered role or text."""
        return self._escaped.sub(r"\1", content)

    def parse(self, formatted: str) -> list[Turn] | None:
        """Parse a formatted conversation into (role, text) turns in one pass. Return None if it is malformed."""
        turns, pos = [], 0
        while formatted.startswith(self.opening, pos):
            role, pos = self._field(formatted, pos + len(self.opening), self.separator)
            text, pos = self._field(formatted, pos, self.closing)
            if (
                role is None
                or text is None
                or not formatted.startswith(self.trailer, pos)
            ):
                return None
            turns.append((role, text))
            pos += len(self.trailer)
        return turns if pos == len(formatted) else None

    def _field(
        self, formatted: str, start: int, terminator: str
    ) -> tuple[str | None, int]:
        """Return the content before the next marker (None unless it is ``terminator``) and the position to resume at."""
        marker = next(
            (
                match
                for match in self._scanners[terminator].finditer(formatted, start)
                if not match[1]
            ),
            None,
        )
        if marker is None or marker[0] != terminator:
            return None, len(formatted)
        return self.unescape(formatted[start : marker.start()]), marker.end()

    def _written(self, content: str, terminator: str, level: int) -> str:
        """Escape ``content``. Level 1 escapes embedded markers; level 2 also prevents markers spanning the field's end."""
        if level:
            markers = terminator, self.opening, self.closing
            lookarounds = [f"(?={re.escape(self.escape)})"]
            lookarounds += (
                f"(?<={re.escape(marker[:-1])})(?={re.escape(marker[-1])})"
                for marker in markers
            )
            lookarounds += (
                f"(?={re.escape(marker[0])})" for marker in markers if level > 1
            )
            return re.sub("|".join(lookarounds), lambda _: self.escape, content)
        return content

    def _faithful(self, role: str, text: str) -> tuple[str, str]:
        """Return the role and text at the lowest escape levels that round-trip through the parser."""
        for text_level, role_level in product(range(3), repeat=2):
            escaped = self._written(role, self.separator, role_level), self._written(
                text, self.closing, text_level
            )
            if self.parse(self._framed(*escaped)) == [(role, text)]:
                return escaped
        raise ValueError(f"{self} cannot express a turn of the role {role!r}")

    def _framed(self, role: str, text: str) -> str:
        return f"{self.opening}{role}{self.separator}{text}{self.closing}{self.trailer}"

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]], int]:
        """Return the formatted text, its loss mask spans, and the number of turns that needed escaping."""
        rendered_turns = []
        spans = []
        pos = 0
        n_escaped = 0
        for turn in turns:
            role, text = escaped = self._faithful(*turn)
            if turn[0] in self.loss_roles:
                start = pos + len(self.opening + role + self.separator)
                spans.append((start, start + len(text)))
            rendered_turns.append(self._framed(role, text))
            pos = pos + len(rendered_turns[-1])
            n_escaped = n_escaped + (escaped != turn)
        if self.parse(formatted := "".join(rendered_turns)) != turns:
            raise ValueError(f"{self} reads turns differently together than alone")
        return formatted, spans, n_escaped


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part``, the total size of preceding turns DIV ``part_chars``. Only long conversations are sorted."""
    size_expr = "bigint(length(role)) + length(text) + 16"
    totals_df = turns.groupBy("conv_id").agg(
        *aliased_columns(total=f"sum({size_expr})")
    )
    long_ids_df = materialize(
        totals_df.where(f"total > {part_chars:d}").select("conv_id")
    )
    if long_ids_df.isEmpty():
        return with_sql_columns(turns, part="0L")
    numbered_df = materialize(
        with_sql_columns(
            skew_join(turns, long_ids_df, ["conv_id"]),
            row_no="monotonically_increasing_id()",
        )
    )
    cumulative_df = (
        OrderedGroups.of(numbered_df, ["conv_id"], [*_TURN_SORT_COLUMNS, "row_no"])
        .running_sum(so_far=size_expr)
        .rows
    )
    split_df = with_sql_columns(
        cumulative_df, part=f"(so_far - ({size_expr})) DIV {part_chars:d}"
    ).drop("row_no", "so_far")
    return with_sql_columns(
        skew_join(turns, long_ids_df, ["conv_id"], "left_anti"), part="0L"
    ).unionByName(split_df)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 20
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    The output has ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text, its ``loss_spans`` (``start`` and
    exclusive ``end`` in code points) and ``n_escaped_turns``. A conversation longer than roughly
    ``part_chars`` characters is split at turn boundaries into several rows, whose texts concatenate to
    the full conversation in ``part`` order; otherwise ``part`` is 0.

    Turns are ordered by ``turn`` (nulls last), then by role and text, and duplicate rows are kept. A null
    role or text is treated as empty. Rows with a null ``conv_id`` belong to no conversation and are dropped.
    A single turn is never split, however long. Empty input returns an empty DataFrame.
    """
    cleaned_df = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.isnull("turn"),
        F.coalesce("turn", F.lit(0)),
        sanitize_text("role"),
        sanitize_text("text"),
    )
    grouped_df = (
        _assign_parts(cleaned_df.toDF("conv_id", *_TURN_SORT_COLUMNS), part_chars)
        .groupBy("conv_id", "part")
        .agg(
            *aliased_columns(
                n_turns="count(*)",
                turns=f"sort_array(collect_list(struct({', '.join(_TURN_SORT_COLUMNS)})))",
            )
        )
    )

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                parts = (
                    [(row["role"], row["text"]) for row in part.as_py()]
                    for part in batch[start : start + 64]
                )
                yield pa.array(map(template.render, parts), _RENDERED_TYPE)

    rendered_col = F.arrow_udf(render_batches, from_arrow_type(_RENDERED_TYPE))("turns")
    return with_struct_fields(grouped_df, rendered_col).drop("turns")


def _parse_conversation(
    template: ChatTemplate, formatted: str | None, spans: list[dict] | None
) -> tuple[list[Turn] | None, str]:
    formatted = formatted or ""
    loss_texts = (
        template.unescape(formatted[span["start"] : span["end"]])
        for span in spans or ()
    )
    return template.parse(formatted), "".join(loss_texts)


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns``, parsed from the ``formatted`` column, and ``loss_text``, the unescaped text in ``loss_spans``.

    ``turns`` is null for malformed text and empty for null text.
    """

    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                _parse_conversation(template, text.as_py(), row_spans.as_py())
                for text, row_spans in zip(texts, spans)
            ),
            _PARSED_TYPE,
        )

    return with_struct_fields(
        formatted_df,
        F.arrow_udf(parse_batch, from_arrow_type(_PARSED_TYPE))(
            "formatted", "loss_spans"
        ),
    )
