"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from coinassay.llm.expressions import (
    extract_span_texts,
    let,
    build_struct,
    prefix_scan,
    span,
)

_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}


def _build_regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A message consists of consecutive turns with the same role, joined by ``separator`` and wrapped in that
    role's ``markers``. Unlisted roles use ``other_markers``, with the role name as the first part of the message.

    A control string inside a text is escaped by inserting a backslash after its first character, even if
    there are already backslashes there. Escaping is reversible and leaves all other text unchanged.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other_markers: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    separator: str = "[SEP]"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a first one found only first"
            )
        has_prefix_conflict = any(
            a != b and a.startswith(b) for a in self.controls for b in self.controls
        )
        if (
            has_prefix_conflict
            or len({*self.openers, self.separator, self.begin} - {*self.closers})
            < len(self.openers) + 2
        ):
            raise ValueError(
                "No control string may begin with another, and only closing ones may be equal"
            )

    @property
    def openers(self) -> list[str]:
        return [opener for opener, _ in (*self.markers.values(), self.other_markers)]

    @property
    def closers(self) -> list[str]:
        return [closer for _, closer in (*self.markers.values(), self.other_markers)]

    @property
    def controls(self) -> list[str]:
        return [self.begin, self.separator, *self.openers, *self.closers]

    def _control_start(self) -> str:
        """Return a regex matching the first character of a control string, escaped or not."""
        suffixes = {
            control[0]: [other[1:] for other in self.controls if other[0] == control[0]]
            for control in self.controls
        }
        return "|".join(
            rf"{re.escape(first)}(?=\\*+{_build_regex_alternation(rest)})"
            for first, rest in suffixes.items()
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._control_start()})\\", "$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    """Group sorted turns into messages, each with a ``role`` and the ``texts`` of its consecutive turns."""
    boundaries = transform(
        turns,
        lambda turn, i: when(~turn["role"].eqNullSafe(get(turns, i - 1)["role"]), i),
    )

    def build_message(start: Column, next_start: Column) -> Column:
        indices = sequence(start, coalesce(next_start, size(turns)) - 1)
        return build_struct(
            role=turns[start]["role"],
            texts=transform(indices, lambda i: turns[i]["text"]),
        )

    return let(
        array_compact(boundaries),
        lambda starts: transform(
            starts, lambda start, i: build_message(start, get(starts, i + 1))
        ),
    )


def _render_message_segments(message: Column, template: ChatTemplate) -> Column:
    """Render a message as an array of ``text`` segments, each with a ``loss`` flag."""

    def get_marker(index: int, default: Column) -> Column:
        return coalesce(
            *[
                when(role == name, pair[index])
                for name, pair in template.markers.items()
            ],
            default,
        )

    def render_turn(text: Column, index: Column) -> Column:
        prefix = build_struct(
            text=when(index == 0, opener).otherwise(template.separator), loss=lit(False)
        )
        return array(
            prefix,
            build_struct(
                text=template.escape(text), loss=role == template.trained_role
            ),
        )

    role = message["role"]
    opener = get_marker(
        0,
        concat(
            lit(template.other_markers[0]),
            template.escape(role),
            lit(template.separator),
        ),
    )
    closer = build_struct(
        text=get_marker(1, lit(template.other_markers[1])), loss=lit(False)
    )
    return concat(flatten(transform(message["texts"], render_turn)), array(closer))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per ``conv_id`` with ``n_messages``, the ``formatted`` text and the ``loss_spans`` to train on.

    The spans cover each text of the trained role once and exclude markers. Turns are ordered by ``turn``
    (nulls last), then by role and text. A null text or role is treated as empty, duplicate rows are kept, and
    rows with a null ``conv_id`` form one conversation. Other columns are ignored. Each conversation is
    collected into a single value, so it must fit in a task's memory.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("unnumbered"), "turn", role, text))
    )
    messages = turns.groupBy("conv_id").agg(
        let(sorted_turns, _merge_adjacent_turns).alias("messages")
    )

    def build_loss_span(segment: Column, end: Column) -> Column:
        end = end + len(template.begin)
        return when(segment["loss"], span(end - length(segment["text"]), end))

    end_offsets = prefix_scan(transform("pieces.text", length))
    return messages.withColumn(
        "pieces",
        flatten(
            transform(
                "messages", lambda message: _render_message_segments(message, template)
            )
        ),
    ).select(
        "conv_id",
        size("messages").alias("n_messages"),
        concat(lit(template.begin), array_join("pieces.text", "")).alias("formatted"),
        array_compact(zip_with("pieces", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs, splitting merged turns."""
    openers = _build_regex_alternation(template.openers)
    closers = _build_regex_alternation(template.closers)

    def build_turns(opener: Column, parts: Column) -> Column:
        role_matches = [
            when(opener == pair[0], name) for name, pair in template.markers.items()
        ]
        role = coalesce(*role_matches, template.unescape(parts[0]))
        texts = F.filter(
            parts, lambda _, i: (i > 0) | (opener != template.other_markers[0])
        )
        return transform(
            texts, lambda text: build_struct(role=role, text=template.unescape(text))
        )

    def parse_message(opener: Column, body: Column) -> Column:
        return let(
            split(body, re.escape(template.separator)),
            lambda parts: build_turns(opener, parts),
        )

    pattern = lit(f"(?s)({openers})(.*?){closers}")
    return flatten(
        zip_with(
            *[regexp_extract_all(formatted, pattern, group) for group in (1, 2)],
            parse_message,
        )
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return transform(extract_span_texts(formatted, loss_spans), template.unescape)
