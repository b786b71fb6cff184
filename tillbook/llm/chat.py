"""Normalise chat records with different layouts to one training format by schema fingerprinting.

A record's nested field paths are hashed into a fingerprint, which selects one of the declarative
:data:`LAYOUTS`. The layout extracts canonical (role, text) turns, which a :class:`ChatTemplate`
renders with a loss mask over the assistant's responses. Records are formatted independently, so
no shuffle is required.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StringType

from tillbook.functions.columns import quoted
from tillbook.llm.batches import map_arrow_slices

TURNS_PER_RECORD = 4096

Turn = tuple[str, str]


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for extracting turns. Paths use dot notation, and ``[]`` expands a list.

    Each item at ``each`` is a turn. Without ``each``, the record itself is one turn, provided it
    has a value at a ``text`` path. Values at the ``text`` paths are joined with blank lines. The
    role is ``role`` if set, otherwise the value at ``role_from``, mapped through ``aliases``.
    """

    text: Sequence[str]
    role: str = ""
    each: str = ""
    role_from: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: object) -> Iterator[Turn]:
        """Yield the turns that this spec extracts from a record."""
        for item in _get_path_values(record, self.each):
            texts = [
                _as_text(value)
                for path in self.text
                for value in _get_path_scalars(item, path)
            ]
            if texts or self.each:
                role = self.role or "".join(
                    map(_as_text, _get_path_scalars(item, self.role_from))
                )
                yield self.aliases.get(role, role), "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class RecordLayout:
    """A record format: the required field paths that identify it and its ordered turn specs."""

    name: str
    requires: Sequence[str]
    turns: Sequence[TurnSpec]


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> RecordLayout:
    turn_specs = [
        _SYSTEM_TURN_SPEC,
        TurnSpec(prompt_paths, "user"),
        TurnSpec([response_path], "assistant"),
    ]
    return RecordLayout(name, [prompt_paths[0], response_path], turn_specs)


def _message_list_layout(
    name: str, list_path: str, role_path: str, text_paths: Sequence[str], **aliases: str
) -> RecordLayout:
    turn_specs = [
        _SYSTEM_TURN_SPEC,
        TurnSpec(text_paths, each=list_path, role_from=role_path, aliases=aliases),
    ]
    return RecordLayout(name, [f"{list_path}.{role_path}"], turn_specs)


_SYSTEM_TURN_SPEC = TurnSpec(["system", "system_prompt"], "system")
# Field and role names used by common instruction and chat datasets.
LAYOUTS = (
    _message_list_layout("turns", "turns[]", "role", ["text"]),
    _message_list_layout(
        "messages",
        "messages[]",
        "role",
        ["content", "content[].text"],
        developer="system",
    ),
    _message_list_layout(
        "speakers", "conversations[]", "from", ["value"], human="user", gpt="assistant"
    ),
    _message_list_layout(
        "contents", "contents[]", "role", ["parts[].text"], model="assistant"
    ),
    _prompt_response_layout("instruction_output", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _prompt_response_layout("prompt_response", ["prompt"], "response"),
    _prompt_response_layout("question_answer", ["question", "context"], "answer"),
)


class ChatTemplate:
    """Delimits turns with control tokens, and escapes those tokens in text to prevent injection.

    ``markers`` maps each known role to its opening and closing tokens. Any other role name is
    written between the first two ``fallback_markers``. A control token in text is escaped with a
    backslash after its first character, or one more if it already has backslashes there. All other
    text is unchanged.
    """

    def __init__(
        self,
        bos_token: str = "<s>",
        markers: Mapping[str, tuple[str, str]] | None = None,
        fallback_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]"),
        loss_role: str = "assistant",
    ):
        self._begin = bos_token
        self._other = fallback_markers
        self._learnt_role = loss_role
        self._markers = markers or {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
        self._role_by_opening = {
            opening: role for role, (opening, _) in self._markers.items()
        }
        control_tokens = {
            bos_token,
            *fallback_markers,
            *(marker for pair in self._markers.values() for marker in pair),
        }
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in control_tokens
        ):
            raise ValueError(
                "A control string must be one pair of brackets around a plain name."
            )
        if len({*self._role_by_opening, fallback_markers[0]}) <= len(self._markers):
            raise ValueError("Every role needs an opening string of its own.")

        def compile_escape_pattern(escape_regex: str) -> re.Pattern:
            patterns = (
                rf"{re.escape(c[0])}{escape_regex}(?=\\*{re.escape(c[1:])})"
                for c in control_tokens
            )
            return re.compile("|".join(patterns))

        self._control = re.compile(f"({'|'.join(map(re.escape, control_tokens))})")
        self._to_escape = compile_escape_pattern("")
        self._escaped = compile_escape_pattern(r"\\")

    def escape(self, text: str) -> str:
        """Escape the control tokens in ``text``; :meth:`unescape` restores the original."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Remove the escaping added by :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans, as code point offsets."""
        segments = [self._begin]
        spans = []
        offset = len(self._begin)
        for role, text in turns:
            role_start, text_start, turn_end = self._other
            opening, closing = self._markers.get(role) or (
                role_start + self.escape(role) + text_start,
                turn_end,
            )
            segments.append(opening + self.escape(text) + closing)
            if role == self._learnt_role:
                spans.append(
                    (offset + len(opening), offset + len(segments[-1]) - len(closing))
                )
            offset += len(segments[-1])
        return "".join(segments), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse rendered text back into turns."""
        parts = self._control.split(formatted.removeprefix(self._begin))
        segments = zip(parts[1::2], parts[2::2])
        turns = []
        for opening, text in segments:
            role = self._role_by_opening.get(opening)
            if role is None:
                role = self.unescape(text)
                text = next(segments)[1]
            turns.append((role, self.unescape(text)))
            next(segments)
        return turns


def format_chats(
    records_df: DataFrame,
    record_col: str = "record",
    template: ChatTemplate | None = None,
    layouts: Sequence[RecordLayout] = LAYOUTS,
) -> DataFrame:
    """Replace a JSON string or struct column with ``formatted`` text and its ``loss_spans``.

    Also adds the schema ``fingerprint`` and the name of the first matching ``layout``. Null,
    invalid JSON and unmatched records get a null layout and text; count them by fingerprint to
    find missing layouts. A null role or text in a list of turns becomes an empty string, and text
    is never truncated. Duplicate rows are preserved, and other columns are kept unless an output
    has the same name.
    """
    template = template or ChatTemplate()
    if not isinstance(records_df.schema[record_col].dataType, StringType):
        records_df = records_df.withColumn(record_col, to_json(quoted(record_col)))
    layout_cache: dict[int, RecordLayout | None] = {}

    def format_record(json_text: str | None) -> tuple:
        try:
            record = json.loads(json_text or "")
            paths = set(_iter_paths(record))
        except (ValueError, RecursionError):
            return None, None, None, None
        fingerprint = xxhash.xxh3_64_intdigest(json.dumps(sorted(paths))) >> 1
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (x for x in layouts if paths.issuperset(x.requires)), None
            )
        if not (layout := layout_cache[fingerprint]):
            return fingerprint, None, None, None
        turns = [turn for spec in layout.turns for turn in spec.read(record)]
        formatted, spans = template.render(turns)
        # JSON can contain lone surrogates, which cannot be encoded as UTF-8.
        return fingerprint, layout.name, formatted.encode(errors="replace"), spans

    def format_batch(json_texts: pa.Array) -> list[tuple]:
        return list(zip(*map(format_record, json_texts.to_pylist())))

    output_ddl = "fingerprint long, layout string, formatted string"
    spans_ddl = "loss_spans array<struct<start int, end int>>"
    return map_arrow_slices(
        records_df, [record_col], format_batch, f"{output_ddl}, {spans_ddl}"
    )


def parse_formatted_chats(
    chats_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Replace ``formatted`` and ``loss_spans`` with ``turns`` and the unescaped ``loss_text``."""
    template = template or ChatTemplate()

    def parse_chat(formatted: str | None, spans: list[dict] | None) -> tuple:
        if formatted is None:
            return None, None
        loss_texts = (
            template.unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        return template.parse(formatted), "".join(loss_texts)

    def parse_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
        return list(zip(*map(parse_chat, texts.to_pylist(), spans.to_pylist())))

    output_ddl = "turns array<struct<role string, text string>>, loss_text string"
    return map_arrow_slices(
        chats_df, ["formatted", "loss_spans"], parse_batch, output_ddl
    )


def records_from_rows(
    turns_df: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, record)`` rows.

    An unbounded conversation would not fit in one task, so it is split into parts of
    ``turns_per_record`` turn numbers each. Turns are sorted by number (nulls last), then by role
    and text. Duplicate rows become duplicate turns, and rows with a null id form one conversation.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role, text = (
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")
    )
    turns = sort_array(collect_list(struct(turn_number.alias("turn"), role, text)))
    grouped = turns_df.groupBy(
        "conv_id", floor(turn_number / turns_per_record).alias("part")
    )
    return grouped.agg(struct(turns.alias("turns")).alias("record"))


def _iter_paths(value: object, path: str = "") -> Iterator[str]:
    yield path
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for item in value:
            yield from _iter_paths(item, f"{path}[]")


def _get_path_values(record: object, path: str) -> list:
    values = [record]
    for segment in re.findall(r"\[\]|[^.\[\]]+", path):
        if segment == "[]":
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return [value for value in values if value is not None]


def _get_path_scalars(record: object, path: str) -> list:
    return [
        value
        for value in _get_path_values(record, path)
        if not isinstance(value, (list, dict))
    ]


def _as_text(value: object) -> str:
    return value if isinstance(value, str) else json.dumps(value)
