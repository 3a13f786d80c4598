"""Build training text from a chat service's event log.

The log is partitioned by conversation and sorted by sequence number. Streamed deltas, edits, regenerations and
deletions are replayed to get the final messages, which are rendered with a chat template and a loss mask.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmetrics.llm.arrays import rows_to_batches, each_row

EVENT_TYPES = {
    "conv_id": "long",
    "turn": "long",
    "message_id": "long",
    "seq": "long",
    "kind": "string",
    "attempt": "long",
    "role": "string",
    "text": "string",
}

_SEGMENTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "stretch": pa.int64(),
        "segment": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

# Opening and closing markers for each standard role.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class Template:
    """The control strings around turns. Any other role is spelt out between the three ``named_markers``.

    Inside a text, a backslash follows the first character of every control string and of every backslash.
    So no text can fake a turn, and every text can be recovered.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    named_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")
    trained_role: str = "assistant"
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        controls = self._controls()
        if any(
            len(control) < 2
            or "\\" in control
            or sum(control in other for other in controls) > 1
            for control in controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other that contains it"
            )

    def _controls(self) -> list[str]:
        return [
            *(marker for pair in self.markers.values() for marker in pair),
            *self.named_markers,
        ]

    def _any_control(self) -> str:
        return "|".join(map(re.escape, self._controls()))

    def escape(self, text: str) -> str:
        """The text without any control string."""
        return re.sub(rf"(?s)(?=\\|{self._any_control()})(.)", r"\1\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` turns, returning the text and its loss spans as code point offsets."""
        parts, loss_spans, offset = [], [], 0
        for role, content in turns:
            role_prefix, role_suffix, closing = self.named_markers
            opening, closing = self.markers.get(role) or (
                role_prefix + self.escape(role) + role_suffix,
                closing,
            )
            parts.append(opening + self.escape(content) + closing)
            end = offset + len(parts[-1])
            if role == self.trained_role:
                loss_spans.append(
                    (
                        offset + len(opening),
                        end if self.train_on_closing else end - len(closing),
                    )
                )
            offset = end
        return "".join(parts), loss_spans

    def parse(self, text: str) -> Iterator[tuple[str, str]]:
        """Parse the output of ``render`` back into ``(role, content)`` turns."""
        role_by_marker = {opening: role for role, (opening, _) in self.markers.items()}
        parts = re.split(f"({self._any_control()})", text)
        for preceding_text, marker, content in zip(
            parts[:-1:2], parts[1::2], parts[2::2], strict=True
        ):
            if marker in role_by_marker:
                yield role_by_marker[marker], self.unescape(content)
            elif marker == self.named_markers[1]:
                yield self.unescape(preceding_text), self.unescape(content)


def _apply_message_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Replay one message's events and return its final role and text, or ``None`` if no message remains."""
    role = ""
    current_attempt = 0
    parts = None
    is_deleted = False
    previous_event = None
    for event in events:
        seq, kind, attempt, event_role, text = event
        if seq is not None and event == previous_event:
            continue
        previous_event = event
        if kind == "delete":
            parts, is_deleted = None, True
        elif kind in ("message", "edit", "regenerate"):
            role = event_role or role
            parts = [text or ""]
            is_deleted = False
            current_attempt = (
                current_attempt + (kind != "message") if attempt is None else attempt
            )
        elif kind == "delta" and not is_deleted and attempt in (None, current_attempt):
            role, parts = event_role or role, parts or []
            parts.append(text or "")
    return None if parts is None else (role, "".join(parts))


def _chunk_turns(
    turns: Iterable[tuple[str, str]], target_chars: int
) -> Iterator[list[tuple[str, str]]]:
    chunk, chunk_chars = [], 0
    for role, text in turns:
        chunk.append((role, text))
        chunk_chars += len(role) + len(text) + 1
        if chunk_chars >= target_chars:
            yield chunk
            chunk, chunk_chars = [], 0
    if chunk:
        yield chunk


def _format_segments(
    batches: Iterator[pa.RecordBatch], template: Template, segment_chars: int
) -> Iterator[pa.RecordBatch]:
    def iter_segments() -> Iterator[tuple]:
        for (conv_id, stretch), events in groupby(each_row(batches), itemgetter(0, 1)):
            messages = (
                _apply_message_events(event[4:] for event in group)
                for _, group in groupby(events, itemgetter(2, 3))
            )
            for segment_index, turns in enumerate(
                _chunk_turns(filter(None, messages), segment_chars)
            ):
                yield conv_id, stretch, segment_index, len(turns), *template.render(
                    turns
                )

    return rows_to_batches(iter_segments(), _SEGMENTS)


def format_conversations(
    events_df: DataFrame,
    template: Template,
    turns_per_stretch: int = 128,
    segment_chars: int = 2**22,
) -> DataFrame:
    """Replay an event log with the ``EVENT_TYPES`` schema and render its messages in ``turn``, ``message_id`` order.

    Each message's events are applied in ``seq`` order, according to their ``kind``:

    - ``message`` sets the text; ``edit`` and ``regenerate`` set the text and start a new attempt;
    - ``delta`` appends text, unless its ``attempt`` differs from the current one, as with late-arriving chunks;
    - ``delete`` removes the message until its text is set again. Unknown or null kinds have no effect.

    Returns ``conv_id``, ``stretch``, ``segment``, ``n_turns``, ``text`` and ``loss_spans``. A typical conversation
    produces one row. Very long ones are partitioned across tasks by turn range (``stretch``) and split into
    segments at turn boundaries; concatenate them in ``stretch``, ``segment`` order to get the full text.

    Nulls sort last in ordering columns, null ids form one conversation, and a null role or text is treated as empty.
    Exact duplicate events with a non-null ``seq`` are applied once; other ties are broken by the remaining column
    values. Conversations with no remaining messages and empty logs produce no rows. Other columns are ignored.
    """
    conv_id_col, *sort_cols = EVENT_TYPES
    typed_df = events_df.select(
        *(col(name).cast(data_type) for name, data_type in EVENT_TYPES.items())
    )
    bucketed_df = typed_df.select(
        conv_id_col, expr(f"turn DIV {turns_per_stretch}").alias("stretch"), *sort_cols
    )
    sorted_df = bucketed_df.repartition(conv_id_col, "stretch").sortWithinPartitions(
        *map(asc_nulls_last, bucketed_df.columns)
    )
    format_partition = partial(
        _format_segments, template=template, segment_chars=segment_chars
    )
    return sorted_df.mapInArrow(format_partition, from_arrow_schema(_SEGMENTS))


def _hash_conversations(
    batches: Iterator[pa.RecordBatch], template: Template
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple]:
        for conv_id, segments in groupby(each_row(batches, 16), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, text, spans in segments:
                for role, content in template.parse(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                formatted_chars = formatted_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return rows_to_batches(iter_digests(), _DIGESTS)


def audit(segments_df: DataFrame, template: Template) -> DataFrame:
    """Parse rendered conversations and return counts and SHA-256 digests of each one's turns and loss span text.

    Partial digests cannot be merged, so all segments of a conversation are streamed through a single task.
    """
    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("stretch"), "segment"
    )
    hash_partition = partial(_hash_conversations, template=template)
    return sorted_df.select("conv_id", "text", "loss_spans").mapInArrow(
        hash_partition, from_arrow_schema(_DIGESTS)
    )
