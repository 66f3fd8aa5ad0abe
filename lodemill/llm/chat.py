"""Format conversations into training windows within a token budget, with a loss mask selecting assistant tokens."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodemill.llm.pieces import PieceModel
from lodemill.plans.lookup import Lookup
from lodemill.plans.numbering import number_rows

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_TEXT_COLUMNS = (
    "conversation_turns bigint, first_turn bigint, context_turns int, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)
_TOKEN_COLUMNS = "input_ids array<int>, loss_mask array<boolean>, over_budget boolean"
_DIGEST = (
    "digest struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, "
    "formatted_chars: bigint, n_windows: bigint>"
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens that start a window and delimit each turn.

    A role not in ``markers`` is rendered as ``other[0]``, its name, ``other[1]``, the text and ``other[2]``. Text is
    escaped by inserting a backslash after the first character of every control token and before every backslash.
    """

    start: str = "<s>"
    markers: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            SYSTEM: ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
            USER: ("[INST]", "[/INST]"),
            ASSISTANT: ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        controls = self.controls
        if len(set(controls)) < len(controls) or not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", c) for c in controls
        ):
            raise ValueError(
                "control strings must differ, and have brackets at their two ends and nowhere else"
            )

    @property
    def controls(self) -> list[str]:
        """All control tokens."""
        return [
            self.start,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    def escape(self, text: str) -> str:
        """Escape control tokens and backslashes in ``text``."""
        return re.sub(
            self._any_control,
            lambda match: f"{match[0][0]}\\{match[0][1:]}",
            text.replace("\\", "\\\\"),
        )

    def unescape(self, text: str) -> str:
        """Restore text escaped by :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped body and suffix of one turn."""
        prefix, suffix = self.markers.get(role) or (
            self.other[0] + self.escape(role) + self.other[1],
            self.other[2],
        )
        return prefix, self.escape(text), suffix

    def parse(self, window: str) -> list[tuple[str, str]]:
        """Parse a rendered window into ``(role, text)`` turns."""
        roles = {prefix: role for role, (prefix, _) in self.markers.items()}
        turns = []
        for control, text in batched(re.split(f"({self._any_control})", window)[1:], 2):
            if control == self.other[0]:
                roles[self.other[1]] = self.unescape(text)
            elif control in roles:
                turns.append((roles[control], self.unescape(text)))
        return turns

    @property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, self.controls))


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: ``tokens`` in total, and ``history_turns`` and ``history_tokens`` for repeated history.

    A new window also starts after every ``segment_turns`` turns, which bounds how much of a conversation a task needs.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "history_turns must be at least zero and less than segment_turns"
            )


def format_conversations(
    turns: DataFrame,
    model: PieceModel,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Split conversations given as ``(conv_id, turn, role, text)`` into training windows, one per output row.

    Every turn is new in exactly one window. A window begins with ``context_turns`` repeated turns: the system turn, if
    the conversation starts with one, and recent history. ``first_turn`` is the zero-based index of its first new turn.
    Only new assistant turns are targets: ``loss_spans`` gives the code point offsets of their bodies in ``text``, and
    ``loss_mask`` marks their body and suffix tokens in ``input_ids``. Turns are never split or truncated, so a turn
    that does not fit on its own gets a window flagged ``over_budget``.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as an empty string. Rows with a null ``conv_id`` form one conversation.
    """
    model = replace(model, pieces={})

    def format_partition(segments: Iterator[dict]) -> Iterator[dict]:
        processor = model.plain_processor()
        piece_ids = {text: processor.piece_to_id(text) for text in template.controls}
        control_ids = {
            text: (
                [piece_id] if processor.is_control(piece_id) else processor.encode(text)
            )
            for text, piece_id in piece_ids.items()
        }
        for segment in segments:
            yield from _build_windows(
                segment,
                lambda text: control_ids.get(text) or processor.encode(text),
                budget,
                template,
            )

    return _map_rows(
        _segment_conversations(turns, budget),
        format_partition,
        f"{_TEXT_COLUMNS}, {_TOKEN_COLUMNS}",
    )


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute each conversation's digest from its windows, to verify that no turn was lost, duplicated or altered.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Conversations whose windows are contiguous in a
    partition and fit in one batch are hashed map-side. Only the remaining windows are shuffled, then hashed
    incrementally.
    """

    def digest_before_shuffle(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            for batch in batched(group, _ROWS_PER_BATCH):
                digest = _compute_digest(
                    sorted(batch, key=itemgetter("first_turn")), template
                )
                is_complete = digest["n_turns"] == batch[0]["conversation_turns"]
                yield from (
                    [{"conv_id": conv_id, "digest": digest}] if is_complete else batch
                )

    def digest_after_shuffle(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "digest")):
            yield {
                "conv_id": conv_id,
                "digest": digest or _compute_digest(group, template),
            }

    texts = windows.select("conv_id", *StructType.fromDDL(_TEXT_COLUMNS).names)
    partial_results = _map_rows(
        texts, digest_before_shuffle, f"{_TEXT_COLUMNS}, {_DIGEST}"
    )
    ordered = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_rows(ordered, digest_after_shuffle, _DIGEST).select(
        "conv_id", "digest.*"
    )


def choose_spans(
    sizes: Sequence[int],
    is_assistant: Sequence[bool],
    start: int,
    available_tokens: int,
    budget: WindowBudget,
) -> Iterator[tuple[int, int, int]]:
    """Yield the (history start, first new turn, end) indices of each window, given the turns' ``sizes`` in tokens.

    New turns begin at ``start``, and each window has ``available_tokens`` for them and for history. History is trimmed
    to fit the first new turn. A full window ends after its last assistant turn, keeping prompts with their responses.
    """
    offsets = [0, *accumulate(sizes)]
    while start < len(sizes):
        history_budget = max(
            min(budget.history_tokens, available_tokens - sizes[start]), 0
        )
        history_start = bisect_left(
            offsets,
            offsets[start] - history_budget,
            max(start - budget.history_turns, 0),
            start,
        )
        end = max(
            bisect_right(offsets, offsets[history_start] + available_tokens) - 1,
            start + 1,
        )
        if end < len(sizes):
            end = next(
                (
                    index + 1
                    for index in reversed(range(start, end))
                    if is_assistant[index]
                ),
                end,
            )
        yield history_start, start, end
        start = end


def _compute_digest(windows: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for window in windows:
        text = window["text"]
        turns = template.parse(text)[window["context_turns"] :]
        targets = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(targets.encode())
        counts.update(
            n_turns=len(turns),
            loss_chars=len(targets),
            formatted_chars=len(text),
            n_windows=1,
        )
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _segment_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Split conversations into bounded ``(conv_id, first_turn, turns, head)`` segments, with history prepended.

    Most conversations fit in one segment. Turns of longer ones are numbered by a distributed sort and then assigned to
    segments. Only those segments have a ``head``, with the conversation's ``turns`` count and its ``opening`` turn.
    """
    message_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    entry = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", *message_cols)
    turns = turns.select(
        F.struct("conv_id").alias("conversation"), entry.alias("entry")
    )
    turn_counts = turns.groupBy("conversation").count()
    segment_size = budget.segment_turns
    long_conversations = Lookup.build(
        turn_counts.where(F.col("count") > segment_size).drop("count"), "conversation"
    )
    segmented = long_conversations.join(turns, "left_anti").withColumn(
        "segment", F.lit(0).cast("bigint")
    )
    head = F.struct(F.count("*").alias("turns"), F.min("entry").alias("opening")).alias(
        "head"
    )
    if long_conversations.size_bytes:
        numbered = number_rows(
            long_conversations.join(turns, "left_semi"),
            ["conversation", "entry"],
            "number",
        )
        first_row_number = F.min("number").alias("origin")
        head_lookup = Lookup.build(
            numbered.groupBy("conversation").agg(first_row_number, head), "conversation"
        )
        turn_index = F.col("number") - F.col("origin")
        # Copy the last turns of each segment into the next segment as history.
        overlap_end = F.least(
            turn_index + budget.history_turns, F.col("head.turns") - 1
        )
        segment_id = F.explode(
            F.sequence(
                F.floor(turn_index / segment_size), F.floor(overlap_end / segment_size)
            )
        ).alias("segment")
        segment_head = F.when(turn_index % segment_size == 0, F.col("head")).alias(
            "head"
        )
        segmented = segmented.unionByName(
            head_lookup.join(numbered).select(*turns.columns, segment_id, segment_head),
            True,
        )
    else:
        segmented = segmented.withColumn(
            "head", F.lit(None).cast(turns.agg(head).schema["head"].dataType)
        )
    return (
        segmented.groupBy("conversation", "segment")
        .agg(
            F.sort_array(F.collect_list("entry")).alias("turns"),
            F.get(F.collect_list("head"), 0).alias("head"),
        )
        .select(
            "conversation.conv_id",
            (F.col("segment") * segment_size).alias("first_turn"),
            "turns",
            "head",
        )
    )


def _build_windows(
    segment: dict,
    encode: Callable[[str], list[int]],
    budget: WindowBudget,
    template: ChatTemplate,
) -> Iterator[dict]:
    """Yield the training windows for one segment."""

    def tokenize_turn(turn: dict) -> dict:
        parts = template.render(turn["role"], turn["text"])
        ids = [encode(part) for part in parts]
        return {
            "parts": parts,
            "ids": ids,
            "size": sum(map(len, ids)),
            "is_answer": turn["role"] == ASSISTANT,
        }

    turns = [tokenize_turn(turn) for turn in segment["turns"]]
    first_turn = segment["first_turn"]
    start = budget.history_turns if first_turn else 0
    head, system_turns = (
        segment["head"] or {"turns": len(turns), "opening": segment["turns"][0]},
        [],
    )
    if head["opening"]["role"] == SYSTEM:
        system_turns = [tokenize_turn(head["opening"]) if first_turn else turns.pop(0)]
    start_ids = encode(template.start)
    available_tokens = (
        budget.tokens - len(start_ids) - sum(turn["size"] for turn in system_turns)
    )
    sizes, is_assistant = (
        [turn[name] for turn in turns] for name in ("size", "is_answer")
    )
    spans = list(choose_spans(sizes, is_assistant, start, available_tokens, budget))
    for history_start, start, end in spans or [(0, 0, 0)]:
        window_turns = system_turns + turns[history_start:end]
        context_turns = len(system_turns) + start - history_start if first_turn else 0
        text = template.start
        input_ids = [*start_ids]
        loss_mask = [False] * len(start_ids)
        loss_spans = []
        for index, turn in enumerate(window_turns):
            is_target = turn["is_answer"] and index >= context_turns
            prefix, body, suffix = turn["parts"]
            if is_target:
                loss_spans.append(
                    (len(text) + len(prefix), len(text) + len(prefix) + len(body))
                )
            text += prefix + body + suffix
            input_ids += [token for part in turn["ids"] for token in part]
            loss_mask += [False] * len(turn["ids"][0]) + [is_target] * (
                turn["size"] - len(turn["ids"][0])
            )
        yield {
            "conv_id": segment["conv_id"],
            "conversation_turns": head["turns"],
            "first_turn": first_turn,
            "context_turns": context_turns,
            "text": text,
            "loss_spans": loss_spans,
            "input_ids": input_ids,
            "loss_mask": loss_mask,
            "over_budget": len(input_ids) > budget.tokens,
        }
        first_turn += len(window_turns) - context_turns


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``. The output schema is ``conv_id`` plus ``columns_ddl``."""
    schema = StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        )
        for rows in batched(
            transform(row for chunk in chunks for row in chunk.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)
