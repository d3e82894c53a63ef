"""Format conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example: all preceding turns are the context, and the loss mask
covers only its text. Turns after the last reply produce a trailing example without a mask, so the
last example always contains the full conversation.

Turns are collected in chunks by turn number rather than per conversation. An example that spans
several chunks is emitted as several rows, its parts, which are read in order. With turns numbered
from 0, all but very long conversations have one part. Turns with equal or null numbers share a
chunk. The output size is quadratic in conversation length, which is inherent to the method.

Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are kept as repeated
turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
conversation. Other columns are ignored, and empty input produces empty output.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    isnull,
    last,
    lead,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

REPLY_ROLE = "assistant"

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_examples": pa.int64(),
    }
)
# Rows shuffled during an audit: either a parsed part or a conversation's completed audit.
_PARSED_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "example_no": pa.int64(),
        "part_no": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "target": pa.string(),
        "chars": pa.int64(),
        "audit": pa.struct(_AUDIT_SCHEMA),
    }
)
_ROWS_PER_BATCH = 500


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `divider`, text, `closing`.

    These markers and the `reserved` strings are the control tokens. Inside a role or text, a
    control token is escaped by inserting a backslash after its first character, in addition to any
    already there. Escaping is reversible and leaves all other text unchanged.
    """

    opening: str = "<|turn|>"
    divider: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        start_chars = {token[:1] for token in self.controls} | {"\\"}
        for token in self.controls:
            if (
                len(token) < 2
                or token[0] == "\\"
                or not start_chars.isdisjoint(token[1:])
            ):
                raise ValueError(
                    f"{token!r} could overlap a control string or an escape."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"({self._heads('*+')})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._heads('++')})\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        opening, divider, closing = map(lit, (self.opening, self.divider, self.closing))
        return concat(opening, self.escape(role), divider, self.escape(text), closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of `(role, text)` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.divider, 1), self.opening, -1
            )
            text = substring_index(turn, self.divider, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.filter(
            split(formatted, re.escape(self.closing)), lambda turn: turn != ""
        )
        return transform(turns, parse_turn)

    def _heads(self, quantifier: str) -> str:
        """Build a regex for a control token's first character, before `quantifier` backslashes."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\{quantifier}{re.escape(token[1:])})"
            for token in self.controls
        )


def expand_replies(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Expand `(conv_id, turn, role, text)` rows into training examples, one row per part.

    Returns `conv_id`, zero-based `example_no` and `part_no`, the conversation's `n_examples` and
    the `n_parts` of its last example, the formatted `text`, and the loss mask as the half-open
    range `[loss_start, loss_end)` in code points of that text. The mask is null in all but the last
    part of an example, and in a trailing example.
    """
    chunks = _chunk_turns(turns, template, turns_per_part)
    header_length = len(template.opening + REPLY_ROLE + template.divider)
    end_positions = "IF(closes, array_append(replies, size(rendered)), replies)"
    loss_end = when(expr("at < size(replies)"), length("text") - len(template.closing))
    final_parts = (
        chunks.selectExpr("*", f"posexplode({end_positions}) AS (at, n_turns)")
        .withColumn("text", expr("array_join(slice(rendered, 1, n_turns), '')"))
        .withColumn("turn_start", expr("length(text) - length(rendered[n_turns - 1])"))
        .select(
            "conv_id",
            expr("earlier_replies + at AS example_no"),
            *("part_no", "n_examples", "n_parts", "text"),
            when(expr("at < size(replies)"), col("turn_start") + header_length).alias(
                "loss_start"
            ),
            loss_end.alias("loss_end"),
        )
    )
    context_chunks = chunks.where("NOT is_last").withColumn(
        "text", array_join("rendered", "")
    )
    context_parts = context_chunks.selectExpr(
        "conv_id",
        "explode(sequence(earlier_replies + size(replies), n_examples - 1)) AS example_no",
        *("part_no", "n_examples", "n_parts", "text"),
    )
    return final_parts.unionByName(context_parts, allowMissingColumns=True)


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by a part's loss mask, or null if it has no mask."""
    return template.unescape(
        expr("substring(text, loss_start + 1, loss_end - loss_start)")
    )


def audit_examples(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum formatted examples for comparison with their source conversations.

    Returns per `conv_id`: `n_turns` and `turns_sha256` (of role, line feed, text, line feed per
    turn) from its last example; `loss_chars` and `loss_sha256` of all trainable text in order; and
    the `formatted_chars` of its `n_examples`.

    Parts may arrive in any order. If they keep the order of `expand_replies`, single-part
    conversations are hashed before the shuffle. Hashing is sequential, so each remaining
    conversation streams through one task, without its repeated context or being held in memory.
    """
    turns = when(expr("example_no = n_examples - 1"), template.parse(col("text")))
    parsed_parts = parts.select(
        *(
            col("conv_id").cast("bigint"),
            "example_no",
            "part_no",
            "n_examples",
            "n_parts",
        ),
        coalesce(turns, array()).alias("turns"),
        coalesce(trainable_text(template), lit("")).alias("target"),
        length("text").alias("chars"),
    )
    partitioned = _map_rows(
        parsed_parts, _pre_aggregate_parts, _PARSED_PART_SCHEMA
    ).repartition("conv_id")
    sorted_parts = partitioned.sortWithinPartitions("conv_id", "example_no", "part_no")
    return _map_rows(sorted_parts, _finalize_audits, _AUDIT_SCHEMA)


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _pre_aggregate_parts(parts: Iterable[dict]) -> Iterator[dict]:
    """Combine a conversation's consecutive parts map-side, emitting its audit if complete."""
    groups = groupby(parts, itemgetter("conv_id", "n_examples", "n_parts"))
    for (conv_id, n_examples, n_parts), group in groups:
        if n_parts == 1:
            group = list(group)
            if [part["example_no"] for part in group] == list(range(n_examples)):
                yield {"conv_id": conv_id, "audit": _audit_conversation(conv_id, group)}
                continue
        context = {
            "conv_id": conv_id,
            "example_no": 0,
            "turns": [],
            "target": "",
            "chars": 0,
        }
        for part in group:
            if part["turns"] or part["target"]:
                yield part
            else:
                context["chars"] += part["chars"]
        yield context


def _finalize_audits(readings: Iterable[dict]) -> Iterator[dict]:
    for conv_id, group in groupby(readings, itemgetter("conv_id")):
        first = next(group)
        yield first["audit"] or _audit_conversation(conv_id, chain([first], group))


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = last_example_no = 0
    for part in parts:
        turns_hash.update(
            "".join(
                "{role}\n{text}\n".format(**turn) for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["target"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["target"])
        formatted_chars += part["chars"]
        last_example_no = max(last_example_no, part["example_no"])
    digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return dict(
        zip(
            _AUDIT_SCHEMA.names,
            (conv_id, *digests, formatted_chars, last_example_no + 1),
        )
    )


def _chunk_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Return each chunk's `rendered` turns, one-based `replies` indices and position metadata.

    The per-conversation window handles only three summary values per chunk.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    chunk_id = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    entry = struct(isnull("turn").alias("unnumbered"), "turn", role, text)
    keyed_turns = turns.select(
        struct("conv_id").alias("chat"), chunk_id.alias("stretch"), entry.alias("entry")
    )
    is_reply = col("entry.role") == REPLY_ROLE
    chunk_stats = keyed_turns.groupBy("chat", "stretch").agg(
        count_if(is_reply).alias("n_replies"),
        max_by(~is_reply, col("entry").dropFields("text")).alias("ends_open"),
    )
    running_window = Window.partitionBy("chat").orderBy("stretch")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_last = lead("stretch").over(running_window).isNull()
    n_trailing_examples = last("ends_open").over(full_window).cast("int")
    chunk_positions = chunk_stats.select(
        "chat",
        "stretch",
        (row_number().over(running_window) - 1).alias("part_no"),
        (F.sum("n_replies").over(running_window) - col("n_replies")).alias(
            "earlier_replies"
        ),
        (F.sum("n_replies").over(full_window) + n_trailing_examples).alias(
            "n_examples"
        ),
        count("*").over(full_window).alias("n_parts"),
        is_last.alias("is_last"),
        (is_last & col("ends_open")).alias("closes"),
    )
    chunks = keyed_turns.groupBy("chat", "stretch").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    reply_indices = transform(
        "entries", lambda turn, i: when(turn.role == REPLY_ROLE, i + 1)
    )
    return chunks.join(chunk_positions, ["chat", "stretch"]).select(
        "chat.conv_id",
        *chunk_positions.columns[2:],
        transform("entries", lambda turn: template.render(turn.role, turn.text)).alias(
            "rendered"
        ),
        array_compact(reply_indices).alias("replies"),
    )
