r"""Format conversations for fine-tuning, with one example per assistant turn.

An example contains all turns up to and including a reply, and the loss covers only that reply's text::

    ### User: Hello</turn>
    ### Assistant: Hi!</turn>

Turn text is escaped by doubling backslashes and inserting one into each ``##`` and ``</turn>``, so it
cannot be parsed as a turn delimiter. Unescaping removes the backslash before each escaped character.
Roles other than system, user and assistant are written in brackets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.scratch import keep
from feedgauge.operators.joins import lookup_join

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}


def expand_conversations(turns: DataFrame, *, turns_per_part: int = 4096) -> DataFrame:
    """Expand rows of ``conv_id, turn, role, text`` into training examples.

    The output columns are ``conv_id``, ``example`` (the ``part`` and ``place`` of its last turn), ``part``,
    ``text``, ``trainable``, ``loss_start, loss_end`` (the loss mask, as zero-based code point offsets into
    ``text``) and ``split``. Trailing turns with no reply produce a non-trainable example with an empty
    mask, so no turn is lost.

    An example is a single row with part 0, unless its conversation has turn numbers of ``turns_per_part``
    or more. In that case it is ``split`` into one row per range of ``turns_per_part`` turn numbers, to be
    read in ``part`` order, so no task holds the whole conversation in memory.

    A null text or role is treated as an empty string. Turns are ordered by number (nulls first), then by
    role and text; duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored, and empty input produces no examples.
    """
    # Wrap the id in a struct to get a null-safe join key.
    conversation_key = F.struct("conv_id").alias("conversation")
    keyed_turns = turns.select(
        "conv_id",
        conversation_key,
        F.greatest(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    split_keys = keep(keyed_turns.filter("part > 0").select("conversation").distinct())
    split_count = split_keys.count()
    unsplit_parts = _render_parts(
        lookup_join(keyed_turns, split_keys, ["conversation"], split_count, "left_anti")
    )
    split_parts = _render_parts(
        lookup_join(keyed_turns, split_keys, ["conversation"], split_count, "left_semi")
    )

    example_ends = split_parts.select(
        conversation_key,
        F.col("part").alias("last"),
        F.col("targets.example").alias("examples"),
    )
    prefix_parts = (
        split_parts.select(conversation_key, "conv_id", "part", "rendered")
        .join(example_ends, "conversation")
        .filter("part < last")
        .repartition("conversation", "part", "last")
        .select(
            "conv_id",
            F.explode("examples"),
            "part",
            "rendered",
            F.lit(False),
            F.lit(0),
            F.lit(0),
        )
    )
    split_examples = (
        _build_final_parts(split_parts)
        .union(prefix_parts)
        .withColumn("split", F.lit(True))
    )
    return (
        _build_final_parts(unsplit_parts)
        .withColumn("split", F.lit(False))
        .union(split_examples)
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``role, text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        role_label = F.substr(header, F.lit(len(TURN_START) + 1))
        known_roles = [
            F.when(role_label == label, role) for role, label in ROLE_LABELS.items()
        ]
        role = F.coalesce(
            *known_roles,
            unescape(F.substr(role_label, F.lit(2), F.length(role_label) - 2)),
        )
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + len(ROLE_END) + 1)).alias(
                "text"
            ),
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_loss_text(examples: DataFrame) -> Column:
    """Return the unescaped text covered by the loss mask of each row in ``examples``."""
    start = examples["loss_start"]
    end = examples["loss_end"]
    return unescape(F.substr(examples["text"], start + 1, end - start))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted ``examples`` into counts and checksums for verification, one row per conversation.

    - ``n_turns`` and ``turns_sha256`` cover each turn, serialized as role, newline, text, newline.
    - ``loss_chars`` and ``loss_sha256`` cover all text within the loss masks, in order.
    - ``formatted_chars`` is the total length of all examples, and ``n_examples`` counts the trainable ones.

    A single-part conversation is hashed by the task that formatted it. A split conversation is hashed
    incrementally, in part order.
    """
    unsplit_audit = _parse_parts(examples.filter(~F.col("split"))).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
    split_parts = (
        _parse_parts(examples.filter("split"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_audit.union(
        split_parts.mapInArrow(_digest_parts, unsplit_audit.schema.toNullable())
    )


def escape(text: Column) -> Column:
    """Escape backslashes and chat template delimiters in ``text``."""
    for token, escaped in (("\\", "\\\\"), ("##", "#\\#"), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(token), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _parse_parts(examples: DataFrame) -> DataFrame:
    """Return the serialized ``turns`` and ``loss`` text as bytes, plus counts, for each ``conv_id, part``."""
    trainable_reply = F.when(
        F.col("trainable"),
        F.struct("example", extract_loss_text(examples).alias("text")),
    )
    parts = examples.groupBy("conv_id", "part").agg(
        parse_turns(F.max_by("text", "example")).alias("turns"),
        F.sort_array(F.collect_list(trainable_reply))["text"].alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(serialized_turns, "").cast("binary").alias("turns"),
        F.length(F.array_join("replies", "")).cast("long").alias("loss_chars"),
        F.array_join("replies", "").cast("binary").alias("loss"),
        "formatted_chars",
        F.size("replies").cast("long").alias("n_examples"),
    )


def _render_parts(turns: DataFrame) -> DataFrame:
    """Return the ``rendered`` turns of each ``conv_id, part`` and the ``targets`` marking where its examples end."""
    role, end = F.col("role"), F.col("end")
    custom_label = F.concat(
        F.lit("["), F.replace(escape(role), F.lit(ROLE_END), F.lit(":\\ ")), F.lit("]")
    )
    role_label = F.coalesce(
        *[F.when(role == name, label) for name, label in ROLE_LABELS.items()],
        custom_label,
    )
    header = F.concat(F.lit(TURN_START), role_label, F.lit(ROLE_END))

    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    rendered_turn = F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    indexed_turns = turns.withColumns(
        {
            "place": F.row_number().over(turn_window) - 1,
            "end": F.sum(F.length(rendered_turn))
            .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
            "is_last": F.lead("role").over(turn_window).isNull(),
        }
    )
    is_reply = role == "assistant"
    target = F.struct(
        F.struct("part", "place").alias("example"),
        end,
        is_reply.alias("trainable"),
        F.when(is_reply, end - F.length(rendered_turn) + F.length(header))
        .otherwise(0)
        .alias("loss_start"),
        F.when(is_reply, end - len(TURN_END)).otherwise(0).alias("loss_end"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", rendered_turn.alias("text")))
    )
    return indexed_turns.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns["text"], "").alias("rendered"),
        F.collect_list(F.when(is_reply | F.col("is_last"), target)).alias("targets"),
    )


def _build_final_parts(parts: DataFrame) -> DataFrame:
    """Build the last row of each example: its final rendered part, truncated after the target turn."""
    # Spark prunes an empty branch through explode, but not through inline.
    targets = parts.withColumn("target", F.explode("targets")).select(
        "conv_id", "part", "rendered", "target.*"
    )
    text = F.left("rendered", "end").alias("text")
    return targets.select(
        "conv_id", "example", "part", text, "trainable", "loss_start", "loss_end"
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally compute each conversation's counts and two SHA-256 digests from its sorted parts."""

    def digest_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
        totals = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_examples"), 0
        )
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name])
        return {
            "conv_id": conv_id,
            **totals,
            **{
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            },
        }

    first_batch = next(batches, None)
    if first_batch is not None:
        str_type, int_type = pa.string(), pa.int64()
        field_types = dict(
            n_turns=int_type,
            turns_sha256=str_type,
            loss_chars=int_type,
            loss_sha256=str_type,
            formatted_chars=int_type,
        )
        schema = pa.schema(
            [
                first_batch.schema.field("conv_id"),
                *field_types.items(),
                ("n_examples", int_type),
            ]
        )
        parts = (
            part
            for source in ([first_batch], batches)
            for batch in source
            for part in batch.to_pylist()
        )
        conversations = (
            digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(conversations, 4096)):
            yield pa.RecordBatch.from_pylist(rows, schema)
