"""Format conversations whose messages are lists of typed parts: text, images, audio and documents.

Each turn is rendered as `<|im_start|>role\\n...<|im_end|>\\n`. A visitor flattens its parts in order, one per line:
text is escaped, and each attachment is replaced by a placeholder such as `<|image|>`, with its URI and expanded token
count recorded separately. Formatting uses native Spark expressions. Python runs on the executors only to audit
conversations that span multiple rows.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.llm.tasks import limit_arrow_batches
from lendgauge.operators.ranking import with_positions
from lendgauge.operators.skew import salted_join
from lendgauge.sources.scratch import materialize, materialize_with_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# `type` determines which of the other fields apply.
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_SPAN_LIST_TYPE = "array<struct<start: bigint, length: bigint>>"
# Maps each audit digest column to the text column it hashes.
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "spoken", "loss_sha256": "learned"}


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for loss masking, segment size and attachment token counts.

    Attributes:
        learned_roles: the roles whose text contributes to the training loss.
        turns_per_row: the maximum turns per segment. Longer conversations are split so they need not fit in one task.
        patch_pixels, max_image_tokens: an image uses one token per square patch, capped at the maximum.
        audio_tokens_per_second, tokens_per_page: the token rates for audio and documents.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    turns_per_row: int = 512
    patch_pixels: int = 28
    max_image_tokens: int = 1024
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256


DEFAULT_TEMPLATE = ChatTemplate()


class PartVisitor(ABC):
    """Builds a Spark expression for a content part, with one visitor method per part type."""

    def visit(self, part: Column) -> Column:
        """Build an expression that dispatches on the part's `type`."""
        return (
            F.when(part["type"] == "text", self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.other(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part, which has `text`."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part, which has `uri`, `width` and `height`."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part, which has `uri` and `seconds`."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part, which has `uri` and `pages`."""

    @abstractmethod
    def other(self, part: Column) -> Column:
        """Visit a part whose type is null or unknown."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Renders a part as a struct of `kind`, formatted `content`, `uri` and `tokens`."""

    template: ChatTemplate

    def text(self, part: Column) -> Column:
        """Escape text and estimate its tokens as words plus punctuation; the exact count depends on the vocabulary."""
        text = F.coalesce(part["text"], F.lit(""))
        n_tokens = F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S"))
        return self._piece("text", escape(text), F.lit(None), n_tokens)

    def image(self, part: Column) -> Column:
        """Render an image placeholder. An image of unknown size counts as `max_image_tokens`."""
        n_cols, n_rows = (
            F.ceil(part[dim] / self.template.patch_pixels)
            for dim in ("width", "height")
        )
        return self._attachment(
            "image",
            part,
            F.least(n_cols * n_rows, F.lit(self.template.max_image_tokens)),
        )

    def audio(self, part: Column) -> Column:
        """Render an audio placeholder. A missing or out-of-range duration counts as one token."""
        n_tokens = F.ceil(part["seconds"] * self.template.audio_tokens_per_second)
        return self._attachment("audio", part, n_tokens.try_cast("int"))

    def document(self, part: Column) -> Column:
        """Render a document placeholder. A missing page count defaults to one."""
        n_pages = F.coalesce(part["pages"], F.lit(1)).cast("bigint")
        return self._attachment(
            "document", part, n_pages * self.template.tokens_per_page
        )

    def other(self, part: Column) -> Column:
        """Render a generic one-token placeholder, preserving the part's position and URI."""
        return self._attachment("attachment", part, F.lit(1))

    def _attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        return self._piece(
            kind, F.lit(f"<|{kind}|>"), part["uri"], F.greatest(n_tokens, F.lit(1))
        )

    @staticmethod
    def _piece(kind: str, content: Column, uri: Column, n_tokens: Column) -> Column:
        return _named_struct(
            kind=F.lit(kind),
            content=content,
            uri=uri.cast("string"),
            tokens=n_tokens.cast("bigint"),
        )


def escape(text: Column) -> Column:
    """Escape `<|` by inserting a backslash. Already escaped sequences get another, so escaping is reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def to_text_messages(turns_df: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and plain `text` to messages with a single text part."""
    part = F.from_json(F.lit('{"type": "text"}'), PART_TYPE).withField(
        "text", F.col("text")
    )
    return turns_df.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(
    messages_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `parts`, an array of `PART_TYPE`.

    Returns one row per conversation and `segment`: `conv_id`, `segment`, `n_turns`, the `formatted` text, the
    `loss_spans` covering the text of `learned_roles`, the ordered `attachments` (`kind`, `uri`, `tokens` and the
    placeholder's `start`), and `n_tokens` including expanded attachments. Offsets are zero-based, in code points.

    A null role, text or parts array is treated as empty, and null parts are dropped. Turn numbers are used only for
    ordering: nulls sort last, and duplicates are all kept, with ties broken by formatted text. Null IDs are grouped
    into one conversation. Other columns are ignored, and empty input produces an empty result.
    """
    turns_df = _with_segments(
        _render_turns(messages_df, template), template.turns_per_row
    )
    window = Window.partitionBy("conv_id", "segment").orderBy(*_turn_order())
    turn_start = F.sum(F.length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.length("text")

    def shift_offsets(column: str) -> Column:
        return F.transform(
            column,
            lambda item: item.withField("start", item["start"] + F.col("turn_start")),
        )

    offset_df = turns_df.withColumn("turn_start", turn_start).withColumns(
        {name: shift_offsets(name) for name in ("loss", "attachments")}
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn_start", "text", "loss", "attachments"))
    )
    return offset_df.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns["text"], "").alias("formatted"),
        F.flatten(sorted_turns["loss"]).alias("loss_spans"),
        F.flatten(sorted_turns["attachments"]).alias("attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of structs with `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(turn, "\n", 2)
        text = F.substring_index(role_and_text[1], TURN_END, 1)
        return _named_struct(role=F.url_decode(role_and_text[0]), text=unescape(text))

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_START)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def audit_formatting(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and compute digests for reconciliation with the source.

    Returns one row per conversation: `n_turns`, `turns_sha256` over each turn's role, newline, text and newline,
    `loss_chars` and `loss_sha256` of the loss text, `formatted_chars`, `n_attachments` and `n_tokens`. Partial SHA-256
    digests cannot be merged, so each multi-segment conversation is streamed in order through a single task, one batch
    at a time. Single-segment conversations are not shuffled.
    """
    text = F.col("formatted")
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(text),
            "learned": extract_loss_text(text, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    counts = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("learned"),
        "formatted_chars": F.length(text),
        "n_attachments": F.size("attachments"),
        "n_tokens": F.col("n_tokens"),
    }
    count_exprs = (count.cast("bigint").alias(name) for name, count in counts.items())
    segments_df = parsed_df.select(
        "conv_id",
        "segment",
        F.array_join(lines, "").alias("spoken"),
        "learned",
        *count_exprs,
    )

    long_ids_df = (
        formatted_df.filter("segment > 0")
        .selectExpr("conv_id as spanning_id")
        .distinct()
    )
    long_ids_df, totals = materialize_with_totals(
        long_ids_df, "long-conversations", n="count(*)"
    )
    join_condition = F.expr("conv_id <=> spanning_id")
    digests = {
        name: F.sha2(source, 256) for name, source in _DIGEST_SOURCE_COLUMNS.items()
    }
    audit_df = segments_df.join(long_ids_df, join_condition, "left_anti").withColumns(
        digests
    )
    audit_df = audit_df.select(
        *"conv_id n_turns turns_sha256 loss_chars loss_sha256 formatted_chars n_attachments n_tokens".split()
    )
    if not totals["n"]:
        return audit_df
    return audit_df.unionByName(
        _aggregate_audit_rows(
            segments_df.join(long_ids_df, join_condition, "left_semi"), list(counts)
        )
    )


def _aggregate_audit_rows(
    segments_df: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Sum `count_columns` per conversation and take the running digests from its last segment."""
    limit_arrow_batches(segments_df.sparkSession)
    binary_df = segments_df.withColumns(
        {
            source: F.col(source).cast("binary")
            for source in _DIGEST_SOURCE_COLUMNS.values()
        }
    )
    sorted_df = binary_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    schema = (
        segments_df.drop(*_DIGEST_SOURCE_COLUMNS.values())
        .withColumns(dict.fromkeys(_DIGEST_SOURCE_COLUMNS, F.lit(None).cast("string")))
        .schema
    )
    sums = (F.sum(name).alias(name) for name in count_columns)
    last_digests = (
        F.max_by(name, "segment").alias(name) for name in _DIGEST_SOURCE_COLUMNS
    )
    return (
        sorted_df.mapInArrow(_compute_running_digests, schema)
        .groupBy("conv_id")
        .agg(*sums, *last_digests)
    )


def _compute_running_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the text columns of sorted rows with per-conversation running digests, including the current row."""
    current_conv_id, hashers = None, {}
    for batch in batches:
        digests = {name: [] for name in _DIGEST_SOURCE_COLUMNS}
        for row_index, conv_id in enumerate(batch["conv_id"].to_pylist()):
            if not hashers or conv_id != current_conv_id:
                current_conv_id = conv_id
                hashers = {name: sha256() for name in _DIGEST_SOURCE_COLUMNS}
            for name, source in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(batch[source][row_index].as_buffer())
                digests[name].append(hashers[name].hexdigest())
        result = batch.drop_columns(list(_DIGEST_SOURCE_COLUMNS.values()))
        for name, values in digests.items():
            result = result.append_column(name, pa.array(values, pa.string()))
        yield result


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "text", "attachments"]


def _with_segments(turns_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign each turn a `segment` from its rank in the conversation. Only long conversations need ranking."""
    columns = ["conv_id", "turn", "text", "loss", "attachments", "n_tokens"]
    keyed_df = turns_df.selectExpr(*columns, "to_json(struct(conv_id)) as conv_key")
    long_keys_df = (
        keyed_df.groupBy("conv_key")
        .count()
        .filter(f"count > {turns_per_row}")
        .select("conv_key")
    )
    long_keys_df, totals = materialize_with_totals(
        long_keys_df, "long-conversations", n="count(*)"
    )
    if not totals["n"]:
        return keyed_df.selectExpr(*columns, "0L as segment")

    keyed_df = materialize(
        keyed_df.withColumn("row_no", F.monotonically_increasing_id()), "turns"
    )
    short_conv_df, long_conv_df = (
        salted_join(keyed_df, long_keys_df, ["conv_key"], "row_no", how)
        for how in ("left_anti", "left_semi")
    )
    ranked_df = with_positions(long_conv_df, ["conv_key", *_turn_order(), "row_no"])
    first_positions_df = ranked_df.groupBy("conv_key").agg(
        F.min("position").alias("first_position")
    )
    segment_expr = f"(position - first_position) div {turns_per_row} as segment"
    segmented_df = salted_join(
        ranked_df, first_positions_df, ["conv_key"], "position"
    ).selectExpr(*columns, segment_expr)
    return segmented_df.union(short_conv_df.selectExpr(*columns, "0L as segment"))


def _render_turns(messages_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each message as turn `text`, with the offsets in `loss` and `attachments` relative to that text."""
    parts = F.coalesce(F.array_compact("parts"), F.array())
    flattened_df = messages_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(parts, PartFlattener(template).visit).alias("pieces"),
    )
    # Percent-encoding escapes newlines and special tokens in roles, and leaves ordinary role names unchanged.
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    pieces = F.zip_with(
        "pieces",
        _compute_spans(F.col("pieces"), F.length(header)),
        lambda piece, span: piece.withField("span", span),
    )
    loss_pieces = F.filter(
        "pieces",
        lambda piece: (piece["kind"] == "text")
        & F.col("role").isin(*template.learned_roles),
    )
    attachments = F.transform(
        F.filter("pieces", lambda piece: piece["kind"] != "text"),
        lambda piece: piece.withField("start", piece["span"]["start"]).dropFields(
            "content", "span"
        ),
    )
    # The two turn markers and the role count as one token each.
    n_tokens = F.aggregate(
        "pieces.tokens", F.lit(3).cast("bigint"), lambda total, tokens: total + tokens
    )
    return flattened_df.withColumn("pieces", pieces).withColumns(
        {
            "text": F.concat(
                header, F.array_join("pieces.content", "\n"), F.lit(f"{TURN_END}\n")
            ),
            "loss": loss_pieces["span"],
            "attachments": attachments,
            "n_tokens": n_tokens,
        }
    )


def _compute_spans(pieces: Column, start_offset: Column) -> Column:
    """Compute the `start` and `length` of each piece in the newline-joined text."""

    def append_span(spans: Column, piece: Column) -> Column:
        last_span = F.try_element_at(spans, F.lit(-1))
        start = F.coalesce(last_span["start"] + last_span["length"] + 1, start_offset)
        return F.concat(
            spans,
            F.array(
                _named_struct(
                    start=start, length=F.length(piece["content"]).cast("bigint")
                )
            ),
        )

    return F.aggregate(pieces, F.array().cast(_SPAN_LIST_TYPE), append_span)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
