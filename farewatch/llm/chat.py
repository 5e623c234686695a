"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline.
A visitor converts each content part to a segment: text stays text, and an attachment becomes a
placeholder with its URI and the number of tokens that the model's encoder will substitute for it.
Everything is implemented with native Spark expressions.

Content cannot inject special tokens, since they all start with ``<|`` and :func:`escape` breaks up
that sequence. Roles are URL-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.operators.ordering import with_group_position

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in PART_FIELDS.items())}>>"
TURNS_PER_CHUNK = 512


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that precedes a pipe, a backslash or the end of text."""
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on a concatenation of escaped strings."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_parts(text: Column) -> Column:
    """Wrap plain text in an array containing a single text part."""
    values = {"type": F.lit("text"), "text": text}
    fields = [
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    ]
    return F.array(F.struct(*fields))


@dataclass(frozen=True)
class PartVisitor:
    """Converts content parts to segments. Override a ``visit_`` method to support another model.

    Images use one token per patch, audio ``tokens_per_second`` and documents ``tokens_per_page``.
    Null or non-positive sizes fall back to ``default_pixels``, ``default_seconds`` or one page.
    """

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 1_024

    def visit(self, part: Column) -> Column:
        """Convert a part to a segment based on its type. A null type is treated as text."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_other(part))
        )

    def visit_text(self, part: Column) -> Column:
        return segment("text", escape(F.coalesce(part["text"], F.lit(""))))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(
                _positive_or_default(part[dimension], self.default_pixels)
                / self.patch_pixels
            )
            for dimension in ("width", "height")
        )
        return placeholder("image", part["uri"], patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        seconds = _positive_or_default(part["seconds"], self.default_seconds)
        return placeholder(
            "audio", part["uri"], F.ceil(seconds * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        pages = _positive_or_default(part["pages"], 1).cast("bigint")
        return placeholder("document", part["uri"], pages * self.tokens_per_page)

    def visit_other(self, part: Column) -> Column:
        """Convert a part of unknown type to a single-token placeholder, preserving its URI."""
        return placeholder("attachment", part["uri"], F.lit(1))


def segment(
    kind: str, text: Column, uri: Column | None = None, tokens: Column | None = None
) -> Column:
    """Build the struct for one output segment. ``tokens`` is set only for placeholders."""
    return F.struct(
        text.alias("text"),
        F.lit(kind).alias("kind"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("bigint").alias("tokens"),
    )


def placeholder(kind: str, uri: Column, tokens: Column) -> Column:
    """Build the placeholder segment for an attachment."""
    return segment(kind, F.lit(f"<|{kind}|>"), uri, tokens)


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (default: the ``text`` column).

    The result has ``conv_id``, ``piece``, ``text``, ``loss_spans``, ``attachments`` and
    ``attachment_tokens``. Conversations are split into chunks of at most ``turns_per_chunk`` turns,
    so no row or task has to hold a long conversation in full. Each chunk is one row, with its
    zero-based index in ``piece``. ``loss_spans`` cover the text parts of the ``trained_roles``.
    ``attachments`` lists each placeholder's ``kind``, ``uri``, ``tokens`` and ``start``, in order.
    Offsets are zero-based code point positions within the chunk, and end offsets are exclusive.

    Null roles, texts and parts are treated as empty, and null IDs form one conversation. Null turn
    numbers sort last. Rows with duplicate turn numbers are all kept, ordered by role and content.
    """
    parts = text_parts(F.col("text")) if parts is None else parts
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    content = F.transform(F.coalesce(parts, F.array()), visitor.visit)
    header = segment(
        "marker", F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    )
    segments = F.transform(
        F.concat(F.array(header), content, F.array(segment("marker", F.lit(TURN_END)))),
        lambda seg: seg.withField(
            "loss", role.isin(*trained_roles) & (seg["kind"] == "text")
        ),
    )
    rendered = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        segments.alias("segments"),
    )
    numbered = with_group_position(
        rendered, ["conv_id"], ["unnumbered", "turn", "segments"]
    )
    chunk_index = F.floor((F.col("position") - 1) / turns_per_chunk).alias("piece")
    sorted_segments = F.flatten(
        F.array_sort(F.collect_list(F.struct("position", "segments")))["segments"]
    )
    return _with_offsets(
        numbered.groupBy("conv_id", chunk_index).agg(sorted_segments.alias("segments"))
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text``, placeholders included."""

    def parse_turn(block: Column) -> Column:
        header_end = F.instr(block, "\n")
        content = F.substring(
            block, header_end + 1, F.length(block) - header_end - len(TURN_END)
        )
        role = F.url_decode(F.left(block, header_end - 1))
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    blocks = F.split(text, rf"\Q{TURN_START}\E")
    return F.transform(F.slice(blocks, 2, F.size(blocks)), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, concatenated without separators and unescaped."""

    def extract_span(span: Column) -> Column:
        return F.substring(text, span["start"] + 1, span["end"] - span["start"])

    return unescape(F.array_join(F.transform(loss_spans, extract_span), ""))


def _positive_or_default(value: Column, default: float) -> Column:
    return F.when((value > 0) & (value < float("inf")), value).otherwise(default)


def _with_offsets(chunks: DataFrame) -> DataFrame:
    def append_end_offset(offsets: Column, seg: Column) -> Column:
        return F.array_append(
            offsets, F.element_at(offsets, -1) + F.length(seg["text"])
        )

    def add_span(seg: Column, index: Column) -> Column:
        offsets = F.col("edges")
        return seg.withField("start", offsets[index]).withField(
            "end", offsets[index + 1]
        )

    def select_segments(predicate, *fields: str) -> Column:
        matching = F.filter("segments", predicate)
        return F.transform(
            matching, lambda seg: F.struct(*[seg[f].alias(f) for f in fields])
        )

    offsets_df = chunks.withColumn(
        "edges", F.aggregate("segments", F.lit([0]), append_end_offset)
    )
    formatted = offsets_df.withColumn(
        "segments", F.transform("segments", add_span)
    ).select(
        "conv_id",
        "piece",
        F.array_join(F.col("segments.text"), "").alias("text"),
        select_segments(
            lambda s: s["loss"] & (s["end"] > s["start"]), "start", "end"
        ).alias("loss_spans"),
        select_segments(
            lambda s: s["tokens"].isNotNull(), "kind", "uri", "tokens", "start"
        ).alias("attachments"),
    )
    total_tokens = F.aggregate(
        "attachments.tokens", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return formatted.withColumn("attachment_tokens", total_tokens)
