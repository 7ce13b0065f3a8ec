r"""Format conversations with typed content parts as training text with a loss mask, using only Spark SQL.

Each turn is rendered as ``<turn>role<body>parts</turn>`` followed by a newline. Parts are joined with newlines, and
each attachment is replaced by a numbered placeholder such as ``<image 1>``. Control tags inside a role or text are
escaped with an extra backslash after the ``<``, so ``</turn>`` becomes ``<\/turn>``. Escaping is reversible and leaves
all other text unchanged.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.frames import add_running_totals, sanitize_text
from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

ATTACHMENT_TYPES = ("image", "audio", "document")

# Schema of a content part. Fields that do not apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_TURN_OPEN = "<turn>"
_BODY_OPEN = "<body>"
_TURN_CLOSE = "</turn>\n"
_CONTROL_TAG_PATTERN = rf"(?:/?turn|body|(?:{'|'.join(ATTACHMENT_TYPES)}) \d+)>"


def escape(text: Column) -> Column:
    """Escape control tags so that the text can be safely embedded in a turn."""
    return F.regexp_replace(text, rf"<(?=\\*+{_CONTROL_TAG_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the control tags escaped by ``escape``."""
    return F.regexp_replace(text, rf"<\\(?=\\*+{_CONTROL_TAG_PATTERN})", "<")


def text_to_parts(text: str) -> Column:
    """Wrap a text column in a parts array containing a single text part."""
    values = {"type": F.lit("text"), "text": sanitize_text(text)}
    return F.array(
        F.struct(
            *(
                values.get(name, F.lit(None)).cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )
    )


class PartVisitor(ABC):
    """Builds a column expression that dispatches on content part type. Null and unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        """Return a CASE WHEN expression that handles every part type."""
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(part_type == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFormatter(PartVisitor):
    """Renders a part as escaped text, or as a placeholder containing its attachment ``number``."""

    number: Column

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def image(self, part: Column) -> Column:
        return F.format_string("<image %d>", self.number)

    def audio(self, part: Column) -> Column:
        return F.format_string("<audio %d>", self.number)

    def document(self, part: Column) -> Column:
        return F.format_string("<document %d>", self.number)


@dataclass(frozen=True)
class TokenExpansion(PartVisitor):
    """Computes the number of tokens that a model's encoders substitute for a placeholder.

    A missing, non-positive or non-finite attachment size defaults to one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return F.lit(0)

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(_size(part[dim]) / self.patch_pixels) for dim in ("width", "height")
        )
        return patch_cols * patch_rows

    def audio(self, part: Column) -> Column:
        return F.ceil(_size(part["seconds"]) * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _size(part["pages"]).cast("long") * self.tokens_per_page


def _size(value: Column) -> Column:
    return F.when((value > 0) & (value < float("inf")), value).otherwise(1)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TYPES), F.lit(False))


def format_conversations(
    turns: DataFrame,
    expansion: PartVisitor = TokenExpansion(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_FIELDS``) as training text.

    Returns one row per ``conv_id`` and ``segment`` of up to ``turns_per_segment`` turns. A typical conversation fits in
    one row (``is_whole``), while a very long one is split across tasks. Each row has ``n_turns``, the ``formatted``
    text and its ``start`` offset, the ``loss_spans`` (``start`` and ``length``) of the trained role's text parts, the
    ordered ``attachments`` (``number``, ``type``, ``uri``, ``start``, ``tokens``) and their total
    ``attachment_tokens``. Attachment numbers and offsets (0-based, in code points) are relative to the whole
    conversation, so concatenating its segments gives the same result for any segment size.

    Null roles, texts and part lists are treated as empty, and texts are never truncated. A null turn is treated as -1,
    and rows with a null ``conv_id`` form a single conversation. Rows with duplicate turn numbers are all kept, ordered
    by role and content. Other columns are ignored, and an empty input returns an empty DataFrame.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn")
    role = sanitize_text("role").alias("role")
    parts = F.coalesce("parts", F.array()).alias("parts")
    turns = turns.select("conv_id", turn, role, parts)
    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_segment)
        .drop("count")
    )
    short_df, long_df = (
        join_skewed(turns, long_ids, ["conv_id"], how, match_nulls=True)
        for how in ("anti", "semi")
    )

    def add_window_totals(
        df: DataFrame, order_by: Sequence[str], exprs: Mapping[str, Column]
    ) -> DataFrame:
        window = (
            Window.partitionBy("conv_id")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )

    def add_bucketed_totals(
        df: DataFrame, order_by: Sequence[str], exprs: Mapping[str, Column]
    ) -> DataFrame:
        bucketed = df.withColumn(
            "lane", F.call_function("div", "turn", F.lit(turns_per_segment))
        )
        return add_running_totals(
            materialize(bucketed), "conv_id", "lane", order_by, exprs
        )

    whole_df = _build_segments(
        _add_turn_layout(short_df, expansion, add_window_totals),
        F.lit(0).cast("long"),
        trained_role,
    )
    whole_df = whole_df.withColumn("is_whole", F.lit(True))
    if long_ids.isEmpty():
        return whole_df
    segment = F.call_function("div", F.col("place") - 1, F.lit(turns_per_segment))
    split_df = _build_segments(
        _add_turn_layout(long_df, expansion, add_bucketed_totals), segment, trained_role
    )
    return whole_df.union(split_df.withColumn("is_whole", F.lit(False)))


def _add_turn_layout(
    turns: DataFrame,
    expansion: PartVisitor,
    add_totals: Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame],
) -> DataFrame:
    """Add each turn's 1-based position (``place``), formatted ``text``, ``start`` offset and part layout (``placed``).

    Offsets are relative to the conversation. ``add_totals`` adds running totals per conversation in a given sort order.
    """
    n_attachments = F.size(F.filter("parts", _is_attachment))

    def get_attachment_number(index: Column) -> Column:
        return F.col("attached") + F.size(
            F.filter(F.slice("parts", 1, index + 1), _is_attachment)
        )

    header = F.concat(F.lit(_TURN_OPEN), escape(F.col("role")), F.lit(_BODY_OPEN))

    def build_part_layout(part: Column, index: Column) -> Column:
        start = (
            F.col("start")
            + F.length(header)
            + _array_sum(F.slice("lengths", 1, index))
            + index
        )
        return F.struct(
            get_attachment_number(index).alias("number"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            start.alias("start"),
            F.col("lengths")[index].alias("length"),
            expansion.visit(part).cast("long").alias("tokens"),
        )

    formatted_turns = (
        add_totals(
            turns,
            ["turn", "role", "parts"],
            {"place": F.lit(1), "attached": n_attachments},
        )
        .withColumn("attached", F.col("attached") - n_attachments)
        .withColumn(
            "pieces",
            F.transform(
                "parts",
                lambda part, index: PartFormatter(get_attachment_number(index)).visit(
                    part
                ),
            ),
        )
        .withColumn(
            "lengths",
            F.transform("pieces", lambda part_text: F.length(part_text).cast("long")),
        )
        .withColumn(
            "text", F.concat(header, F.array_join("pieces", "\n"), F.lit(_TURN_CLOSE))
        )
    )
    return (
        add_totals(formatted_turns.drop("pieces"), ["place"], {"end": F.length("text")})
        .withColumn("start", F.col("end") - F.length("text"))
        .withColumn("placed", F.transform("parts", build_part_layout))
    )


def _build_segments(
    turn_layout: DataFrame, segment: Column, trained_role: str
) -> DataFrame:
    loss_parts = F.filter(
        "placed", lambda part: ~_is_attachment(part) & (F.col("role") == trained_role)
    )
    formatted_turn = F.struct(
        "start",
        "text",
        _select_struct_fields(loss_parts, "start", "length").alias("loss_spans"),
        _select_struct_fields(
            F.filter("placed", _is_attachment),
            "number",
            "type",
            "uri",
            "start",
            "tokens",
        ).alias("attachments"),
    )
    segments = turn_layout.groupBy("conv_id", segment.alias("segment"))
    attachments = F.flatten("turns.attachments")
    return segments.agg(
        F.sort_array(F.collect_list(formatted_turn)).alias("turns")
    ).select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        F.col("turns.start")[0].alias("start"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        attachments.alias("attachments"),
        _array_sum(attachments["tokens"]).alias("attachment_tokens"),
    )


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return F.transform(
        structs, lambda struct: F.struct(*(struct[name].alias(name) for name in names))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of ``role``, ``text`` structs. Attachment placeholders remain in the text."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, _BODY_OPEN, 1)
        body = F.substring_index(turn, _BODY_OPEN, -1)
        return F.struct(
            unescape(F.substring_index(role, _TURN_OPEN, -1)).alias("role"),
            unescape(body).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, _TURN_CLOSE), ""), parse)


def extract_loss_text(formatted: Column, start: Column, spans: Column) -> Column:
    """Return the unescaped text of a segment's loss spans, concatenated without a separator."""
    texts = F.transform(
        spans,
        lambda span: F.substring(formatted, span["start"] - start + 1, span["length"]),
    )
    return F.array_join(F.transform(texts, unescape), "")


def compute_round_trip_digests(segments: DataFrame) -> DataFrame:
    """Compute per-conversation digests from the formatted text alone, to verify that formatting is lossless.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text
    covered by the loss mask. Partial SHA-256 digests cannot be merged, so multi-segment conversations are reassembled
    first. Single-segment conversations need no additional shuffle.
    """
    turns = parse_turns(F.col("formatted"))
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = segments.withColumn("turns", turns).select(
        *("conv_id", "segment", "is_whole"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(transcript, "").alias("transcript"),
        extract_loss_text(
            F.col("formatted"), F.col("start"), F.col("loss_spans")
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )

    def concat_segments(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", name)))[name], ""
        ).alias(name)

    count_cols = ["formatted_chars", "n_attachments", "attachment_tokens"]
    reassembled = (
        parsed.filter("not is_whole")
        .groupBy("conv_id")
        .agg(
            concat_segments("transcript"),
            concat_segments("loss"),
            *(F.sum(name).alias(name) for name in ["n_turns", *count_cols]),
        )
    )
    conversations = (
        parsed.filter("is_whole").drop("segment", "is_whole").unionByName(reassembled)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        *count_cols,
    )
