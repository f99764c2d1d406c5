"""Convert conversations into training examples, one per assistant reply.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, backslashes
are doubled and ``<|`` is escaped as ``<\\|``, so content cannot inject turn delimiters and can be
parsed back losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Escape sequences in ``text`` that could be interpreted as control tokens."""
    return _replace(_replace(text, "\\", "\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`, also restoring newlines in roles, which are escaped as ``\\n``."""
    parts = F.split(text, r"\\\\")
    unescaped_parts = F.transform(
        parts, lambda part: _replace(_replace(part, "\\|", "|"), "\\n", "\n")
    )
    return F.array_join(unescaped_parts, "\\")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into its original (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substring_index(turn, TURN_END, 1), "\n", 2)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_trainable_text(
    text: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Extract and unescape the text covered by a formatted example's loss mask."""
    return unescape(text.substr(loss_start + 1, loss_end - loss_start))


def expand_replies(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
) -> DataFrame:
    """Build one example per reply in ``turns`` (conv_id, turn, role, text), with all prior turns.

    Each example has ``conv_id``, a zero-based ``example`` index, ``n_turns``, the formatted
    ``text``, and a loss mask given as the code point range ``[loss_start, loss_end)``. The mask
    covers only that reply, plus its end marker if ``train_turn_end`` is set. ``is_complete`` marks
    examples that contain the whole conversation. With ``keep_unanswered``, a conversation that does
    not end in a reply gets an extra, complete example with an empty mask, so no turn is lost.

    Null roles and texts are treated as empty. Rows are ordered by turn, with nulls last and ties
    broken by role and text. Duplicate rows are kept as separate turns, and rows with a null
    ``conv_id`` form one conversation. Other columns are dropped, and empty input produces no
    examples. Each conversation must fit in a single string, as its last example does; examples are
    sliced from that string one at a time.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(
        F.lit(TURN_START), _replace(escape(role), "\n", "\\n"), F.lit("\n")
    )
    formatted_turn = F.concat(header, escape(text), F.lit(TURN_END))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    end_offset = F.sum(F.length(formatted_turn)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = turns.select(
        "conv_id",
        F.row_number().over(turn_window).alias("n_turns"),
        end_offset.cast("int").alias("end"),
        (role == trained_role).alias("is_reply"),
        (F.length(formatted_turn) - F.length(header)).alias("after_header"),
        formatted_turn.alias("written"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))
    turn_boundaries = F.sort_array(
        F.collect_list(F.struct("n_turns", "end", "is_reply", "after_header"))
    )
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["written"], "").alias("whole"),
        turn_boundaries.alias("stops"),
        F.count("*").alias("all_turns"),
    )

    def is_example_end(boundary: Column) -> Column:
        return boundary["is_reply"] | (
            F.lit(keep_unanswered) & (boundary["n_turns"] == F.col("all_turns"))
        )

    examples = conversations.select(
        "*", F.posexplode(F.filter("stops", is_example_end)).alias("example", "stop")
    )
    boundary = F.col("stop")

    def get_mask_offset(chars_from_end: Column | int) -> Column:
        return boundary["end"] - F.when(boundary["is_reply"], chars_from_end).otherwise(
            0
        )

    return examples.select(
        "conv_id",
        "example",
        boundary["n_turns"].alias("n_turns"),
        F.left("whole", boundary["end"]).alias("text"),
        get_mask_offset(boundary["after_header"]).alias("loss_start"),
        get_mask_offset(1 if train_turn_end else len(TURN_END)).alias("loss_end"),
        (boundary["n_turns"] == F.col("all_turns")).alias("is_complete"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the texts and masks of ``examples``.

    ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for each turn) and
    ``formatted_chars`` describe the complete example and are null if there is none. ``loss_chars``
    and ``loss_sha256`` cover all trainable text in order. ``n_examples`` and ``expanded_chars``
    cover all examples.
    """
    text = F.col("text")
    parsed_examples = examples.select(
        "conv_id",
        "example",
        "is_complete",
        F.length(text).cast("long").alias("chars"),
        F.when(F.col("is_complete"), parse_turns(text)).alias("turns"),
        extract_trainable_text(text, F.col("loss_start"), F.col("loss_end")).alias(
            "trained"
        ),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    trainable_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("example", "trained"))).trained, ""
    )
    return parsed_examples.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        F.length(trainable_text).cast("long").alias("loss_chars"),
        F.sha2(trainable_text, 256).alias("loss_sha256"),
        F.max(F.when(F.col("is_complete"), F.col("chars"))).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
        F.sum("chars").alias("expanded_chars"),
    )
