"""Build training text from chat event logs using only the DataFrame API.

A log has one row per event: ``conv_id``, the ``turn`` of the affected message, a sequence number
``seq``, a ``kind``, a ``role`` and a ``text``. The event kinds are:

* ``message``, ``edit`` and ``regenerate``, which overwrite the turn's text;
* ``delta``, which appends text, as in a streamed response;
* ``delete``, which removes the turn until one of the first three kinds restores it.

The log is shuffled once, by conversation. Long conversations are split into parts of consecutive
turns, so that no single task or row has to hold an entire conversation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.corpus import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 1024

_REPLACING_KINDS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message"]


def turn_to_part(turn: Column | str, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part containing a turn, or null for a null turn."""
    return F.call_function("div", turn, F.lit(turns_per_part))


def replay_events(
    events_df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    message_id_col: str | None = None,
) -> DataFrame:
    """Replay a log into its final messages: ``conv_id``, ``part``, ``turn``, ``role``, ``text``.

    When several messages share a turn, such as parallel tool call results, ``message_id_col``
    names the column that distinguishes them. Null is treated as a regular ID.

    A turn takes its latest non-null role. Null text and role default to an empty string, a null
    kind defaults to ``message``, and unknown kinds are ignored. Rows with a null ``conv_id`` form
    one conversation; a null ``turn`` sorts last and a null ``seq`` first. Duplicate events are
    dropped. Among events with the same ``seq``, deltas sort last, and remaining ties are broken by
    kind and text. Other columns are dropped, and an empty log produces no messages.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    kind = F.col("kind")
    deduplicated_df = (
        events_df.select(
            "conv_id",
            turn_to_part("turn", turns_per_part).alias("part"),
            "turn",
            (F.col(message_id_col) if message_id_col else F.lit(0)).alias("message"),
            "seq",
            F.coalesce("kind", F.lit("message")).alias("kind"),
            "role",
            null_to_empty("text").alias("text"),
        )
        .filter(kind.isin("delta", *_REPLACING_KINDS))
        .repartition(*_PART_KEY)
        .distinct()
    )
    sort_keys = [F.col("seq"), kind == "delta", kind, F.col("text"), F.col("role")]
    recency_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        *map(F.desc_nulls_last, sort_keys)
    )
    newer_events_window = recency_window.rowsBetween(Window.unboundedPreceding, -1)
    ranked_df = deduplicated_df.withColumns(
        {
            "age": F.row_number().over(recency_window),
            "live": F.count_if(kind != "delta").over(newer_events_window) == 0,
        }
    )
    is_live = F.col("live")
    texts = F.sort_array(
        F.collect_list(F.when(is_live, F.struct("age", "text"))), asc=False
    )
    messages_df = ranked_df.groupBy(*_MESSAGE_KEY).agg(
        null_to_empty(
            F.min_by("role", F.when(F.isnotnull("role"), F.col("age")))
        ).alias("role"),
        F.array_join(texts["text"], "").alias("text"),
        F.bool_or(is_live & (kind == "delete")).alias("deleted"),
    )
    return messages_df.filter(~F.col("deleted")).drop("message", "deleted")


def render_messages(
    messages_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    train_turn_end: bool = True,
) -> DataFrame:
    """Render ``replay_events`` output as ChatML: ``conv_id``, ``part``, ``n_turns``, ``text``.

    Each turn is ``TURN_START``, its role, a newline, its escaped text, ``TURN_END`` and a newline.
    ``loss_spans`` holds end-exclusive code point offsets for the texts of ``trained_roles``,
    including ``TURN_END`` if ``train_turn_end`` is set. To rebuild a conversation, concatenate its
    parts in order, nulls last. Messages that share a turn are sorted by role and text. A null role
    or text is treated as empty, turns with empty text are kept, and long texts are not truncated.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    footer = F.lit(f"{TURN_END}\n")
    sort_keys = ["turn", "role", "text"]
    filled_df = messages_df.select(*_PART_KEY, *sort_keys).fillna("", ["role", "text"])
    turns_df = filled_df.withColumn("body_chars", F.length(escape("text")))
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chars_after_header = F.col("body_chars") + F.length(footer)
    start = (
        F.sum(F.length(header) + chars_after_header).over(running_window)
        - chars_after_header
    )
    end = (
        F.col("start") + F.col("body_chars") + (len(TURN_END) if train_turn_end else 0)
    )
    span = F.when(
        F.col("role").isin(list(trained_roles)), F.struct("start", end.alias("end"))
    )
    rendered = F.concat(header, escape("text"), footer).alias("rendered")
    sorted_turns = F.sort_array(F.collect_list(F.struct("start", rendered)))
    return (
        turns_df.withColumn("start", start)
        .groupBy(*_PART_KEY)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["rendered"], "").alias("text"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )


def escape(text: Column | str) -> Column:
    """Escape special tokens by adding a backslash between ``<`` and ``|``, after existing ones."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column | str) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(rendered: Column | str) -> Column:
    """Parse rendered text back into the original ``role`` and ``text`` of each turn."""
    pattern = F.lit(rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E\n")
    return F.zip_with(
        F.regexp_extract_all(rendered, pattern, 1),
        F.regexp_extract_all(rendered, pattern, 2),
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )
